"""Parquet file layouts that enable data skipping, in place of database indexes.

Rows that were clustered together form a *sorted run*. A lookup skips most of each run, so a table can have several.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from matchloom.operators.keys import count_all, union_all
from matchloom.operators.profile import table_value_counts
from matchloom.operators.z_order import with_z_value
from matchloom.schema import (
    MASTERY_UPDATES,
    MATCH_EVENTS,
    MATCH_INFO,
    MATCH_TIMELINE,
    PLAYER_STATS,
    TEAM_STATS,
    Table,
)
from matchloom.sources.partitions import partition_value, new_partitioned_folder
from matchloom.sources.store import Change, Store, open_target
from matchloom.workspace import (
    run_concurrently,
    create_report_df,
    get_shuffle_partitions,
)

# About 100 MB for the widest table.
MAX_ROWS_PER_FILE = 2_000_000

# A page is the smallest unit a reader can skip. Small tables use pages below Parquet's default size to reach MIN_PAGES.
MIN_PAGES = 1_000
MIN_PAGE_ROWS = 100
MAX_PAGE_ROWS = 20_000

# A run is exempt from compaction while it has more than this many times the rows being clustered.
RUN_SIZE_RATIO = 4

# Followed by a table name, the key of the store note that maps each sorted run to its row count at write time.
_SORTED_RUNS_PREFIX = "sorted_runs:"


class Layout(NamedTuple):
    """The lookup columns for each data-skipping technique: clustering, partitioning and Bloom filters.

    Each frequent value of ``partitioned`` gets a partition directory. Within it, rows are sorted by ``clustered``
    (Z-ordered if there are several columns), which gives files and pages tight min/max statistics. Columns in
    ``filtered`` get Bloom filters.
    """

    clustered: tuple[str, ...]
    partitioned: str | None = None
    filtered: tuple[str, ...] = ()

    @property
    def lookups(self) -> tuple[str, ...]:
        return (
            (*self.clustered, self.partitioned) if self.partitioned else self.clustered
        )


LAYOUTS = {
    MATCH_INFO: Layout(
        ("game_creation",), partitioned="region", filtered=("match_id",)
    ),
    TEAM_STATS: Layout(("match_id",)),
    PLAYER_STATS: Layout(
        ("match_id", "champion_id", "puuid"), filtered=("match_id", "puuid")
    ),
    MATCH_TIMELINE: Layout(("match_id",)),
    MATCH_EVENTS: Layout(("match_id",), partitioned="event_type"),
    MASTERY_UPDATES: Layout(("puuid",)),
}


def stage_clustered(
    store: Store,
    table: Table,
    layout: Layout,
    rows_per_file: int = MAX_ROWS_PER_FILE,
    retained_parts: tuple[str, ...] = (),
) -> Change:
    """Stage a rewrite of a table in ``layout``, except for ``retained_parts``. This also compacts appended files."""
    table = store.widened(table)
    df = _read_excluding_parts(store, table, retained_parts)
    cluster_cols = list(layout.clustered)
    row_count = df.count()
    if len(cluster_cols) > 1:
        df = with_z_value(df, cluster_cols, "_z", row_count)
        cluster_cols = ["_z"]
    partition_cols = [f"_{layout.partitioned}"] if layout.partitioned else []
    if partition_cols:
        df = df.select("*", partition_value(df, layout.partitioned, row_count))
    # Scan position is the final tiebreaker, so hot keys and duplicate rows can be split across files.
    sort_key = [*partition_cols, *cluster_cols, "_place"]
    num_partitions = max(
        1,
        math.ceil(row_count / rows_per_file),
        min(get_shuffle_partitions(store.spark), row_count // MAX_PAGE_ROWS),
    )
    df = df.withColumn("_place", monotonically_increasing_id())
    df = (
        df.repartitionByRange(num_partitions, *sort_key)
        .sortWithinPartitions(*sort_key)
        .select(*table.columns, *partition_cols)
    )
    options = {
        "parquet.page.row.count.limit": str(
            min(max(row_count // MIN_PAGES, MIN_PAGE_ROWS), MAX_PAGE_ROWS)
        ),
        "parquet.bloom.filter.adaptive.enabled": "true",
        **{f"parquet.bloom.filter.enabled#{name}": "true" for name in layout.filtered},
    }
    if not partition_cols:
        return replace(
            store.stage(table, df, replace=True, **options), keeps=retained_parts
        )
    part = new_partitioned_folder(table, layout.partitioned)
    df.write.options(**options).parquet(
        f"{store.root}/{part}", partitionBy=partition_cols
    )
    return Change(table, part, retained_parts)


def cluster_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Cluster the large tables for their common lookups, and profile each lookup column after the rewrite.

    ``distinct_keys`` and ``largest_key_rows`` indicate a lookup's best-case and worst-case selectivity.
    """
    store = open_target(spark, data_dir, target)
    _commit_sorted_runs(
        store,
        run_concurrently(
            spark,
            lambda item: stage_clustered(store, *item, rows_per_file),
            LAYOUTS.items(),
        ),
    )
    lookup_dfs = {
        table.name: store.read(table).select(*layout.lookups)
        for table, layout in LAYOUTS.items()
    }
    counts = table_value_counts(lookup_dfs)
    return counts.toDF(
        "table_name",
        "column_name",
        "row_count",
        "null_rows",
        "distinct_keys",
        "largest_key_rows",
    )


def cluster_new_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Incrementally cluster the rows written since the last clustering, and report the rows rewritten per table.

    The new rows form a sorted run, merged with earlier runs that are not much larger (size-tiered compaction).
    Run sizes therefore decrease geometrically: a table has only a few runs, each row is rewritten only a few times
    as the table grows, and the other runs' files are not read. A bucketed table keeps its bucketing instead, with
    one file per bucket and run.
    """
    store = open_target(spark, data_dir, target)
    tables = list(filter(store.has, LAYOUTS))

    def stage_compaction(table: Table) -> Change | None:
        retained_parts = _parts_exempt_from_compaction(store, table)
        if len(retained_parts) == len(store.parts(table)):
            return None
        if not store.buckets(table):
            return stage_clustered(
                store, table, LAYOUTS[table], rows_per_file, retained_parts
            )
        return replace(
            store.stage(
                store.widened(table),
                _read_excluding_parts(store, table, retained_parts),
            ),
            keeps=retained_parts,
        )

    rewritten_counts = _commit_sorted_runs(
        store, list(filter(None, run_concurrently(spark, stage_compaction, tables)))
    )
    table_reports = (
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{rewritten_counts.get(table.name, 0)}L AS rewritten_rows",
            f"{len(_get_sorted_runs(store, table))} AS runs",
        )
        for table in tables
    )
    empty_report = create_report_df(
        spark,
        [],
        "table_name string, row_count bigint, rewritten_rows bigint, runs int",
    )
    return union_all([empty_report, *table_reports])


def colocate_match_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the match tables identically, and return the resulting row and match counts per table.

    Nearly every job joins or groups by match, so shuffling once here lets them all avoid that shuffle. Inserts,
    updates and streams preserve the bucketing. Events are not bucketed, because their rows per match are unbounded.
    """
    store = open_target(spark, data_dir, target)
    tables = [
        store.widened(table)
        for table in (MATCH_INFO, TEAM_STATS, PLAYER_STATS, MATCH_TIMELINE)
    ]
    stage_bucketed = partial(
        store.stage, replace=True, buckets=buckets or get_shuffle_partitions(spark)
    )
    _commit_sorted_runs(
        store,
        run_concurrently(
            spark, lambda table: stage_bucketed(table, store.read(table)), tables
        ),
    )
    return union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT match_id) AS matches",
        )
        for table in tables
    )


def _read_excluding_parts(
    store: Store, table: Table, excluded_parts: Sequence[str]
) -> DataFrame:
    table, excluded = store.widened(table), set(excluded_parts)
    return (
        store.scan(table, [part for part in store.parts(table) if part not in excluded])
        if excluded
        else store.read(table)
    )


def _part_directory(table: Table, part: str) -> str:
    """Return the directory name for a part, which may be a file: an update reduces a run to its unmodified files."""
    return [part, *re.findall(rf"(?:^|/){table.name}/([0-9a-f]{{32}})", part)][-1]


def _get_sorted_runs(
    store: Store, table: Table, parts: Sequence[str] | None = None
) -> dict[str, int]:
    """Return the row count of each sorted run that contains any of ``parts`` (by default, all the table's parts)."""
    directories = {
        _part_directory(table, part)
        for part in (store.parts(table) if parts is None else parts)
    }
    return {
        run: row_count
        for run, row_count in store.note(_SORTED_RUNS_PREFIX + table.name, {}).items()
        if run in directories
    }


def _parts_exempt_from_compaction(store: Store, table: Table) -> tuple[str, ...]:
    """Return the parts of the sorted runs that are too large to be merged with the unclustered rows."""
    runs = _get_sorted_runs(store, table)
    if unclustered_parts := [
        part for part in store.parts(table) if _part_directory(table, part) not in runs
    ]:
        merged_count = store.scan(table, unclustered_parts).count()
        while (
            runs
            and runs[smallest_run := min(runs, key=runs.get)]
            <= RUN_SIZE_RATIO * merged_count
        ):
            merged_count += runs.pop(smallest_run)
    return tuple(
        part for part in store.parts(table) if _part_directory(table, part) in runs
    )


def _commit_sorted_runs(store: Store, changes: Sequence[Change]) -> dict[str, int]:
    """Commit each change as a sorted run of its table, and return their row counts by table name."""
    row_counts = count_all(
        {change.table.name: store.staged(change) for change in changes}
    )
    notes = {
        _SORTED_RUNS_PREFIX
        + change.table.name: _get_sorted_runs(store, change.table, change.keeps)
        | {_part_directory(change.table, change.part): row_counts[change.table.name]}
        for change in changes
    }
    if changes:
        store.commit(*changes, notes=notes)
    return row_counts
