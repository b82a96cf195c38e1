"""Incremental maintenance of the champion, synergy and matchup tables, with the same results as a full rebuild.

The store persists the additive aggregates behind the three tables (see ``tallies``). Only changed matches are
aggregated, and only the files of the affected patches are rewritten. A change can be submitted as a ``Correction``,
which updates the match tables and all statistics in one commit. Changes made by other jobs, such as the collector or a
validated update, are detected by diffing the added and removed files.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from matchloom.operators.constraints import (
    conform_to_schema,
    first_null_column,
    next_id,
)
from matchloom.operators.keys import count_all, build_key_filter, union_all
from matchloom.plans.champions import tallies
from matchloom.plans.champions.pairs import COMPUTED_SOURCE, with_champion_names
from matchloom.plans.champions.patch_stats import COMPUTED_TABLE, preserve_site_stats
from matchloom.plans.champions.tallies import CHAMPION_TALLIES, AGGREGATE_INPUT_COLUMNS
from matchloom.schema import (
    CHAMPION_MATCHUPS,
    CHAMPION_SYNERGIES,
    MATCH_CHILD_TABLES,
    MATCH_INFO,
    Table,
    optional,
    required,
    audit_timestamps,
)
from matchloom.sources.changes import Baseline
from matchloom.sources.files import from_uri
from matchloom.sources.store import FILE, LOCAL, Change, Store, open_target
from matchloom.workspace import Scratch, run_concurrently, create_report_df

log = logging.getLogger(__name__)

# Maps each pair kind to its table and the column prefix of the other champion.
_PAIR_TABLES = {
    "synergy": (CHAMPION_SYNERGIES.in_full_precision(), "ally_champion"),
    "matchup": (CHAMPION_MATCHUPS.in_full_precision(), "enemy_champion"),
}
_PUBLISHED_TABLES = (COMPUTED_TABLE, *(table for table, _ in _PAIR_TABLES.values()))

_TOTALS_KEY = [
    "kind",
    "patch",
    "champion_id",
    "role",
    "other_champion_id",
    "other_role",
]

MATCH_CORRECTIONS = Table(
    "match_corrections",
    required("int", "correction")
    + required("bigint", "matches")
    + audit_timestamps("applied_at"),
    key=("correction",),
    journal=True,
)

# The delta that each correction applied to each total.
CORRECTED_TOTALS = Table(
    "corrected_totals",
    required("int", "correction")
    + tuple(column for column in CHAMPION_TALLIES.fields if column.name in _TOTALS_KEY)
    + optional("bigint", "games", "wins"),
    journal=True,
)

# Metadata key for the baselines of all input and output tables as of the last refresh. The suffix is the tally format
# version, so a store in another format, such as one that holds ally pairs in both orders, is fully recomputed.
_BASELINES_KEY = f"{LOCAL}champion_tallies:2"


class InvalidCorrectionError(ValueError):
    """Raised when a correction would produce a null in a required column, an orphaned row or a duplicate match."""


@dataclass(frozen=True)
class Correction:
    """A batch of match inserts, updates and deletes, identified by a unique ``number``.

    The ``rows`` for a match table replace all of its existing rows with the same ``match_id``. They are assigned new ids
    unless they supply their own. ``deleted`` lists the ``match_id`` values to delete; deletes cascade to all child rows.
    """

    number: int
    rows: Mapping[Table, DataFrame] = field(default_factory=dict)
    deleted: DataFrame | None = None


def apply_correction(store: Store, correction: Correction) -> bool:
    """Update the matches and all statistics in one commit. Return False if the correction was already applied."""
    refresh_incrementally(store)
    if (
        not store.read_or_empty(MATCH_CORRECTIONS)
        .filter(col("correction") == correction.number)
        .isEmpty()
    ):
        return False
    with Scratch(store.spark) as scratch:
        conformed_dfs = [
            conform_to_schema(df, store.widened(table))
            for table, df in correction.rows.items()
        ]
        upserts = dict(
            zip(
                correction.rows,
                run_concurrently(store.spark, scratch.table, conformed_dfs),
            )
        )
        delete_dfs = (
            []
            if correction.deleted is None
            else [scratch.table(correction.deleted.select("match_id"))]
        )
        match_id_sources = [store.scan(MATCH_INFO, []), *upserts.values(), *delete_dfs]
        affected_ids_df = scratch.table(
            union_all(df.select("match_id") for df in match_id_sources).distinct()
        )
        filter_affected = build_key_filter(affected_ids_df, "match_id")

        def stage_table(table: Table) -> Change:
            existing_df = store.read_with_files(table)
            upsert_df = upserts.get(table, store.scan(store.widened(table), []))
            replaced_ids_df, filter_replaced = affected_ids_df, filter_affected
            if upserts.keys() - {table}:
                # A match that is only upserted in other tables keeps its rows in this one.
                replaced_ids_df = union_all(
                    [upsert_df.select("match_id"), *delete_dfs]
                ).distinct()
                filter_replaced = build_key_filter(replaced_ids_df, "match_id")

            def merge_rows(old_df: DataFrame) -> DataFrame:
                merged_df = old_df.join(
                    replaced_ids_df, "match_id", "left_anti"
                ).unionByName(upsert_df)
                return (
                    merged_df
                    if "id" in correction.rows.get(table, upsert_df).columns
                    else _fill_missing_ids(table, merged_df, existing_df)
                )

            return store.stage_rewrite(table, filter_replaced(existing_df), merge_rows)

        tables = [
            table
            for table in (MATCH_INFO, *MATCH_CHILD_TABLES)
            if table in upserts or (delete_dfs and store.has(table))
        ]
        changes = dict(zip(tables, run_concurrently(store.spark, stage_table, tables)))
        _validate_correction(
            upserts,
            filter_affected(
                Baseline.of(store, MATCH_INFO, changes.get(MATCH_INFO)).rows(
                    store, MATCH_INFO
                )
            ),
        )

        old_baselines = {
            table: Baseline.of(store, table) for table in AGGREGATE_INPUT_COLUMNS
        }
        new_baselines = {
            table: Baseline.of(store, table, changes.get(table))
            for table in AGGREGATE_INPUT_COLUMNS
        }
        delta_df = scratch.table(
            _compute_delta(
                store, {-1: old_baselines, 1: new_baselines}, filter_affected, scratch
            )
        )
        totals_delta_df = delta_df.dropna(subset=["patch", "champion_id"]).withColumn(
            "role", expr("nvl2(other_role, role, NULL)")
        )
        totals_delta_df = totals_delta_df.groupBy(_TOTALS_KEY).agg(
            F.sum("games").alias("games"), F.sum("wins").alias("wins")
        )
        journal_dfs = {
            MATCH_CORRECTIONS: affected_ids_df.agg(F.count("*").alias("matches")),
            CORRECTED_TOTALS: tallies.mirror_synergies(
                totals_delta_df.filter("games != 0 OR wins != 0")
            ),
        }
        numbered_dfs = {
            table: df.withColumn("correction", lit(correction.number))
            for table, df in journal_dfs.items()
        }
        journal_changes = store.stage_all(numbered_dfs)
        _commit_with_baselines(
            store,
            [
                *changes.values(),
                *journal_changes.values(),
                *_stage_stats_changes(store, delta_df, False, scratch),
            ],
        )
    return True


def refresh_incrementally(store: Store) -> None:
    """Update the statistics to reflect changes that other jobs have made to the match tables.

    A full recompute is only needed on the first run and after a restore has replaced the tallies.
    """
    saved_baselines = {
        name: Baseline(*baseline)
        for name, baseline in store.note(_BASELINES_KEY, {}).items()
    }

    def has_changed(*tables: Table) -> bool:
        return any(
            saved_baselines.get(table.name) != Baseline.of(store, table)
            for table in tables
        )

    if not has_changed(*AGGREGATE_INPUT_COLUMNS, CHAMPION_TALLIES, *_PUBLISHED_TABLES):
        return
    new_baselines = {
        table: Baseline.of(store, table) for table in AGGREGATE_INPUT_COLUMNS
    }
    with Scratch(store.spark) as scratch:
        if has_changed(CHAMPION_TALLIES) or not all(
            saved_baselines[table.name].is_readable(store) for table in new_baselines
        ):
            log.info("counting all matches")
            recomputed_df = tallies.compute_signed_tallies(
                *(
                    _signed_rows(table, new_baselines[table].rows(store, table), [1])
                    for table in new_baselines
                )
            )
            delta_df = recomputed_df.union(
                tallies.negate_tallies(store.read_or_empty(CHAMPION_TALLIES))
            )
        else:
            old_baselines = {
                table: saved_baselines[table.name] for table in new_baselines
            }
            changed_ids_df = scratch.table(_changed_matches(store, old_baselines))
            delta_df = _compute_delta(
                store,
                {-1: old_baselines, 1: new_baselines},
                build_key_filter(changed_ids_df, "match_id"),
                scratch,
            )
        # On the first run the delta is read only once, so it does not need to be materialized.
        delta_df = scratch.table(delta_df) if store.has(CHAMPION_TALLIES) else delta_df
        _commit_with_baselines(
            store,
            _stage_stats_changes(
                store,
                delta_df,
                has_changed(CHAMPION_TALLIES, *_PUBLISHED_TABLES),
                scratch,
            ),
        )


def champion_totals(store: Store) -> DataFrame:
    """Return games and wins per patch for every pick, ban, synergy and matchup in the three published tables."""
    null_pair_exprs = (
        "string(NULL) AS role",
        "bigint(NULL) AS other_champion_id",
        "string(NULL) AS other_role",
    )
    unpivot_expr = (
        "stack(2, 'pick', games_played, wins, 'ban', bans, NULL) AS (kind, games, wins)"
    )
    totals_dfs = [
        store.read(COMPUTED_TABLE)
        .selectExpr("patch", "champion_id", *null_pair_exprs, unpivot_expr)
        .filter("games > 0")
    ]
    for kind, (table, partner_prefix) in _PAIR_TABLES.items():
        partner_exprs = (
            f"{partner_prefix}_id AS other_champion_id",
            f"{'ally_role' if kind == 'synergy' else 'role'} AS other_role",
        )
        pairs_df = (
            store.read(table)
            .filter(col("source") == COMPUTED_SOURCE)
            .selectExpr("*", f"'{kind}' AS kind", *partner_exprs)
        )
        totals_dfs.append(
            pairs_df.groupBy(_TOTALS_KEY).agg(
                F.sum("games_played").alias("games"), F.sum("wins").alias("wins")
            )
        )
    return union_all(totals_dfs).select(*_TOTALS_KEY, "games", "wins")


def with_last_correction(totals_df: DataFrame, store: Store) -> DataFrame:
    """Add ``last_correction``, the highest correction number that changed each total, or 0 if none did."""
    join_key = struct(*_TOTALS_KEY).alias("total")
    last_correction_df = (
        store.read_or_empty(CORRECTED_TOTALS)
        .groupBy(join_key)
        .agg(F.max("correction").alias("last_correction"))
    )
    return (
        totals_df.select("*", join_key)
        .join(last_correction_df, "total", "left")
        .drop("total")
        .fillna(0, ["last_correction"])
    )


def refresh_champion_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the champion, synergy and matchup tables, and return their totals."""
    store = open_target(spark, data_dir, target)
    refresh_incrementally(store)
    return champion_totals(store)


def _validate_correction(
    upserts: Mapping[Table, DataFrame], matches_df: DataFrame
) -> None:
    violations = {
        "matches stored twice": matches_df.groupBy("match_id")
        .count()
        .filter("count > 1")
    }
    for table, upsert_df in upserts.items():
        violations[f"{table.name} rows without a required value"] = upsert_df.filter(
            first_null_column(table.required).isNotNull()
        )
        violations[f"{table.name} rows without a match"] = upsert_df.select(
            "match_id"
        ).join(matches_df, "match_id", "left_anti")
    if errors := [
        f"{count} {description}"
        for description, count in count_all(violations).items()
        if count
    ]:
        raise InvalidCorrectionError(", ".join(errors))


def _changed_matches(store: Store, baselines: Mapping[Table, Baseline]) -> DataFrame:
    """Return the ids of matches whose aggregate inputs changed. Rows that only moved cancel out in a signed hash sum."""

    def compute_signed_hashes(table: Table) -> DataFrame:
        row_hash = xxhash64(
            lit(table.name), to_json(struct(*AGGREGATE_INPUT_COLUMNS[table]))
        ).cast("decimal(20, 0)")
        return (
            baselines[table]
            .signed_changes(store, table)
            .select("match_id", (col("sign") * row_hash).alias("hash"))
        )

    hash_sums_df = (
        union_all(map(compute_signed_hashes, baselines))
        .groupBy("match_id")
        .agg(F.sum("hash").alias("net"))
    )
    return hash_sums_df.filter("net != 0").select("match_id")


def _compute_delta(
    store: Store,
    baselines_by_sign: Mapping[int, Mapping[Table, Baseline]],
    key_filter: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Compute the net tallies of the rows selected by ``key_filter`` across signed versions of the match tables.

    Table parts shared by all versions are scanned once, and their rows are emitted once per sign.
    """

    def read_signed_rows(table: Table) -> DataFrame:
        parts_by_sign = {
            sign: set(baselines[table].parts)
            for sign, baselines in baselines_by_sign.items()
        }
        shared_parts = set.intersection(*parts_by_sign.values())
        scans = [
            (shared_parts, list(parts_by_sign)),
            *(
                (parts - shared_parts, [sign])
                for sign, parts in parts_by_sign.items()
                if parts != shared_parts
            ),
        ]
        return scratch.table(
            union_all(
                _signed_rows(table, key_filter(store.scan(table, sorted(parts))), signs)
                for parts, signs in scans
            )
        )

    return tallies.compute_signed_tallies(
        *run_concurrently(store.spark, read_signed_rows, AGGREGATE_INPUT_COLUMNS)
    )


def _signed_rows(table: Table, df: DataFrame, signs: list[int]) -> DataFrame:
    """Select a match table's aggregate input columns, emitting each row once per sign."""
    return df.select(
        "match_id", *AGGREGATE_INPUT_COLUMNS[table], explode(lit(signs)).alias("sign")
    )


def _stage_stats_changes(
    store: Store, delta_df: DataFrame, rebuild_all: bool, scratch: Scratch
) -> list[Change]:
    """Merge ``delta_df`` into the tallies and stage rewrites of the three tables for the affected patches, or for all."""
    if store.has(CHAMPION_TALLIES):
        patches = {patch for (patch,) in delta_df.select("patch").distinct().collect()}
        # Name tallies have a null patch. Unlike a coalesce, these predicates let Parquet skip the other patches.
        in_affected_patch = col("patch").isNotNull() & col("patch").isin(
            sorted(patches - {None})
        )
        is_affected = in_affected_patch | (col("patch").isNull() & lit(None in patches))
        stale_tallies_df = store.read_with_files(CHAMPION_TALLIES).filter(is_affected)
        tallies_change = store.stage_rewrite(
            CHAMPION_TALLIES,
            stale_tallies_df,
            lambda old_df: _repartition_aggregates(
                tallies.merge_tallies(old_df.unionByName(delta_df))
            ),
        )
    else:
        tallies_change = store.stage(
            CHAMPION_TALLIES, _repartition_aggregates(delta_df)
        )
        rebuild_all = True
    tallies_df = Baseline.of(store, CHAMPION_TALLIES, tallies_change).rows(
        store, CHAMPION_TALLIES
    )
    # Materialize the names so Spark knows they are small enough to broadcast, which avoids shuffling the pairs.
    names_df = scratch.table(tallies.most_common_names(tallies_df))
    if not rebuild_all and None in patches:
        combined_names_df = names_df.union(
            tallies.most_common_names(store.read_or_empty(CHAMPION_TALLIES))
        )
        rebuild_all = (
            not combined_names_df.groupBy(combined_names_df.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        )
    stale_condition = lit(True) if rebuild_all else is_affected
    if not rebuild_all:
        # The newly staged files contain all tallies for the affected patches.
        tallies_df = store.staged(tallies_change).filter(is_affected)

    def stage_published_table(kind: str | None) -> Change:
        if kind is None:
            computed_df = tallies.build_champion_stats(
                scratch.table(tallies_df.filter("kind IN ('match', 'pick', 'ban')"))
            )
            return _stage_row_replacement(
                store,
                COMPUTED_TABLE,
                stale_condition,
                lambda old_df: preserve_site_stats(computed_df, old_df),
            )
        table, partner_prefix = _PAIR_TABLES[kind]
        pairs_df = with_champion_names(
            tallies.build_pair_stats(tallies_df, kind, partner_prefix),
            names_df,
            partner_prefix,
        )
        return _stage_row_replacement(
            store,
            table,
            stale_condition & col("source").eqNullSafe(COMPUTED_SOURCE),
            lambda _: pairs_df,
        )

    return [
        tallies_change,
        *run_concurrently(store.spark, stage_published_table, [None, *_PAIR_TABLES]),
    ]


def _repartition_aggregates(tallies_df: DataFrame) -> DataFrame:
    """Partition pair tallies by patch. Keep the few others together so they can be read without scanning the pairs."""
    partition_key = when(col("kind").isin(*_PAIR_TABLES), col("patch"))
    return (
        tallies_df.withColumn("file_group", partition_key)
        .hint("rebalance", "file_group")
        .drop("file_group")
    )


def _stage_row_replacement(
    store: Store,
    table: Table,
    stale_condition: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> Change:
    """Stage replacing the stale rows with the result of ``transform``. Files are split by patch to keep rewrites cheap.

    A single scan finds the maximum id and which files hold stale or current rows. It collects at most two rows per file.
    """
    table = store.widened(table)
    existing_df = store.read_with_files(table)
    file_stats = (
        existing_df.groupBy(FILE, stale_condition.alias("stale"))
        .agg(F.max("id" if table.serial else lit(0)))
        .collect()
    )
    file_stats_df = create_report_df(
        store.spark, file_stats, f"{FILE} string, stale boolean, id bigint"
    ).coalesce(1)

    def merge_rows(old_df: DataFrame) -> DataFrame:
        replaced_files = set(map(from_uri, old_df.inputFiles()))
        partially_stale_files = [
            file
            for file, is_stale, _ in file_stats
            if not is_stale and from_uri(file) in replaced_files
        ]
        unchanged_df = existing_df.filter(
            col(FILE).isin(partially_stale_files) & ~stale_condition
        ).drop(FILE)
        merged_df = unchanged_df.unionByName(
            conform_to_schema(transform(old_df.filter(stale_condition)), table)
        )
        return _fill_missing_ids(
            table, merged_df.hint("rebalance", "patch"), file_stats_df
        )

    return store.stage_rewrite(table, file_stats_df.filter("stale"), merge_rows)


def _fill_missing_ids(table: Table, df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """For a serial table, fill null ids with new ones greater than every id in ``existing_df``."""
    if not table.serial:
        return df
    new_id = monotonically_increasing_id() + next_id(existing_df)
    return df.withColumn("id", coalesce("id", new_id))


def _commit_with_baselines(store: Store, changes: list[Change]) -> None:
    changes_by_table = {change.table.name: change for change in changes}
    tables = (*AGGREGATE_INPUT_COLUMNS, CHAMPION_TALLIES, *_PUBLISHED_TABLES)
    baselines = {
        table.name: Baseline.of(store, table, changes_by_table.get(table.name))
        for table in tables
    }
    store.commit(*changes, notes={_BASELINES_KEY: baselines})
