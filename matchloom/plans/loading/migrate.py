"""Jobs that migrate the legacy collector databases into a store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchloom.plans.loading.loader import Loader
from matchloom.schema import (
    CORE_TABLES,
    MATCH_EVENTS,
    MATCH_INFO,
    PLAYER_STATS,
    SOURCE_ROWS,
    SUMMONER_ELO_HISTORY,
    SUMMONERS,
    Table,
)
from matchloom.sources.store import open_target
from matchloom.workspace import Scratch

# Default value for missing timestamps unless the caller provides one. It is fixed so that trial runs are reproducible.
CUTOVER_TIME = datetime(2026, 3, 1)

REPORT_COLUMNS = [
    "table_name",
    "rows_read",
    "inserted",
    "duplicate",
    "rejected",
    "target_rows",
    "status",
]


def migrate_database(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = CUTOVER_TIME,
    tables: Sequence[Table] = CORE_TABLES,
) -> DataFrame:
    """Append the ``source_rows`` of ``data_dir`` to the stored tables, and return a per-table load report.

    Invalid and orphaned rows go to the quarantine table, and rows whose natural key already exists are
    skipped. Rows for any other table are ignored.
    """
    store = open_target(spark, data_dir, target)
    with Scratch(spark) as scratch:
        return (
            Loader(store, store.read(SOURCE_ROWS), load_time, scratch)
            .load_all(tables)
            .select(REPORT_COLUMNS)
        )


def migrate_restart(
    spark: SparkSession, data_dir: str, stop_after: Table = MATCH_EVENTS
) -> DataFrame:
    """Simulate an interrupted load followed by a rerun, and report how many rows each run inserted.

    The runs share no state except the written data. Natural keys let the rerun skip existing rows, but events
    have no key and are duplicated; ``dedupe_reloaded_events`` removes those duplicates.
    """
    target = open_target(spark, data_dir, None).root
    first_run = migrate_database(
        spark, data_dir, target, tables=CORE_TABLES[: CORE_TABLES.index(stop_after) + 1]
    )
    second_run = migrate_database(spark, data_dir, target)
    return second_run.join(
        first_run.selectExpr("table_name", "inserted AS first_inserted"),
        "table_name",
        "left",
    ).selectExpr(
        "table_name",
        "coalesce(first_inserted, 0) AS first_inserted",
        "inserted AS second_inserted",
        "target_rows",
    )


def load_matches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Load only the source's matches, and return the inserted rows with types and defaults applied."""
    store = open_target(spark, data_dir, target)
    loader = Loader(store, store.read(SOURCE_ROWS), load_time, Scratch(spark))
    return loader.load(MATCH_INFO).accepted.select(
        "match_id", "row_no", *MATCH_INFO.columns[1:]
    )


def load_player_stats(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Load the source's matches and then its player rows, and return the main columns of the inserted player rows."""
    store = open_target(spark, data_dir, target)
    loader = Loader(store, store.read(SOURCE_ROWS), load_time, Scratch(spark))
    loader.load(MATCH_INFO)
    return loader.load(PLAYER_STATS).accepted.select(
        "row_no",
        "id",
        "match_id",
        "team_id",
        "position",
        "champion_id",
        "kills",
        "deaths",
        "gold_earned",
        "enemy_champion_immobilizations",
        "puuid",
    )


def load_summoner_ranks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Load the source's players and then their rank history, and return the stored history.

    Rank rows for a player who failed to load are rejected as orphans.
    """
    store = open_target(spark, data_dir, target)
    with Scratch(spark) as scratch:
        loader = Loader(store, store.read(SOURCE_ROWS), load_time, scratch)
        loader.load(SUMMONERS)
        loader.load(SUMMONER_ELO_HISTORY)
    return (
        store.read(SUMMONER_ELO_HISTORY)
        .join(store.read(SUMMONERS), "puuid")
        .select(
            "puuid",
            "patch",
            "id",
            "tier",
            "rank",
            "lp",
            "recorded_at",
            "player_tagline",
            "last_updated_at",
        )
    )
