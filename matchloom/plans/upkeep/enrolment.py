"""Insert the players discovered through matches, rank observations and the match feed."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators.keys import union_all
from matchloom.plans.loading.migrate import CUTOVER_TIME
from matchloom.schema import (
    COLLECTION_PROGRESS,
    MATCH_FEED,
    PLAYER_STATS,
    RANK_OBSERVATIONS,
    SUMMONER_ELO_HISTORY,
    SUMMONERS,
)
from matchloom.sources.mutations import insert_rows
from matchloom.sources.store import open_target

log = logging.getLogger(__name__)


def insert_rows_checked(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Insert players, their ranks and the collector's progress in order, and report the outcome of each source row.

    Inserted rows are reported with the id and timestamp that were written for them.
    """
    store = open_target(spark, data_dir, target)
    players = store.read(PLAYER_STATS).select(
        "id", "puuid", "player_name", "player_tagline"
    )
    inserts = [
        (SUMMONERS, players, "last_updated_at"),
        (SUMMONER_ELO_HISTORY, store.read(RANK_OBSERVATIONS).distinct(), "recorded_at"),
        (
            COLLECTION_PROGRESS,
            store.read(MATCH_FEED).selectExpr("id", "found_via AS puuid").distinct(),
            "processed_at",
        ),
    ]
    reports = []
    for insert_no, (table, source_df, timestamp_col) in enumerate(inserts, start=1):
        *counts, outcomes = insert_rows(
            store, table, source_df.withColumnRenamed("id", "source_id"), load_time
        )
        log.info(
            "%s: %d rows inserted, %d duplicates, %d rejected", table.name, *counts
        )
        audit_exprs = (
            f"bigint({'id' if table.serial else 'NULL'}) AS new_id",
            f"{timestamp_col} AS row_time",
        )
        reports.append(
            outcomes.selectExpr(
                f"{insert_no} AS insert_no", "source_id", "outcome", *audit_exprs
            )
        )
    return union_all(reports)
