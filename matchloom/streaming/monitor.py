"""Daily health metrics for the collector."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from matchloom.functions.times import DAY_MS, epoch_micros, valid_epoch_millis
from matchloom.schema import MATCH_FEED, Table, required
from matchloom.sources import feed
from matchloom.sources.store import Store, open_target
from matchloom.streaming.landing import DEFAULT_BACKFILL_CHUNKS, Landing, backfill

COLLECTION_DAYS = Table(
    "collection_days",
    required("date", "received_day")
    + required("bigint", "deliveries", "unreadable", "games", "late"),
    key=("received_day",),
)


def aggregate_daily_metrics(feed_df: DataFrame) -> DataFrame:
    """Count total, unparseable and late deliveries and distinct games per received date, in batch or streaming mode.

    A parseable delivery is late if it arrived more than a day after its game started. Streaming does not support
    distinct aggregations, so each delivery is unpivoted into a delivery row and a game row, and both are
    deduplicated per day in one pass. There is no watermark, so late data still counts toward its received date.
    """
    is_late = (
        epoch_micros("received_at")
        > (valid_epoch_millis("game_creation") + DAY_MS) * 1000
    )
    return (
        feed.parse(feed_df)
        .withColumn("is_late", is_late & col("match_id").isNotNull())
        .selectExpr(
            "date(received_at) AS received_day",
            """stack(
                2, delivery_id, NULL, match_id IS NULL, is_late, NULL, match_id, false, false
            ) AS (delivery_id, match_id, is_unreadable, is_late)""",
        )
        .dropna("all", subset=["delivery_id", "match_id"])
        .dropDuplicates(["received_day", "delivery_id", "match_id"])
        .groupBy("received_day")
        .agg(
            count("delivery_id").alias("deliveries"),
            count_if("is_unreadable").alias("unreadable"),
            count("match_id").alias("games"),
            count_if("is_late").alias("late"),
        )
    )


def start_monitor(store: Store, landing: Landing) -> StreamingQuery:
    """Start the stream that overwrites the daily metrics table (one row per day) on every micro-batch.

    The number of state partitions is permanently fixed to the session's shuffle partition count on the first run.
    """
    metrics_df = aggregate_daily_metrics(landing.read(store.spark, MATCH_FEED))
    return landing.start(
        metrics_df,
        store,
        COLLECTION_DAYS.name,
        partial(store.replace, COLLECTION_DAYS),
        "complete",
    )


def stream_collection_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    waves: int = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Stream the match feed through the collection monitor and return the stored daily metrics."""
    store = open_target(spark, data_dir, target)
    backfill(
        store,
        COLLECTION_DAYS.name,
        store.read(MATCH_FEED),
        partial(start_monitor, store),
        waves,
    )
    return store.read_or_empty(COLLECTION_DAYS)
