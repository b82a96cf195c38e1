"""Maintain each player's current rank from out-of-order rank observations.

A batch touches players across the whole table, so a direct upsert would rewrite nearly every file. Instead, the latest
record per player is appended to a change log, which is compacted once it is large enough to justify the rewrite.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from matchloom.schema import RANK_OBSERVATIONS, Table, optional, required
from matchloom.sources.store import Store, open_target
from matchloom.streaming.landing import DEFAULT_BACKFILL_CHUNKS, Landing, backfill

CURRENT_RANKS = Table(
    "current_ranks",
    required("string", "puuid")
    + optional("string", "current_tier", "current_rank")
    + optional("int", "current_lp")
    + optional("timestamp_ntz", "first_seen_at", "last_updated_at")
    + required("bigint", "observation_id"),
    key=("puuid",),
)

RANK_CHANGES = replace(CURRENT_RANKS, name="rank_changes", key=())

# Compact the change log once it reaches this fraction of the base table's rows, or this many batches.
COMPACTION_RATIO = 0.25
COMPACTION_MAX_BATCHES = 500

# Metadata key for (base table row count, change log row count, change log batch count).
_SIZES_METADATA_KEY = "rank_sizes"


def _get_latest_ranks(ranks_df: DataFrame) -> DataFrame:
    """Return the latest rank per player. Using max and min makes this insensitive to order, batching and duplicates."""
    latest = F.max(
        struct(
            "last_updated_at",
            "observation_id",
            "current_tier",
            "current_rank",
            "current_lp",
        )
    )
    merged_df = ranks_df.groupBy("puuid").agg(
        latest.alias("newest"), F.min("first_seen_at").alias("first_seen_at")
    )
    return merged_df.select("puuid", "first_seen_at", "newest.*")


def upsert_ranks(store: Store, observations_df: DataFrame) -> None:
    """Upsert rank observations into the current ranks. An older observation never overwrites a newer one."""
    updates_df = observations_df.selectExpr(
        "puuid",
        "tier AS current_tier",
        "rank AS current_rank",
        "lp AS current_lp",
        "recorded_at AS first_seen_at",
        "recorded_at AS last_updated_at",
        "id AS observation_id",
    )
    change = store.stage(RANK_CHANGES, _get_latest_ranks(updates_df))
    base_rows, pending_rows, pending_batches = store.note(
        _SIZES_METADATA_KEY, (0, 0, 0)
    )
    pending_rows += store.staged(change).count()
    if (
        pending_rows < COMPACTION_RATIO * base_rows
        and pending_batches < COMPACTION_MAX_BATCHES
    ):
        store.commit(
            change,
            notes={_SIZES_METADATA_KEY: (base_rows, pending_rows, pending_batches + 1)},
        )
        return
    compaction = store.stage(
        CURRENT_RANKS,
        _get_latest_ranks(_read_rank_versions(store).union(store.staged(change))),
        replace=True,
    )
    log_truncation = store.stage(RANK_CHANGES, updates_df.limit(0), replace=True)
    store.commit(
        compaction,
        log_truncation,
        notes={_SIZES_METADATA_KEY: (store.staged(compaction).count(), 0, 0)},
    )


def current_ranks(store: Store) -> DataFrame:
    """Return each player's current rank, merging in uncompacted changes on read."""
    return _get_latest_ranks(_read_rank_versions(store)).select(
        CURRENT_RANKS.without("observation_id").columns
    )


def _read_rank_versions(store: Store) -> DataFrame:
    return store.read_or_empty(CURRENT_RANKS).union(store.read_or_empty(RANK_CHANGES))


def start_current_ranks(store: Store, landing: Landing) -> StreamingQuery:
    """Start the stream that maintains the current ranks table."""
    observations_df = landing.read(store.spark, RANK_OBSERVATIONS)
    return landing.start(
        observations_df,
        store,
        CURRENT_RANKS.name,
        lambda batch_df: upsert_ranks(store, batch_df),
    )


def stream_current_ranks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    waves: int = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Stream rank observations into the current ranks table and return the result."""
    store = open_target(spark, data_dir, target)
    backfill(
        store,
        CURRENT_RANKS.name,
        store.read(RANK_OBSERVATIONS),
        partial(start_current_ranks, store),
        waves,
    )
    return current_ranks(store)
