"""Streaming jobs that assemble drafts from individual picks and score incoming games."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchloom.functions.matches import all_slots_filled, has_valid_slot, slot_index
from matchloom.game import ROLES
from matchloom.models.draft import DraftTrainer
from matchloom.models.registry import DRAFT_MODEL, Model, Registry
from matchloom.operators.keys import exclude_existing_keys
from matchloom.operators.slots import pivot_slots
from matchloom.plans import views
from matchloom.schema import (
    MATCH_FEED,
    MATCH_INFO,
    PLAYER_STATS,
    Table,
    optional,
    required,
)
from matchloom.sources import feed
from matchloom.sources.store import Store, open_target
from matchloom.streaming.landing import DEFAULT_BACKFILL_CHUNKS, Landing, backfill
from matchloom.streaming.memory import KnownKeys, KeyedStreamState, StagedBatch
from matchloom.workspace import Scratch

COMPLETE_DRAFTS = Table(
    "complete_drafts",
    required("string", "match_id")
    + required("array<bigint>", "team_100_champions", "team_200_champions"),
    key=("match_id",),
)

# Buffered picks of drafts that still have an unfilled slot.
PENDING_PICKS = Table(
    "waiting_picks",
    required("string", "match_id")
    + required("int", "slot")
    + required("bigint", "champion_id", "row_id"),
    key=("match_id", "slot"),
)

# A game whose first delivery has an incomplete draft is stored with a null probability, so it is not retried.
LIVE_SCORES = Table(
    "live_scores",
    required("string", "match_id")
    + required("bigint", "delivery_id")
    + optional("double", "probability"),
    key=("match_id",),
)


def assemble_drafts(
    store: Store, player_rows: DataFrame, known: KnownKeys
) -> StagedBatch:
    """Merge player rows into the pending picks, and move newly completed drafts to the draft table.

    Pending picks never expire, but completed drafts are removed from the pending table, which keeps it small. A match
    that is in ``known`` but has no pending picks is already complete, so its late-arriving rows are dropped.
    """
    team_size = len(ROLES)
    new_picks = player_rows.filter(has_valid_slot()).select(
        "match_id", slot_index(), "champion_id", "id"
    )
    with Scratch(store.spark) as scratch:
        existing_picks = store.read_or_empty(PENDING_PICKS)
        merged = pivot_slots(
            existing_picks.union(new_picks),
            ["match_id"],
            "row_id",
            ["champion_id", "row_id"],
        )
        completed_match_ids = known["match_id"].join(
            existing_picks, "match_id", "left_anti"
        )
        drafts = exclude_existing_keys(
            scratch.table(merged), completed_match_ids, ["match_id"]
        )
        complete = drafts.filter(all_slots_filled("champion_id")).selectExpr(
            "match_id",
            f"slice(champion_id, 1, {team_size}) AS team_100_champions",
            f"slice(champion_id, {team_size + 1}, {team_size}) AS team_200_champions",
        )
        pending = (
            drafts.filter(~all_slots_filled("champion_id"))
            .selectExpr(
                "match_id",
                "posexplode(arrays_zip(champion_id, row_id)) AS (slot, pick)",
            )
            .select("match_id", "slot", "pick.*")
            .filter("champion_id IS NOT NULL")
        )
        return StagedBatch(
            [
                store.stage(COMPLETE_DRAFTS, complete),
                store.stage(PENDING_PICKS, pending, replace=True),
            ]
        )


def start_draft_assembly(store: Store, landing: Landing) -> StreamingQuery:
    """Start assembling player rows from the landing zone into complete drafts."""
    picks = landing.read(store.spark, PLAYER_STATS).select("id", *PLAYER_STATS.required)
    stream_state = KeyedStreamState(
        store, COMPLETE_DRAFTS.name, {"match_id": [COMPLETE_DRAFTS]}
    )
    return stream_state.start(
        landing, picks, picks.filter(has_valid_slot()), partial(assemble_drafts, store)
    )


def stream_complete_drafts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    waves: int = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Stream the player rows through draft assembly, and return the complete drafts with champions in role order."""
    store = open_target(spark, data_dir, target)
    picks = store.read(PLAYER_STATS).select("id", *PLAYER_STATS.required)
    backfill(
        store, COMPLETE_DRAFTS.name, picks, partial(start_draft_assembly, store), waves
    )
    return store.read_or_empty(COMPLETE_DRAFTS)


def score_deliveries(
    store: Store, model: Model, feed_rows: DataFrame, known: KnownKeys
) -> StagedBatch:
    """Score each game from its first parseable delivery, skipping games in ``known`` (already stored or scored)."""
    with Scratch(store.spark) as scratch:
        deliveries = scratch.table(
            feed.first_deliveries(feed.parse(feed_rows, players=feed.PICK_FIELDS))
        )
        new_games = exclude_existing_keys(deliveries, known["match_id"], ["match_id"])
        scores = model.score(feed.extract_drafts(deliveries)).select(
            "match_id", "probability"
        )
        return StagedBatch(
            [store.stage(LIVE_SCORES, new_games.join(scores, "match_id", "left"))]
        )


def start_scoring(
    store: Store, landing: Landing, model_name: str = DRAFT_MODEL
) -> StreamingQuery:
    """Start scoring incoming games with the serving version of ``model_name``, which is loaded once at startup."""
    model = Registry(store).load_serving(model_name)
    deliveries = landing.read(store.spark, MATCH_FEED)
    stream_state = KeyedStreamState(
        store, LIVE_SCORES.name, {"match_id": [MATCH_INFO, LIVE_SCORES]}
    )
    return stream_state.start(
        landing,
        deliveries,
        feed.parse(deliveries),
        partial(score_deliveries, store, model),
    )


def stream_score_drafts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    waves: int = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Stream the feed through the serving draft model, and return team 100's win probability for each new game.

    If there is no serving draft model yet, one is first trained on all of the store's clean games.
    """
    store = open_target(spark, data_dir, target)
    registry = Registry(store)
    if registry.serving(DRAFT_MODEL) is None:
        with Scratch(spark) as scratch:
            games = scratch.table(
                views.clean_games(store).select("patch_order", "champions", "label")
            )
            registry.publish(DRAFT_MODEL, DraftTrainer(games, scratch).fit())
    backfill(
        store,
        LIVE_SCORES.name,
        store.read(MATCH_FEED),
        partial(start_scoring, store),
        waves,
    )
    return store.read_or_empty(LIVE_SCORES).filter("probability IS NOT NULL")
