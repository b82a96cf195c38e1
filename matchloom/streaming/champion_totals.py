"""Incremental aggregation of games and wins per champion and patch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from matchloom.functions.matches import has_valid_team, team_won
from matchloom.functions.rates import record
from matchloom.operators.keys import first_per_key, exclude_existing_keys
from matchloom.plans import views
from matchloom.schema import MATCH_FEED, MATCH_INFO, Table, required
from matchloom.sources import feed
from matchloom.sources.store import Store, open_target
from matchloom.streaming.landing import DEFAULT_BACKFILL_CHUNKS, Landing, backfill
from matchloom.streaming.memory import KnownKeys, KeyedStreamState, StagedBatch
from matchloom.workspace import Scratch

_COUNT_COLUMNS = ("games_played", "new_games", "wins")

CHAMPION_TOTALS = Table(
    "champion_totals",
    required("bigint", "champion_id")
    + required("string", "patch")
    + required("bigint", *_COUNT_COLUMNS),
    key=("champion_id", "patch"),
)

# Matches already processed for the totals. The match table cannot track this, because the collector also writes to it.
COUNTED_GAMES = Table(
    "totalled_games", required("string", "match_id"), key=("match_id",)
)


def _aggregate_totals(picks: DataFrame) -> DataFrame:
    return (
        picks.filter("patch IS NOT NULL")
        .groupBy(*CHAMPION_TOTALS.key)
        .agg(*record("games_played"))
    )


def _initialize_totals(store: Store) -> None:
    if not store.has(CHAMPION_TOTALS):
        initial_totals = _aggregate_totals(views.picks(store)).withColumn(
            "new_games", lit(0)
        )
        store.append_all(
            {CHAMPION_TOTALS: initial_totals, COUNTED_GAMES: store.read(MATCH_INFO)}
        )


def add_to_totals(store: Store, feed_rows: DataFrame, known: KnownKeys) -> StagedBatch:
    """Add picks to the totals, skipping games in ``known``. A late-arriving game updates the patch it was played on."""
    with Scratch(store.spark) as scratch:
        deliveries = scratch.table(
            feed.first_deliveries(feed.parse(feed_rows, players=feed.PICK_FIELDS))
        )
        games = views.with_derived_match_columns(
            exclude_existing_keys(deliveries, known["match_id"], ["match_id"])
        )
        entries = feed.explode_entries(
            games.filter("winner IS NOT NULL"), "players", "patch", "winner"
        )
        entries = entries.filter(has_valid_team()).dropna(
            subset=["position", "champion_id"]
        )
        picks = first_per_key(
            entries, ["match_id", "team_id", "position"], ["entry_no"]
        )
        merged = (
            _aggregate_totals(picks.withColumn("win", team_won()))
            .withColumn("new_games", col("games_played"))
            .unionByName(store.read(CHAMPION_TOTALS))
            .groupBy(*CHAMPION_TOTALS.key)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        return StagedBatch(
            [
                store.stage(CHAMPION_TOTALS, merged, replace=True),
                store.stage(COUNTED_GAMES, games),
            ]
        )


def start_champion_totals(store: Store, landing: Landing) -> StreamingQuery:
    """Start the champion totals stream. On the first run, the totals are initialized from the stored games."""
    _initialize_totals(store)
    deliveries = landing.read(store.spark, MATCH_FEED)
    stream_state = KeyedStreamState(
        store, CHAMPION_TOTALS.name, {"match_id": [COUNTED_GAMES]}
    )
    return stream_state.start(
        landing, deliveries, feed.parse(deliveries), partial(add_to_totals, store)
    )


def stream_champion_totals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    waves: int = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Stream the feed into the champion totals and return them. ``new_games`` counts the picks added by the stream."""
    store = open_target(spark, data_dir, target)
    _initialize_totals(store)
    backfill(
        store,
        CHAMPION_TOTALS.name,
        store.read(MATCH_FEED),
        partial(start_champion_totals, store),
        waves,
    )
    return store.read(CHAMPION_TOTALS).withColumn(
        "winrate", expr("wins / games_played")
    )
