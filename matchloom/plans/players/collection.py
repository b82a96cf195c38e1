"""Collection planning: progress statistics, pending players and fetch prioritization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log,
    nullifzero,
    struct,
    when,
)

from matchloom.functions.matches import normalize_code
from matchloom.functions.times import DAY_MS, epoch_micros, utc_timestamp
from matchloom.game import RANKED_QUEUE
from matchloom.operators.keys import count_all
from matchloom.operators.numbering import with_row_numbers
from matchloom.operators.skew import allow_skew_join
from matchloom.plans import views
from matchloom.schema import (
    COLLECTION_PROGRESS,
    COLLECTION_STATS,
    MATCH_INFO,
    PLAYER_STATS,
    RANK_OBSERVATIONS,
)
from matchloom.sources.store import Store, open_target
from matchloom.workspace import Scratch, create_report_df


def pending_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players seen in matches but not yet processed, with their game count and latest game start time."""
    store = Store(spark, data_dir)
    return (
        store.read(PLAYER_STATS)
        .filter("puuid IS NOT NULL")
        .join(views.matches(store), "match_id", "left")
        .groupBy("puuid")
        .agg(
            count_distinct("match_id").alias("games"),
            F.max("start_ms").alias("last_game_creation"),
        )
        .join(store.read(COLLECTION_PROGRESS).select("puuid", "id"), "puuid", "left")
        # An anti join would be pushed below the aggregation, where a shared puuid is still a hot key.
        .filter("id IS NULL")
        .drop("id")
    )


def collection_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the collector's match and processed-player counts, leaving other keys in the table unchanged."""
    store = open_target(spark, data_dir, target)
    processed_df = store.read(COLLECTION_PROGRESS).select("puuid").dropna().distinct()
    counts = count_all(
        {"matches_collected": store.read(MATCH_INFO), "players_processed": processed_df}
    )
    updates_df = create_report_df(
        spark,
        [(key, str(count)) for key, count in counts.items()],
        COLLECTION_STATS.ddl,
    )
    is_updated = col("stat_key").isin(*counts)
    stats_df = store.replace(
        COLLECTION_STATS,
        store.read_or_empty(COLLECTION_STATS).filter(~is_updated).union(updates_df),
    )
    return stats_df.filter(is_updated)


def choose_games_to_collect(
    spark: SparkSession,
    data_dir: str,
    players_per_ladder: int | None = None,
    horizon_days: int | None = None,
    cooldown_days: int = 7,
    half_life_days: float = 30.0,
    games_per_request: int | None = None,
) -> DataFrame:
    """Build the collector's fetch plan: every player who is due, with the time to fetch from and a priority.

    *Freshness*: a player is scored by the games they are expected to have played since their last fetch, or since the
    oldest stored game. This is their games per day, exponentially decayed with ``half_life_days``, times the days
    not yet covered. Players fetched within ``cooldown_days`` are skipped.

    *Coverage*: ``place`` ranks players within each ladder (region and tier). ``priority`` orders the whole plan:
    expected games, discounted by the square root of the ladder's recent game count.

    No limits apply by default: a null ``games_since`` or ``max_games`` means all games. To fit a request budget, set
    ``players_per_ladder``, ``horizon_days`` (the lookback window) and ``games_per_request``.

    Shared puuids and players with no known region cannot be fetched and are excluded. The start of the newest stored
    game is used as the current time, so the plan is deterministic.
    """
    store = Store(spark, data_dir)
    ranked_games_df = (
        views.matches(store)
        .filter(col("start_ms").isNotNull() & (col("queue_id") == RANKED_QUEUE))
        .select(
            "match_id",
            "start_ms",
            normalize_code("region").alias("region"),
            normalize_code("source_elo").alias("tier"),
        )
    )
    earliest_ms, now_ms = _game_time_range(store)
    horizon_ms = lit(
        None if horizon_days is None else now_ms - horizon_days * DAY_MS
    ).cast("bigint")
    decay_weight = F.pow(
        lit(0.5), greatest(now_ms - col("start_ms"), lit(0)) / DAY_MS / half_life_days
    )
    # At a constant play rate, the exponentially decayed weights sum to rate * half-life / ln 2.
    games_per_day = F.sum(decay_weight) * log(lit(2.0)) / half_life_days

    players_df = (
        store.read(PLAYER_STATS)
        .filter("puuid IS NOT NULL")
        .groupBy("puuid", "match_id")
        .count()
        .join(ranked_games_df, "match_id", "left")
        .groupBy("puuid")
        .agg(
            F.max("count").alias("most_rows"),
            games_per_day.alias("games_per_day"),
            _last_non_null("region", "start_ms", "match_id").alias("region"),
            _last_non_null("tier", "start_ms", "match_id").alias("played_tier"),
        )
        .filter("most_rows = 1 AND region IS NOT NULL")
    )
    tiers_df = (
        store.read(RANK_OBSERVATIONS)
        .withColumn("tier", normalize_code("tier"))
        .groupBy("puuid")
        .agg(_last_non_null("tier", "recorded_at", "id").alias("seen_tier"))
    )
    last_fetch_df = (
        store.read(COLLECTION_PROGRESS)
        .groupBy("puuid")
        .agg(
            coalesce(floor(F.max(epoch_micros("processed_at")) / 1000), lit(0)).alias(
                "fetched_ms"
            )
        )
    )
    uncovered_days = (
        greatest(now_ms - greatest("since_ms", lit(earliest_ms)), lit(DAY_MS)) / DAY_MS
    )
    due_df = (
        players_df.join(tiers_df, "puuid", "left")
        .join(last_fetch_df, "puuid", "left")
        .filter(
            col("fetched_ms").isNull()
            | (col("fetched_ms") <= now_ms - cooldown_days * DAY_MS)
        )
        .withColumn("tier", coalesce("seen_tier", "played_tier", lit("unknown")))
        .withColumn("since_ms", greatest(nullifzero("fetched_ms"), horizon_ms))
        .withColumn("expected_games", F.round(col("games_per_day") * uncovered_days, 6))
    )
    # One ladder may hold a third of all players, so rank with a range-partitioned sort to avoid a skewed window.
    scratch = Scratch(spark)
    ladder_key = ["region", "tier"]
    numbered_df = with_row_numbers(
        scratch.table(due_df),
        [*ladder_key, desc("expected_games"), "puuid"],
        "line",
        scratch,
    )
    offsets_df = numbered_df.groupBy(*ladder_key).agg(F.min("line").alias("first_line"))
    coverage_df = (
        ranked_games_df.fillna("unknown", ["tier"])
        .groupBy(*ladder_key)
        .agg(F.sum(decay_weight).alias("ladder_games"))
    )
    plan_df = numbered_df.join(
        allow_skew_join(offsets_df.join(coverage_df, ladder_key, "left")), ladder_key
    ).select(
        "puuid",
        *ladder_key,
        expr("line - first_line + 1 AS place"),
        expr("IF(fetched_ms IS NULL, 'new', 'stale') AS reason"),
        lit(RANKED_QUEUE).alias("queue_id"),
        utc_timestamp(col("since_ms")).alias("games_since"),
        lit(games_per_request).cast("int").alias("max_games"),
        "expected_games",
        expr(
            "round(expected_games / sqrt(1 + coalesce(ladder_games, 0)), 9) AS priority"
        ),
    )
    return (
        plan_df
        if players_per_ladder is None
        else plan_df.filter(col("place") <= players_per_ladder)
    )


def _game_time_range(store: Store) -> tuple[int, int]:
    """Return the earliest and latest game start times, preferring games that started before they were collected."""
    valid_start_ms = when(
        col("start_ms") * 1000 <= epoch_micros("collected_at"), col("start_ms")
    )
    bounds = (
        coalesce(agg_fn(valid_start_ms), agg_fn("start_ms"), lit(0))
        for agg_fn in (F.min, F.max)
    )
    return tuple(views.matches(store).agg(*bounds).first())


def _last_non_null(column: str, *order_by: str) -> Column:
    """Return an aggregate expression for the last non-null value of ``column``, ordered by ``order_by``."""
    return F.max(when(col(column).isNotNull(), struct(*order_by, column)))[column]
