"""Player context for each player row: mastery, rank and recent form.

All hidden accounts share one puuid, so every join and window keyed by player splits hot keys to handle the skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, when

from matchloom.functions.times import epoch_micros
from matchloom.operators.history import as_of_join, with_rolling_aggregates
from matchloom.operators.keys import latest_per_key
from matchloom.operators.skew import HotKeys, find_hot_keys, salted_left_join
from matchloom.plans import views
from matchloom.schema import MASTERY_UPDATES, PLAYER_STATS, RANK_OBSERVATIONS
from matchloom.sources.store import Store

_MASTERY_KEY = ["puuid", "champion_id"]


def find_hot_players(store: Store) -> HotKeys:
    return find_hot_keys(store.read(PLAYER_STATS), "puuid")


def _latest_mastery(store: Store) -> DataFrame:
    latest = latest_per_key(store.read(MASTERY_UPDATES), _MASTERY_KEY, "updated_at")
    return latest.select(*_MASTERY_KEY, "champion_level", "champion_points")


def player_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mastery of the picked champion and the latest rank in that patch for each player row.

    Both may have been recorded after the game, so using them to predict that game would leak future data.
    Use ``rank_at_game_time`` for point-in-time features.
    """
    store = Store(spark, data_dir)
    hot_keys = find_hot_players(store)
    ranks = latest_per_key(
        store.read(RANK_OBSERVATIONS), ["puuid", "patch"], "recorded_at"
    ).drop("id")
    df = store.read(PLAYER_STATS).join(views.matches(store), "match_id", "left")
    df = salted_left_join(df, _latest_mastery(store), _MASTERY_KEY, hot_keys)
    df = salted_left_join(df, ranks, ["puuid", "patch"], hot_keys)
    return df.select("id", "champion_level", "champion_points", "tier", "rank", "lp")


def rank_at_game_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank as of game start, and its age, for each player row with a puuid and a start time."""
    store = Store(spark, data_dir)
    games = (
        store.read(PLAYER_STATS)
        .join(views.matches(store), "match_id")
        .filter("puuid IS NOT NULL AND start_ms IS NOT NULL")
        .selectExpr("id", "puuid", "start_ms * 1000 AS time")
    )
    observations = (
        store.read(RANK_OBSERVATIONS)
        .filter("recorded_at IS NOT NULL")
        .select(
            "id",
            "puuid",
            epoch_micros("recorded_at").alias("time"),
            "tier",
            "rank",
            "lp",
        )
    )
    hot_keys = find_hot_keys(
        store.read(PLAYER_STATS).select("puuid").union(observations.select("puuid")),
        "puuid",
    )
    return as_of_join(games, observations, hot_keys, "seen").selectExpr(
        "id",
        "seen.id AS observation_id",
        "seen.tier",
        "seen.rank",
        "seen.lp",
        "(time - seen.time) div 1000 AS age_ms",
    )


def player_form_features(
    spark: SparkSession, data_dir: str, lookback: int = 20
) -> DataFrame:
    """For each pick, compute the player's record over the previous ``lookback`` picks and the time since the last.

    Only games that started strictly earlier are included, so the current game never leaks into its own features.
    """
    store = Store(spark, data_dir)
    picks = (
        views.picks(store)
        .filter("puuid IS NOT NULL AND start_ms IS NOT NULL")
        .selectExpr("id", "puuid", "start_ms AS time", "champion_id", "win")
    )
    aggregates = {
        "played": collect_list("champion_id"),
        "won": F.sum("win"),
        "last_time": F.max("time"),
    }
    return with_rolling_aggregates(
        picks, find_hot_players(store), lookback, **aggregates
    ).selectExpr(
        "id",
        "size(played) AS prior_games",
        "int(coalesce(won, 0)) AS prior_wins",
        "size(played) - size(array_remove(played, champion_id)) AS prior_champion_games",
        "time - last_time AS rest_ms",
    )


def mastery_win_rates(
    spark: SparkSession,
    data_dir: str,
    medium_threshold: int = 10_000,
    high_threshold: int = 100_000,
) -> DataFrame:
    """Compute each champion's win rate by the player's latest mastery band: low, medium, high or unknown."""
    store = Store(spark, data_dir)
    points = col("champion_points")
    band = (
        when(points.isNull(), "unknown")
        .when(points < medium_threshold, "low")
        .when(points < high_threshold, "medium")
        .otherwise("high")
    )
    # Pre-aggregate by player and champion to get one row per join key, so hot keys cannot skew the join.
    return (
        views.picks(store)
        .groupBy(*_MASTERY_KEY)
        .agg(count("*").alias("picks"), F.sum("win").alias("wins"))
        .join(_latest_mastery(store), _MASTERY_KEY, "left")
        .groupBy("champion_id", band.alias("mastery_band"))
        .agg(
            F.sum("picks").alias("games"),
            (F.sum("wins") / F.sum("picks")).alias("winrate"),
        )
    )
