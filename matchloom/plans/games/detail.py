"""Denormalized views for analysts, with derived columns computed on read rather than stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    datediff,
    expr,
    size,
    struct,
    when,
)

from matchloom.functions.matches import ban_ids, has_valid_team, team_won
from matchloom.functions.times import utc_timestamp
from matchloom.game import BAN_SLOTS
from matchloom.operators.skew import broadcast_if_small, find_hot_keys, salted_left_join
from matchloom.plans import views
from matchloom.schema import MATCH_INFO, PATCHES, PLAYER_STATS, TEAM_STATS
from matchloom.sources.store import Store


def match_patch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's patch, UTC start time and patch age in days.

    The age is negative for a game played before the official release.
    """
    store = Store(spark, data_dir)
    started_at = utc_timestamp(col("start_ms"))
    return (
        views.matches(store)
        .join(broadcast_if_small(store.read(PATCHES)), "patch", "left")
        .select(
            "match_id",
            "patch",
            "patch_order",
            started_at.alias("started_at"),
            "release_date",
            datediff(started_at.cast("date"), "release_date").alias("patch_age_days"),
        )
    )


def match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player rows of stored matches, enriched with the patch, result and team ban count.

    ``win`` is null for an undecided match or an invalid team; ``team_bans`` is null if the team row is missing.
    """
    store = Store(spark, data_dir)
    teams = store.read(TEAM_STATS).select(
        "match_id",
        struct("team_id", size(array_compact(ban_ids())).alias("bans")).alias("team"),
    )
    # Aggregate the team rows (one per team) to match level so the large player table is joined only once.
    bans_by_match = teams.groupBy("match_id").agg(collect_set("team").alias("teams"))
    return (
        store.read(PLAYER_STATS)
        .join(views.matches(store).join(bans_by_match, "match_id", "left"), "match_id")
        .select(
            "id",
            "match_id",
            "team_id",
            "position",
            "champion_id",
            "puuid",
            "patch",
            "region",
            "source_elo",
            "game_duration",
            when(has_valid_team(), team_won()).alias("win"),
            expr("get(filter(teams, team -> team.team_id = team_id), 0).bans").alias(
                "team_bans"
            ),
        )
    )


def player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KDA ratio, gold per minute and champion damage per minute for each player row.

    Zero deaths count as one. A rate is null if an input is null or the match has no positive duration.
    """
    store = Store(spark, data_dir)
    matches_with_duration = store.read(MATCH_INFO).filter("game_duration >= 1")
    durations = matches_with_duration.selectExpr(
        "match_id", "game_duration / 60 AS minutes"
    )
    return (
        store.read(PLAYER_STATS)
        .join(durations, "match_id", "left")
        .selectExpr(
            "id",
            "(bigint(kills) + assists) / IF(deaths = 0, 1, deaths) AS kda",
            "gold_earned / minutes AS gold_per_minute",
            "total_damage_to_champions / minutes AS damage_per_minute",
        )
    )


def team_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's kill participation and share of team champion damage and damage taken, as fractions.

    Team totals are grouped by ``match_id`` and ``team_id``. A share is null if the total is null or 0.
    """
    players = Store(spark, data_dir).read(PLAYER_STATS)
    team_totals = players.groupBy("match_id", "team_id").agg(
        F.sum("kills").alias("team_kills"),
        F.sum("total_damage_to_champions").alias("team_dealt"),
        F.sum("total_damage_taken").alias("team_taken"),
    )
    hot_keys = find_hot_keys(players, "match_id")
    return salted_left_join(
        players, team_totals, ["match_id", "team_id"], hot_keys
    ).selectExpr(
        "id",
        "try_divide(bigint(kills) + assists, team_kills) AS kill_participation",
        "try_divide(total_damage_to_champions, team_dealt) AS team_damage_percentage",
        "try_divide(total_damage_taken, team_taken) AS damage_taken_percentage",
    )


def explode_bans(teams: DataFrame) -> DataFrame:
    """Unpivot the ban columns of the given team rows into one row per ban."""
    stack_args = ", ".join(
        f"{slot}, ban_{slot}_champion_id, ban_{slot}_name" for slot in BAN_SLOTS
    )
    stack_expr = f"stack({len(BAN_SLOTS)}, {stack_args}) AS (ban_slot, champion_id, champion_name)"
    return teams.selectExpr("match_id", "team_id", stack_expr).filter(
        "champion_id >= 1"
    )


def unnest_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the five ban columns into one row per ban. Skipped bans are dropped; later bans keep their slots."""
    return explode_bans(Store(spark, data_dir).read(TEAM_STATS))
