"""Shared views over the stored tables, used as the input to most jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode

from matchloom.functions.matches import (
    all_slots_filled,
    ban_ids,
    has_valid_slot,
    has_valid_team,
    match_exclusion_reason,
    patch_name,
    patch_order,
    slot_index,
    team_won,
    winning_team,
)
from matchloom.functions.times import valid_epoch_millis
from matchloom.game import ROLES, SLOTS
from matchloom.operators.slots import pivot_slots
from matchloom.schema import MATCH_INFO, PLAYER_STATS
from matchloom.sources.store import Store


def with_derived_match_columns(matches_df: DataFrame) -> DataFrame:
    """Add ``patch_order``, ``patch``, ``start_ms`` and ``winner`` to match rows; each is null if unknown."""
    derived_columns = {
        "patch_order": patch_order("game_version"),
        "start_ms": valid_epoch_millis("game_creation"),
        "winner": winning_team(),
    }
    return matches_df.withColumns(derived_columns).withColumn("patch", patch_name())


def matches(store: Store) -> DataFrame:
    """Return all stored matches with their derived columns."""
    return with_derived_match_columns(store.read(MATCH_INFO))


def decided_matches(store: Store) -> DataFrame:
    return matches(store).filter("team_100_win IN (0, 1)")


def picks(store: Store) -> DataFrame:
    """Return the player rows of both teams in decided matches, with the match columns and a 0/1 ``win`` flag."""
    picks_df = (
        store.read(PLAYER_STATS)
        .filter(has_valid_team())
        .join(decided_matches(store), "match_id")
    )
    return picks_df.withColumn("win", team_won())


def slot_picks(store: Store) -> DataFrame:
    """Return the picks that have a valid slot, with their position as ``role``."""
    return picks(store).filter(has_valid_slot()).withColumn("role", col("position"))


def banned_champions(teams: DataFrame) -> DataFrame:
    """Collect each match's distinct banned champions into ``banned``, an array bounded by the champion roster size."""
    bans = teams.select("match_id", explode(ban_ids()).alias("champion_id"))
    return bans.groupBy("match_id").agg(collect_set("champion_id").alias("banned"))


def build_lineups(players: DataFrame, *stat_columns: str) -> DataFrame:
    """Pivot players to one row per match, with per-slot arrays for ``champions`` and each of ``stat_columns``.

    Ally and opponent pairs are derived from these arrays, which avoids self-joins. If a slot has
    duplicate rows, the one with the lowest id is kept, as in a load. ``first_row`` is the match's
    lowest id, which serves as a compact surrogate key for the match.
    """
    slots_df = players.filter(has_valid_slot()).withColumns(
        {"slot": slot_index(), "champions": col("champion_id")}
    )
    return pivot_slots(slots_df, ["match_id"], "id", ["champions", *stat_columns])


def decided_lineups(store: Store, *stat_columns: str) -> DataFrame:
    """Return the lineups of decided matches, including incomplete ones, with the match columns."""
    return build_lineups(store.read(PLAYER_STATS), *stat_columns).join(
        decided_matches(store), "match_id"
    )


def clean_games(store: Store, *stat_columns: str) -> DataFrame:
    """Return the lineups that are suitable for modelling, with ``label`` 1 if team 100 won and 0 if it lost.

    A clean game is ranked, decided, played to completion, and has all ten slots filled.
    """
    games = decided_lineups(store, *stat_columns).filter(
        match_exclusion_reason().isNull() & all_slots_filled("champions")
    )
    return games.withColumn("label", col("team_100_win").cast("int"))


def explode_lane_matchups(games: DataFrame) -> DataFrame:
    """Explode decided lineups to one row per team and role, for the roles that both teams filled.

    Adds ``role``, ``slot``, ``enemy_slot``, ``champion_id``, ``enemy_champion_id`` and ``win``.
    """
    slot_structs = ", ".join(
        f"struct({team} AS team_id, '{role}' AS role, {slot} AS slot, {enemy_slot(slot)} AS enemy_slot)"
        for slot, (team, role) in enumerate(SLOTS)
    )
    return (
        games.selectExpr("*", f"inline(array({slot_structs}))")
        .selectExpr(
            "*",
            "champions[slot] AS champion_id",
            "champions[enemy_slot] AS enemy_champion_id",
            "int(team_id = winner) AS win",
        )
        .filter("champion_id IS NOT NULL AND enemy_champion_id IS NOT NULL")
    )


def enemy_slot(slot: int) -> int:
    """Return the slot of the same role on the opposing team."""
    return (slot + len(ROLES)) % len(SLOTS)
