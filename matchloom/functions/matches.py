"""Column expressions for match patches, outcomes and slots."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from matchloom.game import (
    BAN_SLOTS,
    MIN_GAME_SECONDS,
    RANKED_QUEUE,
    ROLES,
    SLOTS,
    TEAMS,
)

_VERSION_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}(\.|\z)"


def patch_order(version_col: str) -> Column:
    """Return the sort key ``major * 1000 + minor`` for a game version, or null if it is malformed.

    A numeric key is needed because 15.10 sorts before 15.9 as a string.
    """
    major, minor = (f"int(split_part({version_col}, '.', {part}))" for part in (1, 2))
    return expr(
        f"CASE WHEN {version_col} RLIKE r'{_VERSION_PATTERN}' THEN {major} * 1000 + {minor} END"
    )


def patch_name(order_col: str = "patch_order") -> Column:
    """Format the patch sort key in ``order_col`` as ``major.minor``."""
    return expr(f"concat({order_col} div 1000, '.', {order_col} % 1000)")


def normalize_code(column: str) -> Column:
    """Trim a region or tier code and lowercase its ASCII letters. Empty codes become null."""
    return expr(
        f"nullif(translate(trim({column}), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
    )


def winning_team() -> Column:
    """Return the winning team (100 or 200), or null if the match is undecided."""
    return expr("CASE team_100_win WHEN 1 THEN 100 WHEN 0 THEN 200 END")


def team_won() -> Column:
    """Return 1 if the row's team is the match ``winner``, 0 if not, or null if the match is undecided."""
    return expr("int(team_id = winner)")


def has_valid_team() -> Column:
    """Check that a row belongs to one of the two teams, regardless of position."""
    return expr(f"team_id IN {TEAMS}")


def has_valid_slot() -> Column:
    """Check that a player row maps to one of the ten slots. The position must match a role name exactly."""
    return expr(f"team_id IN {TEAMS} AND position IN {ROLES}")


def slot_index() -> Column:
    """Return the row's index in ``SLOTS``, or null if it has no valid slot."""
    role_cases = " ".join(
        f"WHEN '{role}' THEN {index}" for index, role in enumerate(ROLES)
    )
    return expr(
        f"CASE team_id WHEN 100 THEN 0 WHEN 200 THEN {len(ROLES)} END + CASE position {role_cases} END"
    )


def all_slots_filled(slots_col: str) -> Column:
    """Check that the per-slot array in ``slots_col`` contains no nulls."""
    return expr(
        " AND ".join(f"{slots_col}[{slot}] IS NOT NULL" for slot in range(len(SLOTS)))
    )


def ban_ids() -> Column:
    """Return a team row's five banned champion ids in order, with null for unused bans."""
    ban_exprs = (
        f"CASE WHEN ban_{slot}_champion_id >= 1 THEN ban_{slot}_champion_id END"
        for slot in BAN_SLOTS
    )
    return expr(f"array({', '.join(ban_exprs)})")


def match_exclusion_reason() -> Column:
    """Return the first reason to exclude a match from modelling, or null if it is eligible."""
    return expr(f"""CASE
            WHEN queue_id IS DISTINCT FROM {RANKED_QUEUE} THEN 'queue'
            WHEN team_100_win IS NULL OR team_100_win NOT IN (0, 1) THEN 'outcome'
            WHEN team_100_early_surrendered = 1 OR team_200_early_surrendered = 1 THEN 'early_surrender'
            WHEN game_duration IS NULL OR game_duration < {MIN_GAME_SECONDS} THEN 'duration'
        END""")


def predicted_winner(probability: Column) -> Column:
    """Predict team 100 if its win probability is at least 0.5, otherwise team 200."""
    return when(probability >= 0.5, 100).otherwise(200).alias("predicted_winner")
