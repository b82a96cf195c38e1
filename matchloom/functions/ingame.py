"""Column expressions for timeline rows and in-game events."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from matchloom.game import ROLES, timeline_column

OBJECTIVES = ("blood", "tower", "inhibitor", "dragon", "herald", "baron")


def team_total(team: int, metric: str) -> Column:
    """Sum ``metric`` over a team's five roles in a timeline row. The result is null if any value is null."""
    return expr(
        " + ".join(f"bigint({timeline_column(team, role, metric)})" for role in ROLES)
    )


def lane_lead(role: str, metric: str) -> Column:
    """Return team 100's lead over team 200 in ``metric`` for one role of a timeline row."""
    return expr(
        f"bigint({timeline_column(100, role, metric)}) - {timeline_column(200, role, metric)}"
    )


def scoring_team() -> Column:
    """Return the team credited with an event. A building destroyed by minions is credited to its owner's opponent."""
    return expr("""coalesce(
            killer_team_id,
            CASE WHEN event_type = 'BUILDING_KILL' AND team_id IN (100, 200) THEN 300 - team_id END
        )""")


def objective() -> Column:
    """Classify an event as one of ``OBJECTIVES``, or null for any other event."""
    return expr("""CASE
            WHEN event_type = 'CHAMPION_KILL' THEN 'blood'
            WHEN event_type = 'BUILDING_KILL' AND building_type IN ('TOWER', 'INHIBITOR')
                THEN lower(building_type)
            WHEN event_type = 'MONSTER_KILL' AND monster_type IN ('DRAGON', 'HERALD', 'BARON')
                THEN lower(monster_type)
        END""")


def event_minute() -> Column:
    return expr("int(floor(timestamp_ms / 60000))")
