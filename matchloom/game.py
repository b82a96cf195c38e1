"""Game constants that are not stored in the tables."""

TEAMS = (100, 200)
ROLES = ("top", "jungle", "mid", "adc", "support")

# A slot is a (team, role) pair. Per-slot arrays follow this order.
SLOTS = tuple((team, role) for team in TEAMS for role in ROLES)

BAN_SLOTS = (1, 2, 3, 4, 5)

# Cumulative timeline metrics for each slot; cs (creep score) is minions killed.
METRICS = ("gold", "level", "xp", "cs")

RANKED_QUEUE = 420

# Shorter games are remakes, i.e. aborted shortly after the start.
MIN_GAME_SECONDS = 300

# Maps the game API's position names to roles.
POSITION_ALIASES = {
    "TOP": "top",
    "JUNGLE": "jungle",
    "MIDDLE": "mid",
    "BOTTOM": "adc",
    "UTILITY": "support",
}


def timeline_column(team: int, role: str, metric: str) -> str:
    """Return the name of the timeline column that holds ``metric`` for a slot."""
    return f"team_{team}_{role}_{metric}"
