"""Win counts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

# Additive smoothing: this pseudocount is added to both wins and losses to shrink small-sample rates towards 0.5.
PRIOR_WINS = 10


def record(
    games_alias: str = "games", wins_alias: str = "wins"
) -> tuple[Column, Column]:
    """Return aggregate expressions for the game count and win count of rows with a 0/1 ``win`` column."""
    return count("*").alias(games_alias), F.sum("win").alias(wins_alias)


def smoothed_rate(wins: Column, games: Column) -> Column:
    return (wins + PRIOR_WINS) / (games + 2 * PRIOR_WINS)
