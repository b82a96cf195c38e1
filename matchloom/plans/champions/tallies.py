"""Additive aggregates (tallies) from which the champion tables are derived.

Rates and means cannot be updated incrementally, but their underlying sums can: a changed match is aggregated once in
its old state with sign -1 and once in its new state with sign 1 (Gupta, Mumick and Subrahmanian 1993).
"""

from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, lit

from matchloom.functions.matches import has_valid_team
from matchloom.game import BAN_SLOTS, ROLES, SLOTS
from matchloom.operators.keys import first_per_key
from matchloom.plans import views
from matchloom.plans.champions.patch_stats import with_rates
from matchloom.schema import (
    MATCH_INFO,
    PLAYER_STATS,
    TEAM_STATS,
    Table,
    optional,
    required,
)

# Maps each measure to the SQL expression for one fact row's contribution.
_SUM_EXPRESSIONS = {
    "games": "1",
    "wins": "win",
    "gold_lead": "gold",
    "gold_games": "nvl2(gold, 1, 0)",
    "kill_lead": "kill",
    "kill_games": "nvl2(kill, 1, 0)",
}

# Each tally aggregates one kind of fact: a match, pick, ban, synergy, matchup or champion name occurrence.
# Dimensions that do not apply to that kind are null. Ally pairs are stored once, in role order.
CHAMPION_TALLIES = Table(
    "champion_tallies",
    required("string", "kind")
    + optional("string", "patch", "region", "tier", "role", "other_role", "name")
    + optional("bigint", "champion_id", "other_champion_id")
    + required("bigint", *_SUM_EXPRESSIONS),
)

# The only match table columns that affect the tallies.
AGGREGATE_INPUT_COLUMNS = {
    MATCH_INFO: ["game_version", "team_100_win", "region", "source_elo"],
    TEAM_STATS: [f"ban_{slot}_champion_id" for slot in BAN_SLOTS],
    PLAYER_STATS: [
        "id",
        "team_id",
        "position",
        "champion_id",
        "champion_name",
        "gold_earned",
        "kills",
    ],
}


def compute_signed_tallies(
    matches_df: DataFrame, teams_df: DataFrame, players_df: DataFrame
) -> DataFrame:
    """Compute net tallies from all rows of the given matches. Each row needs a ``sign``; a match may appear with both."""
    signed_match_id = concat_ws(":", "sign", "match_id")
    matches_df, teams_df, players_df = (
        df.withColumn("match_id", signed_match_id)
        for df in (matches_df, teams_df, players_df)
    )
    games_df = views.with_derived_match_columns(
        matches_df.withColumn("game_creation", lit(None).cast("bigint"))
    )
    games_df = games_df.dropna(subset=["winner", "patch"]).withColumnRenamed(
        "source_elo", "tier"
    )
    names_df = players_df.filter("champion_name IS NOT NULL").withColumnRenamed(
        "champion_name", "name"
    )
    fact_dfs = [
        games_df.selectExpr("sign", "'match' AS kind", "patch"),
        names_df.selectExpr("sign", "'name' AS kind", "champion_id", "name"),
        players_df.filter(has_valid_team())
        .drop("sign")
        .join(games_df, "match_id")
        .selectExpr(
            "sign",
            "'pick' AS kind",
            "patch",
            "champion_id",
            f"IF(position IN {ROLES}, position, NULL) AS role",
            "int(team_id = winner) AS win",
        ),
        views.banned_champions(teams_df)
        .join(games_df, "match_id")
        .selectExpr("sign", "'ban' AS kind", "patch", "explode(banned) AS champion_id"),
        _pair_facts(
            views.build_lineups(players_df, "gold_earned", "kills").join(
                games_df, "match_id"
            )
        ),
    ]
    all_facts_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs
    )
    net_df = merge_tallies(
        all_facts_df.withColumns(
            {
                name: F.expr(f"sign * nvl({expr}, 0)")
                for name, expr in _SUM_EXPRESSIONS.items()
            }
        )
    )
    return net_df.select(CHAMPION_TALLIES.columns)


def mirror_synergies(df: DataFrame) -> DataFrame:
    """Add a copy of each synergy row with the two allies swapped. Accepts tallies or totals."""
    pair_cols_sql = "champion_id, role, other_champion_id, other_role"
    stack_expr = f"stack(2, false, {pair_cols_sql}, true, other_champion_id, other_role, champion_id, role) AS (mirrored, {pair_cols_sql})"
    stacked_df = df.selectExpr(*df.drop(*pair_cols_sql.split(", ")).columns, stack_expr)
    return stacked_df.filter("kind = 'synergy' OR NOT mirrored").select(df.columns)


def _pair_facts(lineups_df: DataFrame) -> DataFrame:
    """Explode lineups into one row per ally pair and one per side of each lane, with ``gold`` and ``kill`` differences."""
    slots = range(len(SLOTS))
    pairs = [
        ("synergy", slot, ally_slot)
        for slot, ally_slot in combinations(slots, 2)
        if SLOTS[slot][0] == SLOTS[ally_slot][0]
    ]
    pairs += [("matchup", slot, views.enemy_slot(slot)) for slot in slots]
    pairs_sql = ", ".join(
        f"struct{(kind, slot, other_slot, *SLOTS[slot], SLOTS[other_slot][1])}"
        for kind, slot, other_slot in pairs
    )
    diff_cols = {"gold": "gold_earned", "kill": "kills"}
    return (
        lineups_df.selectExpr(
            "*",
            f"inline(array({pairs_sql})) AS (kind, own, other, team_id, role, other_role)",
        )
        .selectExpr(
            "sign",
            "kind",
            "patch",
            "region",
            "tier",
            "role",
            "other_role",
            "int(team_id = winner) AS win",
            "champions[own] AS champion_id",
            "champions[other] AS other_champion_id",
            *(
                f"IF(kind = 'matchup', bigint({source_col}[own]) - {source_col}[other], NULL) AS {name}"
                for name, source_col in diff_cols.items()
            ),
        )
        .dropna(subset=["champion_id", "other_champion_id"])
    )


def merge_tallies(tallies_df: DataFrame) -> DataFrame:
    """Sum the tallies by their dimensions and drop rows whose measures are all 0."""
    summed_df = tallies_df.groupBy(
        CHAMPION_TALLIES.without(*_SUM_EXPRESSIONS).columns
    ).agg(*(F.sum(name).alias(name) for name in _SUM_EXPRESSIONS))
    return summed_df.filter(" OR ".join(f"{name} != 0" for name in _SUM_EXPRESSIONS))


def negate_tallies(tallies_df: DataFrame) -> DataFrame:
    return tallies_df.withColumns({name: -col(name) for name in _SUM_EXPRESSIONS})


def most_common_names(tallies_df: DataFrame) -> DataFrame:
    """Return each champion's id as ``named_id`` with its most frequent ``name``, breaking ties lexicographically."""
    name_counts_df = tallies_df.filter("kind = 'name'")
    return first_per_key(
        name_counts_df, ["champion_id"], [desc("games"), "name"]
    ).selectExpr("champion_id named_id", "name")


def build_champion_stats(tallies_df: DataFrame) -> DataFrame:
    """Build the computed columns of the champion table for the patches in ``tallies_df``."""
    count_conditions = {"games_played": "kind = 'pick'", "bans": "kind = 'ban'"} | {
        f"{role}_games": f"role = '{role}'" for role in ROLES
    }
    counts_df = (
        tallies_df.filter("kind IN ('pick', 'ban')")
        .groupBy("champion_id", "patch")
        .agg(
            F.sum("wins").alias("wins"),
            *(
                F.expr(f"sum(IF({condition}, games, 0)) {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    return with_rates(
        counts_df,
        tallies_df.filter("kind = 'match'").selectExpr("patch", "games AS matches"),
    )


def build_pair_stats(
    tallies_df: DataFrame, kind: str, partner_prefix: str
) -> DataFrame:
    """Build synergy or matchup statistics, with the other champion's id in ``<partner_prefix>_id``."""
    return mirror_synergies(tallies_df.filter(col("kind") == kind)).selectExpr(
        "patch",
        "region",
        "tier",
        "champion_id",
        "role",
        f"other_champion_id AS {partner_prefix}_id",
        "other_role ally_role",
        "games AS games_played",
        "wins",
        "wins / games AS winrate",
        "try_divide(gold_lead, gold_games) AS gold_diff",
        "try_divide(kill_lead, kill_games) AS kill_diff",
    )
