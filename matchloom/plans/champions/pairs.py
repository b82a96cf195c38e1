"""Champion synergy and matchup statistics, computed from the stored games."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    desc,
    expr,
    get,
    lit,
    sort_array,
)

from matchloom.functions.rates import record, smoothed_rate
from matchloom.game import ROLES, SLOTS, TEAMS
from matchloom.operators.constraints import (
    conform_to_schema,
    next_id,
    with_surrogate_ids,
)
from matchloom.operators.keys import top_per_key
from matchloom.plans import views
from matchloom.plans.upkeep.names import champion_names
from matchloom.schema import CHAMPION_MATCHUPS, CHAMPION_SYNERGIES, Table
from matchloom.sources.store import Store, open_target

# The ``source`` value for pair rows computed from the stored games rather than imported from the external site.
COMPUTED_SOURCE = "computed"

_SEGMENT_COLUMNS = ["patch", "region", "tier"]
_RESULT_COLUMNS = ["games_played", "wins", "winrate"]


def _lineups_with_patch(store: Store, *stat_cols: str) -> DataFrame:
    lineups_df = views.decided_lineups(store, *stat_cols).filter(
        "patch_order IS NOT NULL"
    )
    return lineups_df.withColumnRenamed("source_elo", "tier")


def with_champion_names(
    pairs_df: DataFrame, names_df: DataFrame, partner_prefix: str
) -> DataFrame:
    """Look up the names of both champions in ``names_df`` and mark the rows as computed."""
    named_df = pairs_df.withColumn("source", lit(COMPUTED_SOURCE))
    for prefix in ("champion", partner_prefix):
        # The name columns are required, so fall back to the id when a champion's name is unknown.
        named_df = (
            named_df.join(
                names_df.withColumnRenamed("named_id", f"{prefix}_id"),
                f"{prefix}_id",
                "left",
            )
            .withColumn(f"{prefix}_name", expr(f"coalesce(name, string({prefix}_id))"))
            .drop("name")
        )
    return named_df


def _replace_computed_rows(
    store: Store, table: Table, pairs_df: DataFrame, partner_prefix: str
) -> DataFrame:
    """Overwrite a pair table's computed rows and return them as written. Rows from the external site are preserved."""
    named_df = with_champion_names(pairs_df, champion_names(store), partner_prefix)
    table = store.widened(table.in_full_precision())
    external_df = store.read_or_empty(table).filter(
        ~col("source").eqNullSafe(COMPUTED_SOURCE)
    )
    computed_df = with_surrogate_ids(
        named_df, next_id(external_df) if store.has(table) else 1
    )
    written_df = store.replace(
        table, external_df.unionByName(conform_to_schema(computed_df, table))
    )
    return written_df.filter(col("source") == COMPUTED_SOURCE).select(pairs_df.columns)


def champion_synergies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the statistics for each ordered pair of allies, by their roles, patch, region and tier.

    Incomplete teams contribute pairs from their filled slots. Each pair is aggregated in one order and
    mirrored afterwards, which halves the shuffle.
    """
    store = open_target(spark, data_dir, target)
    ally_pairs_sql = ", ".join(
        f"""struct(
            champions[{slot}] AS champion_id, '{role}' AS role,
            champions[{ally_slot}] AS ally_champion_id, '{ally_role}' AS ally_role,
            int(winner = {team}) AS win
        )"""
        for (slot, (team, role)), (ally_slot, (ally_team, ally_role)) in combinations(
            enumerate(SLOTS), 2
        )
        if team == ally_team
    )
    synergies_df = (
        _lineups_with_patch(store)
        .selectExpr(*_SEGMENT_COLUMNS, f"inline(array({ally_pairs_sql}))")
        .dropna(subset=["champion_id", "ally_champion_id"])
        .groupBy(
            "champion_id", "role", "ally_champion_id", "ally_role", *_SEGMENT_COLUMNS
        )
        .agg(*record("games_played"), avg("win").alias("winrate"))
        .selectExpr(
            """stack(
                2, champion_id, role, ally_champion_id, ally_role, ally_champion_id, ally_role, champion_id, role
            ) AS (champion_id, role, ally_champion_id, ally_role)""",
            *_SEGMENT_COLUMNS,
            *_RESULT_COLUMNS,
        )
    )
    return _replace_computed_rows(
        store, CHAMPION_SYNERGIES, synergies_df, "ally_champion"
    )


def champion_matchups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild each champion's statistics against each lane opponent, by role, patch, region and tier.

    ``gold_diff`` and ``kill_diff`` are the mean end-of-game differences, over games where both values are non-null.
    """
    store = open_target(spark, data_dir, target)
    matchups_df = (
        views.explode_lane_matchups(_lineups_with_patch(store, "gold_earned", "kills"))
        .groupBy("champion_id", "enemy_champion_id", "role", *_SEGMENT_COLUMNS)
        .agg(
            *record("games_played"),
            avg("win").alias("winrate"),
            expr(
                "avg(bigint(gold_earned[slot]) - gold_earned[enemy_slot]) AS gold_diff"
            ),
            expr("avg(bigint(kills[slot]) - kills[enemy_slot]) AS kill_diff"),
        )
    )
    return _replace_computed_rows(
        store, CHAMPION_MATCHUPS, matchups_df, "enemy_champion"
    )


def lane_matchup_stats(store: Store) -> DataFrame:
    """Return each champion's games and wins per lane opponent across all patches, excluding mirror matchups."""
    matchups_df = views.explode_lane_matchups(views.decided_lineups(store)).filter(
        "champion_id != enemy_champion_id"
    )
    return matchups_df.groupBy("role", "champion_id", "enemy_champion_id").agg(
        *record()
    )


def counter_picks(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the top lane counters for each champion and role, among opponents with a smoothed win rate above 50%."""
    counters_df = (
        lane_matchup_stats(Store(spark, data_dir))
        .withColumnsRenamed({"enemy_champion_id": "counter_champion_id"})
        .withColumn("counter_wins", col("games") - col("wins"))
        .withColumn("score", smoothed_rate(col("counter_wins"), col("games")))
        .filter("score > 0.5")
    )
    sort_order = [desc("score"), desc("games"), "counter_champion_id"]
    return top_per_key(counters_df, ["role", "champion_id"], sort_order, top_n).select(
        "role",
        "champion_id",
        "place",
        "counter_champion_id",
        "games",
        "counter_wins",
        "score",
    )


def frequent_champion_sets(
    spark: SparkSession,
    data_dir: str,
    min_games: int = 3,
    min_support_denominator: int = 1000,
) -> DataFrame:
    """Return frequent itemsets of two to five champions drafted on the same team, in any roles, with their win rates.

    A set must occur in at least ``min_games`` complete lineups and have a support of at least
    ``1 / min_support_denominator``. A lineup has at most 26 such subsets, so a single aggregation replaces
    separate mining and scoring passes.
    """
    team_size = len(ROLES)
    teams_sql = ", ".join(
        f"slice(champions, {1 + team_index * team_size}, {team_size}), int(winner = {team})"
        for team_index, team in enumerate(TEAMS)
    )
    lineups_df = (
        views.decided_lineups(Store(spark, data_dir))
        .selectExpr(f"stack(2, {teams_sql}) AS (team, win)")
        .select(sort_array(array_distinct("team")).alias("team"), "win")
        # Nulls sort first, so this drops lineups with an empty slot.
        .filter("team[0] IS NOT NULL")
    )
    # Each subset is encoded as five indices into the sorted lineup, padded with an out-of-bounds index.
    member_cols = [f"member_{index}" for index in range(team_size)]
    subsets_sql = ", ".join(
        f"struct{(set_size, indices[-1], *indices, *[team_size] * (team_size - set_size))}"
        for set_size in range(2, team_size + 1)
        for indices in combinations(range(team_size), set_size)
    )
    lineup_count = lineups_df.agg(count("*")).scalar()
    return (
        lineups_df.selectExpr(
            "*",
            f"inline(array({subsets_sql})) AS (set_size, last_place, {', '.join(member_cols)})",
        )
        .filter("last_place < size(team)")
        .groupBy(
            "set_size",
            *(get("team", member_col).alias(member_col) for member_col in member_cols),
        )
        .agg(*record())
        .filter(
            (col("games") >= min_games)
            & (col("games") * min_support_denominator >= lineup_count)
        )
        .select(
            concat_ws(
                ",", *(col(member_col).cast("string") for member_col in member_cols)
            ).alias("champions"),
            "set_size",
            "games",
            expr("wins / games AS winrate"),
        )
    )
