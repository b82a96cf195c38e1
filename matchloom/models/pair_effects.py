"""Estimate pairwise champion interaction effects and their standard deviation.

A pair's residual (``surplus``) is its observed wins minus the wins expected by an additive model. It consists of the
interaction effect plus sampling noise of known variance, so the excess variance of the residuals gives a
method-of-moments estimate of the effects' standard deviation (``spread``). This needs one aggregation over the training
games, whereas a hyperparameter search would need a holdout set and one fit per candidate value.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, sqrt, when

from matchloom.game import ROLES, SLOTS

SYNERGY, MATCHUP = "synergy", "matchup"

# Slot indices of every pair of teammates, and of the two opponents in each lane.
SLOT_PAIRS = {
    SYNERGY: [
        (i, j)
        for i, j in combinations(range(len(SLOTS)), 2)
        if SLOTS[i][0] == SLOTS[j][0]
    ],
    MATCHUP: list(enumerate(range(len(ROLES), len(SLOTS)))),
}


def compute_pair_residuals(scored_df: DataFrame) -> DataFrame:
    """Compute ``games``, ``wins``, the residual ``surplus`` and its ``variance`` for each champion pair.

    The result is keyed by ``kind``, ``champion_id`` and ``other_champion_id``. Each pair appears in both orders, and a
    champion is never paired with itself.

    ``scored_df`` has ``champions``, ``label`` and the in-sample ``probability`` of an additive model. That fit absorbs
    part of a pair's sampling noise into the two champions' coefficients, so ``variance`` excludes that part.
    """

    def build_pair_sql(kind: str, first_slot: int, second_slot: int) -> str:
        first = f"champions[{first_slot}]"
        second = f"champions[{second_slot}]"
        in_team_100 = (
            f"{first} < {second}" if kind == MATCHUP else SLOTS[first_slot][0] == 100
        )
        return f"""struct(
            '{kind}' AS kind, least({first}, {second}) AS low, greatest({first}, {second}) AS high,
            {in_team_100} AS in_team_100
        )"""

    pairs_sql = ", ".join(
        build_pair_sql(kind, *slots)
        for kind, slot_pairs in SLOT_PAIRS.items()
        for slots in slot_pairs
    )
    totals_df = (
        scored_df.selectExpr("label", "probability", f"inline(array({pairs_sql}))")
        .filter("low < high")
        .groupBy("kind", "low", "high")
        .agg(
            expr("count(*) AS games"),
            expr("count_if(label = int(in_team_100)) AS wins"),
            expr(
                "sum(IF(in_team_100, label - probability, probability - label)) AS surplus"
            ),
            expr("sum(probability * (1 - probability)) AS luck"),
        )
    )
    both_orders_sql = f"""stack(
        2, low, high, wins, surplus,
        high, low, IF(kind = '{MATCHUP}', games - wins, wins), IF(kind = '{MATCHUP}', -surplus, surplus)
    ) AS (champion_id, other_champion_id, wins, surplus)"""
    num_partners = when(col("kind") == SYNERGY, len(ROLES) - 1).otherwise(1)
    leverage, other_leverage = (
        num_partners
        * col("luck")
        / F.sum("luck").over(Window.partitionBy("kind", champion_col))
        for champion_col in ("champion_id", "other_champion_id")
    )
    variance = col("luck") * greatest(1 - leverage - other_leverage, lit(0.0))
    return totals_df.selectExpr("kind", both_orders_sql, "games", "luck").select(
        "kind",
        "champion_id",
        "other_champion_id",
        "games",
        "wins",
        "surplus",
        variance.alias("variance"),
    )


def estimate_effect_stddevs(residuals_df: DataFrame) -> dict[str, float]:
    """Estimate the standard deviation of pair effects per kind, in log odds; 0 if noise explains all the variance.

    The estimate is biased low when there are only a few games per champion.
    """
    effect_variance_sql = "try_divide(sum(surplus * surplus - variance) FILTER (WHERE variance > 0), sum(variance * variance))"
    stddevs_df = residuals_df.groupBy("kind").agg(
        expr(f"sqrt(greatest({effect_variance_sql}, 0))")
    )
    return dict.fromkeys(SLOT_PAIRS, 0.0) | dict(stddevs_df.collect())


def with_pair_effects(residuals_df: DataFrame) -> DataFrame:
    """Add each kind's ``spread`` and each pair's posterior ``effect`` and ``uncertainty`` to materialized residuals.

    Values are in log odds. A rarely observed pair has an effect near 0 and an uncertainty close to the spread.
    """
    stddevs = estimate_effect_stddevs(residuals_df)
    prior_stddev = when(col("kind") == SYNERGY, stddevs[SYNERGY]).otherwise(
        stddevs[MATCHUP]
    )
    posterior_stddev = prior_stddev / sqrt(1 + prior_stddev**2 * col("variance"))
    effect = posterior_stddev**2 * col("surplus")
    return residuals_df.withColumns(
        {"spread": prior_stddev, "effect": effect, "uncertainty": posterior_stddev}
    )
