"""Champion ratings adjusted for opponent strength."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from matchloom.plans.champions.pairs import lane_matchup_stats
from matchloom.sources.store import Store


def lane_strength_ratings(
    spark: SparkSession, data_dir: str, max_steps: int = 200
) -> DataFrame:
    """Estimate each champion's Bradley-Terry strength in each role from its lane matchups.

    A champion of strength s beats one of strength t with probability s / (s + t). As a prior, each champion gets one
    win and one loss against a virtual opponent of strength 1, which fixes the scale and keeps undefeated ratings finite.

    The likelihood depends only on the totals per pair. Spark aggregates those first, so the solver's input for
    each role is bounded by the number of champions, regardless of the number of games.
    """

    def fit_role(matchups_pdf: pd.DataFrame) -> pd.DataFrame:
        totals_pdf = matchups_pdf.groupby(["role", "champion_id"], as_index=False)[
            ["games", "wins"]
        ].sum()
        index = pd.Index(totals_pdf["champion_id"])
        game_counts = np.zeros((len(index), len(index)))
        game_counts[
            index.get_indexer(matchups_pdf["champion_id"]),
            index.get_indexer(matchups_pdf["enemy_champion_id"]),
        ] = matchups_pdf["games"]

        # Newton's method on log strengths, with the step size capped to avoid overshooting.
        strength = np.ones(len(index))
        for _ in range(max_steps):
            win_prob = strength[:, None] / (strength[:, None] + strength)
            virtual_win_prob = strength / (strength + 1)
            gradient = (
                totals_pdf["wins"].to_numpy()
                + 1
                - (game_counts * win_prob).sum(axis=1)
                - 2 * virtual_win_prob
            )
            variance = game_counts * win_prob * win_prob.T
            neg_hessian = (
                np.diag(variance.sum(axis=1) + 2 * virtual_win_prob / (strength + 1))
                - variance
            )
            step = np.linalg.solve(neg_hessian, gradient)
            step_norm = np.abs(step).max()
            strength *= np.exp(step / max(1.0, step_norm))
            if step_norm < 1e-7:
                return totals_pdf.assign(strength=strength)
        raise ArithmeticError(f"strengths did not settle within {max_steps} steps")

    return (
        lane_matchup_stats(Store(spark, data_dir))
        .groupBy("role")
        .applyInPandas(
            fit_role,
            "role string, champion_id bigint, games bigint, wins bigint, strength double",
        )
    )
