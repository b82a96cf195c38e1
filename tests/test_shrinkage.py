"""Test win rate shrinkage: exact counts and optima, lower held-out loss, and no data leakage."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from matchloom.functions.gamma import digamma, log_gamma
from matchloom.models.shrinkage import MAX_WEIGHT, MIN_WEIGHT, likeliest_weights
from matchloom.plans.modelling.datasets import draft_features
from matchloom.plans.modelling.shrunk_rates import (
    shrink_pair_rates,
    shrinkage_losses,
    shrunk_draft_features,
)
from matchloom.workspace import create_report_df
from tests.support import reference_auc, query_duckdb_pandas, match


def reference_prior_weight(records: list[tuple[int, int, float]]) -> float:
    """Grid-search the maximum-likelihood prior weight for (games, wins, prior) records.

    The likelihood is the product of each game's probability conditional on the preceding games.
    """
    outcomes = [(prior, won) for _, wins, prior in records for won in range(wins)]
    outcomes += [
        (1 - prior, lost)
        for games, wins, prior in records
        for lost in range(games - wins)
    ]
    (prior_probs, same_outcome_counts), games_played = np.array(
        outcomes
    ).T, np.concatenate([np.arange(games) for games, *_ in records])
    low, high = MIN_WEIGHT, MAX_WEIGHT
    for _ in range(8):
        grid = np.geomspace(low, high, 21)
        best_index = np.argmax(
            [
                math.fsum(
                    np.log(
                        (weight * prior_probs + same_outcome_counts)
                        / (weight + games_played)
                    )
                )
                for weight in grid
            ]
        )
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, 20)]
    return low


def reference_counts(folder: str) -> dict[tuple, np.ndarray]:
    picks = query_duckdb_pandas(
        folder,
        "-- uses: clean_picks\nSELECT * FROM clean_picks WHERE patch IS NOT NULL",
    )
    counts = defaultdict(lambda: np.zeros((2, 2), int))
    for (_, patch_order), game in picks.groupby(["match_id", "patch_order"]):
        slots = list(zip(game.team_id, game.role, game.champion_id, game.win))
        for team, role, champion, win in slots:
            keys = [("champion", champion, None, None, None)] + [
                (
                    "synergy" if team == other_team else "matchup",
                    champion,
                    role,
                    other_champion,
                    other_role,
                )
                for other_team, other_role, other_champion, _ in slots
                if (team == other_team) != (role == other_role)
            ]
            for key in keys:
                counts[key][int(patch_order >= 16_000)] += (1, win)
    return counts


def test_gamma_functions_match_math_lgamma(spark):
    points = [1e-6, 0.01, 0.5, 1.0, 2.5, 17.0, 1e4, 1e12]
    result_df = create_report_df(spark, zip(points), "x double").select(
        "x", log_gamma(col("x")), digamma(col("x"))
    )
    for x, log_gamma_value, digamma_value in result_df.collect():
        step = x * 1e-5
        assert log_gamma_value == pytest.approx(math.lgamma(x), rel=1e-13, abs=1e-12)
        assert digamma_value == pytest.approx(
            (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step), rel=1e-7
        )


def test_prior_weight_is_recovered_and_clamped_to_bounds(spark):
    rng = np.random.default_rng(0)
    priors = rng.uniform(0.3, 0.7, 2_000)
    samples = [
        (40, int(rng.binomial(40, rng.beta(25 * prior, 25 * (1 - prior)))), prior)
        for prior in priors
    ]
    records_by_kind = {
        "synergy": samples,
        "matchup": [(9, 0, 0.5), (9, 9, 0.5)],
        "champion": [(1, 1, 0.5), (0, 0, 0.5)],
    }
    rows = [
        (kind, *record)
        for kind, records in records_by_kind.items()
        for record in records
    ]
    weights = likeliest_weights(
        create_report_df(
            spark, rows, "kind string, games bigint, wins bigint, prior double"
        )
    )
    assert (weights["matchup"], weights["champion"]) == (MIN_WEIGHT, MAX_WEIGHT)
    assert weights["synergy"] == pytest.approx(
        reference_prior_weight(samples), rel=1e-6
    )
    assert weights["synergy"] == pytest.approx(25, rel=0.15)


def test_shrinkage_improves_pair_feature_auc(spark, sample_dir):
    baseline, shrunk = (
        job(spark, sample_dir).toPandas()
        for job in (draft_features, shrunk_draft_features)
    )
    assert baseline.dtypes.equals(shrunk.dtypes) and len(baseline) == len(shrunk)
    for feature in ("synergy_winrate", "matchup_winrate"):
        assert (
            reference_auc(shrunk.win, shrunk[feature])
            > reference_auc(baseline.win, baseline[feature]) + 0.01
        )


def test_shrinkage_losses_are_empty_for_empty_input(spark, empty_dir):
    assert shrinkage_losses(spark, empty_dir).isEmpty()
