"""Test pair effects against a brute-force count and against known effects in simulated games."""

from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from matchloom.models.pair_effects import (
    MATCHUP,
    SLOT_PAIRS,
    SYNERGY,
    compute_pair_residuals,
)
from matchloom.plans.modelling.challenges import champion_pair_effects
from tests.support import match, rows_of

NUM_CHAMPIONS = 80


def simulate_games(
    num_games: int, effect_stddevs: dict[str, float]
) -> tuple[pa.Table, dict[str, np.ndarray]]:
    """Simulate games from random champion and pair effects. Return the games and the true pair effects by kind."""
    rng = np.random.default_rng(0)
    drafts = rng.permuted(
        np.tile(np.arange(NUM_CHAMPIONS, dtype=np.int8), (num_games, 1)), axis=1
    )[:, :10]
    upper_triangles = {
        kind: np.triu(rng.normal(0, stddev, (NUM_CHAMPIONS, NUM_CHAMPIONS)), 1)
        for kind, stddev in effect_stddevs.items()
    }
    effects = {
        SYNERGY: upper_triangles[SYNERGY] + upper_triangles[SYNERGY].T,
        MATCHUP: upper_triangles[MATCHUP] - upper_triangles[MATCHUP].T,
    }
    log_odds = rng.normal(0, 0.3, NUM_CHAMPIONS)[drafts] @ np.repeat([1, -1], 5)
    for kind, pairs in SLOT_PAIRS.items():
        for slot_a, slot_b in pairs:
            log_odds += effects[kind][drafts[:, slot_a], drafts[:, slot_b]] * (
                1 if slot_a < 5 else -1
            )
    labels = rng.random(num_games) < 1 / (1 + np.exp(-log_odds))
    return (
        pa.table({"champions": drafts.tolist(), "label": labels.astype(np.int32)}),
        effects,
    )


def test_pair_residuals_match_brute_force_with_duplicate_champions(spark):
    rng = np.random.default_rng(1)
    drafts = rng.integers(0, 30, (60, 10)).tolist()
    labels = rng.integers(0, 2, 60)
    probabilities = rng.random(60)
    pair_stats = defaultdict(lambda: np.zeros(4))
    champion_variances = defaultdict(float)
    for draft, label, probability in zip(drafts, labels, probabilities):
        for slot_a, slot_b in permutations(range(10), 2):
            kind = (
                SYNERGY
                if slot_a // 5 == slot_b // 5
                else MATCHUP if slot_a % 5 == slot_b % 5 else None
            )
            if kind and draft[slot_a] != draft[slot_b]:
                won, expected = (
                    (label, probability) if slot_a < 5 else (1 - label, 1 - probability)
                )
                pair_stats[kind, draft[slot_a], draft[slot_b]] += (
                    1,
                    won,
                    won - expected,
                    probability * (1 - probability),
                )
                champion_variances[kind, draft[slot_a]] += (
                    probability * (1 - probability) / (4 if kind == SYNERGY else 1)
                )

    scored_df = spark.createDataFrame(
        pa.table({"champions": drafts, "label": labels, "probability": probabilities})
    )
    actual = {row[:3]: row[3:] for row in rows_of(compute_pair_residuals(scored_df))}
    assert actual.keys() == pair_stats.keys()
    for (kind, champion_a, champion_b), (*totals, variance) in pair_stats.items():
        correction = max(
            0,
            1
            - variance / champion_variances[kind, champion_a]
            - variance / champion_variances[kind, champion_b],
        )
        assert actual[kind, champion_a, champion_b] == pytest.approx(
            (*totals, variance * correction)
        )
