"""Tests for per-pick prediction attribution, with exact Shapley values over all partial drafts as the reference."""

import math
import random

import pytest
from matchloom.plans.modelling.reasons import explain_draft_predictions
from matchloom.workspace import create_report_df
from tests.support import match

DRAFTS = {
    "plain": [*range(1, 11)],
    "mirrored": [1, 2, 3, 4, 5, 1, 2, 3, 9, 99],
    "one twice": [*range(1, 10), 1],
}
DRAFT_DDL = "match_id string, champions array<bigint>"


@pytest.fixture(scope="module")
def games(spark):
    """Games with a three-way interaction: team 100 usually wins if it has an odd number of champions 1 to 3."""
    rng = random.Random(0)
    drafts = [rng.sample(range(1, 13), 10) for _ in range(1_500)]
    rows = [
        (draft, (len({1, 2, 3} & set(draft[:5])) + (rng.random() < 0.1)) % 2)
        for draft in drafts
    ]
    return create_report_df(spark, rows, "champions array<bigint>, label int").coalesce(
        1
    )


def reference_shapley_values(log_odds: list[float]) -> list[float]:
    def shapley_value(bit: int) -> float:
        coalitions = (mask for mask in range(1024) if not mask & bit)
        return (
            sum(
                (log_odds[mask | bit] - log_odds[mask]) / math.comb(9, mask.bit_count())
                for mask in coalitions
            )
            / 10
        )

    return [shapley_value(1 << slot) for slot in range(10)]


def test_empty_input_returns_no_explanations(spark, empty_dir):
    assert explain_draft_predictions(spark, empty_dir).isEmpty()
