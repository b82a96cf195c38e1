"""Tests for bootstrap confidence intervals, with NumPy as the reference, and model promotions gated on them."""

import numpy as np
import pytest
from matchloom.plans.modelling.challenges import model_gain_interval


def bootstrap_interval(values: np.ndarray, confidence: float = 0.95) -> np.ndarray:
    rng = np.random.default_rng(0)
    tail = (1 - confidence) / 2
    return np.quantile(
        [rng.choice(values, len(values)).mean() for _ in range(4_000)], [tail, 1 - tail]
    )


def standard_error(values: np.ndarray) -> float:
    return values.std() / np.sqrt(len(values))


def test_empty_holdout_returns_no_rows(spark, empty_dir):
    assert model_gain_interval(spark, empty_dir).isEmpty()
