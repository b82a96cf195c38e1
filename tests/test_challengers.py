"""Tests for comparing multiple challenger models against the serving model."""

import math

import pytest
from matchloom.plans.modelling.challenges import compare_model_kinds
from tests.support import rows_of


def test_empty_input_serves_first_model_kind(spark, empty_dir):
    runs_df = compare_model_kinds(spark, empty_dir, kinds=["additive", "boosted_trees"])
    assert rows_of(runs_df, "kind", "holdout_games", "log_loss", "serving") == [
        ("additive", 0, None, True),
        ("boosted_trees", 0, None, False),
    ]
