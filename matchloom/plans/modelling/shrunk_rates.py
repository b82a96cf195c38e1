"""Shrinkage estimates of win rates for rare champions and pairs, and draft features built from them.

The raw rate of a pair seen only once is 0 or 1. ``models.shrinkage`` shrinks each rate towards a prior predicted
from its champions, with a strength fitted on the training games.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from matchloom.functions.rates import record
from matchloom.game import ROLES
from matchloom.models.shrinkage import (
    KINDS,
    MAX_WEIGHT,
    likeliest_weights,
    shrink_rates,
)
from matchloom.plans.modelling.datasets import (
    HOLDOUT_FROM,
    drafts_with_patch,
    draft_facts,
    mean_historical_rates,
)
from matchloom.schema import Table, optional, required
from matchloom.sources.store import Store, open_target
from matchloom.workspace import materialize

_COUNTS = ["games", "wins", "holdout_games", "holdout_wins"]

SHRUNK_RATES = Table(
    "shrunk_rates",
    required("string", "kind")
    + required("bigint", "champion_id")
    + optional("string", "role")
    + optional("bigint", "other_champion_id")
    + optional("string", "other_role")
    + required("bigint", *_COUNTS)
    + required("double", "prior", "weight", "rate"),
)

RATE_LOSSES = Table(
    "rate_losses",
    required("string", "kind")
    + required("double", "weight")
    + required("bigint", "holdout_games")
    + optional("double", "plain_log_loss", "prior_log_loss", "shrunk_log_loss"),
    key=("kind",),
)

# A raw rate of 0 or 1 has unbounded log loss, so rates are clipped to this distance from 0 and 1 for evaluation.
_MIN_PROBABILITY = 0.01


def shrink_pair_rates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    holdout_from: int = HOLDOUT_FROM,
) -> DataFrame:
    """Estimate the win rate of every champion, ally pair and lane matchup, regardless of sample size.

    Priors, weights and rates are fitted only on the patches before ``holdout_from``. Holdout counts are returned
    alongside them, and the holdout log losses are written to the ``rate_losses`` table.
    """
    return _write_rates(open_target(spark, data_dir, target), holdout_from).read(
        SHRUNK_RATES
    )


def shrinkage_losses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    holdout_from: int = HOLDOUT_FROM,
) -> DataFrame:
    """Return the holdout log loss of the raw win rates, the priors and the shrunk rates for each fact kind."""
    return _write_rates(open_target(spark, data_dir, target), holdout_from).read(
        RATE_LOSSES
    )


def shrunk_draft_features(
    spark: SparkSession, data_dir: str, holdout_from: int = HOLDOUT_FROM
) -> DataFrame:
    """Compute ``draft_features`` with shrunk rates, so an unseen pair falls back to the prior from its champions.

    A game's rates come from strictly earlier patches. Only the three weights are fitted once, on the patches before
    ``holdout_from``.
    """
    facts_df = draft_facts(drafts_with_patch(Store(spark, data_dir)))
    patch_counts_df = materialize(_count_facts_per_patch(facts_df))
    fitted_weights = dict(
        _fit_shrunk_rates(patch_counts_df, holdout_from)
        .select("kind", "weight")
        .distinct()
        .collect()
    )
    fact_window = Window.partitionBy(
        "kind", "roles", "champion_id", "other_champion_id"
    ).orderBy("patch_order")
    history_df = patch_counts_df.withColumns(
        {name: F.sum(name).over(fact_window) - col(name) for name in ("games", "wins")}
    )
    rates_df = shrink_rates(
        materialize(history_df),
        lambda _: dict.fromkeys(KINDS, MAX_WEIGHT) | fitted_weights,
        within=["patch_order"],
    )
    return mean_historical_rates(
        facts_df,
        rates_df.withColumnsRenamed({"champion_id": "a", "other_champion_id": "b"}),
    )


def holdout_losses(rates_df: DataFrame) -> DataFrame:
    """Compute each estimator's mean log loss per holdout occurrence. A raw rate with no games defaults to 0.5."""

    def build_log_loss_sql(rate_sql: str) -> str:
        clipped_sql = (
            f"least(greatest({rate_sql}, {_MIN_PROBABILITY}D), {1 - _MIN_PROBABILITY}D)"
        )
        log_likelihood_sql = f"sum(holdout_wins * ln({clipped_sql}) + (holdout_games - holdout_wins) * ln(1 - {clipped_sql}))"
        return f"-try_divide({log_likelihood_sql}, sum(holdout_games))"

    estimators = {
        "plain": "coalesce(try_divide(wins, games), 0.5D)",
        "prior": "prior",
        "shrunk": "rate",
    }
    loss_cols = (
        expr(f"{build_log_loss_sql(rate_sql)} AS {name}_log_loss")
        for name, rate_sql in estimators.items()
    )
    return rates_df.groupBy("kind", "weight").agg(
        *loss_cols, F.sum("holdout_games").alias("holdout_games")
    )


def _write_rates(store: Store, holdout_from: int) -> Store:
    rates_df = _fit_shrunk_rates(
        _count_facts_per_patch(draft_facts(drafts_with_patch(store))), holdout_from
    )
    staged_rates = store.stage(SHRUNK_RATES, rates_df, replace=True)
    store.commit(
        staged_rates,
        store.stage(
            RATE_LOSSES, holdout_losses(store.staged(staged_rates)), replace=True
        ),
    )
    return store


def _count_facts_per_patch(facts_df: DataFrame) -> DataFrame:
    counts_df = facts_df.groupBy("kind", "roles", "a", "b", "patch_order").agg(
        *record()
    )
    return counts_df.withColumnsRenamed({"a": "champion_id", "b": "other_champion_id"})


def _fit_shrunk_rates(patch_counts_df: DataFrame, holdout_from: int) -> DataFrame:
    """Sum training and holdout counts and fit shrunk rates. Ally pairs are counted in one order, then mirrored."""
    split_conditions = {
        "": f"patch_order < {holdout_from:d}",
        "holdout_": f"patch_order >= {holdout_from:d}",
    }
    sum_exprs = (
        f"sum(IF({condition}, {name}, 0)) AS {prefix}{name}"
        for prefix, condition in split_conditions.items()
        for name in ("games", "wins")
    )
    role_sql, other_role_sql = (
        f"CASE kind WHEN 'synergy' THEN array{roles}[roles] WHEN 'matchup' THEN array{ROLES}[roles] END"
        for roles in zip(*combinations(ROLES, 2))
    )
    mirror_sql = f"""stack(
        2, false, champion_id, {role_sql}, IF(kind = 'champion', NULL, other_champion_id), {other_role_sql},
        true, other_champion_id, {other_role_sql}, champion_id, {role_sql}
    ) AS (mirrored, champion_id, role, other_champion_id, other_role)"""
    counts_df = (
        patch_counts_df.groupBy("kind", "roles", "champion_id", "other_champion_id")
        .agg(*map(expr, sum_exprs))
        .selectExpr("kind", mirror_sql, *_COUNTS)
        .filter("kind = 'synergy' OR NOT mirrored")
    )
    return shrink_rates(materialize(counts_df.drop("mirrored")), likeliest_weights)
