"""Model comparisons: more expressive model kinds vs. the additive baseline, and retrained vs. current models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit

from matchloom.models.comparison import gain_intervals
from matchloom.models.draft import fit_champion_odds
from matchloom.models.metrics import log_loss
from matchloom.models.pair_effects import compute_pair_residuals, with_pair_effects
from matchloom.models.pipelines import KINDS, ModelKind, train_model
from matchloom.models.registry import Registry, ModelRun
from matchloom.operators.bootstrap import Bootstrap
from matchloom.plans.modelling.datasets import (
    HOLDOUT_FROM,
    drafts_with_patch,
    split_by_patch,
)
from matchloom.schema import Table, required, audit_timestamps
from matchloom.sources.store import Store, open_target
from matchloom.workspace import run_concurrently, materialize

ADDITIVE, INTERACTION = "additive", "interaction"

# Registry name under which the best-performing model is served.
BEST_DRAFT_MODEL = "best_draft"

MODEL_COMPARISONS = Table(
    "model_comparisons",
    required("int", "run_no")
    + required("string", "current_model", "candidate_model", "patch")
    + required("bigint", "games")
    + required("double", "mean_gain", "low", "high", "confidence")
    + required("boolean", "better")
    + audit_timestamps("recorded_at"),
    key=("run_no", "patch"),
)


def train_interaction_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    kind: str | ModelKind = INTERACTION,
    serve_as: str = BEST_DRAFT_MODEL,
    holdout_from: int = HOLDOUT_FROM,
) -> DataFrame:
    """Train an additive and an interaction draft model, and serve the one with the lower holdout log loss.

    ``kind`` selects the second model, which learns synergies and counters, e.g. ``factorization_machine`` or
    ``boosted_trees``. Each model is saved under its own name and reloaded before scoring the holdout patches.
    Pair effects need a lot of training data, so the additive model is served until they improve the loss.
    Both runs are logged, and ``serving`` flags the rows of the served model.
    """
    store = open_target(spark, data_dir, target)
    registry = Registry(store)
    kinds = {ADDITIVE: ADDITIVE, INTERACTION: kind}
    train_df, scored_df = split_by_patch(drafts_with_patch(store), holdout_from)
    locations = run_concurrently(
        spark,
        lambda name: registry.save(name, train_model(train_df, kinds[name])),
        kinds,
    )
    for name, model in zip(kinds, run_concurrently(spark, registry.load, locations)):
        scored_df = model.score(scored_df, name)
    scored_df = materialize(scored_df.select("match_id", "label", *kinds))

    game_count, additive_loss, interaction_loss = scored_df.agg(
        count("*"), *map(log_loss, kinds)
    ).first()
    is_improvement = game_count > 0 and interaction_loss < additive_loss
    registry.log_runs(
        serve_as,
        ModelRun(
            locations[0], model.train_games, game_count, additive_loss, promoted=True
        ),
        ModelRun(
            locations[1],
            model.train_games,
            game_count,
            interaction_loss,
            additive_loss,
            promoted=is_improvement,
        ),
    )
    is_serving = col("model") == (INTERACTION if is_improvement else ADDITIVE)
    unpivoted_df = scored_df.unpivot(
        ["match_id", "label"], list(kinds), "model", "probability"
    )
    return unpivoted_df.select(
        "model", "match_id", "label", "probability", is_serving.alias("serving")
    )


def compare_model_kinds(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    kinds: Sequence[str] = tuple(KINDS),
    serve_as: str = BEST_DRAFT_MODEL,
    confidence: float = 0.95,
    holdout_from: int = HOLDOUT_FROM,
) -> DataFrame:
    """Train several kinds of draft model concurrently, and serve the best one with a statistically significant gain.

    Each model is saved under the name of its kind, reloaded, and compared with the serving model on the holdout
    patches. If no model is served yet, the first kind is the baseline. Returns the logged run for each kind.
    """
    store = open_target(spark, data_dir, target)
    registry = Registry(store)
    train_df, holdout_df = split_by_patch(drafts_with_patch(store), holdout_from)
    locations = run_concurrently(
        spark, lambda kind: registry.save(kind, train_model(train_df, kind)), kinds
    )
    run_numbers = registry.promote_best(serve_as, locations, holdout_df, confidence)
    runs_df = registry.runs(serve_as).filter(col("run_no") >= run_numbers.start)
    return runs_df.select(
        get(lit(list(kinds)), col("run_no") - run_numbers.start).alias("kind"),
        "run_no",
        "train_games",
        "holdout_games",
        "log_loss",
        "current_log_loss",
        "gain_low",
        "gain_high",
        col("run_no").eqNullSafe(registry.serving(serve_as).run_no).alias("serving"),
    )


def champion_pair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log-odds effect of each ally or lane-opponent pair, controlling for all ten champions' strength.

    A pair's raw win rate mostly reflects the individual strength of its champions, so its wins in clean games with
    a known patch are compared with the ``expected_wins`` of an additive model. ``spread`` measures how much effects
    vary across pairs of the same kind, which indicates whether an interaction model has any signal to learn.
    """
    games_df = drafts_with_patch(Store(spark, data_dir))
    residuals_df = materialize(
        compute_pair_residuals(train_model(games_df, ADDITIVE).score(games_df))
    )
    return with_pair_effects(residuals_df).selectExpr(
        "kind",
        "champion_id",
        "other_champion_id",
        "games",
        "wins",
        "wins - surplus AS expected_wins",
        "spread",
        "effect",
        "uncertainty",
    )


def record_comparison(
    store: Store,
    scores_df: DataFrame,
    current_model: str,
    candidate_model: str,
    bootstrap: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Log the per-``patch`` ``gain_intervals`` for two models' ``paired`` scores, and return the logged rows."""
    run_no = store.note(MODEL_COMPARISONS.name, 0) + 1
    run_info = {
        "run_no": run_no,
        "current_model": current_model,
        "candidate_model": candidate_model,
    }
    run_cols = {
        name: lit(value)
        for name, value in (run_info | {"confidence": bootstrap.confidence}).items()
    }
    intervals_df = gain_intervals(scores_df, col("patch"), bootstrap).withColumnRenamed(
        "group", "patch"
    )
    store.append_all(
        {MODEL_COMPARISONS: intervals_df.withColumns(run_cols)},
        {MODEL_COMPARISONS.name: run_no},
    )
    return store.read(MODEL_COMPARISONS).filter(col("run_no") == run_no)


def model_gain_interval(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    current_before: int = 15_009,
    holdout_from: int = HOLDOUT_FROM,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the log loss reduction from retraining, with a bootstrap interval, per holdout patch and for ``all``.

    The current champion-odds model is trained on the patches before ``current_before``, and the candidate on all
    patches before the holdout. Both are saved, and the comparison is logged with their locations.
    """
    store = open_target(spark, data_dir, target)
    train_df, holdout_df = split_by_patch(drafts_with_patch(store), holdout_from)
    current, candidate = run_concurrently(
        spark,
        fit_champion_odds,
        [split_by_patch(train_df, current_before)[0], train_df],
    )
    locations = [
        Registry(store).save("champion_odds", model) for model in (current, candidate)
    ]
    scores_df = candidate.score(current.score(holdout_df, "incumbent"))
    comparison_df = record_comparison(
        store, scores_df, *locations, Bootstrap(confidence)
    )
    return comparison_df.select("patch", "games", "mean_gain", "low", "high", "better")
