"""Resample sources to target mixture weights using entropy balancing (Hainmueller 2012).

Finds the per-document sampling rates that meet each source's target word count while minimizing relative entropy
from using every document once. The means of selected features (``traits``) are also preserved, so that upweighting a
source of short texts does not reduce the mean length of the mix. Rates have the form
``min(max_copies, exp(source intercept + dot(tilt, features)))``. The parameters are fitted by Newton's method on the
convex dual, with one Spark aggregation per iteration. The rates are then rounded to integer copy counts.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    nanvl,
    sqrt,
    struct,
    when,
    xxhash64,
)

from matchloom.llm.corpus import doc_id, uniform, text_or_empty, word_count
from matchloom.operators.numbering import with_row_numbers
from matchloom.operators.skew import broadcast_if_small
from matchloom.workspace import (
    Scratch,
    materialize,
    create_report_df,
    get_result_scratch,
    ship_library,
)

# One row per source is collected to the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000

MAX_NEWTON_STEPS = 200
MAX_STEP_LENGTH = 2.0
TOLERANCE = 1e-7

# Feature means are soft constraints, enforced by a penalty on the tilt, so source targets can be met even when the
# means cannot be preserved. Roughly this fraction of the feature drift remains.
FEATURE_SLACK = 0.01

# The penalty grows steeply beyond this tilt per standard deviation, so an infeasible feature constraint cannot
# produce extreme rates.
UNPENALIZED_TILT = 1.0

# A capped rate has zero curvature. Retaining this fraction of the uncapped curvature keeps the Hessian nonsingular.
CAPPED_CURVATURE = 1e-3

MIN_STRIPE_ROWS = 2_000

Source = str | None
SourceWeights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights, defaulting to 0 for missing sources. It can also be a callable that receives
    all sources, sorted by code point with nulls last. The mix targets ``volume`` times the input word count, with at
    most ``max_copies`` copies of any document. It preserves the word-weighted means of log length and of the numeric
    features in ``traits``, where nulls are treated as 0.
    """

    weights: SourceWeights
    volume: float = 1.0
    max_copies: int = 3
    traits: Sequence[Column] = ()
    seed: int = 0

    def weights_of(self, sources: Sequence[Source]) -> np.ndarray:
        weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        if any(weight < 0 for weight in weights):
            raise ValueError("weights must not be negative")
        return np.array(weights, float)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``.

    Each source's sampled word count is within half a document of its target, and results are deterministic. A null
    source is treated as its own source. Null or empty text has size 0 and no copies, and long text is counted in full
    and never truncated. Null IDs pass through, and duplicate rows are rounded independently. Other columns are
    ignored, and empty input produces empty output.
    """
    doc_stats = materialize(_measure_documents(docs, config).drop("document"))
    plan_df = _with_copy_counts(*_reseed_duplicate_rows(doc_stats, doc_stats), config)
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from ``plan_mix``. Copies keep the original ID."""
    docs_with_stats = _measure_documents(docs, config)
    with Scratch(docs.sparkSession) as scratch:
        plan_df = _with_copy_counts(
            *_reseed_duplicate_rows(
                docs_with_stats, scratch.table(docs_with_stats.drop("document"))
            ),
            config,
        )
    return plan_df.select(inline(array_repeat("document", col("copies"))))


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: int
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each source at ``max_copies`` times its size and redistributing the excess."""
    caps = max_copies * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        allocations = (
            (total - caps[is_capped].sum())
            * weights
            / (weights[~is_capped].sum() or 1.0)
        )
        exceeds_cap = ~is_capped & (allocations > caps)
        if not exceeds_cap.any():
            return np.where(is_capped, caps, allocations)
        is_capped |= exceeds_cap


def _measure_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    source = col("source").cast("string")
    features = [
        nanvl(coalesce(feature.cast("double"), lit(0.0)), lit(0.0))
        for feature in config.traits
    ]
    docs_with_stats = docs.select(
        struct("*").alias("document"),
        doc_id(),
        source.alias("source"),
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(config.seed), doc_id(), source, text_or_empty()).alias("draw"),
        array(*features).cast("array<double>").alias("traits"),
    )
    return docs_with_stats.withColumn("traits", array_append("traits", log1p("size")))


def _reseed_duplicate_rows(
    rows: DataFrame, doc_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Give each duplicate in ``rows`` and the materialized ``doc_stats`` its own ``draw``. Only duplicates are shuffled."""
    duplicate_draws = materialize(
        doc_stats.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_draws.isEmpty():
        return rows, doc_stats
    duplicate_draws = broadcast_if_small(duplicate_draws)
    duplicates_df = rows.join(duplicate_draws, "draw", "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered_df = with_row_numbers(
        duplicates_df,
        ["draw", "traits", "copy"],
        "number",
        get_result_scratch(rows.sparkSession),
    )
    reseeded_df = numbered_df.withColumn("draw", xxhash64("draw", "number"))
    return tuple(
        df.join(duplicate_draws, "draw", "left_anti").unionByName(
            reseeded_df[df.columns]
        )
        for df in (rows, doc_stats)
    )


def _join_on_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Left join a broadcast lookup ``table`` with at most one row per source, using null-safe equality."""
    lookup_df = broadcast(table.withColumnRenamed("source", "looked_up"))
    return rows.join(
        lookup_df, col("source").eqNullSafe(col("looked_up")), "left"
    ).drop("looked_up")


def _with_copy_counts(
    rows: DataFrame, doc_stats: DataFrame, config: MixConfig
) -> DataFrame:
    """Fit rates on the materialized ``doc_stats`` and add ``copies`` to ``rows``, which must hold the same documents.

    Each document gets ``floor(rate)`` copies and is a candidate for one more. A source's candidates are bucketed by
    priority into stripes, which are accepted whole while they fit the target. Only the cutoff stripe, the first that
    does not fit, is processed row by row.
    """
    with Scratch(rows.sparkSession) as scratch:
        strata = doc_stats.groupBy("source", "traits").agg(
            F.sum("size").alias("words"), count("*").alias("documents")
        )
        dual = _DualProblem(scratch.table(strata), config)
        params = dual.solve()
    prioritized_df = _with_sampling_priority(dual.with_rates(doc_stats, params))
    cutoffs_df = materialize(_find_cutoff_stripes(prioritized_df))
    candidates_df = _join_on_source(prioritized_df, cutoffs_df).filter(
        "stripe = last_stripe AND room > 0"
    )
    selected_df = materialize(
        candidates_df.groupBy("source", "room", "priority", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source")
        .applyInArrow(_fill_remaining_budget, "draw long, chosen boolean")
    )
    rows_with_cutoffs = _join_on_source(
        _with_sampling_priority(dual.with_rates(rows, params)), cutoffs_df
    )
    has_extra_copy = expr(
        "stripe < coalesce(last_stripe, stripes) OR stripe = last_stripe AND chosen"
    )
    copies = (floor("rate") + when(has_extra_copy, 1).otherwise(0)).cast("int")
    return rows_with_cutoffs.join(
        broadcast_if_small(selected_df), "draw", "left"
    ).withColumn("copies", copies)


@dataclass(frozen=True)
class _DualEvaluation:
    """The dual objective's value, gradient and Newton step at one point."""

    value: float
    gradient: np.ndarray
    step: np.ndarray


class _DualProblem:
    """The dual problem over ``strata``, the word and document counts per source and feature vector.

    The parameters are one intercept per source, followed by one tilt coefficient per standardized feature. A source
    whose target is zero or at its cap has a fixed rate and is not tilted.
    """

    def __init__(self, strata: DataFrame, config: MixConfig):
        ship_library(strata.sparkSession)
        self._cells = strata
        self._max_copies = config.max_copies
        features = [col("traits")[i] for i in range(len(config.traits) + 1)]
        moments = [
            F.sum(col("words") * feature**power)
            for power in (1, 2)
            for feature in features
        ]
        totals_df = strata.groupBy("source").agg(
            F.sum("words"), F.sum("documents"), *moments
        )
        source_stats = sorted(
            totals_df.take(MAX_SOURCES + 1),
            key=lambda row: (row.source is None, row.source),
        )
        if len(source_stats) > MAX_SOURCES:
            raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
        self._sources = [row[:3] for row in source_stats]
        sizes = np.array([row[1] for row in source_stats], np.int64)
        weights = config.weights_of([row.source for row in source_stats])
        self._targets = allocate_capped_targets(
            sizes, weights, config.volume * sizes.sum(), config.max_copies
        )
        self._even_rates = self._targets / np.maximum(sizes, 1)
        self._free = (self._even_rates > 0) & (self._even_rates < config.max_copies)
        self._words = max(self._targets.sum(), 1.0)
        moment_sums = (
            np.array([row[3:] for row in source_stats])
            .reshape(-1, 2, len(features))
            .sum(axis=0)
        )
        means, mean_squares = moment_sums / max(sizes.sum(), 1)
        stddevs = np.sqrt(np.maximum(mean_squares - means**2, 1e-6))
        self._traits = [
            (feature - float(mean)) / float(stddev)
            for feature, mean, stddev in zip(features, means, stddevs)
        ]

    def solve(self) -> np.ndarray:
        """Minimize the dual by damped Newton steps from the untilted rates, halving any step that increases it."""
        params = np.concatenate(
            [
                np.log(np.where(self._free, self._even_rates, 1.0)),
                np.zeros(len(self._traits)),
            ]
        )
        scales = np.concatenate(
            [np.maximum(self._targets, 1.0), np.full(len(self._traits), self._words)]
        )
        current, damping = self._slope(params), 1.0
        for _ in range(MAX_NEWTON_STEPS):
            if np.all(np.abs(current.gradient) <= TOLERANCE * scales):
                return params
            trial_params = params + damping * current.step / max(
                1.0, np.abs(current.step).max() / MAX_STEP_LENGTH
            )
            trial = self._slope(trial_params)
            if trial.value <= current.value + 1e-12 * self._words:
                params = trial_params
                current = trial
                damping = min(1.0, 4 * damping)
            else:
                damping /= 2
        raise ArithmeticError(f"the rates did not settle in {MAX_NEWTON_STEPS} steps")

    def with_rates(self, rows: DataFrame, params: np.ndarray) -> DataFrame:
        """Join per-source statistics onto ``rows`` and add the ``exponent`` and ``rate`` computed from ``params``."""
        source_stats = zip(
            self._sources, self._targets, params, self._free, self._even_rates
        )
        sources_df = create_report_df(
            rows.sparkSession,
            [
                (*source, target, intercept, None if is_free else rate)
                for source, target, intercept, is_free, rate in source_stats
            ],
            "source string, source_size long, source_rows long, target double, term double, fixed_rate double",
        )
        tilts = params[len(self._sources) :]
        exponent = sum(
            (feature * float(tilt) for feature, tilt in zip(self._traits, tilts)),
            col("term"),
        )
        rate = coalesce(
            "fixed_rate", least(exp("exponent"), lit(float(self._max_copies)))
        )
        return (
            _join_on_source(rows, sources_df)
            .withColumn("exponent", exponent)
            .withColumn("rate", rate)
        )

    def _slope(self, params: np.ndarray) -> _DualEvaluation:
        """Evaluate the dual objective, its gradient and the Newton step at ``params``.

        The Hessian's source block is diagonal, so it is eliminated via the Schur complement and only the features
        need a dense solve.
        """
        num_sources = len(self._sources)
        potential, gradients, hessians = self._sums(params)
        penalty, penalty_grad, penalty_curvature = self._words * _tilt_penalty(
            params[num_sources:]
        )
        source_grad = np.where(self._free, gradients[:, 0] - self._targets, 0.0)
        feature_grad = gradients[:, 1:].sum(axis=0) + penalty_grad
        inv_diag = np.where(self._free, 1 / np.maximum(hessians[:, 0, 0], 1e-9), 0.0)
        coupling = hessians[:, 0, 1:]
        schur_complement = (
            hessians[:, 1:, 1:].sum(axis=0)
            + np.diag(penalty_curvature)
            - coupling.T * inv_diag @ coupling
        )
        feature_step = np.linalg.solve(
            schur_complement, coupling.T @ (inv_diag * source_grad) - feature_grad
        )
        source_step = -inv_diag * (source_grad + coupling @ feature_step)
        objective = potential - params[:num_sources] @ self._targets + penalty.sum()
        return _DualEvaluation(
            objective,
            np.concatenate([source_grad, feature_grad]),
            np.concatenate([source_step, feature_step]),
        )

    def _sums(self, params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Aggregate the potential (the integral of the rates) and its per-source gradients and Hessians in one pass."""
        rate = col("rate")
        expected_words = col("words") * col("rate")
        is_fixed = col("fixed_rate").isNotNull()
        is_capped = rate >= self._max_copies
        log_excess = col("exponent") - float(np.log(self._max_copies))
        potential = expected_words * when(is_fixed, col("exponent")).when(
            is_capped, 1 + log_excess
        ).otherwise(1.0)
        curvature = expected_words * when(is_fixed, 0.0).when(
            is_capped, CAPPED_CURVATURE
        ).otherwise(1.0)
        basis = [lit(1.0), *self._traits]
        sums_df = (
            self.with_rates(self._cells, params)
            .groupBy("source")
            .agg(
                F.sum(potential),
                *(F.sum(expected_words * x) for x in basis),
                *(F.sum(curvature * x * y) for x, y in itertools.product(basis, basis)),
            )
        )
        sums_by_source = {row.source: row[1:] for row in sums_df.collect()}
        dim = len(basis)
        sums = np.array([sums_by_source[name] for name, *_ in self._sources]).reshape(
            -1, 1 + dim + dim**2
        )
        return (
            sums[:, 0].sum(),
            sums[:, 1 : 1 + dim],
            sums[:, 1 + dim :].reshape(-1, dim, dim),
        )


def _tilt_penalty(tilts: np.ndarray) -> np.ndarray:
    """Return the penalty for each tilt coefficient, with its first and second derivatives."""
    excess = np.maximum(np.abs(tilts) - UNPENALIZED_TILT, 0)
    l2_penalty = FEATURE_SLACK * np.array([tilts**2 / 2, tilts, np.ones_like(tilts)])
    return l2_penalty + np.array(
        [excess**3, 3 * excess**2 * np.sign(tilts), 6 * excess]
    )


def _with_sampling_priority(rates_df: DataFrame) -> DataFrame:
    """Add each row's ``priority`` for an extra copy and its ``stripe`` (priority bucket), both null for integer rates.

    Priorities follow Pareto sampling (Rosen 1997): the probability of a priority below 0.5 equals the fractional part
    of the rate. Both the stripe size and the number of stripes grow only with the square root of a source's row count.
    """
    rates_df = rates_df.withColumn(
        "rate", when(col("size") > 0, col("rate")).otherwise(0.0)
    )
    fraction = col("rate") % 1
    draw = uniform(col("draw"))
    numerator = draw * (1 - fraction)
    priority = when(
        fraction > 0,
        least(numerator / (numerator + fraction * (1 - draw)), lit(1 - 1e-12)),
    )
    num_stripes = ceil(
        col("source_rows") / greatest(sqrt("source_rows"), lit(MIN_STRIPE_ROWS))
    )
    return rates_df.withColumns(
        {
            "priority": priority,
            "stripes": num_stripes,
            "stripe": floor(priority * num_stripes),
        }
    )


def _find_cutoff_stripes(prioritized_df: DataFrame) -> DataFrame:
    """Return each source's first stripe that would exceed its target, and the word budget (``room``) left for it."""
    stripe_totals = prioritized_df.groupBy("source", "target", "stripe").agg(
        F.sum(col("size") * floor("rate")).alias("certain"),
        expr("sum(IF(stripe IS NULL, 0, size)) AS offered"),
    )
    source_window = Window.partitionBy("source")
    preceding_words = F.sum("offered").over(source_window.orderBy("stripe")) - col(
        "offered"
    )
    remaining_budget = (
        F.round("target").cast("long")
        - F.sum("certain").over(source_window)
        - preceding_words
    )
    over_budget_df = stripe_totals.withColumn("room", remaining_budget).filter(
        "stripe IS NOT NULL AND offered > room"
    )
    return over_budget_df.groupBy("source").agg(
        F.min("stripe").alias("last_stripe"), F.max("room").alias("room")
    )


def _fill_remaining_budget(stripe: pa.Table) -> pa.Table:
    """Greedily fill the budget in priority order, then add the smallest skipped document if that reduces the error."""
    budget = stripe["room"][0].as_py()
    selected = []
    skipped = []
    for _, draw, size in sorted(
        zip(*(stripe[name].to_pylist() for name in ("priority", "draw", "size")))
    ):
        if size <= budget:
            selected.append(draw)
            budget -= size
        else:
            skipped.append((size, draw))
    if skipped and min(skipped)[0] < 2 * budget:
        selected.append(min(skipped)[1])
    return pa.table(
        {
            "draw": pa.array(selected, pa.int64()),
            "chosen": pa.repeat(True, len(selected)),
        }
    )
