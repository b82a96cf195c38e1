"""Empirical Bayes shrinkage of win rates for small samples.

A record's true rate is modelled as beta-distributed with mean ``prior`` and a strength of ``weight`` pseudo-games. Its
posterior mean is ``(wins + weight * prior) / (games + weight)``. A champion's prior is 0.5, and a pair's prior is the
rate predicted from its two champions' estimates. The weight reflects how far records deviate from their priors, and is
estimated from the records by maximizing the beta-binomial likelihood.

Records have ``kind`` (champion, synergy or matchup), ``champion_id``, ``other_champion_id``, ``games`` and ``wins``.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit

from matchloom.functions.gamma import digamma, log_gamma
from matchloom.workspace import materialize, get_shuffle_partitions

KINDS = ("champion", "synergy", "matchup")

MIN_WEIGHT, MAX_WEIGHT = 1.0, 10_000.0

# Each grid search pass over the records narrows the bracket to one of _CELLS intervals.
_CELLS, _PASSES = 32, 3

PriorWeights = Mapping[str, float]


class _WeightTrial(NamedTuple):
    weight: float
    log_likelihood: float
    slope: float


def shrink_rates(
    records: DataFrame,
    get_weights: Callable[[DataFrame], PriorWeights],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``prior``, ``weight`` and ``rate`` to materialized ``records``, estimating champions first and then pairs.

    ``get_weights`` returns the prior weights for records that have a ``prior``, as ``likeliest_weights`` does. Each
    pair is joined to its two champion records on the champion ids and the ``within`` columns; both records must exist.
    """

    def with_posterior_rate(df: DataFrame) -> DataFrame:
        df = df.withColumn("weight", _lookup_by_kind(get_weights(df)))
        return df.withColumn("rate", expr("(wins + weight * prior) / (games + weight)"))

    champions_df = with_posterior_rate(
        records.filter("kind = 'champion'").withColumn("prior", lit(0.5))
    )
    pairs_df = records.filter("kind != 'champion'")
    for side in ("champion", "other_champion"):
        odds = champions_df.selectExpr(
            *within, f"champion_id AS {side}_id", f"rate / (1 - rate) AS {side}_odds"
        )
        pairs_df = pairs_df.join(odds, [*within, f"{side}_id"])
    odds = expr(
        "champion_odds * IF(kind = 'synergy', other_champion_odds, 1 / other_champion_odds)"
    )
    pairs_df = materialize(
        pairs_df.select(*records.columns, (odds / (1 + odds)).alias("prior"))
    )
    return champions_df.unionByName(with_posterior_rate(pairs_df))


def likeliest_weights(records: DataFrame) -> PriorWeights:
    """Return the maximum likelihood prior weight for each kind, given the records' ``prior``.

    The likelihood selects the best local maximum, and its derivative, which is far less noisy near a maximum, refines
    the location. A single-game record is equally likely under all weights, so a kind with only such records gets
    ``MAX_WEIGHT``.
    """
    # The log likelihood is a signed sum of log rising factorials for wins, losses and games.
    factorials_df = (
        records.filter("games > 1")
        .selectExpr(
            "kind",
            "stack(3, 1, prior, wins, 1, 1 - prior, games - wins, -1, 1D, games) AS (sign, share, steps)",
        )
        .filter("steps > 0")
        .repartition(
            get_shuffle_partitions(records.sparkSession), "kind", "share", "steps"
        )
        .groupBy("kind", "share", "steps")
        .agg(F.sum("sign").alias("times"))
    )
    brackets, peaks = dict.fromkeys(KINDS, (MIN_WEIGHT, MAX_WEIGHT)), {}
    for _ in range(_PASSES):
        peaks |= {
            kind: _bracket_maximum(trials)
            for kind, trials in _evaluate_weight_grid(factorials_df, brackets).items()
        }
        brackets = {
            kind: (low.weight, high.weight)
            for kind, (low, high) in peaks.items()
            if low != high
        }
        if not brackets:
            break
    return dict.fromkeys(KINDS, MAX_WEIGHT) | {
        kind: _interpolate_maximum(*peak) for kind, peak in peaks.items()
    }


def _evaluate_weight_grid(
    factorials_df: DataFrame, brackets: Mapping[str, tuple[float, float]]
) -> dict[str, list[_WeightTrial]]:
    """Evaluate the log likelihood and its slope on a log-spaced grid across each kind's bracket, in one pass."""
    grids = {
        kind: [*(low * (high / low) ** (cell / _CELLS) for cell in range(_CELLS)), high]
        for kind, (low, high) in brackets.items()
    }
    gamma_terms_sql = "stack(2, times, weight * share + steps, -times, weight * share) AS (times, shape)"
    coefficient = col("times")
    shape = col("shape")
    likelihoods_df = (
        factorials_df.withColumn("weight", explode(_lookup_by_kind(grids)))
        .selectExpr("kind", "weight", "share", gamma_terms_sql)
        .groupBy("kind", "weight")
        .agg(
            F.sum(coefficient * log_gamma(shape)),
            F.sum(coefficient * col("share") * digamma(shape)),
        )
    )
    trials = defaultdict(list)
    for kind, *trial in sorted(likelihoods_df.collect()):
        trials[kind].append(_WeightTrial(*trial))
    return trials


def _bracket_maximum(trials: list[_WeightTrial]) -> tuple[_WeightTrial, _WeightTrial]:
    """Return the two trials that bracket the highest maximum, or an endpoint twice if it lies on the boundary."""
    peaks = [
        (low, high) for low, high in pairwise(trials) if low.slope >= 0 > high.slope
    ]
    if trials[0].slope < 0:
        peaks.append((trials[0], trials[0]))
    if trials[-1].slope >= 0:
        peaks.append((trials[-1], trials[-1]))
    return max(
        peaks,
        key=lambda peak: (max(trial.log_likelihood for trial in peak), peak[0].weight),
    )


def _interpolate_maximum(low: _WeightTrial, high: _WeightTrial) -> float:
    fraction = 0.0 if low == high else low.slope / (low.slope - high.slope)
    return low.weight + fraction * (high.weight - low.weight)


def _lookup_by_kind(values: Mapping[str, float | list[float]]) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry))[
        col("kind")
    ]
