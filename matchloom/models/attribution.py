"""Exact, model-agnostic Shapley values for the picks in a draft (Shapley 1953).

A pick's Shapley value is its marginal contribution to the log odds over coalitions of the other nine picks, averaged
first within each coalition size and then across sizes. If no model term involves more than ``k`` slots, the per-size
average is a polynomial in the size with degree below ``k``. It can therefore be interpolated from the smallest and
largest coalitions (following Hu et al. 2023), so a pairwise model scores 22 partial drafts instead of 1,024.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from matchloom.game import SLOTS
from matchloom.models.draft import DraftModel
from matchloom.models.pipelines import PipelineDraftModel

_NUM_PICKS = len(SLOTS)

# Depth d covers partial drafts with at most d picks present or at most d missing. The last depth covers all of them.
_SAMPLING_DEPTHS = range(1, _NUM_PICKS // 2 + 1)


def slot_contributions(
    model: DraftModel | PipelineDraftModel,
    drafts_df: DataFrame,
    together: int = _NUM_PICKS,
) -> DataFrame:
    """Return ``champion_id``, Shapley ``contribution`` and standalone effect ``alone`` per ``match_id`` and ``slot``.

    Both effects are in team 100's log odds, relative to ``baseline``, the prediction for the empty draft. The baseline
    and a game's ten contributions sum to its prediction. ``together`` is the model's maximum interaction order, i.e.
    the most champions in any one term; the default is valid for any model. Match ids must be unique. Empty input
    produces empty output.

    A game's partial drafts are generated, scored and aggregated in one task, so only one row per game is shuffled.
    """
    if together < 1:
        raise ValueError("together must be at least 1")
    masks = sorted(range(1 << _NUM_PICKS), key=_coalition_depth)
    mask_counts_sql = _sql_array(
        sum(_coalition_depth(mask) <= depth for mask in masks)
        for depth in _SAMPLING_DEPTHS
    )
    weights_sql = _sql_array(
        _sql_array(f"{weight!r}D" for weight in _coalition_weights(depth))
        for depth in _SAMPLING_DEPTHS
    )
    # A champion picked twice adds both of its slots to a term, which raises the interaction order.
    interaction_order_sql = f"least({together + _NUM_PICKS} - size(array_distinct(champions)), {_NUM_PICKS})"
    masked_champions_sql = _sql_array(
        f"IF(getbit(mask, {slot}) = 1, champions[{slot}], NULL)"
        for slot in range(_NUM_PICKS)
    )
    partial_drafts_df = (
        drafts_df.selectExpr(
            "match_id", "champions", f"int(ceil({interaction_order_sql} / 2)) AS reach"
        )
        .selectExpr(
            "*",
            f"explode(slice({_sql_array(masks)}, 1, {mask_counts_sql}[reach - 1])) AS mask",
        )
        .withColumn("champions", expr(masked_champions_sql))
    )
    scored_df = model.score(partial_drafts_df).selectExpr(
        "match_id",
        "champions",
        "mask",
        "ln(probability / (1 - probability)) AS log_odds",
        f"get({weights_sql}[reach - 1], bit_count(mask) - 1) AS joined",
        f"get({weights_sql}[reach - 1], bit_count(mask)) AS awaited",
    )
    contributions_sql = _sql_array(f"""struct(
            {slot} AS slot,
            max(champions[{slot}]) AS champion_id,
            sum(log_odds * IF(getbit(mask, {slot}) = 1, joined, -awaited)) AS contribution,
            sum(log_odds * (int(mask = {1 << slot}) - int(mask = 0))) AS alone
        )""" for slot in range(_NUM_PICKS))
    return (
        scored_df.groupBy("match_id")
        .agg(
            expr(f"{contributions_sql} AS shares"),
            expr("sum(log_odds * int(mask = 0)) AS baseline"),
        )
        .select("match_id", inline("shares"), "baseline")
    )


def _coalition_weights(depth: int) -> list[float]:
    """Return the weight of a coalition of each size: the size's mean Lagrange basis value over its coalition count."""
    sampled_sizes = [
        size for size in range(_NUM_PICKS) if min(size, _NUM_PICKS - 1 - size) < depth
    ]

    def compute_weight(size: int) -> float:
        other_sizes = [other for other in sampled_sizes if other != size]
        total = sum(
            math.prod((x - other) / (size - other) for other in other_sizes)
            for x in range(_NUM_PICKS)
        )
        return total / _NUM_PICKS / math.comb(_NUM_PICKS - 1, size)

    return [
        compute_weight(size) if size in sampled_sizes else 0.0
        for size in range(_NUM_PICKS)
    ]


def _coalition_depth(mask: int) -> int:
    return min(mask.bit_count(), _NUM_PICKS - mask.bit_count())


def _sql_array(elements: Iterable) -> str:
    return f"array({', '.join(map(str, elements))})"
