"""The upper levels of a block's signature tree, with tiles as leaves and traversal running on Spark.

A token bitmap for a whole tile would be saturated, so these nodes store only the rest of the signature: the range of
set sizes and an upper bound on overlap, expressed as ``reach`` (see ``jaccard_blocks``). Sets are ordered by size and
reach before tiling, which keeps the bounds tight. Pages that share only a template are then never compared, however
many there are.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from matchloom.operators.skew import allow_skew_join

FAN_OUT = 32

# Size and reach values within about 0.25% of each other are treated as equal when ordering.
_BANDS_PER_DOUBLING = 256


def assign_ordered_tiles(
    members: DataFrame, weight: Column, tile_weight: float
) -> DataFrame:
    """Assign a ``tile`` to each block member. Members ``outside`` their block's largest cluster get separate tiles."""
    log_cols = {name: log2(greatest(name, lit(1))) for name in ("size", "reach")}
    band_cols = {
        f"{name}_band": floor(log_col * _BANDS_PER_DOUBLING)
        for name, log_col in log_cols.items()
    }
    stratum_keys = ["block", "outside", *band_cols]
    banded = members.withColumns(band_cols)
    block_window = Window.partitionBy("block").orderBy(stratum_keys[1:])
    padding = when(col("outside"), tile_weight).otherwise(0)
    strata = banded.groupBy(stratum_keys).agg(F.sum(weight).alias("extent"))
    strata = strata.withColumn(
        "start", F.sum("extent").over(block_window) - col("extent") + padding
    )
    position = col("start") + pmod(xxhash64("block", "node"), col("extent"))
    return banded.join(allow_skew_join(strata), stratum_keys).select(
        *members.columns, floor(position / tile_weight).alias("tile")
    )


def compute_tile_signatures(members: DataFrame) -> DataFrame:
    set_signatures = members.selectExpr(
        "block", "tile", "size AS smallest", "size AS largest", "reach", "outside"
    )
    return _merge_signatures(set_signatures, 1)


def find_candidate_tile_pairs(signatures: DataFrame, percent: int) -> DataFrame:
    """Return ``block``, ``low`` and ``high`` for the tile pairs that the materialized ``signatures`` cannot prune."""
    (max_tile,) = signatures.agg(F.max("tile")).first()
    height = next(
        height for height in itertools.count(1) if FAN_OUT**height > (max_tile or 0)
    )
    candidate_condition = f"""(one.outside OR other.outside)
        AND (one.reach >= other.smallest OR other.reach >= one.smallest)
        AND 100 * least(one.largest, other.largest) >= {percent} * greatest(one.smallest, other.smallest)"""
    pairs = signatures.selectExpr("block", "0L AS low", "0L AS high").distinct()
    for level in reversed(range(height)):
        nodes = _merge_signatures(signatures, FAN_OUT**level)
        for parent_col, child_col in {"low": "one", "high": "other"}.items():
            children = nodes.selectExpr(
                "block",
                f"tile DIV {FAN_OUT} AS {parent_col}",
                f"struct(*) AS {child_col}",
            )
            pairs = pairs.join(children, ["block", parent_col])
        pairs = pairs.filter(f"one.tile <= other.tile AND {candidate_condition}")
        pairs = pairs.selectExpr("block", "one.tile AS low", "other.tile AS high")
    return pairs


def _merge_signatures(signatures: DataFrame, tiles_per_node: int) -> DataFrame:
    """Aggregate each group of ``tiles_per_node`` consecutive tiles into one signature."""
    return signatures.groupBy(
        "block", expr(f"tile DIV {tiles_per_node}").alias("tile")
    ).agg(
        F.min("smallest").alias("smallest"),
        *(F.max(name).alias(name) for name in ("largest", "reach", "outside")),
    )
