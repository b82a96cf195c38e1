"""Distinct player counts and the heavy-hitter accounts that skew the data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from matchloom.functions.matches import patch_name
from matchloom.operators.keys import top_per_key
from matchloom.plans import views
from matchloom.schema import PLAYER_STATS
from matchloom.sources.store import Store

# 2^14 registers give a standard error of 0.8% in 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def _player_rows_with_patch(store: Store) -> DataFrame:
    df = store.read(PLAYER_STATS).join(views.matches(store), "match_id")
    return df.filter("puuid IS NOT NULL AND patch_order IS NOT NULL")


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct players per patch and region, and cumulatively per region up to each patch.

    HyperLogLog sketches are mergeable, so the cumulative count needs no second scan of the player rows.
    """
    cumulative_window = Window.partitionBy("region").orderBy("patch_order")
    return (
        _player_rows_with_patch(Store(spark, data_dir))
        .groupBy("patch_order", "patch", "region")
        .agg(
            count("*").alias("player_rows"),
            hll_sketch_agg(xxhash64("puuid"), _HLL_LG_CONFIG_K).alias("seen"),
        )
        .select(
            "patch",
            "region",
            "player_rows",
            hll_sketch_estimate("seen").alias("players"),
            hll_sketch_estimate(hll_union_agg("seen").over(cumulative_window)).alias(
                "players_so_far"
            ),
        )
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share_denominator: int = 500
) -> DataFrame:
    """Find accounts with at least ``1 / share_denominator`` of a patch's player rows, such as shared ids.

    Map-side aggregation makes exact counts cheap enough. At most ``share_denominator`` accounts can reach
    the threshold, so only that many top accounts per patch are compared with the patch total.
    """
    counts = (
        _player_rows_with_patch(Store(spark, data_dir))
        .groupBy("patch_order", "puuid")
        .count()
    )
    totals = counts.groupBy("patch_order").agg(F.sum("count").alias("patch_rows"))
    return (
        top_per_key(
            counts, ["patch_order"], [desc("count"), "puuid"], share_denominator
        )
        .join(totals, "patch_order")
        .filter(col("count") * share_denominator >= col("patch_rows"))
        .select(
            patch_name().alias("patch"),
            "puuid",
            "patch_rows",
            col("count").alias("estimated_rows"),
        )
    )
