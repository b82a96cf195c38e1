"""Champion strength and popularity trends across patches.

All window functions here run on data already aggregated per champion and patch, so partition size depends on
the number of champions rather than the number of games.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    when,
)

from matchloom.functions.matches import has_valid_slot, patch_name
from matchloom.functions.rates import record, smoothed_rate
from matchloom.operators.keys import top_per_key
from matchloom.plans import views
from matchloom.schema import PLAYER_STATS
from matchloom.sources.store import Store


def _with_previous_patch(
    stats_df: DataFrame, partition_cols: list[str], *columns: str
) -> DataFrame:
    """Add ``previous_order``, the latest earlier patch with any rows, and the champion's ``columns`` from that patch.

    Each ``previous_<column>`` is null if the champion has no row in that patch; there is no fallback to older patches.
    """
    earlier_patches_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("patch_order")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    champion_window = Window.partitionBy(*partition_cols, "champion_id").orderBy(
        "patch_order"
    )
    in_previous_patch = lag("patch_order").over(champion_window) == col(
        "previous_order"
    )
    return stats_df.withColumn(
        "previous_order", F.max("patch_order").over(earlier_patches_window)
    ).withColumns(
        {
            f"previous_{name}": when(in_previous_patch, lag(name).over(champion_window))
            for name in columns
        }
    )


def champion_tier_list(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the top champions for each role and patch, ranked by a smoothed win rate that discounts small samples."""
    scores_df = (
        views.slot_picks(Store(spark, data_dir))
        .filter("patch_order IS NOT NULL")
        .groupBy("patch", "role", "champion_id")
        .agg(*record())
        .withColumn("score", smoothed_rate(col("wins"), col("games")))
    )
    ranked_df = top_per_key(
        scores_df,
        ["patch", "role"],
        [desc("score"), desc("games"), "champion_id"],
        top_n,
    )
    return ranked_df.select(
        "patch", "role", "place", "champion_id", "games", "wins", "score"
    )


def champion_patch_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's win rate per patch and its change from the previous patch."""
    rates_df = (
        views.picks(Store(spark, data_dir))
        .filter("patch_order IS NOT NULL")
        .groupBy("champion_id", "patch_order")
        .agg(count("*").alias("games"), avg("win").alias("winrate"))
    )
    return _with_previous_patch(rates_df, [], "games", "winrate").select(
        "champion_id",
        patch_name().alias("patch"),
        patch_name("previous_order").alias("previous_patch"),
        "games",
        expr("coalesce(previous_games, 0) AS previous_games"),
        "winrate",
        expr("winrate - previous_winrate AS winrate_change"),
    )


def pick_drift_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each role's pick distribution since the previous patch, as a model retraining signal.

    ``drift`` is the total variation distance between the two patches' pick shares, from 0 to 1. Shares sum to 1
    in both patches, so it equals the sum of all increases, and champions that are no longer picked need no row.
    """
    store = Store(spark, data_dir)
    shares_df = (
        store.read(PLAYER_STATS)
        .filter(has_valid_slot())
        .join(views.matches(store).filter("patch_order IS NOT NULL"), "match_id")
        .groupBy(col("position").alias("role"), "patch_order", "champion_id")
        .agg(count("*").alias("picks"))
        .repartition("role")
        .withColumn(
            "share",
            col("picks")
            / F.sum("picks").over(Window.partitionBy("role", "patch_order")),
        )
    )
    return (
        _with_previous_patch(shares_df, ["role"], "share")
        .filter("previous_order IS NOT NULL")
        .groupBy(
            patch_name().alias("patch"),
            "role",
            patch_name("previous_order").alias("previous_patch"),
        )
        .agg(
            F.sum("picks").alias("picks"),
            expr(
                "least(sum(greatest(share - coalesce(previous_share, 0), 0)), 1) AS drift"
            ),
            expr("count_if(previous_share IS NULL) AS new_champions"),
        )
    )


def spell_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage share and win rate of each unordered summoner spell pair, by champion and role."""
    spell_pairs_df = (
        views.slot_picks(Store(spark, data_dir))
        .dropna(subset=["summoner_1_id", "summoner_2_id"])
        .groupBy(
            "champion_id",
            "role",
            least("summoner_1_id", "summoner_2_id").alias("spell_low"),
            greatest("summoner_1_id", "summoner_2_id").alias("spell_high"),
        )
        .agg(count("*").alias("games"), avg("win").alias("winrate"))
    )
    total_games = F.sum("games").over(Window.partitionBy("champion_id", "role"))
    return spell_pairs_df.withColumn("use_share", col("games") / total_games)
