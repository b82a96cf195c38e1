"""Play styles: k-means clusters of players with similar per-game stats."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit

from matchloom.schema import PLAYER_STATS
from matchloom.sources.store import Store
from matchloom.workspace import materialize

_MEAN_FEATURES = {
    "mean_kills": "kills",
    "mean_deaths": "deaths",
    "mean_assists": "assists",
    "mean_minions": "total_minions_killed",
    "mean_vision": "vision_score",
}


def cluster_player_styles(
    spark: SparkSession,
    data_dir: str,
    styles: int = 5,
    min_games: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Group players with at least ``min_games`` fully recorded games into ``styles`` clusters by per-game means.

    Features are scaled to unit variance first; otherwise minion counts, which are in the hundreds, would dominate.
    """
    players = materialize(
        Store(spark, data_dir)
        .read(PLAYER_STATS)
        .dropna(subset=["puuid", *_MEAN_FEATURES.values()])
        .groupBy("puuid")
        .agg(
            count("*").alias("games"),
            *(avg(column).alias(name) for name, column in _MEAN_FEATURES.items()),
        )
        .filter(col("games") >= min_games)
    )
    stddevs = players.selectExpr(
        *(
            f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in _MEAN_FEATURES
        )
    )
    scaled_features = [
        col(name) / stddev
        for name, stddev in zip(_MEAN_FEATURES, stddevs.first())
        if stddev
    ]
    if not scaled_features:
        return players.withColumn("style", lit(0))
    features_df = players.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=styles, seed=seed, maxIter=50, tol=1e-3, predictionCol="style"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
