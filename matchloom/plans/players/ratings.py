"""Elo-style skill ratings, updated once per patch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
)

from matchloom.functions.matches import all_slots_filled
from matchloom.game import ROLES
from matchloom.operators.skew import salted_left_join
from matchloom.plans import views
from matchloom.plans.players.context import find_hot_players
from matchloom.sources.store import Store
from matchloom.workspace import Scratch, materialize

START_RATING = 1500.0

# A rating advantage of this many points corresponds to 10:1 odds of winning.
ELO_SCALE = 400

_RATINGS_DDL = "puuid string, games bigint, rating double, next_patch int"


def player_skill_ratings(
    spark: SparkSession, data_dir: str, step: float = 32.0
) -> DataFrame:
    """Compute player ratings from match results and team strength, iterating over the patches in order.

    All games in a patch use the ratings from the start of that patch, so they are rated in parallel with one
    iteration per patch. Each iteration adjusts a rating by ``step`` (the K-factor) times the player's mean
    residual, i.e. actual minus expected score. Only decided games with full lineups count; unknown players
    get ``START_RATING``.

    Each updated rating is tagged with the next patch its player appears in, so an iteration only shuffles and
    writes the players active in that patch. Ratings with a null ``next_patch`` are final.
    """
    store = Store(spark, data_dir)
    hot_keys = find_hot_players(store)
    rating = coalesce("rating", lit(START_RATING))
    team_sign = expr(f"IF(slot < {len(ROLES)}, 1, -1)")
    rating_diff = (
        team_sign
        * F.sum(team_sign * rating).over(Window.partitionBy("first_row"))
        / len(ROLES)
    )
    actual_score = expr(f"IF(slot < {len(ROLES)}, team_100_win, 1 - team_100_win)")
    residual = (
        actual_score - 1 / (1 + F.pow(lit(10.0), -rating_diff / ELO_SCALE))
    ).alias("surprise")
    new_rating = coalesce(F.max("rating"), lit(START_RATING)) + step * coalesce(
        avg("surprise"), lit(0.0)
    )
    aggregates = [
        expr("coalesce(max(games), 0) + count(surprise) AS games"),
        new_rating.alias("rating"),
    ]
    rating_paths: list[str] = []

    def read_ratings(patch: int | None) -> DataFrame:
        all_ratings = spark.read.schema(_RATINGS_DDL).parquet(*rating_paths)
        return all_ratings.filter(col("next_patch").eqNullSafe(patch)).drop(
            "next_patch"
        )

    with Scratch(spark) as scratch:
        games = scratch.table(_ratable_games(store), partition_by=["patch_order"])
        all_next_patches = scratch.table(
            _next_played_patches(games), partition_by=["patch_order"]
        )
        for (patch,) in sorted(games.select("patch_order").distinct().collect()):
            ratings, next_patches = read_ratings(patch), all_next_patches.filter(
                f"patch_order = {patch}"
            )
            slots = games.filter(f"patch_order = {patch}").selectExpr(
                "*", "posexplode(players) AS (slot, puuid)"
            )
            residuals = salted_left_join(
                slots, ratings, ["puuid"], hot_keys, "first_row"
            ).select("puuid", residual)
            merged = ratings.unionByName(
                residuals.filter("puuid IS NOT NULL"), allowMissingColumns=True
            )
            by_player = merged.unionByName(
                next_patches, allowMissingColumns=True
            ).groupBy("puuid")
            updated_ratings = by_player.agg(
                *aggregates, F.max("next_patch").alias("next_patch")
            )
            # Sort by next_patch so that later iterations can skip Parquet pages through predicate pushdown.
            rating_paths.append(
                scratch.write(updated_ratings.sortWithinPartitions("next_patch"))
            )
        return materialize(read_ratings(None))


def _next_played_patches(games: DataFrame) -> DataFrame:
    """Return the ``next_patch`` played, if any, per ``puuid`` and ``patch_order``. Windows have one row per patch."""
    player_patches = games.select(
        explode(array_compact("players")).alias("puuid"), "patch_order"
    ).distinct()
    next_patch = lead("patch_order").over(
        Window.partitionBy("puuid").orderBy("patch_order")
    )
    return player_patches.withColumn("next_patch", next_patch.cast("int")).filter(
        "next_patch IS NOT NULL"
    )


def _ratable_games(store: Store) -> DataFrame:
    """Return decided games with a known patch and a full lineup. Ten ``players`` per game bounds the window size."""
    return (
        views.decided_lineups(store, "puuid")
        .filter(all_slots_filled("champions") & col("patch_order").isNotNull())
        .selectExpr("first_row", "puuid AS players", "team_100_win", "patch_order")
        .repartitionByRange("patch_order", "first_row")
    )
