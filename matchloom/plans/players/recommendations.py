"""Champion recommendations using item-based collaborative filtering on mastery data."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr

from matchloom.operators.keys import top_per_key, union_all
from matchloom.schema import MASTERY_UPDATES
from matchloom.sources.store import Store
from matchloom.workspace import materialize, create_report_df

# Pickle the task functions below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum similarity matrix cells per broadcast (8 MB). Larger matrices are processed in several blocks.
MAX_BLOCK_CELLS = 1_000_000

_RECOMMENDATION_DDL = "puuid string, hidden bigint, champion_id bigint, score double"


def recommend_champions(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Recommend the top ``places`` new champions to each player with at least three, and evaluate on a holdout.

    The player's second-best champion by mastery points is held out before training, and ``hit`` indicates
    whether a recommendation matches it. Champions are compared by the cosine similarity of their player sets,
    and a candidate's score is the sum of its similarities to the player's champions.
    """
    # Each player's array is bounded by the number of champions, however many mastery rows they have.
    players = materialize(
        Store(spark, data_dir)
        .read(MASTERY_UPDATES)
        .groupBy("puuid", "champion_id")
        .agg(expr("-bigint(coalesce(max(champion_points), 0)) AS shortfall"))
        .groupBy("puuid")
        .agg(
            expr(
                "sort_array(collect_list(struct(shortfall, champion_id))).champion_id AS ranked"
            )
        )
        .withColumn("hidden", expr("IF(size(ranked) >= 3, ranked[1], NULL)"))
        .selectExpr("puuid", "hidden", "array_except(ranked, array(hidden)) AS held")
    )
    champion_counts = sorted(
        players.select(explode("held")).groupBy("col").count().collect()
    )
    champion_ids, holders = np.array(champion_counts, dtype=np.int64).reshape(-1, 2).T
    block_size = max(1, MAX_BLOCK_CELLS // max(1, len(champion_ids)))
    blocks = [
        range(start, min(start + block_size, len(champion_ids)))
        for start in range(0, len(champion_ids), block_size)
    ]
    candidates = union_all(
        [
            create_report_df(spark, [], _RECOMMENDATION_DDL),
            *(
                _recommend_for_block(players, champion_ids, holders, block, places)
                for block in blocks
            ),
        ]
    )
    recommendations = top_per_key(
        candidates, ["puuid"], [desc("score"), "champion_id"], places
    )
    return recommendations.selectExpr(
        "puuid", "place", "champion_id", "champion_id = hidden AS hit"
    )


def _recommend_for_block(
    players: DataFrame,
    champion_ids: np.ndarray,
    holders: np.ndarray,
    block: range,
    places: int,
) -> DataFrame:
    """Return the top candidates among ``champion_ids[block]`` for each player with a held-out champion."""
    cooccurrences = (
        players.select("held")
        .mapInArrow(
            lambda batches: _count_cooccurrences(batches, champion_ids, block),
            "cell bigint, players bigint",
        )
        .groupBy("cell")
        .agg(F.sum("players").alias("players"))
        .toArrow()
    )
    counts = np.zeros((len(champion_ids), len(block)))
    counts.flat[cooccurrences["cell"].to_numpy()] = cooccurrences["players"].to_numpy()
    similarity = players.sparkSession.sparkContext.broadcast(
        counts / np.outer(holders**0.5, holders[block] ** 0.5)
    )
    return players.filter("hidden IS NOT NULL").mapInArrow(
        lambda batches: _top_candidates(
            batches, champion_ids, block, similarity.value, places
        ),
        _RECOMMENDATION_DDL,
    )


def _build_interaction_matrix(
    batch: pa.RecordBatch, champion_ids: np.ndarray, block: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the player and champion index of each interaction, and a binary player-by-champion matrix of ``block``."""
    player_idx = np.repeat(
        np.arange(len(batch)), batch["held"].value_lengths().to_numpy()
    )
    champion_idx = np.searchsorted(champion_ids, batch["held"].flatten().to_numpy())
    in_block = (champion_idx >= block.start) & (champion_idx < block.stop)
    interactions = np.zeros((len(batch), len(block)), dtype=np.int64)
    interactions[player_idx[in_block], champion_idx[in_block] - block.start] = 1
    return player_idx, champion_idx, interactions


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], champion_ids: np.ndarray, block: range
) -> Iterator[pa.RecordBatch]:
    """Count the players per champion pair within one partition, without emitting a row per player and pair."""
    counts = np.zeros((len(champion_ids), len(block)), dtype=np.int64)
    for batch in batches:
        player_idx, champion_idx, interactions = _build_interaction_matrix(
            batch, champion_ids, block
        )
        np.add.at(counts, champion_idx, interactions[player_idx])
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "players": counts.flat[cells]})


def _top_candidates(
    batches: Iterator[pa.RecordBatch],
    champion_ids: np.ndarray,
    block: range,
    similarity: np.ndarray,
    places: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        player_idx, champion_idx, interactions = _build_interaction_matrix(
            batch, champion_ids, block
        )
        scores = np.add.reduceat(
            similarity[champion_idx], np.searchsorted(player_idx, np.arange(len(batch)))
        )
        top_idx = np.argsort(
            np.where(interactions, np.inf, -scores), axis=1, kind="stable"
        )[:, :places]
        rows, ranks = np.nonzero(np.take_along_axis(interactions, top_idx, axis=1) == 0)
        candidate_idx = top_idx[rows, ranks]
        yield pa.record_batch(
            {
                "puuid": batch["puuid"].take(rows),
                "hidden": batch["hidden"].take(rows),
                "champion_id": champion_ids[block.start + candidate_idx],
                "score": scores[rows, candidate_idx],
            }
        )
