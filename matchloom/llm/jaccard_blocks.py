"""Assign shingle sets to blocks so that every pair of similar sets shares at least one block.

This is prefix filtering with an extended prefix (Wang, Li and Feng 2012). When all sets use the same token order, two
similar sets share several tokens in their prefixes. Nothing is sampled or capped: the token order affects only block
sizes, never which pairs are found.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from matchloom.llm.batches import (
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from matchloom.llm.corpus import with_node_ids, deduplicate_by_digest
from matchloom.llm.shingles import SHINGLE_LIMIT, compute_shingle_sets, sort_segments
from matchloom.operators.keys import union_all
from matchloom.operators.skew import (
    broadcast_if_small,
    bloom_prefilter,
    allow_skew_join,
)
from matchloom.workspace import Scratch, run_concurrently

# Shingles found in at least this many texts of a chunk count as boilerplate, and the most frequent are sorted last.
MIN_CHUNK_DOC_FREQUENCY = 3
MAX_BOILERPLATE_SHINGLES = 500_000

# Each prefix is extended by this percentage of the set size, which lets that many of its most common tokens be ignored.
EXTENSION_PERCENT = 10

_SKETCH_SCHEMA = "doc_id long, row_key string, size long, digest binary, rare array<long>, boilerplate array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` / 100."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not EXTENSION_PERCENT <= self.percent <= 100:
            raise ValueError(
                f"width must be positive, and percent between {EXTENSION_PERCENT} and 100"
            )


def build_sketches(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Materialize each row's ``node``, set ``size`` and ``digest``, and its rare and boilerplate prefix tokens."""
    boilerplate = texts.sparkSession.sparkContext.broadcast(
        _find_boilerplate_shingles(texts, similarity, scratch)
    )
    return scratch.table(
        with_node_ids(
            texts.mapInArrow(
                partial(_sketch_partition, similarity, boilerplate), _SKETCH_SCHEMA
            )
        )
    )


def assign_blocks(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``node``, sorted ``blocks`` and per-block ``reaches`` for each distinct set that may have a match.

    Sets that share a prefix token go to the block keyed by their smallest node id, so the many tokens shared by
    near-duplicates map to only a few blocks. Token frequencies are aggregated without collecting posting lists.

    A pair only needs to be compared in the block of the rarest token its prefixes share. There, the set whose prefix
    ends first cannot share any of its rarer tokens with the other. A set's *reach* is the largest candidate size for
    which its remaining tokens could still meet the threshold. In every matching pair, one set is within the other's
    reach in that block.
    """

    def explode_postings(prefix_col: str) -> DataFrame:
        return distinct_sets.select("node", "size", explode(prefix_col).alias("token"))

    def find_shared_postings(prefix_col: str) -> DataFrame:
        token_stats = (
            explode_postings(prefix_col)
            .groupBy("token")
            .agg(F.min("node").alias("block"), count("*").alias("holders"))
        )
        token_stats = scratch.table(token_stats.where("holders > 1"))
        return bloom_prefilter(
            explode_postings(prefix_col), token_stats, "token", token_stats.count()
        ).join(token_stats, "token")

    duplicate_groups = (
        deduplicate_by_digest(sketches)
        .where("copies > 1")
        .selectExpr("digest", "node AS first")
    )
    duplicate_nodes = scratch.table(
        sketches.join(allow_skew_join(duplicate_groups), "digest")
        .where("node > first")
        .select("node")
    )
    distinct_sets = sketches.join(
        broadcast_if_small(duplicate_nodes), "node", "left_anti"
    )
    percent = similarity.percent
    min_match_size = f"((size * {percent} + 99) DIV 100)"
    # A set shares at least this many prefix tokens with any match, so blocking on the rarest of them is sufficient.
    min_prefix_overlap = f"({min_match_size} * {EXTENSION_PERCENT} + 99) DIV 100"
    suffix_length = f"{min_match_size} - (size * {EXTENSION_PERCENT} + 99) DIV 100"
    max_overlap = f"{suffix_length} + size(shared) + 1 - array_position(shared, block)"
    max_match_size = f"({max_overlap}) * {100 + percent} DIV {percent} - size"
    return (
        union_all(
            run_concurrently(
                sketches.sparkSession, find_shared_postings, ["rare", "boilerplate"]
            )
        )
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("holders", "block")))["block"].alias(
                "shared"
            )
        )
        .withColumn("needed", expr(f"int(size(shared) - {min_prefix_overlap} + 1)"))
        .where("needed > 0")
        .withColumn(
            "blocks", sort_array(array_distinct(F.slice("shared", 1, col("needed"))))
        )
        .selectExpr(
            "node", "blocks", f"transform(blocks, block -> {max_match_size}) AS reaches"
        )
    )


def _find_boilerplate_shingles(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> np.ndarray:
    """Return the heavy hitters among repeated shingles, most frequent last.

    Each must account for a minimum share of all repeats, which bounds the result size.
    """
    chunk_counts = texts.select("text").mapInArrow(
        partial(_count_repeated_shingles, similarity), "token long, holders long"
    )
    counts = scratch.table(
        chunk_counts.groupBy("token").agg(F.sum("holders").alias("holders"))
    )
    frequent = counts.where(
        col("holders") * MAX_BOILERPLATE_SHINGLES
        >= counts.agg(F.sum("holders")).scalar()
    )
    return (
        frequent.toArrow()
        .sort_by([("holders", "ascending"), ("token", "ascending")])["token"]
        .to_numpy()
    )


def _count_repeated_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens, doc_freqs = np.unique(
            compute_shingle_sets(chunk["text"], similarity.width)[0], return_counts=True
        )
        is_repeated = doc_freqs >= MIN_CHUNK_DOC_FREQUENCY
        yield pa.record_batch(
            {"token": tokens[is_repeated], "holders": doc_freqs[is_repeated]}
        )


def _sketch_partition(
    similarity: SimilarityConfig,
    boilerplate: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    boilerplate_index = pd.Index(boilerplate.value)
    for chunk in iter_chunks(batches):
        tokens, sizes = compute_shingle_sets(chunk["text"], similarity.width)
        offsets, ranks = lengths_to_offsets(sizes), boilerplate_index.get_indexer(
            tokens
        )
        sorted_tokens = sort_segments(
            np.where(ranks < 0, tokens, SHINGLE_LIMIT + ranks), sizes
        )
        prefix_lengths = (
            sizes
            - (sizes * similarity.percent + 99) // 100
            + (sizes * EXTENSION_PERCENT + 99) // 100
        )
        prefixes = sorted_tokens[concat_ranges(offsets[:-1], prefix_lengths)]
        row_indices = lengths_to_parent_indices(prefix_lengths)
        is_rare = prefixes < SHINGLE_LIMIT
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(tokens[start:end])
                    for start, end in itertools.pairwise(offsets)
                ],
                "rare": build_list_array(
                    prefixes[is_rare], row_indices[is_rare], len(sizes)
                ),
                "boilerplate": build_list_array(
                    prefixes[~is_rare], row_indices[~is_rare], len(sizes)
                ),
            }
        )
