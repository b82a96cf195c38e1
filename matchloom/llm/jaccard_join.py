"""Exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

Documents with identical shingle sets are deduplicated into one node, and nodes are assigned to blocks so that every
similar pair shares a block (``jaccard_blocks``). Within each block, dual traversals of signature trees find the links,
i.e. the pairs that meet the similarity threshold (``jaccard_tiles``).

Shingles are compared as 62-bit integers, and whole sets by a 128-bit digest.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from matchloom.llm.batches import (
    iter_chunks,
    build_list_array,
    lengths_to_parent_indices,
)
from matchloom.llm.corpus import (
    doc_id,
    deduplicate_by_digest,
    row_key,
    select_rows_by_keys,
    text_or_empty,
)
from matchloom.llm.jaccard_blocks import SimilarityConfig, assign_blocks, build_sketches
from matchloom.llm.jaccard_tiles import TILE_SHINGLES, TileSearch
from matchloom.llm.shingles import compute_shingle_sets
from matchloom.operators.skew import allow_skew_join
from matchloom.workspace import Scratch, materialize, release_shuffles, ship_library


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of rows it matches).

    ``component_id`` is the smallest id in the row's connected component, including its own. A text shorter than the
    shingle width forms a single shingle. Null or blank text has no shingles and matches nothing, and long texts are
    compared without truncation. Rows with null or duplicate ids are treated like any other, but ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    members = _cluster_documents(docs, similarity, tile_shingles, count_links=True)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return members.join(allow_skew_join(component_ids), "component").select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return exactly one full row per ``jaccard_join`` component, keeping the one with the smallest id.

    Links are not counted here, so the cost of a large group of near-duplicates is linear in its size.
    """
    members = _cluster_documents(docs, similarity, tile_shingles, count_links=False)
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))
    return select_rows_by_keys(
        docs,
        members.groupBy("component")
        .agg(canonical_key.alias("first"))
        .select("first.*"),
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int, count_links: bool
) -> DataFrame:
    """Cluster documents and materialize ``doc_id``, ``row_key``, ``size``, ``component`` and ``n_links`` per row."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(doc_id(), row_key(), text_or_empty().alias("text"))
    with Scratch(spark) as scratch:
        sketches = build_sketches(texts, similarity, scratch)
        blocks = scratch.table(assign_blocks(sketches, similarity, scratch))
        release_shuffles(spark)
        distinct_sets = deduplicate_by_digest(
            sketches.filter("size > 0"), "row_key", "size"
        )
        candidate_sets = scratch.table(
            _with_shingles(
                distinct_sets.join(blocks, "node").drop("digest"), texts, similarity
            )
        )
        release_shuffles(spark)
        components, link_counts = TileSearch(
            candidate_sets, similarity.percent, tile_shingles, count_links, scratch
        ).run()
        results_by_digest = (
            distinct_sets.join(components, "node", "left")
            .join(link_counts, "node", "left")
            .selectExpr(
                "digest",
                "coalesce(component, node) AS component",
                "copies - 1 + coalesce(links, 0) AS links",
            )
        )
        return materialize(
            sketches.join(
                allow_skew_join(results_by_digest), "digest", "left"
            ).selectExpr(
                "doc_id",
                "row_key",
                "size",
                "coalesce(component, node) AS component",
                "coalesce(links, 0) AS n_links",
            )
        )


def _with_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add full shingle sets to ``nodes``. They are larger than their texts, so they are recomputed only as needed."""
    node_texts = texts.drop("doc_id").join(nodes, "row_key").dropDuplicates(["row_key"])
    return node_texts.select(
        "node", "copies", "size", "blocks", "reaches", "text"
    ).mapInArrow(
        partial(_shingle_partition, similarity),
        "node long, copies long, size long, blocks array<long>, reaches array<long>, shingles array<long>",
    )


def _shingle_partition(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens, sizes = compute_shingle_sets(chunk["text"], similarity.width)
        yield chunk.drop_columns("text").append_column(
            "shingles",
            build_list_array(tokens, lengths_to_parent_indices(sizes), len(sizes)),
        )
