"""Pack documents into training sequences using hierarchical best-fit bin packing (based on Ding et al. 2024).

Each task tokenizes its documents, splits them into pieces and packs those using best-fit decreasing. Nearly full bins
are finalized immediately, so their tokens are never shuffled. Underfull bins are treated as items and repacked at
each level of a merge tree.

Best fit leaves at most one bin per node half full or less, and two bins that are more than half full cannot merge.
A level with ``n`` nodes therefore leaves at most ``n`` movable items, and a node's ``n`` least-filled other bins can
take them as well as any of its bins could. Only those bins are promoted to the next level, which keeps the upper
nodes small without increasing the number of sequences.
"""

import bisect
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from matchloom.llm.batches import (
    build_binary_array,
    iter_chunks,
    lengths_to_offsets,
    lengths_to_parent_indices,
    coalesce_batches,
    concat_ranges,
)
from matchloom.llm.corpus import doc_id, text_or_empty
from matchloom.llm.tokens import TOKEN_ID_DTYPE, shared_encoder
from matchloom.workspace import Scratch, materialize, ship_library

_PIECES_SCHEMA = """doc_id long, piece int, start long, length long, ids binary, row_id long, sequence_id long, offset long,
    underfull boolean"""
_MOVES_SCHEMA = (
    "item long, bin long, shift long, length long, branch long, rises boolean"
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for packing sequences of up to ``capacity`` tokens, with ``end_id`` appended to each document.

    A bin is nearly full once it reaches ``full_share`` of the capacity. Each task packs about ``pool_tokens`` tokens
    at a time. Merge tree leaves receive about ``leaf_bins`` underfull bins, and internal nodes have ``fan_in`` children.
    """

    capacity: int = 2048
    end_id: int = 0
    full_share: float = 0.99
    pool_tokens: int = 8_000_000
    fan_in: int = 32
    leaf_bins: int = 32_000

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2 or self.leaf_bins < 1:
            raise ValueError(
                "capacity and leaf_bins must be at least 1, and fan_in at least 2"
            )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, the ``offset`` within that
    sequence, and ``row_id``, which distinguishes pieces of duplicate rows. ``ids`` holds little-endian 32-bit token
    IDs. Only documents longer than the capacity are split: the first piece holds the remainder and the others are
    full. Null or empty text produces one piece containing only ``end_id``. Every row is packed, including those with
    null or duplicate IDs. Other columns are ignored, and empty input produces empty output.
    """
    ship_library(docs.sparkSession)
    pack_fn = partial(
        _pack_partition, Path(tokenizer_file).read_text(encoding="utf-8"), packing
    )
    texts = docs.select(
        doc_id(),
        monotonically_increasing_id().alias("row_id"),
        text_or_empty().alias("text"),
    )
    pieces = materialize(texts.mapInArrow(pack_fn, _PIECES_SCHEMA))
    underfull_df = pieces.filter("underfull").withColumnRenamed("sequence_id", "item")
    assignments = _merge_underfull_bins(
        underfull_df.groupBy("item").agg(F.sum("length").alias("length")), packing
    )
    repacked_df = underfull_df.join(assignments, "item").withColumns(
        {"sequence_id": col("bin"), "offset": expr("offset + shift")}
    )
    output_cols = [*pieces.drop("underfull", "row_id").columns, "row_id"]
    return (
        pieces.filter("NOT underfull")
        .select(output_cols)
        .unionByName(repacked_df.select(output_cols))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, keeping piece ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin it fits in. Return item bins, item offsets and bin loads."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_fit_idx = bisect.bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            _, bin_idx = open_bins.pop(best_fit_idx)
        else:
            bin_idx = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_idx, bin_loads[bin_idx]
        bin_loads[bin_idx] += length
        if bin_loads[bin_idx] < capacity:
            bisect.insort(open_bins, (capacity - bin_loads[bin_idx], bin_idx))
    return bins, offsets, np.array(bin_loads, np.int64)


def _pack_partition(
    definition: str, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_bin_id = TaskContext.get().partitionId() << 32
    pieces = (
        _tokenize_and_split(chunk, definition, packing)
        for chunk in iter_chunks(batches)
    )
    for pool in coalesce_batches(
        pieces, packing.pool_tokens, lambda batch: batch["length"].to_numpy().sum()
    ):
        bins, offsets, bin_loads = best_fit_decreasing(
            pool["length"].to_numpy(), packing.capacity
        )
        is_underfull = bin_loads[bins] < packing.full_share * packing.capacity
        for name, values in {
            "sequence_id": next_bin_id + bins,
            "offset": offsets,
            "underfull": is_underfull,
        }.items():
            pool = pool.append_column(name, pa.array(values))
        yield from pool.to_batches()
        next_bin_id += len(bin_loads)


def _tokenize_and_split(
    chunk: pa.RecordBatch, definition: str, packing: PackingConfig
) -> pa.RecordBatch:
    token_ids, offsets = shared_encoder(definition).encode(chunk["text"])
    token_ids = np.insert(token_ids, offsets[1:], packing.end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // packing.capacity)
    doc_indices = lengths_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * packing.capacity
    )
    lengths = np.minimum(ends, packing.capacity)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": build_binary_array(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            ).cast(pa.binary()),
            "row_id": chunk["row_id"].take(doc_indices),
        }
    )


def _merge_underfull_bins(items: DataFrame, packing: PackingConfig) -> DataFrame:
    """Map each underfull bin (``item``, ``length``) to its final ``bin`` and its offset (``shift``) within that bin."""
    with Scratch(items.sparkSession) as scratch:
        items = scratch.table(items)
        num_branches = max(1, math.ceil(items.count() / packing.leaf_bins))
        items = items.withColumn("branch", pmod(xxhash64("item"), lit(num_branches)))
        return materialize(_merge_levels(items, num_branches, packing, scratch))


def _merge_levels(
    items: DataFrame, num_branches: int, packing: PackingConfig, scratch: Scratch
) -> DataFrame:
    assignments = items.groupBy("branch").applyInArrow(
        lambda node: _merge_node(node, num_branches, packing), _MOVES_SCHEMA
    )
    if num_branches == 1:
        return assignments.select("item", "bin", "shift")
    assignments = scratch.table(assignments)
    parent_branch = expr(f"branch DIV {packing.fan_in}").alias("branch")
    promoted_bins = (
        assignments.filter("rises")
        .groupBy(col("bin").alias("item"), parent_branch)
        .agg(F.sum("length").alias("length"))
    )
    parent_assignments = _merge_levels(
        promoted_bins, math.ceil(num_branches / packing.fan_in), packing, scratch
    )
    return assignments.join(
        parent_assignments.toDF("bin", "final_bin", "later_shift"), "bin", "left"
    ).selectExpr(
        "item",
        "coalesce(final_bin, bin) AS bin",
        "shift + coalesce(later_shift, 0) AS shift",
    )


def _merge_node(node: pa.Table, num_branches: int, packing: PackingConfig) -> pa.Table:
    """Pack the items of one of a level's ``num_branches`` nodes. Each merged bin takes the ID of its first item."""
    node = node.sort_by("item")
    item_ids = node["item"].to_numpy()
    bins, shifts, bin_loads = best_fit_decreasing(
        node["length"].to_numpy(), packing.capacity
    )
    bin_ids = np.empty(len(bin_loads), np.int64)
    bin_ids[bins[shifts == 0]] = item_ids[shifts == 0]
    is_promoted = bin_loads < packing.full_share * packing.capacity
    is_promoted[np.argsort(bin_loads, kind="stable")[num_branches + 1 :]] = False
    assignments = {"item": item_ids, "bin": bin_ids[bins], "shift": shifts}
    return pa.table(
        {
            **assignments,
            "length": node["length"],
            "branch": node["branch"],
            "rises": is_promoted[bins],
        }
    )
