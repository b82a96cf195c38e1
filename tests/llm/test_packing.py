import math
import os
import random
import zlib
from collections import defaultdict
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchloom.llm.packing import (
    PackingConfig,
    _merge_node,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from matchloom.llm.queries import packed_pieces, resolve_tokenizer_path
from matchloom.llm.tokens import CachedWordEncoder
from tests.llm.support import documents, generate_text, records, canonicalize_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "the",
    "'s",
    "é",
    "1",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Tokenizer, CachedWordEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), CachedWordEncoder(tokenizer_json)


def expected_pieces(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def validate_and_build_sequences(pieces: list[dict], capacity: int) -> dict[int, bytes]:
    """Return each sequence's token IDs, asserting that its pieces are contiguous and fit within the capacity."""
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert 4 * piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += piece["ids"]
    assert all(len(ids) <= 4 * capacity for ids in sequences.values())
    return sequences


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_best_fit_selects_tightest_bin():
    bins, offsets, bin_loads = best_fit_decreasing(np.array([1, 7, 4, 4, 3]), 9)
    assert (bins.tolist(), offsets.tolist(), bin_loads.tolist()) == (
        [1, 0, 1, 1, 2],
        [8, 0, 0, 4, 0],
        [7, 9, 3],
    )


def reference_best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for length in sorted(lengths, reverse=True):
        if feasible_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(feasible_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.integers(1, 98) | st.integers(51, 75), min_size=1, max_size=30),
        min_size=2,
        max_size=6,
    )
)
def test_promoting_only_emptiest_bins_preserves_sequence_count(leaves):
    def count_sequences(merge_fn) -> int:
        nodes, num_finalized = leaves, 0
        while len(nodes) > 1:
            results = [
                merge_fn(lengths, len(nodes)) if lengths else (0, [])
                for lengths in nodes
            ]
            num_finalized += sum(
                num_bins - len(promoted) for num_bins, promoted in results
            )
            nodes = [
                [load for _, promoted in pair for load in promoted]
                for pair in batched(results, 2)
            ]
        return num_finalized + len(reference_best_fit(nodes[0], 100))

    def promote_all_underfull(
        lengths: list[int], _num_branches: int
    ) -> tuple[int, list[int]]:
        bin_loads = list(map(sum, reference_best_fit(lengths, 100)))
        return len(bin_loads), [load for load in bin_loads if load < 99]

    def promote_emptiest(
        lengths: list[int], num_branches: int
    ) -> tuple[int, list[int]]:
        node = pa.table(
            {
                "item": range(len(lengths)),
                "length": lengths,
                "branch": [0] * len(lengths),
            }
        )
        bins = (
            _merge_node(node, num_branches, PackingConfig(100))
            .group_by(["bin", "rises"])
            .aggregate([("length", "sum")])
        )
        return len(bins), bins.filter(bins["rises"])["length_sum"].to_pylist()

    assert count_sequences(promote_emptiest) == count_sequences(promote_all_underfull)


def test_packed_pieces_matches_reference_best_fit(
    spark, tokenizer, sample_rows, folder_of
):
    result_df = packed_pieces(spark, folder_of(sample_rows, partitions=1))
    bigint_cols = ("start", "length", "ids_crc32", "sequence_id", "offset", "row_id")
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("piece", "int"),
        *((name, "bigint") for name in bigint_cols),
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer, sample_rows, 2048)
    ]
    assert canonicalize_rows(
        tuple(row.values())[:5] for row in records(result_df)
    ) == canonicalize_rows(expected)
    sequence_lengths = sorted(
        length for _, length in result_df.groupBy("sequence_id").sum("length").collect()
    )
    assert sequence_lengths == sorted(
        map(sum, reference_best_fit([piece[3] for piece in expected], 2048))
    )


def test_all_tokens_are_packed_exactly_once(spark, tokenizer, rows):
    packed_df = pack_documents(documents(spark, rows), resolve_tokenizer_path())
    pieces = records(packed_df)
    assert canonicalize_rows(
        list(piece.values())[:5] for piece in pieces
    ) == canonicalize_rows(expected_pieces(tokenizer, rows, 2048))
    assert len({(piece["row_id"], piece["piece"]) for piece in pieces}) == len(pieces)
    sequences = validate_and_build_sequences(pieces, 2048)
    assert len(sequences) <= math.ceil(
        1.02 * sum(piece["length"] for piece in pieces) / 2048
    )
    assert {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    } == sequences


def test_splits_only_documents_exceeding_capacity(spark):
    docs = documents(spark, [(size, " a" * (size - 1)) for size in (7, 8, 9, 16)])
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(), PackingConfig(capacity=8)
    )
    actual = sorted(pieces_df.select("doc_id", "piece", "start", "length").collect())
    assert actual == [
        (7, 0, 0, 7),
        (8, 0, 0, 8),
        (9, 0, 0, 1),
        (9, 1, 1, 8),
        (16, 0, 0, 8),
        (16, 1, 8, 8),
    ]


def test_merges_underfull_bins_across_partitions_and_tree_levels(spark, tokenizer):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(doc_id, rng.randrange(4))) for doc_id in range(40)]
    config = PackingConfig(capacity=1_000, fan_in=2, leaf_bins=2)
    pieces = records(
        pack_documents(
            documents(spark, rows, partitions=12), resolve_tokenizer_path(), config
        )
    )
    assert canonicalize_rows(
        list(piece.values())[:5] for piece in pieces
    ) == canonicalize_rows(expected_pieces(tokenizer, rows, 1_000))
    assert len(validate_and_build_sequences(pieces, 1_000)) == 1
