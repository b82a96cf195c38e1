import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from matchloom.llm import signature_tree, tile_tree
from matchloom.llm.jaccard_blocks import SimilarityConfig
from matchloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from matchloom.llm.jaccard_tiles import TileSearch
from matchloom.llm.signature_tree import SetCollection
from tests.llm.support import (
    ascii_lower,
    documents,
    generate_text,
    records,
    canonicalize_rows,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in itertools.combinations(range(len(sets)), 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap >= percent * len(sets[left] | sets[right])
    ]


def reference_jaccard_join(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected join rows and the retained ID of each connected component, computed by brute force."""
    sets = [shingles(text, similarity.width) for _, text, *_ in rows]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in similar_pairs(sets, similarity.percent):
        degrees[left] += 1
        degrees[right] += 1
        components[left] |= components[right]
        for member in components[left]:
            components[member] = components[left]
    labels = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    joined = [
        (row[0], len(shingle_set), label, degree)
        for row, shingle_set, label, degree in zip(rows, sets, labels, degrees)
    ]
    return joined, [
        (label,)
        for index, label in enumerate(labels)
        if index == min(components[index])
    ]


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate edited copies above and below the threshold, a chain of overlapping texts, and texts sharing a prefix."""
    rng, texts = random.Random(seed), []
    for text_seed, (num_words, num_copies) in enumerate(
        [(100, 120), (30, 25), (12, 20), (400, 10)]
    ):
        for _ in range(num_copies):
            words = generate_text(text_seed, num_words).split()[rng.randrange(3) :]
            for _ in range(rng.randrange(2 + num_words // 50)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    chain_words = generate_text(20, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(21, 60)} {generate_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(40)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def make_set_collection(sets: list[set]) -> SetCollection:
    return SetCollection(
        np.array([token for token_set in sets for token in sorted(token_set)]),
        np.array(list(map(len, sets))),
    )


def to_sorted_pairs(batches) -> list[tuple[int, int]]:
    return sorted(
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )


@pytest.mark.parametrize("bits", [1, signature_tree.MAX_BITMAP_BITS])
@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 90), st.integers(1, 150)), min_size=2, max_size=40
    ),
    st.integers(10, 100),
)
def test_traversal_finds_each_similar_pair_once_despite_bitmap_collisions(
    bits, token_ranges, percent
):
    sets = [set(range(start, start + size)) for start, size in token_ranges]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(signature_tree, "MAX_BITMAP_BITS", bits)
        collection = make_set_collection(sets)
        members = np.arange(len(sets))
    expected = similar_pairs(sets, percent)
    assert to_sorted_pairs(collection.links(members, None, percent)) == expected
    assert to_sorted_pairs(collection.links(members[::2], members[1::2], percent)) == [
        p for p in expected if sum(p) % 2
    ]


def test_traversal_prunes_sets_sharing_only_boilerplate():
    sets = [
        set(range(50)) | set(range(100 * (1 + index // 2), 100 * (1 + index // 2) + 40))
        for index in range(200)
    ]
    candidates = to_sorted_pairs(
        make_set_collection(sets).candidates(np.arange(200), None, 80)
    )
    assert candidates == [(index, index + 1) for index in range(0, 200, 2)]


def test_join_matches_brute_force(spark, rows):
    assert canonicalize_rows(
        records(jaccard_join(documents(spark, rows)))
    ) == canonicalize_rows(reference_jaccard_join(rows)[0])


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 15).split()
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:14]).upper()),
        (3, "a  B"),
        (4, "A\nb"),
        (5, "a b c"),
    ]
    actual = sorted(jaccard_join(documents(spark, rows)).collect())
    assert actual == [
        (1, 8, 1, 1),
        (2, 10, 1, 1),
        (3, 1, 3, 1),
        (4, 1, 3, 1),
        (5, 1, 5, 0),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, percent=55)]
)
def test_counts_edges_once_across_blocks_and_tiles(
    spark, without_broadcast, similarity
):
    rows = make_near_duplicates(1)
    result_df = jaccard_join(
        documents(spark, rows, partitions=8), similarity, tile_shingles=8_000
    )
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(
        reference_jaccard_join(rows, similarity)[0]
    )


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Spy on ``TileSearch._traverse`` and record how many sets each call sends to tasks."""
    original_traverse = TileSearch._traverse
    set_counts = []

    def spy_traverse(self, members, tile, partners):
        set_counts.append(
            members.withColumn("tile", tile).select(explode(partners)).count()
        )
        return original_traverse(self, members, tile, partners)

    monkeypatch.setattr(TileSearch, "_traverse", spy_traverse)
    return set_counts


def test_documents_sharing_only_a_template_are_not_compared(spark, meetings):
    template = generate_text(0, 200)
    rows = [
        (doc_id, f"{template} {generate_text(1 + doc_id, 35)}") for doc_id in range(600)
    ]
    assert drop_near_duplicates(
        documents(spark, rows), tile_shingles=8_000
    ).count() == len(rows)
    assert sum(meetings) == 0


def test_only_tiles_with_short_templated_documents_are_compared_with_other_tiles(
    spark, meetings, monkeypatch
):
    monkeypatch.setattr(tile_tree, "FAN_OUT", 4)
    template = generate_text(0, 200)
    suffix_lengths = [2, 9, 17, *[27, 31, 36, 44, 60] * 100]
    texts = [
        f"{template} {generate_text(1 + index, num_words)}"
        for index, num_words in enumerate(suffix_lengths)
    ]
    rows = list(enumerate(texts + [f"{text} too" for text in texts[3::3]]))
    result_df = jaccard_join(documents(spark, rows), tile_shingles=8_000)
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(
        reference_jaccard_join(rows)[0]
    )
    assert sum(meetings) <= 6 * len(rows)


def test_counts_clique_edges_without_pairwise_tile_comparisons(spark, meetings):
    rows = [
        (doc_id, f"{generate_text(0, 60)} page {doc_id}") for doc_id in range(1_500)
    ]
    result_df = jaccard_join(documents(spark, rows), tile_shingles=15_000)
    assert result_df.select("component_id", "n_links").distinct().collect() == [
        (0, 1_499)
    ]
    assert sum(meetings) <= 3 * len(rows)


def test_counts_edge_once_when_clique_members_also_share_a_small_block(spark):
    notices = [generate_text(seed, 12) for seed in range(1, 9)]
    clique_texts = [
        f"{generate_text(0, 200)} {notice} page{i}"
        for notice in [*notices, *[""] * 40]
        for i in range(2)
    ]
    rows = list(
        enumerate(
            [*notices, *(f"{text}.{index}" for index, text in enumerate(clique_texts))]
        )
    )
    result_df = jaccard_join(
        documents(spark, rows, partitions=1).sortWithinPartitions("doc_id"),
        tile_shingles=8_000,
    )
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(
        reference_jaccard_join(rows)[0]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert canonicalize_rows(records(deduped_df.select("doc_id"))) == canonicalize_rows(
        reference_jaccard_join(rows)[1]
    )


def test_skipping_tiles_of_large_component_preserves_connectivity(spark):
    rows = make_near_duplicates(2)
    deduped_df = drop_near_duplicates(documents(spark, rows), tile_shingles=2_000)
    assert canonicalize_rows(records(deduped_df.select("doc_id"))) == canonicalize_rows(
        reference_jaccard_join(rows)[1]
    )
