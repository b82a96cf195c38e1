import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.llm.queries import repeated_passages
from matchloom.llm.suffix_anchors import find_runs
from matchloom.llm.suffix_buckets import multikey_quicksort
from matchloom.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import documents, generate_text, records, canonicalize_rows


def reference_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, *_), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        removed_spans = [
            {"start": start, "end": end}
            for start, end in itertools.batched(boundaries, 2)
        ]
        results.append(
            (
                doc_id,
                len(text),
                removed_spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**63, 2**64 - 1]), min_size=4, max_size=4),
        max_size=60,
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 4)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(rows)


def compute_sketches(texts: list[bytes], length: int, stride: int) -> list[dict]:
    batch = pa.record_batch({"number": range(len(texts)), "text": texts})
    return pa.Table.from_batches(find_runs(length, stride, [batch])).to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.tuples(st.text("ab", max_size=5), st.integers(1, 50)), max_size=4),
        min_size=1,
        max_size=3,
    )
)
def test_collapsing_periodic_text_covers_all_windows_without_false_duplicates(
    text_specs,
):
    texts = [
        "".join(unit * repeats for unit, repeats in spec).ljust(32, "a")
        for spec in text_specs
    ]
    for text, sketch in zip(
        texts, compute_sketches([text.encode() for text in texts], 32, 16), strict=True
    ):
        windows = [text[start : start + 32] for start in range(len(text) - 31)]
        anchored = {
            window
            for run in sketch["runs"]
            for window in windows[run["start"] :][: run["windows"]]
        }
        periodic = {
            window
            for span in sketch["periodic"]
            for window in windows[span["start"] : span["end"] - 31]
        }
        assert anchored == set(windows)
        assert all(windows.count(window) > 1 for window in periodic)
        assert all(span["end"] <= len(text) for span in sketch["periodic"])


@pytest.mark.parametrize("unit", [" ", "é", "la ", "-=-=-+"])
def test_long_periodic_text_produces_few_runs(unit):
    (sketch,) = compute_sketches([unit.encode() * 500_000], 400, 256)
    assert len(sketch["runs"]) + len(sketch["periodic"]) < 500


def test_periodic_text_dedup_is_byte_exact_across_documents(spark):
    texts = [
        f"<{'ab' * 40_000}>",
        f"[{'ba' * 200}]",
        f"({'ab' * 199}a)",
        "c" * 400,
        "d" * 401,
        f"{'e' * 399}-" * 2,
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeated_passages(documents(spark, rows, partitions=1))
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(
        reference_suffix_dedup(rows, 400)
    )


def test_dedup_matches_brute_force_reference(spark, rows):
    assert canonicalize_rows(
        records(remove_repeated_passages(documents(spark, rows)))
    ) == canonicalize_rows(reference_suffix_dedup(rows, 400))


def test_duplicate_must_reach_min_length_within_one_document(spark):
    shared, too_short, split, doubled = (
        generate_text(seed, 100)[:400] for seed in range(4)
    )
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"<{too_short[1:]}>",
        f"[{too_short[1:]}]",
        split,
        split[:200],
        split[200:],
        f"{doubled}|{doubled}",
    ]
    result_df = remove_repeated_passages(
        documents(spark, enumerate(texts), partitions=1)
    )
    deduped_texts = [
        row["kept"].decode() for row in records(result_df.orderBy("doc_id"))
    ]
    assert deduped_texts == ["<>", "[]", *texts[2:7], "|"]


@pytest.mark.parametrize(
    "length, bucket_bytes", [(16, 3_000), (37, 1 << 20), (60, 2_000), (400, 12_000)]
)
def test_frequent_passages_in_varying_contexts_are_deduplicated_across_buckets(
    spark, without_broadcast, length, bucket_bytes
):
    rng = random.Random(length)

    def random_text(size: int) -> str:
        return "".join(rng.choices("ab", k=size))

    passages = [
        random_text(length - 9),
        random_text(length - 4),
        random_text(length + 5),
        "ab" * (length // 2 - 2),
        "é" * length,
    ]
    texts = [
        random_text(rng.randrange(30))
        + rng.choice(passages)
        + random_text(rng.randrange(30))
        for _ in range(90)
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeated_passages(documents(spark, rows), length, bucket_bytes)
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(
        reference_suffix_dedup(rows, length)
    )


def test_rejects_length_below_minimum(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), length=8)


def test_query_measures_passage_length_in_bytes_not_words(spark, folder_of):
    passages = {n_words: generate_text(n_words, n_words) for n_words in range(51, 71)}
    rows = [
        (
            100 * copy + n_words,
            f"{generate_text(1_000 * copy + n_words, 90)}{copy}{passage}{copy}{generate_text(-n_words * copy - 500, 90)}",
        )
        for n_words, passage in passages.items()
        for copy in (1, 2)
    ] + [(doc_id, generate_text(5_000 + doc_id, 200)) for doc_id in range(20)]
    result_df = repeated_passages(spark, folder_of(rows))
    bigint_dtypes = [
        (name, "bigint") for name in ("doc_id", "n_bytes", "n_removed", "n_spans")
    ]
    assert result_df.dtypes == [*bigint_dtypes, ("kept_sha256", "string")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, kept_bytes in reference_suffix_dedup(rows, 400)
    ]
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(expected)
    long_passage_keys = {
        n_words for n_words, passage in passages.items() if len(passage) >= 400
    }
    assert 0 < len(long_passage_keys) < len(passages)
    assert {row[0] for row in expected if row[2]} == {
        100 * copy + n_words for n_words in long_passage_keys for copy in (1, 2)
    }
