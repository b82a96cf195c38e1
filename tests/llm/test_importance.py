import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from matchloom.llm.importance import (
    SamplingConfig,
    NgramFeaturizer,
    count_bucket_features,
    kl_divergence,
    rank_by_importance,
    resample,
)
from matchloom.llm.queries import importance_ranks
from matchloom.llm.radix_sort import radix_rank
from matchloom.llm.words import ngram_checksums, split_words, replace_punctuation
from matchloom.workspace import Scratch, create_report_df
from tests.llm.support import (
    ascii_lower,
    documents,
    generate_text,
    records,
    canonicalize_rows,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def checksums_of(text: str | None, max_n: int = 2) -> list[int]:
    words = reference_tokenize(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) for ngram in ngrams]


def reference_ranks(rows: list[tuple], targets: list[str | None]) -> list[tuple]:
    buckets = [[checksum % 10_000 for checksum in checksums_of(row[1])] for row in rows]
    raw_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(
        checksum % 10_000 for text in targets for checksum in checksums_of(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    scored = []
    for (doc_id, *_), doc_buckets in zip(rows, buckets):
        weight = (
            sum(log_ratios[bucket] for bucket in doc_buckets) // len(doc_buckets)
            if doc_buckets
            else 0
        )
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append((doc_id, len(doc_buckets), weight, weight + gumbel_noise))
    eligible = [
        index for index, row in enumerate(rows) if len(reference_tokenize(row[1])) >= 20
    ]
    eligible.sort(
        key=lambda index: (
            -scored[index][3],
            rows[index][0] is None,
            rows[index][0] or 0,
        )
    )
    ranks = {
        index: rank
        for rank, index in enumerate(eligible[: len(eligible) * 25 // 100], start=1)
    }
    return [(*row, ranks.get(index)) for index, row in enumerate(scored)]


@given(st.lists(st.text(), min_size=1, max_size=5), st.integers(1, 4))
def test_incremental_checksums_match_crc32_of_joined_ngrams(texts, max_n):
    checksums, doc_indices = ngram_checksums(
        *split_words(replace_punctuation(pa.array(texts))), max_n
    )
    assert [
        checksums[doc_indices == index].tolist() for index in range(len(texts))
    ] == [checksums_of(text, max_n) for text in texts]


@pytest.mark.parametrize(
    "values, digit_bits",
    [(range(-20, 20), 4), ((-(2**63), -1, 0, 2**63 - 1), 16), ((5,), 3)],
    ids=["digits across keys", "whole range", "all equal"],
)
def test_radix_sort_is_stable_and_matches_comparison_sort(spark, values, digit_bits):
    rng = random.Random(0)
    rows = [
        (position, rng.choice(values), rng.choice(values[:3]) % 5)
        for position in range(300)
    ]
    df = create_report_df(spark, rows, "position long, row long, digit long")
    with Scratch(spark) as scratch:
        ranked_df = radix_rank(
            df, [col("row"), col("digit")], "rank", scratch, digit_bits, block_rows=37
        )
        actual = sorted(map(tuple, ranked_df.collect()), key=lambda row: row[-1])
    assert actual == [
        (*row, rank)
        for rank, row in enumerate(sorted(rows, key=lambda row: row[1:]), start=1)
    ]


def test_ranks_match_reference_implementation(spark, rows):
    targets = [generate_text(7, 300), None, "", "ONE, two"] if rows else []
    ranked_df = rank_by_importance(
        documents(spark, rows), documents(spark, enumerate(targets))
    )
    assert canonicalize_rows(records(ranked_df.select(COLUMNS))) == canonicalize_rows(
        reference_ranks(rows, targets)
    )


def test_query_uses_benchmark_as_target(spark, data_root, sample_rows):
    result_df = importance_ranks(spark, str(data_root / "sf0.001"))
    targets = pq.read_table(data_root / "sf0.001" / "benchmark.parquet")[
        "text"
    ].to_pylist()
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert canonicalize_rows(records(result_df)) == canonicalize_rows(
        reference_ranks(sample_rows, targets)
    )


def test_resample_favours_documents_similar_to_target_and_preserves_schema(spark):
    similar_rows = [
        (doc_id, generate_text(doc_id, 60, vocabulary=12)) for doc_id in range(20)
    ]
    docs_df = documents(
        spark,
        similar_rows
        + [(doc_id, generate_text(doc_id, 60)) for doc_id in range(20, 400)],
    )
    sampled_df = resample(
        docs_df,
        documents(spark, [(0, generate_text(-1, 20_000, vocabulary=12))]),
        SamplingConfig(percent=5),
    )
    ids = [row["doc_id"] for row in records(sampled_df)]
    assert sampled_df.dtypes == docs_df.dtypes and len(ids) == 20
    assert sum(doc_id < 20 for doc_id in ids) >= 10


def test_kl_divergence_uses_smoothed_distributions():
    assert kl_divergence(np.array([0, 0]), np.array([2, 0])) == pytest.approx(
        0.75 * math.log(1.5) + 0.25 * math.log(0.5)
    )
    assert kl_divergence(np.array([5, 1]), np.array([2, 0])) == 0


def test_resample_reduces_kl_divergence_from_target(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 60)
                if doc_id % 20
                else generate_text(doc_id, 60, vocabulary=4)
            ),
        )
        for doc_id in range(400)
    ]
    docs_df = documents(spark, rows)
    target_df = documents(spark, [(0, generate_text(-1, 5_000, vocabulary=4))])
    featurizer = NgramFeaturizer(buckets=500)
    raw_counts, sampled_counts, target_counts = (
        count_bucket_features(df, featurizer)
        for df in (
            docs_df,
            resample(docs_df, target_df, SamplingConfig(percent=5), featurizer),
            target_df,
        )
    )
    assert (
        kl_divergence(sampled_counts, target_counts)
        < kl_divergence(raw_counts, target_counts) / 2
    )
