"""Select documents that resemble a target corpus using importance resampling (after Xie et al. 2023).

Both corpora are represented by hashed word n-gram counts. The log ratio of the two distributions is a dense array
shipped in the task closure, so counting and scoring shuffle neither texts nor individual features. Seeded Gumbel noise
turns top-k selection into sampling without replacement, and a radix sort ranks the scores.

Weights and scores are integers in thousandths of a nat, so the sample is reproducible on any cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    isnull,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from matchloom.llm.batches import iter_chunks
from matchloom.llm.corpus import doc_id, row_key, select_rows_by_keys, text_or_empty
from matchloom.llm.radix_sort import radix_rank
from matchloom.llm.words import ngram_checksums, split_words, replace_punctuation
from matchloom.workspace import Scratch, materialize, ship_library

UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes word n-grams of length 1 to ``longest`` into ``buckets`` buckets using CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= 1 << 24:
            raise ValueError(
                "longest must be positive, and buckets between 1 and 2 ** 24"
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's bucket and source text index, and each text's word count."""
        words, word_counts = split_words(replace_punctuation(texts))
        checksums, text_indices = ngram_checksums(words, word_counts, self.longest)
        return checksums % self.buckets, text_indices, word_counts


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` (rounded down) of documents with at least ``min_words`` words, using ``seed``."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be between 0 and 100")

    def noise(self) -> Column:
        """Return Gumbel noise derived from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
        digest = sha2(concat(lit(f"{self.seed}:"), text_or_empty("doc_id")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
            1 << 32
        )
        return floor(-UNITS_PER_NAT * ln(-ln(uniform)))


def count_bucket_features(
    docs: DataFrame, features: NgramFeaturizer = NgramFeaturizer()
) -> np.ndarray:
    """Count the features in each hash bucket across the ``text`` column."""
    ship_library(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        partial(_count_partition_features, features), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket, with add-one smoothing."""
    ratios = (
        (target_counts + 1.0)
        * float(raw_counts.sum() + len(raw_counts))
        / ((raw_counts + 1.0) * float(target_counts.sum() + len(target_counts)))
    )
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def kl_divergence(counts: np.ndarray, target_counts: np.ndarray) -> float:
    """Return the Kullback-Leibler divergence KL(target || corpus), in nats, given ``count_bucket_features`` results.

    The reduction from the raw corpus to a sample measures the sample's quality without training a model on it. Counts
    use add-one smoothing, so an empty corpus is treated as a uniform distribution.
    """
    corpus_probs, target_probs = (
        (histogram + 1.0) / float(histogram.sum() + len(histogram))
        for histogram in (counts, target_counts)
    )
    return float(target_probs @ np.log(target_probs / corpus_probs))


def compute_importance_weights(
    docs: DataFrame, gains: np.ndarray, features: NgramFeaturizer = NgramFeaturizer()
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_words``, ``n_features`` and ``weight``.

    ``gains`` holds the per-bucket log ratios, and ``weight`` is their mean over the row's features, rounded down.
    """
    ship_library(docs.sparkSession)
    return docs.select(doc_id(), row_key(), text_or_empty().alias("text")).mapInArrow(
        partial(_compute_partition_weights, features, gains),
        "doc_id long, row_key string, n_words long, n_features long, weight long",
    )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeaturizer = NgramFeaturizer(),
) -> DataFrame:
    """Return the ``compute_importance_weights`` output for ``docs`` against ``target``, plus ``score`` and ``rank``.

    The score is the weight plus noise. Sampled rows are ranked from 1 by descending score; all others have a null
    rank. Ties are broken by ascending id (nulls last), then by row order. A null id gets the same noise as an empty
    one, and duplicate rows are counted and ranked individually. Null or empty text has no features and a weight of 0,
    and long texts are not truncated. An empty target is treated as a uniform distribution. Other columns are ignored,
    and empty input produces empty output.
    """
    gains = compute_log_ratios(
        count_bucket_features(docs, features), count_bucket_features(target, features)
    )
    sort_keys = [-col("score"), isnull("doc_id"), coalesce("doc_id", lit(0))]
    with Scratch(docs.sparkSession) as scratch:
        weighted = compute_importance_weights(docs, gains, features)
        scored = scratch.table(
            weighted.withColumn("score", col("weight") + config.noise())
        )
        is_eligible = col("n_words") >= config.min_words
        sample_size = scored.filter(is_eligible).count() * config.percent // 100
        ranked = radix_rank(scored.filter(is_eligible), sort_keys, "rank", scratch)
        ranked = ranked.withColumn(
            "rank", when(col("rank") <= sample_size, col("rank"))
        )
        return materialize(
            ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
        )


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeaturizer = NgramFeaturizer(),
) -> DataFrame:
    """Return the full rows sampled by ``rank_by_importance``, deduplicated by id and text."""
    return select_rows_by_keys(
        docs,
        rank_by_importance(docs, target, config, features).filter("rank IS NOT NULL"),
    )


def _count_partition_features(
    features: NgramFeaturizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for chunk in iter_chunks(batches):
        counts += np.bincount(features.of(chunk["text"])[0], minlength=features.buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


def _compute_partition_weights(
    features: NgramFeaturizer, gains: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        buckets, text_indices, word_counts = features.of(chunk["text"])
        feature_counts = np.bincount(text_indices, minlength=len(chunk))
        totals = np.bincount(text_indices, gains[buckets], len(chunk)).astype(np.int64)
        columns = [
            chunk["doc_id"],
            chunk["row_key"],
            word_counts,
            feature_counts,
            totals // np.maximum(feature_counts, 1),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "row_key", "n_words", "n_features", "weight"]
        )
