"""Exact substring deduplication using a distributed sparse suffix array (based on Lee et al. 2022).

Only anchored suffixes with a duplicated prefix are sorted, which misses no duplicates (see ``suffix_anchors``).
Suffixes are range-partitioned into buckets by prefix, and each bucket is sorted with multikey quicksort. Partition
boundaries can fall between equal prefixes, so a passage shared by a third of the corpus is spread over many buckets.
Suffixes at bucket boundaries are then compared on a longer prefix. Those that still match across a boundary are sorted
again, until the prefix covers the whole window. Comparisons within a bucket use raw bytes; prefixes across buckets and
whole texts are compared by SHA-256.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchloom.llm.batches import iter_chunks
from matchloom.llm.corpus import (
    doc_id,
    with_node_ids,
    deduplicate_by_digest,
    row_key,
    text_or_empty,
)
from matchloom.llm.suffix_anchors import (
    RUN_LIST_TYPE,
    RANGE_LIST_TYPE,
    find_runs,
    shared_prefix_length,
)
from matchloom.llm.suffix_buckets import RUNS_SCHEMA, cut_runs, sort_bucket
from matchloom.operators.keys import union_all
from matchloom.operators.skew import (
    bloom_prefilter,
    split_by_bloom_filter,
    allow_skew_join,
)
from matchloom.workspace import (
    Scratch,
    materialize,
    release_shuffles,
    ship_library,
    get_shuffle_partitions,
)

MIN_LENGTH = 16
MAX_STRIDE = 256
REFINEMENT_FACTOR = 16

# Target bytes of suffixes per bucket, which is sorted in memory. Buckets shrink to as little as 1/50 of this size
# when tasks would otherwise be idle.
BUCKET_BYTES = 16 << 20

_KEY_HASH_SQL = "xxhash64(row_key)"

_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also occurs elsewhere in the
    input, including in the same document. A range may split a multi-byte character, so ``kept`` is binary. Null text
    is treated as empty, texts shorter than ``length`` are unchanged, and long texts are not truncated. Rows with null
    or duplicate ids are treated as ordinary documents, so duplicate rows count as repeats of each other. Other columns
    are ignored, and empty input produces empty output.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        doc_id(), row_key(), text_or_empty().cast("binary").alias("text")
    )
    stride = min(MAX_STRIDE, 1 << (2 * length // 3).bit_length() - 1)
    with Scratch(spark) as scratch:
        sketches = scratch.table(_build_sketches(texts, length, stride))
        candidates = scratch.table(_select_candidate_runs(sketches))
        release_shuffles(spark)
        runs = scratch.table(
            bloom_prefilter(texts, candidates, _KEY_HASH_SQL, candidates.count())
            .join(candidates, "row_key")
            .dropDuplicates(["row_key"])
            .select("text_id", "text", "runs")
            .mapInArrow(partial(cut_runs, length), from_arrow_schema(RUNS_SCHEMA))
        )
        release_shuffles(spark)
        repeated_ranges = _find_repeated_ranges(
            runs, length, stride, max(1, bucket_bytes // length), scratch
        )
        repeated_spans = materialize(
            _collect_spans_by_row(sketches, repeated_ranges, length)
        )
    release_shuffles(spark)
    return _remove_repeated_spans(texts, repeated_spans)


def _build_sketches(texts: DataFrame, length: int, stride: int) -> DataFrame:
    eligible_texts = texts.select(
        "row_key",
        unhex(sha2("text", 256)).alias("digest"),
        F.length("text").alias("size"),
        "text",
    ).where(col("size") >= length)
    schema = f"row_key string, digest binary, size int, runs {RUN_LIST_TYPE}, periodic {RANGE_LIST_TYPE}"
    return with_node_ids(
        eligible_texts.mapInArrow(partial(find_runs, length, stride), schema)
    )


def _select_candidate_runs(sketches: DataFrame) -> DataFrame:
    """Return ``text_id``, ``row_key`` and the candidate ``runs`` to sort.

    Exact duplicate texts are removed in full, so only one representative of each is needed.
    """
    runs = deduplicate_by_digest(sketches, "runs").select("node", inline("runs"))
    duplicate_hashes = (
        runs.groupBy("lead_hash").count().where("count > 1").select("lead_hash")
    )
    return (
        runs.join(allow_skew_join(duplicate_hashes), "lead_hash", "left_semi")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("start", "windows", "offset"))).alias("runs")
        )
        .join(sketches.select("node", "row_key"), "node")
        .withColumnRenamed("node", "text_id")
    )


def _find_repeated_ranges(
    runs: DataFrame, length: int, stride: int, bucket_rows: int, scratch: Scratch
) -> DataFrame:
    """Return ``text_id``, ``start`` and the number of ``windows`` for each repeated byte range."""

    def prefix(stride: int) -> Column:
        return substring(
            "context", col("offset") + 1, shared_prefix_length(length, stride)
        )

    num_partitions = get_shuffle_partitions(runs.sparkSession)
    confirmed, pending = [runs.where("offset IS NULL")], runs.where(
        "offset IS NOT NULL"
    )
    while stride > 1 and (count := pending.count()):
        num_buckets = max(
            math.ceil(count / bucket_rows),
            min(num_partitions, math.ceil(50 * count / bucket_rows)),
        )
        next_stride = max(1, stride // REFINEMENT_FACTOR)
        sort_results = scratch.table(
            pending.repartitionByRange(num_buckets, prefix(stride), "text_id", "start")
            .mapInArrow(
                partial(sort_bucket, length, stride, next_stride),
                from_arrow_schema(RUNS_SCHEMA),
            )
            .withColumns(
                {
                    "bucket": spark_partition_id(),
                    "lead": unhex(sha2(prefix(next_stride), 256)),
                }
            )
        )
        confirmed.append(sort_results.where("offset IS NULL"))
        boundary_runs = sort_results.where("offset IS NOT NULL")
        cross_bucket = (
            boundary_runs.groupBy("lead")
            .agg(expr("min(bucket) < max(bucket) AS crosses"))
            .where("crosses")
        )
        pending = scratch.table(
            boundary_runs.join(
                allow_skew_join(cross_bucket), "lead", "left_semi"
            ).select(RUNS_SCHEMA.names)
        )
        stride = next_stride
    # At stride 1 the prefix is the whole window, so any run that still matches across buckets is a duplicate.
    return union_all(
        df.select("text_id", "start", "windows") for df in [*confirmed, pending]
    )


def _collect_spans_by_row(
    sketches: DataFrame, repeated_ranges: DataFrame, length: int
) -> DataFrame:
    """Return each ``row_key`` with its repeated ``spans``, which are sorted but may overlap."""
    duplicate_digests = (
        sketches.groupBy("digest").count().where("count > 1").select("digest")
    )
    full_spans = sketches.join(
        allow_skew_join(duplicate_digests), "digest", "left_semi"
    ).selectExpr("row_key", "0 AS start", "size AS end")
    partial_spans = repeated_ranges.join(
        sketches, col("text_id") == col("node")
    ).selectExpr("row_key", "start", f"start + windows + {length - 1} AS end")
    periodic_spans = sketches.select("row_key", inline("periodic"))
    spans = sort_array(collect_set(struct("start", "end")))
    return (
        union_all([full_spans, partial_spans, periodic_spans])
        .groupBy("row_key")
        .agg(spans.alias("spans"))
    )


def _remove_repeated_spans(texts: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    """Remove ``repeated_spans`` from the texts. Rows ruled out by the Bloom filter skip the shuffle and the Python UDF."""
    candidates, unchanged = split_by_bloom_filter(
        texts, repeated_spans, _KEY_HASH_SQL, repeated_spans.count()
    )
    cleaned = candidates.join(repeated_spans, "row_key", "left").mapInArrow(
        _remove_partition_spans, from_arrow_schema(_CLEANED_SCHEMA)
    )
    return cleaned.union(
        unchanged.select(
            "doc_id",
            F.length("text"),
            array().cast(cleaned.schema["removed"].dataType),
            "text",
        )
    )


def _remove_partition_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = []
        for row in chunk.to_pylist():
            text, removed = row["text"], _merge_spans(row["spans"] or [])
            kept_ranges = zip(
                [0, *(span["end"] for span in removed)],
                [*(span["start"] for span in removed), len(text)],
            )
            kept_bytes = b"".join(text[start:end] for start, end in kept_ranges)
            rows.append(
                {
                    "doc_id": row["doc_id"],
                    "n_bytes": len(text),
                    "removed": removed,
                    "kept": kept_bytes,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _CLEANED_SCHEMA)


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged
