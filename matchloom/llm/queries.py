"""Queries that run each corpus operator on a full table with default settings and return an easily audited report.

Each query takes a SparkSession and the directory containing ``documents.parquet``, ``pages.parquet`` and
``benchmark.parquet``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from matchloom.llm import pii_candidates, quality, secret_scan, warc_archive
from matchloom.llm.corpus import doc_id, text_or_empty
from matchloom.llm.exact_dedup import find_exact_duplicates
from matchloom.llm.importance import rank_by_importance
from matchloom.llm.jaccard_join import jaccard_join
from matchloom.llm.manifest import proof_digest, write_manifest
from matchloom.llm.mixing import MixConfig, plan_mix
from matchloom.llm.packing import pack_documents
from matchloom.llm.pii import detect_pii, fit_pii_model
from matchloom.llm.pii_examples import generate_synthetic_examples, sample_passages
from matchloom.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from matchloom.llm.suffix_dedup import remove_repeated_passages
from matchloom.llm.text_scores import in_fold, score_texts
from matchloom.llm.warc_records import base32_sha1, extract_header_field, split_records
from matchloom.workspace import materialize, create_scratch_folder, spread

NUM_SHARDS = 16

# Source weights cycle through 1, 2, 3 in source order.
DEFAULT_MIX_CONFIG = MixConfig(
    lambda sources: [1 + index % 3 for index in range(len(sources))],
    volume=1.0,
    max_copies=3,
)


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the byte-level BPE tokenizer path in ``folder``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, including repeated copies."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = plan_mix(_read_documents(spark, data_dir), DEFAULT_MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned with one additional shard."""
    text_bytes = text_or_empty().cast("binary")
    manifest_df = _read_documents(spark, data_dir).select(
        doc_id(),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(manifest_df).withColumn("law", lit("key")),
        "doc_id",
        uniform_shard_weights(NUM_SHARDS),
    )
    return sharded_df.withColumn(
        "grown_shard",
        shard_for_key(col("doc_id"), uniform_shard_weights(NUM_SHARDS + 1)),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document, ordered by start offset."""
    kinds = [*secret_scan.PATTERNS, secret_scan.RANDOM_KIND]
    findings_df = secret_scan.scan_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        findings_df, list(secret_scan.PATTERNS), kinds, ("start", "rank")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and current policies."""
    return quality.apply_policy(_materialize_quality_metrics(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional documents and words each quality policy would keep if one of its rules were waived."""
    return quality.compute_rule_ablations(_materialize_quality_metrics(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 2048-token sequences."""
    return build_piece_report(
        pack_documents(_read_documents(spark, data_dir), resolve_tokenizer_path())
    )


def build_piece_report(pieces_df: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is dropped when every repeated 400-byte substring is removed."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII detected in each document, ordered by kind."""
    docs = _read_documents(spark, data_dir)
    findings_df = detect_pii(
        docs,
        fit_pii_model(
            generate_synthetic_examples(spark, passages=sample_passages(docs))
        ),
    )
    return _build_span_report(
        findings_df,
        list(pii_candidates.STRICT_PATTERNS),
        pii_candidates.PII_KINDS,
        ("rank", "start"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and summarise each record.

    Revisit records have no payload, so their size and digest are taken from their headers.
    """
    path = create_scratch_folder(spark, "archive").path
    warc_archive.write_archive(
        warc_archive.archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet")),
        path,
    )
    warc_header = col("warc_header")
    payload = col("payload")
    is_revisit = extract_header_field(warc_header, "WARC-Type") == "revisit"
    declared_size = extract_header_field(col("http_header"), "Content-Length").cast(
        "long"
    )
    declared_digest = substring_index(
        extract_header_field(warc_header, "WARC-Payload-Digest"), ":", -1
    )
    return split_records(warc_archive.read_records(spark, path)).select(
        extract_header_field(warc_header, warc_archive.PAGE_ID)
        .cast("long")
        .alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(length(payload))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(base32_sha1(payload))
        .alias("payload_digest"),
        extract_header_field(warc_header, "WARC-Type").alias("record_type"),
        extract_header_field(warc_header, warc_archive.REFERS_TO_PAGE_ID)
        .cast("long")
        .alias("refers_to"),
    )


def build_manifest_report(originals_df: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Write a manifest of ``originals_df`` and verify each row of ``copies_df`` against it."""
    manifest = write_manifest(
        originals_df, create_scratch_folder(originals_df.sparkSession, "manifest").path
    )
    proof_sha256 = proof_digest(col("proof")).alias("proof_sha256")
    return manifest.verify(copies_df).select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance relative to the benchmark, and its rank if it is in the sampled 25%."""
    ranked_df = rank_by_importance(
        _read_documents(spark, data_dir),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under language models trained with one of seven folds held out."""
    return score_texts(_read_documents(spark, data_dir), held_out=in_fold(2, 7))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        quality.compute_quality_metrics(_read_documents(spark, data_dir))
    )


def _build_span_report(
    findings_df: DataFrame,
    counted_kinds: Sequence[str],
    kinds: Sequence[str],
    sort_keys: Sequence[str],
) -> DataFrame:
    """Return per-kind counts and a digest of the pattern matches, and all spans formatted as ``kind:start:end``.

    Spans are ordered by ``sort_keys``: ``start`` is the span's offset and ``rank`` is its kind's position in ``kinds``.
    """

    def to_sortable_struct(span: Column) -> Column:
        sort_columns = {
            "start": span["start"],
            "rank": array_position(lit(list(kinds)), span["kind"]),
        }
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(sort_columns[name].alias(name) for name in sort_keys),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_struct))["label"], ","
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("matches", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings_df.select(
        "doc_id",
        *map(count_matches, counted_kinds),
        sha2(format_spans(col("matches")), 256).alias("base_sha256"),
        format_spans(concat("matches", "discoveries")).alias("spans"),
    )
