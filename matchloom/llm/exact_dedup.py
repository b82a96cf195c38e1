"""Exact deduplication that avoids skew when one text has a very large number of duplicates.

Duplicates are aggregated in three stages: within each partition, per salt, and across salts. Every grouping key starts
with a digest but also includes the full content, so a hash collision never merges two different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, spark_partition_id, struct

from matchloom.llm.corpus import (
    ascii_lower,
    doc_id,
    row_key,
    select_rows_by_keys,
    text_or_empty,
)
from matchloom.workspace import materialize, release_shuffles

NUM_SALTS = 256

TextFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its normalized text.

    Among rows with equal normalized text, the one with the largest id is kept. Null text is treated as empty, and a
    null id sorts lowest. Rows that share an id within a group are all counted and get the same result. Long texts are
    compared without truncation. Other columns are ignored, and empty input produces empty output.
    """
    hashed = _normalize_and_hash(docs, normalize, digest)
    return _join_canonical_rows(hashed, salts).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: TextFunction = ascii_lower, salts: int = NUM_SALTS
) -> DataFrame:
    """Return exactly one full row per ``find_exact_duplicates`` group, even when ids are not unique."""
    canonical = _aggregate_duplicate_groups(
        _normalize_and_hash(docs, normalize, sha256), struct("doc_id", "row_key"), salts
    )
    return select_rows_by_keys(docs, canonical.select("winner.*"))


def _normalize_and_hash(
    docs: DataFrame, normalize: TextFunction, digest: TextFunction
) -> DataFrame:
    normalized = docs.select(
        doc_id(), row_key(), normalize(text_or_empty()).alias("content")
    )
    return normalized.withColumn("digest", digest(col("content")))


def _aggregate_duplicate_groups(
    hashed: DataFrame, sort_key: Column, salts: int
) -> DataFrame:
    """Materialize the ``digest``, maximum ``sort_key`` (as ``winner``) and ``group_size`` of each distinct content.

    All rows in a partition share a salt, so partial aggregation before the first shuffle leaves one row per content
    and partition. The second shuffle then combines at most ``salts`` rows per content.
    """
    salted = hashed.withColumn("salt", spark_partition_id() % salts)
    by_salt = salted.groupBy("digest", "salt", "content").agg(
        F.max(sort_key).alias("winner"), count("*").alias("rows")
    )
    by_content = by_salt.groupBy("digest", "content").agg(
        F.max("winner").alias("winner"), F.sum("rows").alias("group_size")
    )
    canonical = materialize(by_content.drop("content"))
    release_shuffles(hashed.sparkSession)
    return canonical


def _join_canonical_rows(hashed: DataFrame, salts: int) -> DataFrame:
    """Join each row to its group's canonical row. Content is added to the join key only if digests collide.

    The canonical rows are read from files, which lets adaptive query execution split a skewed digest across tasks.
    """
    canonical = _aggregate_duplicate_groups(
        hashed, col("doc_id"), salts
    ).withColumnRenamed("winner", "keep_id")
    if canonical.groupBy("digest").count().filter("count > 1").isEmpty():
        return hashed.join(canonical, "digest")
    with_content = _aggregate_duplicate_groups(
        hashed, struct(col("doc_id").alias("keep_id"), "content"), salts
    )
    return hashed.join(
        with_content.select("digest", "winner.*", "group_size"), ["digest", "content"]
    )
