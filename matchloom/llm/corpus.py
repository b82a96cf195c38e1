"""Shared helpers for corpus operators: tokenization, case folding, row keys and seeded sampling."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from matchloom.operators.skew import split_by_bloom_filter
from matchloom.workspace import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate`` and equivalent on pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Return a non-null join key shared only by rows with the same id and text.

    Duplicate texts with different ids get different keys, so they do not skew joins on this key.
    """
    return concat_ws(
        ":", col("doc_id").cast("string"), xxhash64(text_or_empty())
    ).alias("row_key")


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a number in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)


def select_rows_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each matching ``doc_id`` and ``row_key`` in ``keys``.

    Rows whose id is both selected and unique bypass the join and stay in their partition. Only the ids and the texts of
    the remaining rows are shuffled, unless there are too many such rows for a Bloom filter.
    """
    ids = docs.select(doc_id(), lit(False).alias("wanted")).union(
        keys.select("doc_id", lit(True))
    )
    id_status = ids.groupBy("doc_id").agg(
        expr("bool_or(wanted) AND count_if(NOT wanted) = 1 AS settled")
    )
    unresolved_ids = materialize(id_status.filter("NOT settled").select("doc_id"))
    keyed = docs.select(doc_id(), row_key(), struct("*").alias("document"))
    unresolved, resolved = split_by_bloom_filter(
        keyed, unresolved_ids, "xxhash64(doc_id)", unresolved_ids.count()
    )
    matched = unresolved.join(
        keys.select("row_key"), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return resolved.select("document.*").union(matched.select("document.*"))


def with_node_ids(sketches: DataFrame) -> DataFrame:
    """Add a unique ``node`` id. The ids are stable only after the DataFrame is materialized."""
    return sketches.withColumn("node", monotonically_increasing_id())


def deduplicate_by_digest(sketches: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``digest`` with its smallest ``node``, that node's ``columns`` and a count of ``copies``."""
    first_values = [min_by(column, "node").alias(column) for column in columns]
    return sketches.groupBy("digest").agg(
        F.min("node").alias("node"), count("*").alias("copies"), *first_values
    )
