"""Detect hot keys and mitigate skew in joins.

Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from a shuffle. A join
against an aggregate, the usual case here, does not qualify and needs explicit skew handling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from matchloom.workspace import get_shuffle_partitions

# A key with fewer rows than this is not worth splitting, regardless of its share of the data.
MIN_HOT_ROWS = 1_000

# About 150 MB in memory for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the string column ``column``, most frequent first, with the number of buckets for each."""

    column: str
    pieces: Mapping[str | None, int]

    @cached_property
    def piece_count(self) -> Column:
        """The number of buckets for each row's key: 1 unless the key is hot."""
        key = col(self.column)
        bucket_count = when(key.isNull(), self.pieces.get(None, 1))
        buckets_by_key = {
            value: num_buckets
            for value, num_buckets in self.pieces.items()
            if value is not None
        }
        if buckets_by_key:
            bucket_map = map_from_arrays(
                lit(list(buckets_by_key)), lit(list(buckets_by_key.values()))
            )
            bucket_count = bucket_count.when(key.isin(*buckets_by_key), bucket_map[key])
        return bucket_count.otherwise(1)


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Find the keys, including null, that have more than half the rows of an average shuffle partition.

    There are fewer than two such keys per shuffle partition, which bounds what is collected to the driver.
    """
    target_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    total_rows = df.agg(count("*")).scalar()
    hot_keys_df = (
        df.groupBy(column)
        .count()
        .filter(col("count") >= MIN_HOT_ROWS)
        .select(
            column, ceil(col("count") * target_buckets / total_rows).alias("pieces")
        )
        .filter("pieces > 1")
    )
    return HotKeys(
        column, dict(sorted(hot_keys_df.collect(), key=lambda row: -row.pieces))
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    spread_by: str = "id",
) -> DataFrame:
    """Left join, salting hot keys with a hash of ``spread_by`` to distribute their rows across tasks.

    ``on`` must include the hot key column. Only lookup rows with hot keys are replicated, once per salt bucket.
    """
    if not hot_keys.pieces:
        return df.join(lookup_df, list(on), "left")
    num_buckets = hot_keys.piece_count
    salted_df = df.withColumn("_piece", pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_piece"], "left").drop("_piece")


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregation so that AQE can apply its skew join optimization to joins against it.

    This is a lighter alternative to salting when a hot key is possible but not expected.
    """
    return aggregated_df.hint("rebalance")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, hash_col: str, expected_items: int
) -> DataFrame:
    """Keep the rows whose 64-bit hash in ``hash_col`` is in ``keys_df``, plus some false positives.

    This shrinks the large side of a join before its shuffle. The hashes in ``keys_df`` form a Bloom filter of bounded
    size, sized for ``expected_items`` and stored as one row per word. If they exceed its capacity, all rows pass.
    """
    return split_by_bloom_filter(df, keys_df, hash_col, expected_items)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_col: str, expected_items: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``bloom_prefilter`` and definite non-matches, which can bypass a join."""
    num_words = min(expected_items // 8 + 1, MAX_BROADCAST_ROWS)
    if expected_items > 32 * num_words:
        return df, df.limit(0)
    word_index = expr(f"pmod(shiftright({hash_col}, 18), {num_words})")
    bit_mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bit_mask_sql}) AS _bits")
    )
    might_contain = (word_index == col("_word")) & expr(
        f"({bit_mask_sql}) & ~_bits = 0"
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi"), df.join(
        broadcast(bloom_df), might_contain, "left_anti"
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of at most ``max_rows`` rows; larger ones use a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df
