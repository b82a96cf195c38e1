"""Assign consecutive row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from matchloom.operators.skew import broadcast_if_small
from matchloom.workspace import Scratch


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: Scratch,
    start: int = 1,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    The sort range-partitions the rows, and each partition is numbered independently. The partitions are
    materialized so that a task retry cannot renumber them, then offset to form one sequence. Only one summary
    row per partition is collected to the driver.
    """
    partitioned_df = scratch.table(
        df.orderBy(*order_by).withColumns(
            {"_stretch": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_stretch").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    row_number = expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_stretch]"
    )
    return partitioned_df.withColumn(output_col, row_number).drop("_stretch", "_place")


def number_selected_rows(
    df: DataFrame,
    selected_df: DataFrame,
    id_col: str,
    output_col: str,
    scratch: Scratch,
    start: int = 1,
) -> DataFrame:
    """Keep rows whose unique integer ``id_col`` is in ``selected_df``, and number them like ``with_row_numbers``.

    The selected ids are packed into a bitmap of 64-bit words, and only the words are sorted. When the ids are dense,
    as row numbers are, the bitmap can be broadcast, so tens of millions of rows are numbered without being shuffled.
    """
    word_index = expr(f"shiftright(bigint(`{id_col}`), 6)")
    bit_mask_sql = f"shiftleft(1L, int(`{id_col}` & 63))"
    bitmap_df = (
        selected_df.dropna(subset=id_col)
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({bit_mask_sql}) AS _bits"))
    )
    sorted_bitmap_df = scratch.table(
        bitmap_df.orderBy("_word").withColumn("_stretch", spark_partition_id())
    )
    bit_count = F.bit_count("_bits")
    partition_counts = dict(
        sorted_bitmap_df.groupBy("_stretch").agg(F.sum(bit_count)).collect()
    )
    offsets = accumulate(
        (
            partition_counts.get(partition_id, 0)
            for partition_id in range(max(partition_counts, default=0))
        ),
        initial=start,
    )
    preceding_count = (
        F.sum(bit_count).over(Window.partitionBy("_stretch").orderBy("_word"))
        - bit_count
    )
    first_row_number = (
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_stretch]")
        + preceding_count
    )
    lookup_df = broadcast_if_small(
        sorted_bitmap_df.select("_word", "_bits", first_row_number.alias("_first"))
    )
    matched_df = (
        df.withColumn("_word", word_index)
        .join(lookup_df, "_word")
        .filter(f"(_bits & {bit_mask_sql}) != 0")
    )
    row_number = expr(
        f"_first + bit_count(_bits & ~shiftleft(-1L, int(`{id_col}` & 63)))"
    )
    return matched_df.withColumn(output_col, row_number).drop(
        "_word", "_bits", "_first"
    )
