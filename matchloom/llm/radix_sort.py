"""Rank rows with a distributed least-significant-digit (LSD) radix sort (based on Zagha and Blelloch 1991).

The sort keys are bit-packed into one composite key, each using only as many bits as its range needs. Each pass is a
stable counting sort on one digit of that key. Rows are partitioned by their current position rather than by digit,
so tasks stay balanced regardless of key skew.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from matchloom.llm.batches import lengths_to_offsets
from matchloom.workspace import Scratch, ship_library, get_shuffle_partitions

DIGIT_BITS = 12
BLOCK_ROWS = 500_000


class _KeyField(NamedTuple):
    """A field of the composite key: an ``unsigned`` SQL expression, ``bits`` wide, at bit offset ``lowest``."""

    unsigned: str
    lowest: int
    bits: int


def radix_rank(
    df: DataFrame,
    keys: Sequence[Column],
    rank_col: str,
    scratch: Scratch,
    digit_bits: int = DIGIT_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``rank_col``, the 1-based rank in ascending order of ``keys``, which must be non-null integers.

    The sort is stable: ties keep their input order. The result is valid for the lifetime of ``scratch``. The driver
    collects one count per pass and digit value, and each task holds at most ``block_rows`` rows.
    """
    if not 1 <= digit_bits <= 16:
        raise ValueError("digit_bits must be between 1 and 16")
    ship_library(df.sparkSession)
    key_cols = (key.cast("long").alias(f"key_{i}") for i, key in enumerate(keys))
    keyed_df = df.select(struct("*").alias("row"), *key_cols)
    ranked_df = scratch.table(
        keyed_df.withColumn("position", monotonically_increasing_id())
    )
    row_count, fields = _profile_keys(ranked_df, len(keys))
    key_bits = max(1, sum(field.bits for field in fields))
    digits = [
        _extract_digit(fields, bit_offset, digit_bits)
        for bit_offset in range(0, key_bits, digit_bits)
    ]
    block_rows = min(
        block_rows,
        max(
            1 << digit_bits,
            math.ceil(row_count / get_shuffle_partitions(df.sparkSession)),
        ),
    )
    for digit, digit_offsets in zip(
        digits, _compute_digit_offsets(ranked_df, digits, 1 << digit_bits)
    ):
        ranked_df = scratch.table(
            _counting_sort_pass(ranked_df, digit, digit_offsets, block_rows)
        )
    return ranked_df.select("row.*", (col("position") + 1).alias(rank_col))


def _profile_keys(df: DataFrame, num_keys: int) -> tuple[int, list[_KeyField]]:
    """Return the row count and the fields of the composite key, least significant first."""
    key_names = [f"key_{i}" for i in reversed(range(num_keys))]
    row_count, *bounds = df.agg(
        count("*"), *(struct(F.min(name), F.max(name)) for name in key_names)
    ).first()
    fields = []
    for name, (min_value, max_value) in zip(key_names, bounds if row_count else ()):
        bits = (max_value - min_value).bit_length()
        unsigned_expr = (
            f"({name} - {min_value}L)" if bits < 64 else f"({name} ^ shiftleft(1L, 63))"
        )
        fields.append(
            _KeyField(unsigned_expr, sum(field.bits for field in fields), bits)
        )
    return row_count, fields


def _extract_digit(fields: Sequence[_KeyField], bit_offset: int, bits: int) -> Column:
    """Extract ``bits`` bits of the composite key starting at ``bit_offset``. A digit may span several fields."""

    def align_field(field: _KeyField) -> str:
        shift = bit_offset - field.lowest
        return f"{'shiftrightunsigned' if shift > 0 else 'shiftleft'}({field.unsigned}, {abs(shift)})"

    parts = [
        align_field(field)
        for field in fields
        if bit_offset - field.bits < field.lowest < bit_offset + bits
    ]
    return expr(f"int(({' | '.join(['0L', *parts])}) & {(1 << bits) - 1})")


def _compute_digit_offsets(
    df: DataFrame, digits: Sequence[Column], radix: int
) -> np.ndarray:
    """Return the number of rows with a smaller digit, for each pass and digit value.

    The counts do not depend on row order, so a single job computes them for all passes.
    """
    counts_df = (
        df.select(posexplode(array(*digits)).alias("pass", "digit"))
        .groupBy("pass", "digit")
        .count()
    )
    passes, digit_values, counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    histograms = np.zeros((len(digits), radix), np.int64)
    histograms[passes, digit_values] = counts
    return histograms.cumsum(axis=1) - histograms


def _counting_sort_pass(
    df: DataFrame, digit: Column, digit_offsets: np.ndarray, block_rows: int
) -> DataFrame:
    """Run one stable counting sort pass, reassigning ``position`` by ``digit`` and then by current position."""

    def assign_blocks() -> DataFrame:
        return df.withColumns(
            {"block": expr(f"position DIV {block_rows}"), "digit": digit}
        )

    def scatter(block: pa.Table, block_offsets: pa.Table) -> pa.Table:
        destinations = digit_offsets.copy()
        destinations[block_offsets["digit"].to_numpy()] += block_offsets[
            "earlier"
        ].to_numpy()
        position_order = np.empty(len(block), np.int64)
        positions = block["position"].to_numpy()
        position_order[positions - positions.min()] = np.arange(len(block))
        digits = block["digit"].to_numpy()[position_order].astype(np.uint16)
        # For 16-bit integers, NumPy's stable sort is itself a counting sort.
        digit_order = np.argsort(digits, kind="stable")
        shifts = (
            destinations
            - lengths_to_offsets(np.bincount(digits, minlength=len(digit_offsets)))[:-1]
        )
        sorted_block = block.drop_columns(["position", "block", "digit"]).take(
            position_order[digit_order]
        )
        return sorted_block.append_column(
            "position", pa.array(np.arange(len(block)) + shifts[digits[digit_order]])
        )

    preceding_count = F.sum("count").over(
        Window.partitionBy("digit").orderBy("block")
    ) - col("count")
    offsets_df = (
        assign_blocks()
        .groupBy("block", "digit")
        .count()
        .withColumn("earlier", preceding_count)
    )
    return (
        assign_blocks()
        .groupBy("block")
        .cogroup(offsets_df.groupBy("block"))
        .applyInArrow(scatter, df.schema)
    )
