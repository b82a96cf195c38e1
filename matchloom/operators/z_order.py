"""Z-order sort key for clustering rows by several columns at once (Morton 1966).

A lexicographic sort only helps filters on the leading column. With Z-ordering, every file and page covers a narrow
range of each column, so a filter on any of them can skip most of the data.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    substring,
    when,
)

# Each column is split into 2 ** BITS_PER_COLUMN buckets.
BITS_PER_COLUMN = 10

# Approximate sample size and string prefix length for estimating bucket boundaries. They only affect data skipping.
SAMPLE_ROWS, SAMPLE_CHARACTERS = 50_000, 64


def with_z_value(
    df: DataFrame, columns: Sequence[str], output_col: str, row_count: int
) -> DataFrame:
    """Add the Z-value as ``output_col`` by interleaving the bucket index bits of up to six string or numeric columns.

    Buckets are quantiles, so every bit splits the rows in half regardless of skew. Nulls go in the first bucket.
    ``row_count`` is the number of rows in ``df`` and determines the sampling fraction.
    """
    if BITS_PER_COLUMN * len(columns) > 63:
        raise ValueError(f"at most {63 // BITS_PER_COLUMN} columns fit into one key")
    dtypes = dict(df.dtypes)
    sample_cols = (
        (
            substring(column, 1, SAMPLE_CHARACTERS)
            if dtypes[column] == "string"
            else column
        )
        for column in columns
    )
    sample = (
        df.select(*sample_cols)
        .sample(min(1.0, SAMPLE_ROWS / max(row_count, 1)), seed=0)
        .toArrow()
    )
    bucket_cols = {
        f"{output_col}_{index}": _quantile_bucket(
            col(column), dtypes[column], sorted(values.drop_null().to_pylist())
        )
        for index, (column, values) in enumerate(zip(columns, sample.columns))
    }
    bit_exprs = (
        f"shiftleft(bigint(getbit({bucket_col}, {bit})), {bit * len(columns) + index})"
        for bit in range(BITS_PER_COLUMN)
        for index, bucket_col in enumerate(reversed(bucket_cols))
    )
    return (
        df.withColumns(bucket_cols)
        .withColumn(output_col, expr(" | ".join(bit_exprs)))
        .drop(*bucket_cols)
    )


def _quantile_bucket(value: Column, dtype: str, sorted_sample: list) -> Column:
    """Return the bucket index, i.e. the number of boundaries at or below ``value``, using binary search."""
    quantiles = (
        [
            sorted_sample[len(sorted_sample) * bucket >> BITS_PER_COLUMN]
            for bucket in range(1, 1 << BITS_PER_COLUMN)
        ]
        if sorted_sample
        else []
    )
    boundaries = from_json(lit(json.dumps(quantiles)), f"array<{dtype}>")
    steps = lit([1 << bit for bit in reversed(range(BITS_PER_COLUMN))])
    return aggregate(
        steps,
        lit(0),
        lambda bucket, step: when(
            value >= get(boundaries, bucket + step - 1), bucket + step
        ).otherwise(bucket),
    )
