"""Helpers to deduplicate and filter rows by key, and to union and count DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

Name = TypeVar("Name")

# Up to this many keys are pushed down as an IN predicate, which can use Parquet statistics and Bloom filters.
MAX_PUSHDOWN_KEYS = 500


def top_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each key by ``order_by``, with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key. Unlike ``dropDuplicates``, this keeps the first row by ``order_by``."""
    return top_per_key(rows, key, order_by, 1).drop("place")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], time: str, arrival: str = "id"
) -> DataFrame:
    """Return the latest row for each key. Null times count as oldest, and the highest ``arrival`` breaks ties."""
    return first_per_key(rows, key, [desc_nulls_last(time), desc_nulls_last(arrival)])


def exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, which may be far larger.

    A plain anti join would shuffle every existing key. Semi-joining them to the incoming keys first lets Spark
    stream the existing table whenever the incoming keys are small enough to broadcast.
    """
    matched_keys_df = existing_df.select(*key).join(
        rows.select(*key), list(key), "left_semi"
    )
    return rows.join(matched_keys_df, list(key), "left_anti")


def build_key_filter(
    keys_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps only the rows whose ``column`` value is in ``keys_df``.

    Small key sets are pushed down to the scan as a predicate to enable file skipping. Larger ones use a semi join.
    """
    key_values = [key for (key,) in keys_df.select(column).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        predicate = col(column).isin(key_values)
        return lambda rows: rows.filter(predicate)
    return lambda rows: rows.join(keys_df, column, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_all(dfs: Mapping[Name, DataFrame]) -> dict[Name, int]:
    """Count the rows of several DataFrames in a single job."""
    if not dfs:
        return {}
    tagged_df = union_all(
        df.selectExpr(f"{index} AS place") for index, df in enumerate(dfs.values())
    )
    counts = dict(tagged_df.groupBy("place").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(dfs)}
