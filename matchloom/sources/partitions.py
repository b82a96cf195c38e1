"""Parquet folders partitioned by the frequent values of a string column, so any filter on it can prune partitions.

Spark's built-in partitioning would turn empty strings into null and create a partition for every rare value. Instead,
data is partitioned by a copy of the column that holds only frequent, path-safe values. All other rows go to the null
partition, and every file retains the original column.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from matchloom.operators.constraints import conform_to_schema
from matchloom.operators.keys import union_all
from matchloom.schema import Table

# A value gets its own partition only if it occurs in at least 1/N of the rows, which bounds the partition count.
MAX_PARTITION_FOLDERS = 200

_PARTITIONED_PATH_PATTERN = re.compile(
    r"(?P<folder>.*/[0-9a-f]{32}-by-(?P<column>\w+))(/.*)?"
)


def new_partitioned_folder(table: Table, column: str) -> str:
    """Return a new data folder path for ``table``. Its name tells readers that it is partitioned by ``_<column>``."""
    return f"{table.name}/{uuid.uuid4().hex}-by-{column}"


def partition_value(df: DataFrame, column: str, row_count: int) -> Column:
    """Build the partition column for ``df``: a copy of ``column`` that is null unless the value gets a partition."""
    value_counts_df = (
        df.filter(col(column).rlike(r"^[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"))
        .groupBy(column)
        .count()
    )
    frequent_values = sorted(
        value_counts_df.filter(
            col("count") * MAX_PARTITION_FOLDERS >= row_count
        ).collect(),
        key=lambda row: row["count"],
    )
    # Some file systems are case-insensitive, so only the most frequent casing of a value gets a partition.
    partition_values = {value.lower(): value for value, _ in frequent_values}.values()
    return when(col(column).isin(*partition_values), col(column)).alias(f"_{column}")


def get_part_folder(file_path: str) -> str:
    """Return the output folder that a part file was written to, excluding any partition subfolder."""
    path_match = _PARTITIONED_PATH_PATTERN.fullmatch(file_path)
    return path_match["folder"] if path_match else file_path.rpartition("/")[0]


def read_paths(
    spark: SparkSession, table: Table, paths: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Read Parquet files and folders, partitioned or not. ``extra_exprs`` add columns and may use ``_metadata``."""
    if not paths:
        return (
            conform_to_schema(spark.range(0).select(), table)
            .limit(0)
            .selectExpr("*", *extra_exprs)
        )
    paths_by_folder = defaultdict(list)
    for path in paths:
        path_match = _PARTITIONED_PATH_PATTERN.fullmatch(path)
        paths_by_folder[
            path_match.group("folder", "column") if path_match else (None, None)
        ].append(path)
    scans = []
    for (folder, column), folder_paths in paths_by_folder.items():
        if folder is None:
            df = spark.read.schema(table.ddl).parquet(*folder_paths)
            scans.append(df.selectExpr("*", *extra_exprs) if extra_exprs else df)
            continue
        df = (
            spark.read.schema(f"{table.ddl}, _{column} string")
            .option("basePath", folder)
            .parquet(*folder_paths)
        )
        partitioned_exprs = (
            f"_{name} AS {name}" if name == column else f"`{name}`"
            for name in table.columns
        )
        scans.append(
            df.filter(f"_{column} IS NOT NULL").selectExpr(
                *partitioned_exprs, *extra_exprs
            )
        )
        scans.append(
            df.filter(f"_{column} IS NULL").selectExpr(
                *(f"`{name}`" for name in table.columns), *extra_exprs
            )
        )
    return union_all(scans)
