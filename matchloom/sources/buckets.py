"""Parquet directories bucketed by match, so that joins and aggregations on ``match_id`` need no shuffle.

Spark only tracks bucketing in its catalog, so the directory is temporarily registered as an external table while
it is written or opened. Dropping an external table does not delete its files.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from matchloom.schema import Table
from matchloom.sources import files
from matchloom.sources.partitions import read_paths


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"matchloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_buckets(df: DataFrame, path: str, buckets: int, **options: str) -> None:
    """Write one sorted file per bucket."""
    writer = (
        df.repartition(buckets, "match_id")
        .write.bucketBy(buckets, "match_id")
        .sortBy("match_id")
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=path, **options)


def read_buckets(
    spark: SparkSession, table: Table, paths: Sequence[str], buckets: int
) -> DataFrame:
    """Read, as one table, the directories or files that ``write_buckets`` wrote with this number of buckets.

    A table has a single location, so the paths are combined into one glob pattern. A glob cannot span file systems,
    so in that case this falls back to an unbucketed read.
    """
    if len({urlsplit(path)[:2] for path in paths}) > 1:
        return read_paths(spark, table, paths)
    escaped_paths = [files.escaped(path) for path in paths]
    common_prefix = os.path.commonprefix(escaped_paths).rpartition("/")[0] + "/"
    glob_pattern = f"{common_prefix}{{{','.join(path.removeprefix(common_prefix) for path in escaped_paths)}}}"
    with _temp_table_name(spark) as name:
        bucket_spec = (
            f"CLUSTERED BY (match_id) SORTED BY (match_id) INTO {buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {bucket_spec} LOCATION {{path}}",
            path=glob_pattern,
        )
        return spark.table(name)
