"""Cluster utilities for jobs: shared scratch storage, parallelism and concurrent execution."""

from __future__ import annotations

import io
import itertools
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchloom.sources import files
from matchloom.sources.files import ManagedFolder

# Below this compressed input size, task startup overhead outweighs the gain in parallelism.
MIN_TASK_BYTES = 256 * 1024

MAX_CONCURRENT_JOBS = 8

# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
MAX_COMPILED_METHOD_BYTES = 8_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_ship_lock = threading.Lock()
_shipped_apps: set[str] = set()
_temp_scratch: ContextVar[Scratch | None] = ContextVar("temporary", default=None)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="matchloom-")


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir``, which every executor reaches and which outlives them."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    return ManagedFolder(spark, root, label)


class Scratch:
    """Intermediate tables in shared storage.

    Materializing a table truncates its lineage, avoids recomputation after executor loss, and gives the
    optimizer accurate size statistics. When used as a context manager, the tables are deleted on exit, so
    lazily evaluated results must not depend on them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "scratch")
        self._numbers = itertools.count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> str:
        """Write ``rows`` as Parquet and return the output path. ``options`` are passed to the writer."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        rows.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return path

    def table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
        return self._spark.read.schema(rows.schema).parquet(
            self.write(rows, partition_by, **options)
        )


def get_result_scratch(spark: SparkSession) -> Scratch:
    """Return scratch space for tables read after their job returns. Only ``temporary_results`` cleans them up."""
    return _temp_scratch.get() or Scratch(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the result scratch space and return a DataFrame backed by the written files."""
    return get_result_scratch(rows.sparkSession).table(rows)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables backing the DataFrames that jobs returned within the block.

    Cleanup is left to the caller because a job cannot know when its result is no longer needed.
    """
    with Scratch(spark) as scratch:
        token = _temp_scratch.set(scratch)
        try:
            yield
        finally:
            _temp_scratch.reset(token)


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Within the block, restrict whole-stage codegen to methods small enough for the JVM to JIT-compile.

    Transforming every column of a wide table easily exceeds the limit and runs several times slower. Results are unaffected.
    """
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    if int(previous_limit := spark.conf.get(conf_key)) <= MAX_COMPILED_METHOD_BYTES:
        yield
        return
    spark.conf.set(conf_key, MAX_COMPILED_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_limit)


def release_shuffles(spark: SparkSession) -> None:
    """Free executor disk space by cleaning up the shuffle files of tables that have already been written.

    Spark deletes shuffle files only after the shuffle has been garbage collected. Its listeners still reference
    the most recent query, so an empty query is run first to release that reference.
    """
    spark.range(0).collect()
    # A listener bus timeout only defers cleanup until the next GC.
    with suppress(Py4JJavaError):
        spark._jsc.sc().listenerBus().waitUntilEmpty()
    spark._jvm.System.gc()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the application's Python workers so they can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        path = files.qualify_path(
            spark, f"{create_scratch_folder(spark, package_dir.name).path}.zip"
        )
        if zip_file.namelist():
            files.write_new_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_apps.add(spark.sparkContext.applicationId)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition ``rows`` ahead of expensive per-row work if there are fewer input files than cores."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    input_files = [] if rows.isStreaming else rows.inputFiles()
    if len(input_files) >= num_cores:
        return rows
    num_partitions = min(
        num_cores,
        sum(files.size(spark, files.from_uri(uri)) for uri in input_files)
        // MIN_TASK_BYTES,
    )
    return (
        rows.repartition(num_partitions, partition_col)
        if num_partitions > len(input_files)
        else rows
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that independent Spark jobs can use idle cores."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from report rows. Using Arrow avoids the need for a Python worker in later actions."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
