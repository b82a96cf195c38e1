"""Landing zones: streaming file sources, and backfilling a stored table through them."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from matchloom.operators.keys import exclude_existing_keys
from matchloom.schema import Table
from matchloom.sources import files
from matchloom.sources.store import EPOCH, ConcurrentWrite, Store
from matchloom.workspace import compiled_stages, spread, temporary_results

DEFAULT_BACKFILL_CHUNKS = 2

# Maximum retries for a micro-batch whose tables were modified concurrently, e.g. by a compaction.
BATCH_RETRIES = 3


@dataclass(frozen=True)
class Landing:
    """A directory where files arrive in order, with the rate limit and trigger for streaming from it.

    A micro-batch contains at most ``files_per_batch`` files. Without an ``interval``, such as ``"1 minute"``,
    the stream processes all available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.schema(table.ddl).options(**options).parquet(self.path)

    def start(
        self,
        df: DataFrame,
        store: Store,
        name: str,
        batch_fn: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start passing micro-batches of ``df`` to ``batch_fn``, resuming from the checkpoint of stream ``name``.

        An interrupted batch is replayed on restart, so ``batch_fn`` must be idempotent and commit once per batch.
        The store is refreshed before each batch to pick up commits from other jobs.
        """

        def process_batch(batch_df: DataFrame) -> object:
            store.refresh()
            with temporary_results(store.spark), compiled_stages(store.spark):
                return batch_fn(batch_df)

        def process_with_retries(batch_df: DataFrame, _batch_id: int) -> object:
            for _ in range(BATCH_RETRIES):
                with suppress(ConcurrentWrite):
                    return process_batch(batch_df)
            return process_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_with_retries)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint_folder(store, name))
            .trigger(**trigger)
            .start()
        )


def backfill(
    store: Store,
    name: str,
    df: DataFrame,
    start_stream: Callable[[Landing], StreamingQuery],
    num_chunks: int,
) -> None:
    """Backfill the stream ``name`` from ``df`` in ``id`` order.

    A table's files are unordered, so rows are written to the landing zone in ``num_chunks`` id ranges of roughly
    equal size, and the stream is restarted for each. Subsequent backfills write any ids missing from the landing
    zone, including ids lower than those already processed.
    """
    landing = Landing(stream_folder(store, "landing", name))
    if files.exists(store.spark, landing.path):
        start_stream(landing).awaitTermination()
        df = exclude_existing_keys(
            df, store.spark.read.schema("id bigint").parquet(landing.path), ["id"]
        )
    percentiles = [chunk / num_chunks for chunk in range(1, num_chunks + 1)]
    bounds, max_id = df.agg(percentile_approx("id", percentiles), F.max("id")).first()
    if max_id is None:
        return
    for lower, upper in pairwise(
        [None, *sorted({bound for bound in bounds[:-1] if bound < max_id}), max_id]
    ):
        remaining_df = df if lower is None else df.filter(col("id") > lower)
        spread(remaining_df.filter(col("id") <= upper), "id").write.mode(
            "append"
        ).parquet(landing.path)
        start_stream(landing).awaitTermination()


def checkpoint_folder(store: Store, name: str) -> str:
    return stream_folder(store, "_streams", name)


def stream_folder(store: Store, kind: str, name: str) -> str:
    """Return a directory for a stream's progress. The path changes after a restore, which invalidates old progress."""
    return "-".join(filter(None, [f"{store.root}/{kind}/{name}", store.note(EPOCH)]))
