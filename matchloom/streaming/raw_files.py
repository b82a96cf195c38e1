"""Ingest games from the collector's raw JSON Lines files.

Lines have no ids and are ordered by file name, then by position in the file. Large files are split across tasks.
Each line is parsed independently, so a truncated line does not affect the others. Files must be written atomically,
e.g. by a rename, and never modified afterwards.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract,
    replace,
    unix_millis,
    url_decode,
)
from pyspark.sql.streaming import StreamingQuery

from matchloom.functions.times import utc_timestamp
from matchloom.operators.keys import exclude_existing_keys
from matchloom.operators.skew import broadcast_if_small, allow_skew_join
from matchloom.schema import MATCH_INFO, Table, optional, required
from matchloom.sources import feed, files
from matchloom.sources.store import Store
from matchloom.streaming.collector import Collector
from matchloom.streaming.landing import Landing
from matchloom.streaming.memory import KnownKeys, KeyedStreamState, StagedBatch
from matchloom.workspace import Scratch

_LINE_KEY_FIELDS = required("string", "file_name") + required("bigint", "line_no")

# Audit log of each line's ingestion outcome. ``file_day`` is the date parsed from the file name, if present.
LANDED_LINES = Table(
    "landed_lines",
    _LINE_KEY_FIELDS
    + optional("date", "file_day")
    + required("bigint", "line_bytes", "delivery_id")
    + optional("string", "match_id")
    + required("string", "outcome"),
    key=("file_name", "line_no"),
    journal=True,
)

LINE_QUARANTINE = Table(
    "line_quarantine",
    _LINE_KEY_FIELDS + required("string", "text"),
    key=LANDED_LINES.key,
    journal=True,
)

LANDED_FILES = Table(
    "landed_files",
    required("string", "file_name") + required("bigint", "lines"),
    key=("file_name",),
    journal=True,
)

_STREAM_NAME = "raw_collector"


def start_raw_collector(store: Store, landing: Landing) -> StreamingQuery:
    """Start ingesting games from text files in the landing zone, recording one outcome per line in ``landed_lines``.

    Outcomes in order of precedence are ``blank``, ``corrupt`` (saved to ``line_quarantine``), ``stored`` (written by
    another job), ``repeat`` (duplicate of an earlier line) and ``new``. Only games from ``new`` lines are written,
    along with their child records.

    Spark batches a backlog by file modification time, which copying can reorder. So when ``files_per_batch`` is set,
    the backlog is processed in file name order: all but its last batch complete before this function returns.
    """
    if landing.files_per_batch:
        (last_file_name,) = (
            store.read_or_empty(LANDED_FILES).agg(F.max("file_name")).first()
        )
        file_names = (
            path.rpartition("/")[2]
            for path in files.glob(store.spark, f"{landing.path}/[^._]*")
        )
        backlog = list(
            batched(
                sorted(name for name in file_names if name > (last_file_name or "")),
                landing.files_per_batch,
            )
        )
        for file_names in backlog[:-1]:
            escaped_names = ",".join(map(files.escaped, file_names))
            _start_stream(
                store, Landing(landing.path), f"{{{escaped_names}}}"
            ).awaitTermination()
    return _start_stream(store, landing, "*")


def ingest_raw_files(
    store: Store, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the files in ``input_dir`` and return the outcome of every ingested line, including earlier runs."""
    start_raw_collector(store, Landing(input_dir, files_per_batch)).awaitTermination()
    return store.read_or_empty(LANDED_LINES).select(
        "file_day", "line_no", "line_bytes", "match_id", "outcome"
    )


def _start_stream(store: Store, landing: Landing, glob_pattern: str) -> StreamingQuery:
    lines_df = _read_lines(store.spark, landing.path, glob_pattern)
    keys_df = feed.parse(lines_df.withColumn("id", lit(0))).select(
        "match_id", "file_name"
    )
    state = KeyedStreamState(
        store, _STREAM_NAME, {"match_id": [MATCH_INFO], "file_name": [LANDED_FILES]}
    )
    return state.start(
        landing,
        lines_df,
        keys_df,
        lambda batch_df, known_keys: _stage(store, batch_df, known_keys),
    )


def _read_lines(spark: SparkSession, input_dir: str, glob_pattern: str) -> DataFrame:
    """Stream each line as ``payload``, with its file metadata and the offset of the ``split`` in which it starts."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    file_day = regexp_extract(file_name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
    modified_at = utc_timestamp(unix_millis("_metadata.file_modification_time"))
    return spark.readStream.text(
        input_dir, lineSep="\n", pathGlobFilter=glob_pattern
    ).select(
        file_name.alias("file_name"),
        file_day.alias("file_day"),
        col("_metadata.file_block_start").alias("split"),
        coalesce(file_day.cast("timestamp_ntz"), modified_at).alias("received_at"),
        expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS payload"
        ),
    )


def _stage(store: Store, lines_df: DataFrame, known_keys: KnownKeys) -> StagedBatch:
    first_id = store.note(LANDED_LINES.name, 0) + 1
    with Scratch(store.spark) as scratch:
        # After a restore the stream rereads all files, so skip those already ingested in the snapshot.
        split_stats_df = lines_df.groupBy("file_name", "split").agg(
            F.min("place").alias("first"), count("*").alias("lines")
        )
        splits_df = scratch.table(
            _add_line_offsets(
                exclude_existing_keys(
                    split_stats_df, known_keys["file_name"], ["file_name"]
                )
            )
        )
        (line_count,) = splits_df.agg(F.sum("lines")).first()
        numbered_df = lines_df.join(
            broadcast_if_small(splits_df), ["file_name", "split"]
        ).selectExpr(
            f"{first_id} + earlier_in_batch + place - first AS id",
            "1 + earlier_in_file + place - first AS line_no",
            "octet_length(payload) AS line_bytes",
            "file_name",
            "file_day",
            "received_at",
            "payload",
        )
        ingestion = Collector(store, name=_STREAM_NAME).take_in(
            numbered_df, known_keys["match_id"], scratch
        )
        corrupt_df = ingestion.deliveries.filter("match_id IS NULL AND line_bytes > 0")
        staged = ingestion.stage(
            {
                LANDED_LINES: _add_outcomes(
                    ingestion.deliveries, ingestion.games, known_keys["match_id"]
                ),
                LINE_QUARANTINE: corrupt_df.withColumnRenamed("payload", "text"),
                LANDED_FILES: splits_df.groupBy("file_name").agg(
                    F.sum("lines").alias("lines")
                ),
            }
        )
    return staged._replace(
        notes={**staged.notes, LANDED_LINES.name: first_id - 1 + (line_count or 0)}
    )


def _add_line_offsets(splits_df: DataFrame) -> DataFrame:
    """Add each split's line offset within its batch and file. The windows process one row per split, not per line."""
    batch_window = Window.orderBy("file_name", "split")
    file_window = Window.partitionBy("file_name").orderBy("split")
    windows = {"earlier_in_batch": batch_window, "earlier_in_file": file_window}
    return splits_df.withColumns(
        {
            name: F.sum("lines").over(window) - col("lines")
            for name, window in windows.items()
        }
    )


def _add_outcomes(
    lines_df: DataFrame, games_df: DataFrame, known_keys_df: DataFrame
) -> DataFrame:
    stored_df = (
        known_keys_df.filter("stored")
        .join(lines_df, "match_id", "left_semi")
        .distinct()
    )
    outcome_sql = """CASE
        WHEN line_bytes = 0 THEN 'blank' WHEN match_id IS NULL THEN 'corrupt'
        WHEN stored THEN 'stored' WHEN game_no IS NULL THEN 'repeat' ELSE 'new'
    END"""
    joined_df = lines_df.join(games_df.select("copy_no", "game_no"), "copy_no", "left")
    return joined_df.join(allow_skew_join(stored_df), "match_id", "left").withColumn(
        "outcome", expr(outcome_sql)
    )
