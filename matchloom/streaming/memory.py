"""Stateful detection of previously seen keys, at a cost proportional to batch size rather than table size.

Every key the stream observes is kept in Spark's keyed state, so batches query the state instead of the tables. Keys
that predate the stream, or that other jobs later insert or delete, are loaded into the state through *seeds*: key
files that the stream reads alongside its input. A seed is computed from the changed files only, and batches read it
directly until it has been loaded into the state.

State is never evicted, so a key that was ever deleted from its table is looked up there each time it reappears.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from matchloom.operators.keys import build_key_filter, union_all
from matchloom.schema import Table
from matchloom.sources import files
from matchloom.sources.changes import Baseline
from matchloom.sources.store import LOCAL, Change, Store
from matchloom.streaming.landing import Landing, checkpoint_folder, stream_folder
from matchloom.workspace import materialize, create_report_df

# Maps each key column to the tables that contain it.
KeyTables = Mapping[str, Sequence[Table]]

# Maps each key column to a superset of the batch's previously seen keys, flagged ``stored`` if another job wrote them.
KnownKeys = Mapping[str, DataFrame]

_SEED_SCHEMA = "kind string, key string, removed boolean"

# Each seed includes its own id as a key of this kind, which acknowledges that it has been loaded into the state.
_ACK_KEY = ""


class StagedBatch(NamedTuple):
    """The table changes and metadata to commit for a micro-batch."""

    changes: Sequence[Change]
    notes: Mapping[str, Any] = {}

    def commit(self, store: Store) -> None:
        store.commit(*self.changes, notes=self.notes)


def read_stored_keys(store: Store, key_tables: KeyTables) -> KnownKeys:
    """Read all keys directly from the tables, without using streaming state."""
    return {
        column: union_all(
            store.read_or_empty(table).select(column, lit(True).alias("stored"))
            for table in tables
        )
        for column, tables in key_tables.items()
    }


class _StreamProgress(NamedTuple):
    """Metadata committed with each batch: checkpoint identity, batch time, post-commit baselines and pending seeds."""

    checkpoint: str | None = None
    batch_time: int | None = None
    baselines: Mapping[str, Sequence] = {}
    pending: Sequence[str] = ()


class KeyedStreamState:
    """Keyed state that tracks the keys of ``key_tables`` for the store's stream ``name``."""

    def __init__(self, store: Store, name: str, key_tables: KeyTables):
        self._store = store
        self._name = f"{name}_memory"
        self._keys = key_tables
        self._seed_folder = stream_folder(store, "_seeds", name)
        self._progress = _StreamProgress()

    def start(
        self,
        landing: Landing,
        df: DataFrame,
        keys_df: DataFrame,
        stage_fn: Callable[[DataFrame, KnownKeys], StagedBatch],
    ) -> StreamingQuery:
        """Start passing micro-batches of ``df`` to ``stage_fn``, committing each result exactly once.

        ``keys_df`` is derived from ``df`` and contains the key columns, null where a row has no such key. An observed
        key is known from the next batch onward. Each batch is materialized and has a ``place`` column giving the
        row's position within its partition.
        """
        spark = self._store.spark
        saved_progress = _StreamProgress(*self._store.note(f"{LOCAL}{self._name}", ()))
        # After a restore or a lost checkpoint the state is empty, so all keys must be seeded again.
        self._progress = (
            saved_progress
            if saved_progress.checkpoint == self._checkpoint()
            else _StreamProgress()
        )
        self._sow()
        stack_args = ", ".join(f"'{column}', string({column})" for column in self._keys)
        observed_df = keys_df.selectExpr(
            f"stack({len(self._keys)}, {stack_args}) AS (kind, key)"
        ).filter("key IS NOT NULL")
        seeds_df = (
            spark.readStream.schema(_SEED_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._seed_folder)
        )
        # The timestamp is constant within a micro-batch and is preserved on replay.
        batch_time = unix_micros(current_timestamp())
        state_df = (
            observed_df.withColumn("sighted_at", batch_time)
            .unionByName(seeds_df, allowMissingColumns=True)
            .groupBy("kind", "key")
            .agg(
                F.min("sighted_at").alias("first_sighted"),
                F.max("sighted_at").alias("last_sighted"),
                bool_or("removed").alias("removed"),
            )
        )
        was_known = (col("first_sighted") < col("last_sighted")) | col(
            "removed"
        ).isNotNull()
        lookup_df = state_df.filter(
            (col("kind") == _ACK_KEY) | (col("last_sighted").isNotNull() & was_known)
        )
        combined_df = df.select(struct("*").alias("row")).unionByName(
            lookup_df.select("kind", "key", "removed"), True
        )
        output_df = combined_df.withColumn("batch_time", batch_time)
        return landing.start(
            output_df,
            self._store,
            self._name,
            lambda batch_df: self._apply(batch_df, stage_fn),
            "update",
        )

    def _apply(
        self,
        batch_df: DataFrame,
        stage_fn: Callable[[DataFrame, KnownKeys], StagedBatch],
    ) -> None:
        store = self._store
        # Materializing the batch also triggers the state update, so it must run on replays too.
        batch_df = materialize(
            batch_df.withColumn("place", monotonically_increasing_id())
        )
        batch_time, data_files, removed_count, acked_seeds = batch_df.selectExpr(
            "max(batch_time)",
            "collect_set(_metadata.file_path) FILTER (WHERE kind IS NULL)",
            "count_if(removed)",
            f"collect_set(key) FILTER (WHERE kind = '{_ACK_KEY}')",
        ).first()
        if batch_time in (None, self._progress.batch_time):
            return
        self._sow()
        staged = StagedBatch(())
        if data_files:
            known_keys = {
                column: self._known(column, batch_df, acked_seeds, removed_count > 0)
                for column in self._keys
            }
            # Read only the data files: alongside the many small state files, Spark would pack them into one or two tasks.
            data_df = store.spark.read.schema(batch_df.schema).parquet(
                *sorted(map(files.from_uri, data_files))
            )
            staged = stage_fn(
                data_df.filter("kind IS NULL").select("row.*", "place"), known_keys
            )
        changes = {change.table.name: change for change in staged.changes}
        baselines = {
            table.name: Baseline.of(store, table, changes.get(table.name))
            for _, table in self._tables()
        }
        pending = [
            seed_id for seed_id in self._progress.pending if seed_id not in acked_seeds
        ]
        progress = _StreamProgress(self._checkpoint(), batch_time, baselines, pending)
        staged._replace(
            notes={**staged.notes, f"{LOCAL}{self._name}": progress}
        ).commit(store)
        self._progress = progress

    def _known(
        self,
        column: str,
        batch_df: DataFrame,
        acked_seeds: Sequence[str],
        has_removals: bool,
    ) -> DataFrame:
        lookup_df = batch_df.select("kind", "key", "removed")
        if pending_paths := [
            f"{self._seed_folder}/{seed_id}"
            for seed_id in self._progress.pending
            if seed_id not in acked_seeds
        ]:
            seeds_df = self._store.spark.read.schema(_SEED_SCHEMA).parquet(
                *pending_paths
            )
            lookup_df = lookup_df.union(seeds_df)
            has_removals = has_removals or not seeds_df.filter("removed").isEmpty()
        (key_type,) = (
            field.type for field in self._keys[column][0].fields if field.name == column
        )
        keys_df = lookup_df.filter(col("kind") == column).select(
            col("key").try_cast(key_type).alias(column), "removed"
        )
        known_df = keys_df.select(column, col("removed").isNotNull().alias("stored"))
        if not has_removals:
            return known_df
        removed_df = keys_df.filter("removed").select(column)
        existing_df = build_key_filter(removed_df, column)(
            read_stored_keys(self._store, self._keys)[column]
        )
        return known_df.join(removed_df, column, "left_anti").unionByName(existing_df)

    def _sow(self) -> None:
        """Write a seed of the keys inserted or deleted by other jobs, if the tables changed since the last batch."""
        store = self._store
        seed_id = uuid.uuid4().hex
        diff_dfs = []
        baselines = {
            table.name: Baseline.of(store, table) for _, table in self._tables()
        }
        for column, table in self._tables():
            previous_baseline = Baseline(
                *self._progress.baselines.get(table.name, ([], ""))
            )
            if previous_baseline == baselines[table.name]:
                continue
            if previous_baseline.is_readable(store):
                net_changes_df = (
                    previous_baseline.signed_changes(store, table)
                    .groupBy(column)
                    .agg(F.sum("sign").alias("sign"))
                )
            else:
                net_changes_df = store.read_or_empty(table).withColumn("sign", lit(1))
            changed_df = net_changes_df.filter(f"{column} IS NOT NULL AND sign != 0")
            diff_dfs.append(
                changed_df.selectExpr(
                    f"'{column}' kind", f"string({column}) key", "sign < 0 removed"
                )
            )
        if diff_dfs:
            ack_df = create_report_df(
                store.spark, [(_ACK_KEY, seed_id, False)], _SEED_SCHEMA
            )
            union_all([ack_df, *diff_dfs]).write.parquet(
                f"{self._seed_folder}/{seed_id}"
            )
            self._progress = self._progress._replace(
                baselines=baselines, pending=[*self._progress.pending, seed_id]
            )

    def _tables(self) -> list[tuple[str, Table]]:
        return [
            (column, table) for column, tables in self._keys.items() for table in tables
        ]

    def _checkpoint(self) -> str | None:
        """Return the metadata that uniquely identifies this stream's checkpoint, or None if there is none yet."""
        path = f"{checkpoint_folder(self._store, self._name)}/metadata"
        return (
            files.read_text(self._store.spark, path)
            if files.exists(self._store.spark, path)
            else None
        )
