"""Test helpers for building small tables and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchloom.game import SLOTS
from matchloom.schema import TABLES
from matchloom.sources.files import from_uri
from matchloom.statements import prepend_ctes

ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NOON = datetime(2025, 6, 1, 12)
NOON_MS = 1_748_779_200_000


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the declared schema of ``table_name``.

    Missing values are null, except ``id`` and ``row_no``, which default to the 1-based row number.
    """
    schema = pa.schema(
        (field.name, ARROW_TYPES[field.type]) for field in TABLES[table_name].fields
    )
    numbered_rows = [
        {"id": row_number, "row_no": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def match(match_id: str, **overrides) -> dict:
    """Build a match row whose defaults are valid for modelling."""
    defaults = {
        "game_creation": NOON_MS,
        "game_duration": 1800,
        "game_version": "15.1.1",
        "queue_id": 420,
    }
    return {
        "match_id": match_id,
        **defaults,
        "team_100_win": 1,
        "region": "kr",
        **overrides,
    }


def make_lineup(
    match_id: str,
    champions: Iterable[int] = range(1, 11),
    puuids: Sequence[str | None] = (),
) -> list[dict]:
    """Build the ten player rows for a match."""
    return [
        {
            "match_id": match_id,
            "team_id": team,
            "position": role,
            "champion_id": champion,
            "puuid": puuid,
        }
        for (team, role), champion, puuid in zip(
            SLOTS, champions, puuids or [None] * len(SLOTS), strict=True
        )
    ]


def make_source_row(table_name: str, content: Mapping | str | None) -> dict:
    return {
        "table_name": table_name,
        "row_json": json.dumps(content) if isinstance(content, Mapping) else content,
    }


def make_delivery(delivery_id: int, content: Mapping | str | None, **overrides) -> dict:
    payload = json.dumps(content) if isinstance(content, Mapping) else content
    return {"id": delivery_id, "received_at": NOON, "payload": payload, **overrides}


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        return tuple(
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def query_duckdb(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against a directory of plain Parquet tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def query_duckdb_pandas(folder: str, sql: str) -> pd.DataFrame:
    """Like ``query_duckdb``, but support the library's shared CTEs and return a pandas DataFrame."""
    return query_duckdb(folder, prepend_ctes(sql)).to_pandas()


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    assert _normalize_schema(found) == _normalize_schema(expected)
    assert found.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _sort_rows(zip(*(column.to_pylist() for column in table.columns)))
        for table in (found, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_schema(table: pa.Table) -> list[tuple]:
    """Return column names and types, dropping list element field names, which differ between engines."""
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def reference_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force, comparing every positive score with every negative score."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def collect_scan_metrics(frame: DataFrame) -> Counter:
    """Execute a query and sum its ``numOutputRows`` and ``numFiles`` scan metrics. The query must not shuffle."""
    frame.collect()
    totals = Counter()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    for scan in map(scans.apply, range(scans.size())):
        totals.update(
            {
                name: scan.metrics().apply(name).value()
                for name in ("numOutputRows", "numFiles")
            }
        )
    return totals


@contextmanager
def unreadable(*frames: DataFrame) -> Iterator[None]:
    """Temporarily zero out the input files of the given DataFrames so that any read fails.

    Files are overwritten in place, so only use this on a store that the test owns.
    """
    paths = [
        Path(from_uri(uri).removeprefix("file:"))
        for frame in frames
        for uri in frame.inputFiles()
    ]
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}

    def rewrite_files(transform: Callable[[bytes], bytes]) -> None:
        for path, (original, mtime_ns) in originals.items():
            path.write_bytes(transform(original))
            os.utime(path, ns=(mtime_ns, mtime_ns))

    rewrite_files(lambda original: bytes(len(original)))
    try:
        yield
    finally:
        rewrite_files(bytes)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs, resetting them to their defaults on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_call(
    monkeypatch, target, name: str, call: int = 1, after: bool = False
) -> None:
    """Patch a method to raise ``SimulatedCrash`` on its ``call``-th invocation, before or ``after`` it runs."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    monkeypatch.setattr(target, name, wrapper)
