"""Tests for the loader's validation rules and sources. All malformed rows are synthetic."""

import json
import sqlite3
from contextlib import closing
from datetime import date, datetime

import numpy as np
import pytest

from matchloom.plans.loading.database_files import profile_database_files
from matchloom.plans.loading.inspection import load_quarantine
from matchloom.plans.loading.migrate import migrate_database
from matchloom.schema import (
    Table,
)
from matchloom.sources.sqlite import SqliteFiles
from tests.support import match, rows_of

REJECTED = "refused"

# Expected result of casting each JSON literal, grouped by target column type.
CONVERSIONS = {
    "int": {
        **{
            "7": 7,
            '" -7 "': -7,
            '"+007"': 7,
            "2.5": 3,
            "-2.5": -3,
            "2.4999999999999999999": 2,
            "1E2": 100,
        },
        **{"2147483647.4": 2**31 - 1, "-0.0": 0, "1e-400": 0, "null": None},
        **dict.fromkeys(
            [
                '"2.0"',
                '""',
                '"1e2"',
                r'"7\n"',
                r'"\t7"',
                "2147483647.5",
                "1e400",
                "true",
                "[7]",
            ],
            REJECTED,
        ),
    },
    "smallint": {"2": 2, "-32768": -32768, "40000": REJECTED, '"32768"': REJECTED},
    "bigint": {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": REJECTED,
    },
    "double": {
        "0.52": 0.52,
        "3": 3.0,
        '" 1e-2"': 0.01,
        **dict.fromkeys(['"NaN"', '"1d"', "1e400", "false"], REJECTED),
    },
    "float": {"0.5": 0.5, "1e300": REJECTED},
    "string": {
        **{
            '" Kr "': " Kr ",
            "15.10": "15.10",
            "1e+3": "1e+3",
            "12": "12",
            '"true"': "true",
            '"{"': "{",
            '""': "",
        },
        **dict.fromkeys(["true", "[]", '{"a": 1}'], REJECTED),
    },
    "date": {
        '"2024-02-29"': date(2024, 2, 29),
        **dict.fromkeys(
            [
                '"2025-02-29"',
                '"2025-1-1"',
                '"2025"',
                '"2025-01-01 00:00:00"',
                "20250101",
            ],
            REJECTED,
        ),
    },
    "timestamp_ntz": {
        '"2025-03-09T02:30:00.25"': datetime(2025, 3, 9, 2, 30, 0, 250_000),
        '"0001-01-01 00:00:00"': datetime.min,
        **dict.fromkeys(
            [
                '"2025-01-01"',
                '"2025-01-01 24:00:00"',
                '"2025-01-01 00:00:00.1234567"',
                "0",
            ],
            REJECTED,
        ),
    },
}


def create_sqlite_file(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)


@pytest.mark.parametrize(
    "rows_per_split, mounted", [(1, True), (3, True), (100, True), (3, False)]
)
def test_sqlite_scan_returns_all_rows_in_order(
    spark, tmp_path, rows_per_split, mounted
):
    create_sqlite_file(
        tmp_path / "first #1.db",
        """CREATE TABLE t (id INTEGER PRIMARY KEY AUTOINCREMENT, v);
        INSERT INTO t VALUES (9000000000000000000, 'last'), (-5, 1), (7, '1'), (8, 1.5), (9, NULL), (99, x'01');
        CREATE TABLE "odd ""name" (k TEXT PRIMARY KEY) WITHOUT ROWID;
        INSERT INTO "odd ""name" VALUES ('이름');
        CREATE TABLE unused (w);""",
    )
    wal_script = "PRAGMA journal_mode = WAL; CREATE TABLE t (v); INSERT INTO t VALUES (''), ('');"
    create_sqlite_file(tmp_path / "second.db", wal_script)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.collectors.link./files", tmp_path.as_uri()
    )
    source = SqliteFiles(
        spark,
        f"{tmp_path if mounted else 'viewfs://collectors/files'}/*.db",
        rows_per_split,
    )
    assert [
        (table, json.loads(row_json)) for _, table, row_json in rows_of(source.scan())
    ] == [
        ('odd "name', {"k": "이름"}),
        *(("t", {"v": value}) for value in [1, "1", 1.5, None, [1], "last", "", ""]),
    ]
    profile_df = profile_database_files(source, ["t", "unused", "absent"])
    assert rows_of(profile_df) == [("t", "v", 8, 1, 5), ("unused", "w", 0, 0, 0)]
