"""Test the SQLite data source. The values with mismatched types are synthetic."""

import itertools
import json
import sqlite3
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from matchloom.schema import Table, required
from matchloom.sources.sqlite_source import TableReader, connect, read_sqlite
from matchloom.workspace import run_concurrently, materialize
from tests.support import rows_of


def create_sqlite_file(path, script: str) -> str:
    with closing(sqlite3.connect(path)) as conn:
        conn.executescript(script)
    return str(path)


@pytest.fixture
def read(spark):
    return lambda path, table="t", **options: read_sqlite(
        spark, table, path=str(path), **options
    )


def test_infers_schema_from_values_and_rescues_type_mismatches(read, tmp_path):
    script = "CREATE TABLE t (n, x, s, b); INSERT INTO t VALUES (1, 2, 'a', x'ff'), ('one', 2.5, '', NULL);"
    create_sqlite_file(tmp_path / "1.db", script)
    create_sqlite_file(tmp_path / "2.db", "CREATE TABLE other (n);")
    create_sqlite_file(
        tmp_path / "3.db", "CREATE TABLE t (n); INSERT INTO t VALUES (3);"
    )
    df = read(tmp_path / "*.db")
    assert df.dtypes[1:-1] == [
        ("n", "bigint"),
        ("x", "double"),
        ("s", "string"),
        ("b", "binary"),
    ]
    assert [(*row[1:-1], row[-1] and json.loads(row[-1])) for row in rows_of(df)] == [
        (1, 2.0, "a", b"\xff", None),
        (None, 2.5, "", None, {"n": "one", "x": 2.5, "s": "", "b": None}),
        (3, None, None, None, None),
    ]
    assert read(tmp_path / "*.db", table="absent").isEmpty()


def test_partitions_by_rowid_range_and_preserves_row_numbers_when_filtered(
    read, tmp_path
):
    for name, rowid in {"dense": "n", "scattered": "n * n * 1000000000"}.items():
        numbers_cte = "WITH RECURSIVE numbers(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM numbers WHERE n < 25)"
        script = f"CREATE TABLE t (n); {numbers_cte} INSERT INTO t (rowid, n) SELECT {rowid}, n FROM numbers;"
        df = read(create_sqlite_file(tmp_path / name, script), rows_per_split=10)
        assert rows_of(df.groupBy(spark_partition_id()).count()) == [
            (0, 10),
            (1, 10),
            (2, 5),
        ]
        assert rows_of(read(tmp_path / name, where="n IN (3, 24)"), "_row_no", "n") == [
            (3, 3),
            (24, 24),
        ]


def test_filter_is_pushed_down_to_sqlite_and_uses_index(read, tmp_path):
    numbers_cte = "WITH RECURSIVE numbers(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM numbers WHERE n < 2000)"
    insert_sql = (
        f"{numbers_cte} INSERT INTO t SELECT n, printf('row %050d', n) FROM numbers;"
    )
    path = create_sqlite_file(
        tmp_path / "t.db",
        f"CREATE TABLE t (n INTEGER, s TEXT); {insert_sql} CREATE INDEX by_n ON t (n);",
    )
    reader = TableReader([path], "t", StructType().add("n", "long"), push_filters=True)
    reader.pushFilters([datasource.EqualTo(("n",), 7)])
    statement, parameters = reader.query(*reader.partitions())
    with connect(path) as conn:
        assert (
            "INDEX by_n"
            in conn.execute(f"EXPLAIN QUERY PLAN {statement}", parameters).fetchone()[
                -1
            ]
        )

    # Corrupt one page so that a full scan fails and only a read with a pushed-down filter can succeed.
    content = bytearray((tmp_path / "t.db").read_bytes())
    page_offset = content.index(b"row %050d" % 1_500) // 4096 * 4096
    content[page_offset : page_offset + 4096] = bytes(4096)
    (tmp_path / "t.db").write_bytes(content)
    assert rows_of(read(path, schema="n bigint, s string", where="n = 7")) == [
        (7, f"row {7:050d}")
    ]
    with pytest.raises(PySparkException, match="malformed"):
        read(path, schema="n bigint, s string").collect()


def test_pushed_filters_match_spark_semantics(spark, read, tmp_path):
    path = create_sqlite_file(
        tmp_path / "t.db",
        """CREATE TABLE t (n NUMERIC, x, s NUMERIC COLLATE NOCASE);
        INSERT INTO t VALUES (1, 0.5, 'kr'), (2, 2, 'KR'), ('many', 9e999, '!'), (NULL, NULL, NULL), (2.5, 'x', 5),
            (3000000000, -1, 'it''s 100%'), (-4, 1.5, CAST(x'6bff' AS TEXT));""",
    )
    schema = "n int, x double, s string, lacking bigint"
    unfiltered_df = materialize(read(path, schema=schema))
    conditions = [
        *(
            "n IS NULL",
            "n > 1",
            "n IN (1, 2) AND x <= 2",
            "x < double('nan')",
            "lacking IS NULL",
            "NOT n = 1",
        ),
        *("s = 'kr'", "s < '5'", "s <=> NULL", "contains(s, '0%')", "s = 'k\ufffd'"),
    ]
    pushdown_results = run_concurrently(
        spark,
        lambda condition: rows_of(read(path, schema=schema, where=condition)),
        conditions,
    )
    assert dict(zip(conditions, pushdown_results)) == {
        condition: rows_of(unfiltered_df.filter(condition)) for condition in conditions
    }


@pytest.mark.parametrize("where", [None, "n > 0"])
def test_filters_do_not_leak_between_queries(read, tmp_path, where):
    df = read(
        create_sqlite_file(
            tmp_path / "t.db", "CREATE TABLE t (n); INSERT INTO t VALUES (1), (2), (3);"
        ),
        where=where,
    )
    assert df.filter("n = 1").union(df).union(df.filter("n = 2")).count() == 5
    assert (df.filter("n = 1").count(), df.count()) == (1, 3)


@pytest.mark.parametrize(
    ("type_", "fitting", "misfits"),
    [
        ("smallint", [-32768, 32767], [32768, -32769, 1.0, "1", b"1"]),
        ("int", [-(2**31), 2**31 - 1], [2**31, -(2**63), 1.5]),
        ("bigint", [-(2**63), 2**63 - 1], [2.0, ""]),
        ("double", [0.1, float("inf"), 9 * 10**15], [9 * 10**15 + 1, "0.1"]),
        ("string", ["", "é"], [1, 0.1 + 0.2, b"text"]),
        ("binary", [b"", b"\xff"], ["text", 0]),
    ],
)
def test_rescues_type_mismatches_without_typeof_checks_in_sql(
    spark, tmp_path, type_, fitting, misfits
):
    schema = StructType.fromDDL(f"v {type_}, _rescued string")
    executed_statements = []
    for index, invalid_value in enumerate(misfits):
        path = create_sqlite_file(tmp_path / f"{index}.db", "CREATE TABLE t (v);")
        valid_values = [*fitting, None] * 500
        with closing(sqlite3.connect(path)) as conn, conn:
            conn.executemany(
                "INSERT INTO t VALUES (?)", zip([*valid_values, invalid_value])
            )
        reader = TableReader([path], "t", schema)
        with connect(path) as conn:
            conn.set_trace_callback(executed_statements.append)
            batches = list(reader.batches(conn, *reader.partitions()))
        *valid_rows, rescued_row = (
            row for batch in batches for row in batch.to_pylist()
        )
        assert valid_rows == [{"v": value, "_rescued": None} for value in valid_values]
        assert rescued_row["v"] is None
        assert json.loads(rescued_row["_rescued"]) == {
            "v": (
                [len(invalid_value)]
                if isinstance(invalid_value, bytes)
                else invalid_value
            )
        }
    scans = [statement for statement in executed_statements if 'FROM "t"' in statement]
    assert scans and not any("typeof" in statement for statement in scans)


@pytest.mark.parametrize("width", [6, 150])
def test_packed_integer_read_matches_per_column_read(tmp_path, width):
    int_columns = [f"n{index}" for index in range(width)]
    edge_cases = [
        None,
        -(2**63),
        2**63 - 1,
        2**31,
        32768,
        1.0,
        0.1 + 0.2,
        float("inf"),
        "1",
        "null",
        "1,2\n",
        "",
        b"",
        b"\0",
    ]
    rows = [[key, "text", *range(key, key + width)] for key in range(60)]
    for row, (value, index) in zip(rows, itertools.product(edge_cases, (1, 2, 3, -1))):
        row[index] = value
    schema = (
        StructType()
        .add("key", "long")
        .add("s", "string")
        .add("lacking", "integer")
        .add("_rescued", "string")
    )
    for name, type_ in zip(int_columns, itertools.cycle(["short", "long", "integer"])):
        schema.add(name, type_)
    columns_ddl = f"(key PRIMARY KEY, s, {', '.join(int_columns)})"
    path = create_sqlite_file(
        tmp_path / "t.db",
        f"CREATE TABLE packed {columns_ddl}; CREATE TABLE plain {columns_ddl} WITHOUT ROWID;",
    )
    actual, fetched_column_counts = {}, {}
    for table in ("packed", "plain"):
        with closing(sqlite3.connect(path)) as conn, conn:
            conn.executemany(f"INSERT INTO {table} VALUES (?, ?{', ?' * width})", rows)
        reader = TableReader([path], table, schema)
        with connect(path) as conn:
            actual[table] = pa.Table.from_batches(
                reader.batches(conn, *reader.partitions())
            ).to_pylist()
            fetched_column_counts[table] = len(
                conn.execute(*reader.query(*reader.partitions())).fetchone()
            )
    assert actual["packed"] == actual["plain"]
    assert actual["packed"][-1] == dict(
        zip(["key", "s", *int_columns], rows[-1]), lacking=None, _rescued=None
    )
    assert [row["n1"] for row in actual["packed"]] == [
        row[3] if type(row[3]) is int else None for row in rows
    ]
    assert (
        fetched_column_counts["packed"] <= fetched_column_counts["plain"] - width // 2
    )


def test_invalid_utf8_in_later_batch_is_replaced_without_dropping_or_duplicating_rows(
    tmp_path,
):
    numbers_cte = "WITH RECURSIVE numbers(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM numbers WHERE n < 6000)"
    insert_sql = f"{numbers_cte} INSERT INTO t SELECT n, iif(n % 2500, 'k', CAST(x'6bff' AS TEXT)) FROM numbers;"
    path = create_sqlite_file(tmp_path / "t.db", f"CREATE TABLE t (n, s); {insert_sql}")
    reader = TableReader([path], "t", StructType().add("n", "long").add("s", "string"))
    with connect(path) as conn:
        actual = pa.Table.from_batches(
            reader.batches(conn, *reader.partitions())
        ).to_pylist()
    assert actual == [
        {"n": n, "s": "k" if n % 2_500 else "k\ufffd"} for n in range(1, 6_001)
    ]
