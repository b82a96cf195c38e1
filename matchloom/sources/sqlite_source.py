"""Spark data source for SQLite files, with typed columns, parallel reads and filter pushdown.

    read_sqlite(spark, "matches", where="region = 'kr'", path="/mnt/collectors/*.db")

The files must be on storage mounted on the driver and all executors, and must not be written to during the read. Each
task reads one rowid range of a table. A file that does not contain the table contributes no rows.

SQLite allows any value in any column. A value that does not match its column's type is read as null, never silently
coerced. Without a schema, each column's type is inferred as the most common type among its first values. An explicit
schema also selects which columns are read, and may include these metadata columns:

- ``_row_no``: a row number ordered by file, table and rowid, independent of filters and split size;
- ``_rescued``: the full row as JSON, if the other columns could not represent all of it;
- ``_absent``: the names of the schema columns that are missing from the row's file.
"""

import glob
import itertools
import json
import math
import sqlite3
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, field
from types import NoneType
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchloom.workspace import ship_library

ROW_NO = "_row_no"
RESCUED = "_rescued"
ABSENT = "_absent"

ROWS_PER_SPLIT = 500_000

# Maps SQLite storage classes to Spark types.
STORAGE_TYPES = {
    "integer": "bigint",
    "real": "double",
    "text": "string",
    "blob": "binary",
}

# SQL predicates that check whether a value can be read losslessly as each Spark type.
_TYPE_CHECK_SQL = {
    "smallint": "typeof({0}) = 'integer' AND {0} BETWEEN -32768 AND 32767",
    "int": "typeof({0}) = 'integer' AND {0} BETWEEN -2147483648 AND 2147483647",
    "bigint": "typeof({0}) = 'integer'",
    "double": "typeof({0}) = 'real' OR typeof({0}) = 'integer' AND {0} BETWEEN -9e15 AND 9e15",
    "string": "typeof({0}) = 'text'",
    "binary": "typeof({0}) = 'blob'",
}

# The same checks for fetched values: the Python type that is always valid, and the range of valid integers.
_ACCEPTED_VALUES = {
    "smallint": (NoneType, range(-(2**15), 2**15)),
    "int": (NoneType, range(-(2**31), 2**31)),
    "bigint": (int, range(0)),
    "double": (float, range(-9 * 10**15, 9 * 10**15 + 1)),
    "string": (str, range(0)),
    "binary": (bytes, range(0)),
}

_COMPARISON_OPERATORS = {
    source.LessThan: "<",
    source.LessThanOrEqual: "<=",
    source.GreaterThan: ">",
    source.GreaterThanOrEqual: ">=",
}

# Each file gets its own range of row numbers, so numbering does not depend on the sizes of other files.
_ROWS_PER_FILE = 2**44
# Small enough for a batch to stay in the CPU cache while it is transposed into columns.
_ROWS_PER_BATCH = 1_000
# Bounds on the number of integer columns packed into one string. Packing fewer gives no speedup, and SQLite limits
# the number of function arguments.
_MIN_PACKED, _MAX_PACKED = 6, 96
_PACKED, _ROWID = object(), object()
_SAMPLE_SIZE = 1_000
_MAX_IN_LIST_SIZE = 1_000
_ALL_ROWIDS = (-math.inf, math.inf)

_registered_sessions: WeakSet[SparkSession] = WeakSet()


@dataclass(frozen=True)
class NameMapping:
    """Table and column name mapping: ``renames`` maps source names to new ones, and ``ignored`` columns are not read.

    Ignored columns are listed by their new names, as ``table.column``, or as ``column`` to match all tables.
    """

    renames: Mapping[str, str] = field(default_factory=dict)
    ignored: Sequence[str] = ()

    def tables(self, conn: sqlite3.Connection) -> list["StoredTable"]:
        catalog_sql = "SELECT name, NOT wr FROM pragma_table_list WHERE type = 'table' AND name NOT GLOB 'sqlite_*'"
        tables = []
        for source_name, has_rowid in sorted(conn.execute(catalog_sql)):
            name = self.renames.get(source_name, source_name)
            columns = {
                new: _quote_identifier(old)
                for (old,) in conn.execute(
                    "SELECT name FROM pragma_table_info(?)", [source_name]
                )
                if (new := self.renames.get(old, old)) not in self.ignored
                and f"{name}.{new}" not in self.ignored
            }
            tables.append(
                StoredTable(name, _quote_identifier(source_name), columns, has_rowid)
            )
        return tables


@dataclass(frozen=True)
class StoredTable:
    """A table in one file, with its mapped ``name`` and the quoted SQL identifiers of the table and its ``columns``."""

    name: str
    sql: str
    columns: Mapping[str, str]
    has_rowid: bool

    def place(self, path: str) -> str:
        """Return a unique identifier for this table in the file at ``path``."""
        return f"{self.sql} in {path}"

    def type_votes(self, conn: sqlite3.Connection, column: str) -> Counter:
        """Sample a column's first values and count them by Spark type."""
        sample_sql = f"SELECT typeof({self.columns[column]}) AS class FROM {self.sql} LIMIT {_SAMPLE_SIZE}"
        class_counts = conn.execute(
            f"SELECT class, count(*) FROM ({sample_sql}) WHERE class != 'null' GROUP BY 1"
        )
        return Counter(
            {
                STORAGE_TYPES[storage_class]: count
                for storage_class, count in class_counts
            }
        )


@dataclass
class Split(source.InputPartition):
    """An input partition of a ``table``. ``rows`` is the SQL that selects its rows and their row numbers."""

    path: str
    table: StoredTable
    rows: str


def connect(path: str, content: bytes | None = None) -> closing[sqlite3.Connection]:
    """Open the file at ``path`` read-only, or load ``content`` into an in-memory database if it is given."""
    if content is None:
        conn = sqlite3.connect(
            f"file:{quote(path.removeprefix('file:'))}?mode=ro", uri=True
        )
    else:
        conn = sqlite3.connect(":memory:")
        if content:
            # Reset the two header bytes that enable WAL mode, which in-memory databases do not support.
            conn.deserialize(content[:18] + b"\x01\x01" + content[20:])
    conn.text_factory = _decode_lossy
    return closing(conn)


def infer_column_type(type_counts: Counter) -> str:
    """Return the most common type, or string if there are no values. Integers mixed with doubles count as doubles."""
    if type_counts["double"]:
        type_counts = Counter(
            {
                **type_counts,
                "bigint": 0,
                "double": type_counts["double"] + type_counts["bigint"],
            }
        )
    return max(sorted(type_counts), key=type_counts.get, default="string")


class TableReader(source.DataSourceReader):
    """Reads the table ``name`` from the files at ``paths`` using ``schema``.

    ``spans`` restricts the read to the listed tables (keyed by ``StoredTable.place``) and to an inclusive rowid range
    in each.
    """

    def __init__(
        self,
        paths: Sequence[str],
        name: str,
        schema: StructType,
        name_mapping: NameMapping = NameMapping(),
        rows_per_split: int = ROWS_PER_SPLIT,
        push_filters: bool = False,
        spans: Mapping[str, Sequence[int]] | None = None,
    ):
        self._push_filters = push_filters
        self._spans = spans
        self._file_numbers = {path: index for index, path in enumerate(paths)}
        self._name = name
        self._naming = name_mapping
        self._rows_per_split = rows_per_split
        self._schema = to_arrow_schema(schema)
        requested = {column.name: column.dataType.simpleString() for column in schema}
        self._types = {
            name: type_
            for name, type_ in requested.items()
            if name not in (ROW_NO, RESCUED, ABSENT)
        }
        if unknown := set(self._types.values()) - set(_TYPE_CHECK_SQL):
            raise ValueError(
                f"SQLite has no {', '.join(sorted(unknown))}; ask for one of {', '.join(_TYPE_CHECK_SQL)}"
            )
        self._conditions: list[tuple[str, str, Sequence]] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        """Push supported filters down to SQLite so it can use its indexes. Spark still re-evaluates every filter."""
        if self._push_filters:
            self._conditions = [
                (f.attribute[0], *condition)
                for f in filters
                if (condition := self._condition(f))
            ]
        return filters

    def partitions(self) -> list[Split]:
        splits = []
        for path in self._file_numbers:
            with connect(path) as conn:
                splits += self.splits(conn, path)
        return splits

    def read(self, partition: Split | None) -> Iterator[pa.RecordBatch]:
        if partition:
            with connect(partition.path) as conn:
                yield from self.batches(conn, partition)

    def splits(self, conn: sqlite3.Connection, path: str) -> Iterator[Split]:
        [(file_bytes,)] = conn.execute(
            "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
        )
        for table_index, table in enumerate(self._naming.tables(conn)):
            rowid_range = (
                _ALL_ROWIDS
                if self._spans is None
                else self._spans.get(table.place(path))
            )
            if table.name == self._name and rowid_range:
                # The file size in bytes is an upper bound on any table's row count.
                first_row_no = (
                    self._file_numbers[path] * _ROWS_PER_FILE
                    + table_index * file_bytes
                    + 1
                )
                columns = "_rowid_ AS _rowid_, *" if table.has_rowid else "*"
                for row_no_sql, clause in self._ranges(
                    conn, table, rowid_range, first_row_no, file_bytes
                ):
                    yield Split(
                        path,
                        table,
                        f"SELECT {row_no_sql} AS {ROW_NO}, {columns} FROM {table.sql} {clause}",
                    )

    def batches(
        self, conn: sqlite3.Connection, split: Split
    ) -> Iterator[pa.RecordBatch]:
        """Yield a split as Arrow batches. Types are checked per column, and only mismatched rows need extra work."""
        projection = self._selected(split.table)
        batch_size = _ROWS_PER_BATCH * max(1, len(self._schema) // len(projection))
        for cells in _cells(conn, *self.query(split), batch_size):
            raw_columns = {
                name: cells[index :: len(projection)]
                for index, name in enumerate(projection)
            }
            yield self._batch(conn, split.table, raw_columns)

    def query(self, split: Split) -> tuple[str, list]:
        """Return the SQL query for a split and its bind parameters."""
        columns = split.table.columns
        conditions = " AND ".join(
            sql.format(columns.get(name, "NULL")) for name, sql, _ in self._conditions
        )
        select_list = ", ".join(self._selected(split.table).values())
        parameters = [value for *_, values in self._conditions for value in values]
        return (
            f"SELECT {select_list} FROM ({split.rows}) WHERE {conditions or 1}",
            parameters,
        )

    def _selected(self, table: StoredTable) -> dict[object, str]:
        """Return the SELECT expressions. Integers are packed into one string to avoid a Python object per value."""
        packed = self._packed(table)
        projection = {
            name: sql
            for name, sql in table.columns.items()
            if name in self._types and name not in packed
        }
        projection[ROW_NO] = ROW_NO
        if RESCUED in self._schema.names and not self._holds_all(table):
            projection[RESCUED] = _json_object_sql(table.columns)
        if packed:
            projection |= {
                _PACKED: _json_array_sql([table.columns[name] for name in packed]),
                _ROWID: "_rowid_",
            }
        return projection

    def _packed(self, table: StoredTable) -> list[str]:
        """Return the columns to pack into one string. Packing loses mismatched values, so refetching needs a rowid."""
        names = [
            name
            for name in table.columns
            if self._types.get(name) in ("smallint", "int", "bigint")
        ]
        return (
            names[:_MAX_PACKED] if table.has_rowid and len(names) >= _MIN_PACKED else []
        )

    def _batch(
        self,
        conn: sqlite3.Connection,
        table: StoredTable,
        raw_columns: dict[object, list],
    ) -> pa.RecordBatch:
        num_rows = len(raw_columns[ROW_NO])
        packed = self._packed(table)
        lookup_sql = f"SELECT {', '.join(table.columns.values())} FROM {table.sql} WHERE _rowid_ = ?"

        def get_raw_row(row_index: int) -> dict:
            if packed:
                return dict(
                    zip(
                        table.columns,
                        conn.execute(
                            lookup_sql, [raw_columns[_ROWID][row_index]]
                        ).fetchone(),
                    )
                )
            return {name: raw_columns[name][row_index] for name in table.columns}

        unpacked, bad_rows = (
            _unpack_int_columns(raw_columns[_PACKED], packed, get_raw_row)
            if packed
            else ({}, set())
        )
        values = {RESCUED: [None] * num_rows} | raw_columns | unpacked
        for name, type_ in self._types.items():
            arrow_type = self._schema.field(name).type
            if name in table.columns:
                values[name], bad_indices = _to_typed_array(
                    values[name], type_, arrow_type
                )
                bad_rows.update(bad_indices)
            else:
                values[name] = pa.nulls(num_rows, arrow_type)
        if bad_rows and RESCUED in self._schema.names and self._holds_all(table):
            json_sql = "SELECT " + _json_object_sql(
                {name: f"?{i}" for i, name in enumerate(table.columns, start=1)}
            )
            for row_index in bad_rows:
                [(values[RESCUED][row_index],)] = conn.execute(
                    json_sql, list(get_raw_row(row_index).values())
                )
        if ABSENT in self._schema.names:
            missing_columns = [
                name for name in self._types if name not in table.columns
            ]
            values[ABSENT] = pa.repeat(
                pa.scalar(missing_columns, self._schema.field(ABSENT).type), num_rows
            )
        return pa.record_batch(
            {name: values[name] for name in self._schema.names}, schema=self._schema
        )

    def _holds_all(self, table: StoredTable) -> bool:
        return table.columns.keys() <= self._types.keys()

    def _condition(self, filter_: source.Filter) -> tuple[str, Sequence] | None:
        """Translate a filter into a SQL predicate and bind parameters, or return None if it cannot be pushed down.

        The predicate is true for every row that passes the filter. Range comparisons on strings are not pushed down,
        because their sort order depends on the file's encoding.
        """
        type_ = self._types.get(getattr(filter_, "attribute", [None])[0])
        if type_ in (None, "binary"):
            return None
        if isinstance(filter_, source.IsNotNull):
            return "{0} IS NOT NULL", ()
        if isinstance(filter_, source.IsNull):
            return f"NOT ({_TYPE_CHECK_SQL[type_]})", ()
        values = filter_.value if isinstance(filter_, source.In) else (filter_.value,)
        if len(values) > _MAX_IN_LIST_SIZE or not all(map(_is_pushdown_safe, values)):
            return None
        if isinstance(filter_, source.EqualTo | source.EqualNullSafe | source.In):
            return f"{{0}} IN ({', '.join('?' * len(values))})", values
        if isinstance(
            filter_,
            source.StringStartsWith | source.StringEndsWith | source.StringContains,
        ):
            return "instr({0}, ?)", values
        if type(filter_) in _COMPARISON_OPERATORS and type_ != "string":
            return f"{{0}} {_COMPARISON_OPERATORS[type(filter_)]} ?", values
        return None

    def _ranges(
        self,
        conn: sqlite3.Connection,
        table: StoredTable,
        rowid_range: Sequence[int],
        first_row_no: int,
        max_rows: int,
    ) -> Iterator[tuple[str, str]]:
        """Yield the row number expression and WHERE clause for each split."""
        if not table.has_rowid:
            yield f"row_number() OVER () + {first_row_no - 1}", ""
            return
        # Separate subqueries let SQLite find the min and max without a table scan.
        bounds_sql = ", ".join(
            f"(SELECT {agg}(_rowid_) FROM {table.sql})" for agg in ("min", "max")
        )
        [(min_rowid, max_rowid)] = conn.execute(f"SELECT {bounds_sql}")
        if min_rowid is None:
            return
        low = max(min_rowid, rowid_range[0])
        high = min(max_rowid, rowid_range[1])
        if max_rowid - min_rowid < max_rows:
            for start in range(low, high + 1, self._rows_per_split):
                end = min(start + self._rows_per_split - 1, high)
                yield f"_rowid_ - ({min_rowid}) + {first_row_no}", f"WHERE _rowid_ BETWEEN {start} AND {end}"
            return
        # The rowids are so sparse that equal-width ranges would be mostly empty, so find split boundaries with OFFSET.
        boundary_sql = f"SELECT _rowid_ FROM {table.sql} WHERE _rowid_ >= ? ORDER BY _rowid_ LIMIT 1 OFFSET ?"
        while low <= high:
            (next_start,) = conn.execute(
                boundary_sql, [low, self._rows_per_split]
            ).fetchone() or (high + 1,)
            row_no_sql = f"row_number() OVER (ORDER BY _rowid_) + {first_row_no - 1}"
            yield row_no_sql, f"WHERE _rowid_ BETWEEN {low} AND {next_start - 1}"
            low = next_start
            first_row_no = first_row_no + self._rows_per_split


class SqliteSource(source.DataSource):
    """The ``sqlite`` format, with the options ``table``, ``path`` (a glob), ``rows_per_split`` and ``push_filters``.

    These options are JSON-encoded: ``files`` (a list of paths to use instead of the glob), ``spans``, and the
    ``NameMapping`` fields ``renames`` and ``ignored``.
    """

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> str:
        type_counts = defaultdict(Counter)
        for path in self._paths():
            with connect(path) as conn:
                for table in self._naming().tables(conn):
                    for column in (
                        table.columns if table.name == self.options["table"] else ()
                    ):
                        if type_counts[column].total() < _SAMPLE_SIZE:
                            type_counts[column] += table.type_votes(conn, column)
        columns = [
            column_ddl(column, infer_column_type(counts))
            for column, counts in type_counts.items()
        ]
        return ", ".join([f"{ROW_NO} bigint", *columns, f"{RESCUED} string"])

    def reader(self, schema: StructType) -> TableReader:
        rows_per_split = int(self.options.get("rows_per_split", ROWS_PER_SPLIT))
        push_filters = self.options.get("push_filters") == "true"
        table = self.options["table"]
        spans = json.loads(self.options.get("spans", "null"))
        return TableReader(
            self._paths(),
            table,
            schema,
            self._naming(),
            rows_per_split,
            push_filters,
            spans,
        )

    def _paths(self) -> list[str]:
        if "files" in self.options:
            return json.loads(self.options["files"])
        if not (paths := sorted(glob.glob(self.options["path"].removeprefix("file:")))):
            raise FileNotFoundError(self.options["path"])
        return paths

    def _naming(self) -> NameMapping:
        return NameMapping(
            json.loads(self.options.get("renames", "{}")),
            json.loads(self.options.get("ignored", "[]")),
        )


def register_sqlite(spark: SparkSession) -> None:
    """Register the ``sqlite`` format with a session and enable filter pushdown for Python data sources."""
    if spark not in _registered_sessions:
        ship_library(spark)
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(SqliteSource)
        _registered_sessions.add(spark)


def read_sqlite(
    spark: SparkSession,
    table: str,
    schema: str | None = None,
    where: Column | str | None = None,
    **options,
) -> DataFrame:
    """Read the rows of ``table`` that match ``where``, pushing the filter down if possible. See ``SqliteSource``.

    Spark 4.1 shares one set of pushed filters across all queries on a loaded Python source, so one query's filter would
    drop rows from the next. That is why ``push_filters`` is off by default. It is safe here because a nondeterministic
    predicate on top of ``where`` acts as a pushdown barrier, so later filters never reach the source.
    """
    register_sqlite(spark)
    df = spark.read.load(
        format="sqlite",
        schema=schema,
        table=table,
        push_filters=where is not None,
        **options,
    )
    return df if where is None else df.where(where).where("spark_partition_id() >= 0")


def column_ddl(name: str, type_: str) -> str:
    return f"`{name.replace('`', '``')}` {type_}"


def _decode_lossy(raw: bytes) -> str:
    return raw.decode(errors="replace")


def _cells(
    conn: sqlite3.Connection, query: str, parameters: Sequence, batch_size: int
) -> Iterator[list]:
    """Yield the flattened values of ``batch_size`` rows at a time.

    Lossy decoding costs a Python call per string, so it is only enabled after a decoding error.
    """
    cursor = conn.execute(query, parameters)
    offset = 0
    decode = str
    while True:
        conn.text_factory = decode
        try:
            cells = list(
                itertools.chain.from_iterable(itertools.islice(cursor, batch_size))
            )
        except sqlite3.OperationalError:
            if decode is _decode_lossy:
                raise
            cursor, decode = (
                conn.execute(f"{query} LIMIT -1 OFFSET {offset}", parameters),
                _decode_lossy,
            )
            continue
        finally:
            conn.text_factory = _decode_lossy
        if not cells:
            return
        yield cells
        offset += batch_size


def _json_array_sql(columns: Sequence[str]) -> str:
    """Build SQL that serializes ``columns`` as a JSON array. Padding zeros keep the brackets out of the data fields."""
    has_blob = " OR ".join(f"{column} >= x'' COLLATE BINARY" for column in columns)
    return f"CASE WHEN {has_blob} THEN 'blob' ELSE json_array(0, {', '.join(columns)}, 0) END"


def _unpack_int_columns(
    lines: list[str], names: Sequence[str], get_raw_row: Callable[[int], Mapping]
) -> tuple[dict[str, pa.Array], set[int]]:
    """Parse packed ``lines`` into columns, nulling non-integer values. Also return the indices of the affected rows."""
    bad_rows = pc.indices_nonzero(
        pc.match_substring_regex(pa.array(lines), r"[^\[\],0-9nul-]")
    ).to_pylist()
    for row_index in bad_rows:
        cleaned = (
            str(value) if type(value) is int else "null"
            for value in map(get_raw_row(row_index).get, names)
        )
        lines[row_index] = f"[0,{','.join(cleaned)},0]"
    csv_bytes = "\n".join(lines).encode()
    csv_names = [str(index) for index in range(len(names))]
    columns = csv.read_csv(
        pa.BufferReader(csv_bytes),
        csv.ReadOptions(use_threads=False, column_names=["[", *csv_names, "]"]),
        convert_options=csv.ConvertOptions(
            column_types=dict.fromkeys(csv_names, pa.int64()),
            include_columns=csv_names,
            null_values=["null"],
        ),
    ).columns
    return {name: column.combine_chunks() for name, column in zip(names, columns)}, set(
        bad_rows
    )


def _to_typed_array(
    values: list | pa.Array, type_: str, arrow_type: pa.DataType
) -> tuple[pa.Array, list[int]]:
    """Convert ``values`` to an Arrow array, nulling those that are invalid for ``type_``. Also return their indices."""
    if isinstance(values, pa.Array):
        with suppress(pa.ArrowInvalid):
            return values.cast(arrow_type), []
        values = values.to_pylist()
    py_type, int_range = _ACCEPTED_VALUES[type_]
    if set(map(type, values)) <= {
        NoneType,
        int if pa.types.is_integer(arrow_type) else py_type,
    }:
        # Arrow rejects out-of-range integers, so no explicit range check is needed here.
        with suppress(pa.ArrowInvalid, OverflowError):
            return pa.array(values, arrow_type), []
    cleaned = [
        x if type(x) is py_type or type(x) is int and x in int_range else None
        for x in values
    ]
    return pa.array(cleaned, arrow_type), [
        index for index, value in enumerate(values) if value is not cleaned[index]
    ]


def _is_pushdown_safe(value: object) -> bool:
    """Check that SQLite and Spark compare a value alike. Invalid text is replaced on read, and SQLite has no NaN."""
    if isinstance(value, str):
        return "\ufffd" not in value and "\0" not in value
    return isinstance(value, int | float) and not math.isnan(value)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _json_object_sql(columns: Mapping[str, str]) -> str:
    """Build SQL that serializes a row as a JSON object inside SQLite.

    ``quote`` preserves the full precision of reals. A blob is encoded as a one-element array holding its length.
    """
    members = []
    for name, column in columns.items():
        json_key = json.dumps(name).replace("'", "''")
        value = f"""CASE typeof({column})
            WHEN 'real' THEN replace(quote({column}), 'Inf', '9e999')
            WHEN 'blob' THEN '[' || length({column}) || ']'
            ELSE json_quote({column})
        END"""
        members.append(f"('{',' if members else ''}{json_key}:' || {value})")
    return " || ".join(["'{'", *members, "'}'"])
