"""Read the collectors' SQLite database files from any storage.

Files on mounted storage are opened in place and read in parallel by the ``sqlite_source`` data source. On other storage
each file is loaded into a single task's memory, which limits it to 2 GB. Files must not be written to during a read.
"""

import copy
import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from matchloom.operators.keys import union_all
from matchloom.schema import SOURCE_ROWS
from matchloom.sources import files
from matchloom.sources.bookmarks import (
    UNREAD_RANGE_SCHEMA,
    Bookmarks,
    UnreadRange,
    find_unread,
)
from matchloom.sources.sqlite_source import (
    ABSENT,
    RESCUED,
    ROW_NO,
    ROWS_PER_SPLIT,
    NameMapping,
    TableReader,
    column_ddl,
    infer_column_type,
    connect,
    read_sqlite,
)
from matchloom.workspace import create_report_df, ship_library

_TYPE_COUNTS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "type": pa.string(),
        "votes": pa.int64(),
    }
)


class SqliteFiles:
    """The SQLite files matching ``pattern``. ``tables`` maps each discovered table to its columns and inferred types.

    Table and column names vary between collector versions. ``renames`` maps them to the store's names, and
    ``ignored`` lists columns to skip as ``table.column``, using the mapped names. Columns named ``id`` are the
    source's own surrogate keys and are always skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        rows_per_split: int = ROWS_PER_SPLIT,
        renames: Mapping[str, str] | None = None,
        ignored: Collection[str] = (),
    ):
        self.spark = spark
        self._rows_per_split = rows_per_split
        self._paths = files.glob(spark, pattern)
        self._naming = NameMapping(dict(renames or {}), ["id", *ignored])
        if not self._paths:
            raise FileNotFoundError(pattern)
        ship_library(spark)
        self._mounted = all(path.startswith("file:") for path in self._paths)
        if self._mounted:
            self._files = create_report_df(
                spark,
                [(path, None) for path in self._paths],
                "path string, content binary",
            )
        else:
            self._files = (
                spark.read.format("binaryFile").load(pattern).select("path", "content")
            )
        self.tables = self._discover()
        self._spans: dict[str, tuple[int, int]] | None = None

    def unread(self, bookmarks: Bookmarks) -> list[UnreadRange]:
        """Return the unread row ranges after ``bookmarks``, at most one per file and table."""
        ranges_df = self._files.mapInArrow(
            partial(find_unread, self._naming, bookmarks),
            from_arrow_schema(UNREAD_RANGE_SCHEMA),
        )
        return [UnreadRange(*row) for row in ranges_df.collect()]

    def narrowed(self, ranges: Sequence[UnreadRange]) -> "SqliteFiles":
        """Return a copy of this source restricted to the given row ``ranges``."""
        restricted = copy.copy(self)
        restricted.tables = {
            row_range.table_name: self.tables[row_range.table_name]
            for row_range in ranges
        }
        restricted._spans = {
            row_range.place: (row_range.first, row_range.last) for row_range in ranges
        }
        return restricted

    def read(
        self,
        table: str,
        types: Mapping[str, str] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Read a table with the given or inferred column ``types``, plus ``_row_no``, ``_rescued`` and ``_absent``."""
        column_ddls = [
            column_ddl(*column)
            for column in (
                self.tables.get(table, {}) if types is None else types
            ).items()
        ]
        ddl = ", ".join(
            [
                f"{ROW_NO} bigint",
                *column_ddls,
                f"{RESCUED} string",
                f"{ABSENT} array<string>",
            ]
        )
        if not self._mounted:
            schema = StructType.fromDDL(ddl)
            reader = TableReader(
                self._paths,
                table,
                schema,
                self._naming,
                self._rows_per_split,
                spans=self._spans,
            )
            df = self._files.mapInArrow(partial(_read_contents, reader), ddl)
            return df if where is None else df.where(where)
        options = {"files": self._paths, "spans": self._spans, **vars(self._naming)}
        json_options = {name: json.dumps(value) for name, value in options.items()}
        return read_sqlite(
            self.spark,
            table,
            ddl,
            where,
            rows_per_split=self._rows_per_split,
            **json_options,
        )

    def scan(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Read the given tables, or all tables, in the ``SOURCE_ROWS`` schema. Missing tables yield no rows."""
        row_json = coalesce(RESCUED, lit("{}"))
        scans = (
            self.read(table, {})
            .select(ROW_NO, lit(table), row_json)
            .toDF(*SOURCE_ROWS.columns)
            for table in self.tables
            if tables is None or table in tables
        )
        return union_all([create_report_df(self.spark, [], SOURCE_ROWS.ddl), *scans])

    def _discover(self) -> dict[str, dict[str, str]]:
        type_counts_df = self._files.mapInArrow(
            partial(_count_column_types, self._naming),
            from_arrow_schema(_TYPE_COUNTS_SCHEMA),
        )
        type_counts = defaultdict(lambda: defaultdict(Counter))
        for table, column, type_, count in (
            type_counts_df.groupBy(_TYPE_COUNTS_SCHEMA.names[:-1])
            .sum("votes")
            .collect()
        ):
            type_counts[table][column] += Counter({type_: count})
        return {
            table: {
                column: infer_column_type(counts_by_column[column])
                for column in sorted(filter(None, counts_by_column))
            }
            for table, counts_by_column in type_counts.items()
        }


def _count_column_types(
    naming: NameMapping, listing: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the types among each column's first values. Every table and column also gets a zero-count row."""
    for file in (row for batch in listing for row in batch.to_pylist()):
        with connect(**file) as connection:
            for table in naming.tables(connection):
                rows = [
                    (table.name, column, None, 0) for column in [None, *table.columns]
                ]
                for column in table.columns:
                    rows += [
                        (table.name, column, *type_count)
                        for type_count in table.type_votes(connection, column).items()
                    ]
                yield pa.record_batch(list(zip(*rows)), schema=_TYPE_COUNTS_SCHEMA)


def _read_contents(
    reader: TableReader, listing: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in listing for row in batch.to_pylist()):
        with connect(**file) as connection:
            for split in reader.splits(connection, file["path"]):
                yield from reader.batches(connection, split)
