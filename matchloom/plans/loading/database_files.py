"""Profile and load the collectors' SQLite files.

Nearly all rows match their schema and are read as typed Arrow batches. Only the rest are serialized to JSON and
passed through the loader's type conversions, which either coerce them or report why they are invalid.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    map_from_arrays,
)

from matchloom.functions.loose_values import cast_value_sql
from matchloom.operators.constraints import default_sql
from matchloom.operators.keys import union_all
from matchloom.operators.profile import value_counts
from matchloom.operators.skew import broadcast_if_small
from matchloom.plans.loading.loader import Loader
from matchloom.schema import COLLECTOR_TABLES, MATCH_INFO, SOURCE_ROWS, Field, Table
from matchloom.sources.sqlite import SqliteFiles
from matchloom.sources.sqlite_source import ABSENT, RESCUED, ROW_NO
from matchloom.sources.store import Store
from matchloom.workspace import (
    Scratch,
    compiled_stages,
    run_concurrently,
    create_report_df,
)

# Storage types for the Spark types that SQLite does not support natively.
_SQLITE_STORAGE_TYPES = {"float": "double", "date": "string", "timestamp_ntz": "string"}

# Followed by a table name, this is the metadata key for that table's read position in each file.
_BOOKMARKS_PREFIX = "bookmarks:"


class SourceRewrittenError(RuntimeError):
    """Raised when a source table's new rows cannot be identified and it has no key to prevent duplicates."""


def profile_database_files(
    source: SqliteFiles, tables: Sequence[str] | None = None
) -> DataFrame:
    """Count the rows, nulls and distinct values of every column in the files. Values are compared as strings."""
    table_columns = {
        name: columns
        for name, columns in source.tables.items()
        if columns and (tables is None or name in tables)
    }

    def unpivot_table(table: str) -> DataFrame:
        df = source.read(table)
        string_values = (
            df[df.columns.index(name)].cast("string") for name in table_columns[table]
        )
        typed_map = map_from_arrays(
            lit(list(table_columns[table])), array(*string_values)
        )
        value_map = coalesce(from_json(RESCUED, "map<string, string>"), typed_map)
        return df.select(
            lit(table).alias("table_name"),
            explode(value_map).alias("column_name", "value"),
        )

    column_rows = [
        (table, column, None)
        for table, columns in table_columns.items()
        for column in columns
    ]
    columns = create_report_df(
        source.spark, column_rows, "table_name string, column_name string, value string"
    )
    return value_counts(
        union_all([columns.limit(0), *map(unpivot_table, table_columns)]), columns
    ).drop("largest_count")


def load_database_files(
    source: SqliteFiles,
    store: Store,
    load_time: datetime,
    tables: Sequence[Table] = COLLECTOR_TABLES,
    matches: Column | str | None = None,
) -> DataFrame:
    """Load the collectors' SQLite files into ``store``, and return the full report with timings and throughput.

    Derived columns are kept if present in the files. If a ``matches`` predicate is given, only the matches that satisfy
    it are loaded, with their child rows; the rest are neither counted nor quarantined. The predicate is pushed down to
    SQLite and evaluated on the stored values: timestamps are strings, and mistyped or missing values are null.
    """
    return _load_tables(source, store, load_time, tables, matches)


def load_new_rows(
    source: SqliteFiles,
    store: Store,
    load_time: datetime,
    tables: Sequence[Table] = COLLECTOR_TABLES,
) -> DataFrame:
    """Incrementally load the files and rows that no earlier call has loaded; otherwise like ``load_database_files``.

    Each table's bookmarks are committed with its rows and included in backups. Cost therefore scales with the new data,
    and reruns or interruptions never create duplicates, even for events, which have no key. Files are identified by
    path. In-place updates to loaded rows are not detected. A table that was rewritten, or has no row ids, is read in
    full if its natural key makes that safe; otherwise ``SourceRewrittenError`` is raised before anything is loaded.
    """
    bookmarks = {
        table.name: dict(store.note(_BOOKMARKS_PREFIX + table.name, {}))
        for table in tables
    }
    all_bookmarks = {
        location: bookmark
        for table_bookmarks in bookmarks.values()
        for location, bookmark in table_bookmarks.items()
    }
    unread_ranges = [
        row_range
        for row_range in source.unread(all_bookmarks)
        if row_range.table_name in bookmarks
    ]
    keyed_tables = {
        table.name
        for table in tables
        if table.key and set(table.key) <= set(table.required)
    }
    if unsafe_locations := [
        row_range.place
        for row_range in unread_ranges
        if row_range.overlaps and row_range.table_name not in keyed_tables
    ]:
        raise SourceRewrittenError(
            f"cannot tell which rows are new in {', '.join(sorted(unsafe_locations))}"
        )
    progress = {}
    for row_range in unread_ranges:
        if row_range.digest:
            bookmarks[row_range.table_name][row_range.place] = (
                row_range.last,
                row_range.digest,
            )
            progress[row_range.table_name] = {
                _BOOKMARKS_PREFIX
                + row_range.table_name: bookmarks[row_range.table_name]
            }
    return _load_tables(
        source.narrowed(unread_ranges), store, load_time, tables, progress=progress
    )


def _load_tables(
    source: SqliteFiles,
    store: Store,
    load_time: datetime,
    tables: Sequence[Table],
    matches: Column | str | None = None,
    progress: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    source_tables = [table for table in tables if table.name in source.tables]
    with Scratch(store.spark) as scratch, compiled_stages(store.spark):
        scans = _scan_tables(source, source_tables, load_time, matches, scratch)
        json_dfs = [
            df.filter("row_json IS NOT NULL").select(SOURCE_ROWS.columns)
            for df in scans
        ]
        typed_dfs = {
            table.name: df.filter("row_json IS NULL").drop("table_name", "row_json")
            for table, df in zip(source_tables, scans)
        }
        return Loader(
            store,
            union_all([source.scan([]), *json_dfs]),
            load_time,
            scratch,
            typed_dfs,
            progress,
        ).load_all(tables)


def _scan_tables(
    source: SqliteFiles,
    tables: Sequence[Table],
    load_time: datetime,
    matches: Column | str | None,
    scratch: Scratch,
) -> list[DataFrame]:
    """Stage each table's ``_read_typed_rows`` output in scratch space, dropping rows of unselected ``matches``."""
    # Dictionary encoding would double the write time of these wide tables, which are fully scanned only once.
    stage = partial(scratch.table, **{"parquet.enable.dictionary": "false"})
    if matches is None:
        return run_concurrently(
            source.spark,
            lambda table: stage(_read_typed_rows(source, table, load_time)),
            tables,
        )
    selected_matches = stage(_read_typed_rows(source, MATCH_INFO, load_time, matches))
    # An id that is stored as a number is only available in row_json.
    match_id = coalesce(
        "match_id", from_json("row_json", "map<string, string>")["match_id"]
    )
    selected_ids = broadcast_if_small(
        selected_matches.select(match_id.alias("chosen_id"))
    )

    def scan_table(table: Table) -> DataFrame:
        if table.name == MATCH_INFO.name:
            return selected_matches
        df = _read_typed_rows(source, table, load_time)
        is_child = table.parent == MATCH_INFO
        return stage(
            df.join(selected_ids, match_id == col("chosen_id"), "left_semi")
            if is_child
            else df
        )

    return run_concurrently(source.spark, scan_table, tables)


def _read_typed_rows(
    source: SqliteFiles,
    table: Table,
    load_time: datetime,
    predicate: Column | str | None = None,
) -> DataFrame:
    """Read a table with its schema types and defaults applied. Rows that may be invalid have a non-null ``row_json``.

    Optional columns missing from every file are constant, so they are pruned unless ``predicate`` could reference them.
    """
    read_columns = (
        table.columns
        if predicate is not None
        else {*source.tables[table.name], *table.required}
    )
    fields = [field for field in table.data_fields if field.name in read_columns]
    storage_types = {
        field.name: _SQLITE_STORAGE_TYPES.get(field.type, field.type)
        for field in fields
    }

    def value_sql(field: Field) -> str:
        if field.name not in storage_types:
            return default_sql(field, load_time)
        expr = f"`{field.name}`"
        if field.type != storage_types[field.name]:
            expr = cast_value_sql(field.type, expr, storage_types[field.name])
        if field.default is None:
            return expr
        return f"coalesce({expr}, IF(array_contains({ABSENT}, '{field.name}'), {default_sql(field, load_time)}, NULL))"

    cast_fields = [field for field in fields if field.type in _SQLITE_STORAGE_TYPES]
    error_conditions = [f"`{name}` IS NULL" for name in table.required]
    error_conditions += [
        f"`{field.name}` IS NOT NULL AND ({value_sql(field)}) IS NULL"
        for field in cast_fields
    ]
    json_sql = f"to_json(struct({', '.join(f'`{name}`' for name in storage_types)}))"
    return source.read(table.name, storage_types, predicate).selectExpr(
        f"{ROW_NO} AS row_no",
        f"'{table.name}' AS table_name",
        f"coalesce({RESCUED}, IF({' OR '.join(['false', *error_conditions])}, {json_sql}, NULL)) AS row_json",
        *(f"{value_sql(field)} AS `{field.name}`" for field in table.data_fields),
    )
