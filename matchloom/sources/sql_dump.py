"""Write and restore PostgreSQL plain-text SQL dumps with Spark, without a database server.

A dump declares its tables and then has one COPY block per table: a header, one line per row, and a terminator line
containing only a backslash and a dot. It may be a single file or several files ordered by path. Either way it is read
in parallel, and only the statements between the blocks are collected to the driver.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    regexp_extract_all,
    replace,
    right,
    size,
    struct,
    transform,
    unhex,
    validate_utf8,
    when,
)

from matchloom.schema import Field, Table
from matchloom.sources import files
from matchloom.sources.dump_statements import InvalidDumpError, parse_statements
from matchloom.sources.jdbc import column_definition
from matchloom.sources.store import Change, Store
from matchloom.workspace import Scratch, compiled_stages, run_concurrently

NULL, END = r"\N", r"\."

# Maps the letter of each backslash escape sequence to the character it represents.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

# Dumps that exceed these limits, such as those made of INSERT statements, are rejected.
MAX_BLOCKS, MAX_STATEMENT_LINES = 2_000, 200_000

# Matches an octal or hexadecimal escape sequence for a single byte.
_NUMERIC_ESCAPE_PATTERN = r"\\[0-7]{1,3}|\\x\p{XDigit}{1,2}"

# Matches a backslash that is not part of a null marker.
_ESCAPE_PATTERN = r"\\(?:(?!N(?:\t|\z))|(?<=[^\t]\\))"

_COPY_HEADER_PATTERN = r"(?i)^COPY\s.*\sFROM\s+stdin\s*;\s*\z"

# One task may write lines from several files. Parquet can skip pages by file only if the column index stores full paths
# rather than their first 64 bytes. Small pages limit the unrelated lines read at either end of a block.
_PAGE_INDEX_OPTIONS = {
    "parquet.columnindex.truncate.length": "4096",
    "parquet.page.row.count.limit": "2000",
}


class _LinePosition(NamedTuple):
    """The position of a line: its file, the offset of its file split, and its sequence number within the task."""

    file: str
    split: int
    place: int

    def literal(self) -> Column:
        types = ("string", "bigint", "bigint")
        return struct(
            *(
                lit(value).cast(type_).alias(name)
                for value, type_, name in zip(self, types, self._fields)
            )
        )

    def lines_beyond(self, compare: Callable[[Column, str | int], Column]) -> Column:
        """Match lines before or after this position. Unlike struct comparisons, scalar ones push down to Parquet."""
        file, split, place = map(col, self._fields)
        within_file = compare(split, self.split) | (
            (split == self.split) & compare(place, self.place)
        )
        return compare(file, self.file) | ((file == self.file) & within_file)


class _CopyBlock(NamedTuple):
    header: _LinePosition
    end: _LinePosition

    def holds(self) -> Column:
        """Match the block's data lines. Predicate pushdown skips the other blocks, or this one if negated."""
        return self.header.lines_beyond(operator.gt) & self.end.lines_beyond(
            operator.lt
        )


def write_dump(store: Store, location: str, tables: Sequence[Table]) -> None:
    """Dump ``tables`` to the new folder ``location``. Concatenated in path order, its files form one SQL script.

    All tables are declared first and each block's terminator is written last, so a partial dump cannot be restored.
    """
    spark, tables = store.spark, [store.widened(table) for table in tables]
    create_statements = (
        f'CREATE TABLE "{table.name}" (\n    '
        + ",\n    ".join(map(column_definition, table.fields))
        + "\n);\n"
        for table in tables
    )
    files.write_new_text(
        spark,
        f"{location}/0000.sql",
        "\n".join(["SET client_encoding = 'UTF8';\n", *create_statements]),
    )

    def write_block(index: int) -> None:
        table = tables[index]
        folder = f"{location}/{index + 1:04d}-{table.name}"
        columns = ", ".join(f'"{name}"' for name in table.columns)
        files.write_new_text(
            spark,
            f"{folder}/1-header.sql",
            f'\nCOPY "{table.name}" ({columns}) FROM stdin;\n',
        )
        store.read(table).select(
            concat_ws("\t", *map(_format_copy_value, table.fields))
        ).write.text(f"{folder}/2-rows")
        files.write_new_text(spark, f"{folder}/3-end.sql", f"{END}\n")

    with compiled_stages(spark):
        run_concurrently(spark, write_block, range(len(tables)))


def restore_dump(store: Store, location: str) -> list[Table]:
    """Atomically replace the tables contained in the dump at ``location`` and return their declared schemas.

    Other tables are left unchanged. A missing or truncated block raises ``InvalidDumpError``, and a row that does not
    match its table's schema fails the job.
    """
    with Scratch(store.spark) as scratch, compiled_stages(store.spark):
        lines_df = scratch.table(
            _read_lines(store.spark, location).withColumn(
                "is_mark", _is_block_marker()
            ),
            **_PAGE_INDEX_OPTIONS,
        )

        def stage_table(table_block: tuple[Table, list[str], _CopyBlock]) -> Change:
            table, columns, block = table_block
            return store.stage(
                table,
                _parse_copy_rows(lines_df.filter(block.holds()), table, columns),
                replace=True,
            )

        changes = run_concurrently(
            store.spark, stage_table, _find_table_blocks(lines_df)
        )
    store.commit(*changes)
    return [change.table for change in changes]


def _format_copy_value(field: Field) -> Column:
    text = col(f"`{field.name}`").cast("string")
    if field.type == "string":
        # Also escape the byte order mark, which would otherwise be dropped at the start of a file.
        escapes = {"\\": "\\", "\ufeff": "\ufeff", **ESCAPES}
        escaped = text
        for letter, character in escapes.items():
            escaped = replace(escaped, lit(character), lit(f"\\{letter}"))
        special_chars = "".join(
            f"\\u{ord(character):04x}" for character in escapes.values()
        )
        text = when(text.rlike(f"[{special_chars}]"), escaped).otherwise(text)
    return coalesce(text, lit(NULL))


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        r"IF(endswith(value, '\r'), rtrim('\r', value), value) AS line",
    )


def _is_block_marker() -> Column:
    """Flag lines that look like a block header or terminator. Storing the flag lets Parquet skip to those lines."""
    line = col("line")
    return (line == END) | (
        (line.startswith("C") | line.startswith("c")) & line.rlike(_COPY_HEADER_PATTERN)
    )


def _find_table_blocks(
    lines_df: DataFrame,
) -> list[tuple[Table, list[str], _CopyBlock]]:
    """Return each table in the dump with the columns and boundaries of its COPY block.

    A data row can look like a header, but never like a terminator. A block therefore starts at the first header
    after the previous terminator, unless that header turns out to be inside a comment or a quoted string.
    """
    position = struct(*_LinePosition._fields)
    markers_df = lines_df.filter("is_mark").drop("is_mark")
    lines_df = lines_df.drop("is_mark")
    ends = [
        _LinePosition(*row[:-1])
        for row in _collect_bounded(
            markers_df.filter(col("line") == END), MAX_BLOCKS, "blocks"
        )
    ]
    block_index = size(
        F.filter(array(*(end.literal() for end in ends)), lambda end: end < position)
    )
    false_headers: list[_LinePosition] = []
    while True:
        candidates_df = markers_df.filter(
            (col("line") != END)
            & ~position.isin(*(header.literal() for header in false_headers))
        )
        first_headers = (
            candidates_df.groupBy(block_index).agg(F.min(position)).collect()
        )
        index_by_header = {
            _LinePosition(*header): index for index, header in first_headers
        }
        outside_blocks = lit(True)
        for header, index in index_by_header.items():
            outside_blocks &= (
                ~_CopyBlock(header, ends[index]).holds()
                if index < len(ends)
                else position <= header.literal()
            )
        script_lines = _collect_bounded(
            lines_df.filter(outside_blocks),
            MAX_STATEMENT_LINES,
            "lines outside of COPY blocks",
        )
        statements = list(parse_statements("\n".join(row.line for row in script_lines)))
        copy_statements = {
            _LinePosition(*script_lines[stmt.last_line][:-1]): stmt
            for stmt in statements
            if stmt.words[:1] == ["copy"]
        }
        if not (unconfirmed_headers := index_by_header.keys() - copy_statements.keys()):
            break
        false_headers.append(min(unconfirmed_headers))

    tables = [table for stmt in statements if (table := stmt.declared_table())]
    blocks = [
        (*copy_statements[header].copied_columns(), header, index)
        for header, index in index_by_header.items()
    ]
    if truncated_tables := [name for name, *_, index in blocks if index == len(ends)]:
        raise InvalidDumpError(f"the block of {truncated_tables[0]} is cut off")
    tables_by_name = {table.name: table for table in tables}
    copied_names = sorted(name for name, *_ in blocks)
    if (
        not tables
        or len(tables_by_name) < len(tables)
        or sorted(tables_by_name) != copied_names
    ):
        raise InvalidDumpError(
            f"the dump declares {sorted(table.name for table in tables)} but has blocks for {copied_names}"
        )
    return [
        (
            tables_by_name[name],
            columns or tables_by_name[name].columns,
            _CopyBlock(header, ends[index]),
        )
        for name, columns, header, index in blocks
    ]


def _collect_bounded(lines_df: DataFrame, limit: int, description: str) -> list:
    if len(rows := lines_df.take(limit + 1)) > limit:
        raise InvalidDumpError(f"the dump has more than {limit} {description}")
    return sorted(rows)


def _parse_copy_rows(
    lines_df: DataFrame, table: Table, columns: list[str]
) -> DataFrame:
    """Parse a block's lines into typed ``columns``. Only lines with an escape sequence are unescaped field by field."""
    types = {field.name: field.type for field in table.fields}
    if unknown_columns := set(columns) - set(types):
        raise InvalidDumpError(
            f"{table.name} does not declare {sorted(unknown_columns)}"
        )
    error_sql = f"raise_error('a row does not fit {table.name}: ' || left(line, 200))"
    raw_cells = F.split("line", "\t")
    cells = when(col("escaped"), transform(raw_cells, _unescape_field)).otherwise(
        raw_cells
    )

    def column_sql(index: int, name: str) -> str:
        cell = f"cells[{index}]"
        is_null = f"IF(escaped, {cell} IS NULL, {cell} = r'{NULL}')"
        return f"IF({is_null}, NULL, coalesce(try_cast({cell} AS {types[name]}), {error_sql})) AS `{name}`"

    return (
        lines_df.select("line", col("line").rlike(_ESCAPE_PATTERN).alias("escaped"))
        .select("line", "escaped", cells.alias("cells"))
        .selectExpr(
            "line",
            "escaped",
            f"IF(size(cells) = {len(columns)}, cells, {error_sql}) AS cells",
        )
        .selectExpr(*(column_sql(index, name) for index, name in enumerate(columns)))
    )


def _unescape_field(cell: Column) -> Column:
    """Unescape a COPY field. After splitting on escaped backslashes, every remaining backslash starts an escape."""

    def unescape_letters(segment: Column) -> Column:
        for letter, character in ESCAPES.items():
            segment = replace(segment, lit(f"\\{letter}"), lit(character))
        return replace(segment, lit("\\"))

    def to_hex(token: Column) -> Column:
        hex_digits = when(token.startswith(r"\x"), token.substr(3, 2)).otherwise(
            conv(token.substr(2, 3), 8, 16)
        )
        hex_byte = right(concat(lit("0"), hex_digits), lit(2))
        return when(token.rlike(_NUMERIC_ESCAPE_PATTERN), hex_byte).otherwise(
            F.hex(unescape_letters(token))
        )

    def unescape_segment(segment: Column) -> Column:
        # A multi-byte character may span several numeric escapes, so these segments are assembled as bytes.
        tokens = regexp_extract_all(
            segment, lit(rf"{_NUMERIC_ESCAPE_PATTERN}|\\?[^\\]+"), 0
        )
        decoded = validate_utf8(
            unhex(array_join(transform(tokens, to_hex), "")).cast("string")
        )
        return when(segment.rlike(_NUMERIC_ESCAPE_PATTERN), decoded).otherwise(
            unescape_letters(segment)
        )

    unescaped = array_join(transform(F.split(cell, r"\\\\"), unescape_segment), "\\")
    return when(~cell.contains("\\"), cell).when(cell != NULL, unescaped)
