"""Parse the two PostgreSQL dump statements that a restore needs: CREATE TABLE schemas and COPY column lists.

No SQL is executed. The text is only tokenized, so that comments, quoted text and all other statements can be
skipped safely.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from matchloom.schema import Field, Table

# Maps each Spark type to the first tokens of its PostgreSQL equivalents. Values of any other type are kept as strings.
_SQL_TYPE_ALIASES = {
    "smallint": ("smallint", "int2", "smallserial"),
    "int": ("integer", "int", "int4", "serial"),
    "bigint": ("bigint", "int8", "bigserial"),
    "float": ("real", "float4"),
    "double": ("double", "float8"),
    "boolean": ("boolean", "bool"),
    "date": ("date",),
    "timestamp_ntz": ("timestamp",),
}

# Keywords that start a table constraint rather than a column definition.
_CONSTRAINT_KEYWORDS = (
    "constraint",
    "primary",
    "unique",
    "foreign",
    "check",
    "exclude",
    "like",
)

_TOKEN = re.compile(
    r"""(?P<skipped> --[^\n]* | /\*.*?(?:\*/|\Z) | \\[^\n]* )
    | [eE]'(?:[^'\\]|\\.|'')*+'? | '(?:[^']|'')*+'? | "(?:[^"]|"")*+"? | (?P<tag>\$\w*\$).*?(?:(?P=tag)|\Z)
    | \w[\w$]* | \S""",
    re.VERBOSE | re.DOTALL,
)


class InvalidDumpError(ValueError):
    """Raised when a dump is truncated, or its schema information is missing or invalid."""


class Statement(NamedTuple):
    """A statement's tokens (``words``), lowercased unless double-quoted, and the zero-based line on which it ends."""

    words: list[str]
    last_line: int

    def declared_table(self) -> Table | None:
        """Return the table definition if this is a CREATE TABLE statement with a column list, otherwise None."""
        if (
            self.words[:1] != ["create"]
            or "table" not in self.words[1:3]
            or "(" not in self.words
        ):
            return None
        name, items = self._name_and_items()
        return Table(
            name,
            tuple(
                _parse_field(*item)
                for item in items
                if item and item[0] not in _CONSTRAINT_KEYWORDS
            ),
        )

    def copied_columns(self) -> tuple[str, list[str] | None]:
        """Return a COPY statement's table name and its column list, which is None if omitted."""
        if "(" not in self.words:
            return _parse_identifier(self.words[self.words.index("from") - 1]), None
        name, items = self._name_and_items()
        return name, [_parse_identifier(column) for (column,) in items]

    def _name_and_items(self) -> tuple[str, list[list[str]]]:
        paren_index = self.words.index("(")
        depth = 0
        items = [[]]
        for token in self.words[paren_index + 1 :]:
            depth += (token in "([") - (token in ")]")
            if depth < 0:
                break
            if token == "," and depth == 0:
                items.append([])
            else:
                items[-1].append(token)
        return _parse_identifier(self.words[paren_index - 1]), items


def parse_statements(text: str) -> Iterator[Statement]:
    tokens, line_no, offset = [], 0, 0
    for token in _TOKEN.finditer(text):
        if token[0] == ";":
            line_no = line_no + text.count("\n", offset, token.start())
            offset = token.start()
            yield Statement(tokens, line_no)
            tokens = []
        elif not token["skipped"]:
            tokens.append(token[0] if token[0].startswith('"') else token[0].lower())


def _parse_field(name: str, *definition: str) -> Field:
    definition_sql = " ".join(definition)
    is_mappable = "[" not in definition[:5] and "with time zone" not in definition_sql
    type_ = next(
        (
            spark_type
            for spark_type, pg_types in _SQL_TYPE_ALIASES.items()
            if is_mappable and definition_sql.partition(" ")[0] in pg_types
        ),
        "string",
    )
    return Field(_parse_identifier(name), type_, required="not null" in definition_sql)


def _parse_identifier(token: str) -> str:
    """Unquote an identifier and validate that it is safe to use in a path and in an expression."""
    if not re.fullmatch(r"\w[\w $-]*", name := token.strip('"')):
        raise InvalidDumpError(f"cannot restore anything named {token}")
    return name
