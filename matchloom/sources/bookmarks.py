"""Track the read position in each table of each SQLite file, so that appended rows can be read incrementally.

SQLite assigns increasing row ids to appended rows. A bookmark is the last row id that was read and the digest of that
row. If the digest no longer matches, the table has been rewritten, and its row ids cannot identify the new rows.
"""

import hashlib
import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa

from matchloom.sources.sqlite_source import NameMapping, StoredTable, connect

# Maps a table's location, which also identifies its file, to a row id and a digest.
Bookmarks = Mapping[str, Sequence]

UNREAD_RANGE_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "place": pa.string(),
        "first": pa.int64(),
        "last": pa.int64(),
        "digest": pa.string(),
        "overlaps": pa.bool_(),
    }
)

_MIN_ROWID = -(2**63)


class UnreadRange(NamedTuple):
    """The row ids from ``first`` to ``last`` of the table at ``place``, and the ``digest`` of the last row.

    ``overlaps`` is true if the range may contain rows that are read more than once. It then covers the whole table,
    which either has been rewritten or has no row ids. In the latter case the bounds and the digest are None.
    """

    table_name: str
    place: str
    first: int | None
    last: int | None
    digest: str | None
    overlaps: bool


def find_unread(
    naming: NameMapping, bookmarks: Bookmarks, listing: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``UnreadRange``, if any, of each table in the listed files. Reads at most two rows per table."""
    for file_info in (row for batch in listing for row in batch.to_pylist()):
        with connect(**file_info) as connection:
            ranges = (
                _find_unread_range(connection, table, file_info["path"], bookmarks)
                for table in naming.tables(connection)
            )
            yield pa.RecordBatch.from_pylist(
                [unread._asdict() for unread in ranges if unread], UNREAD_RANGE_SCHEMA
            )


def _find_unread_range(
    connection: sqlite3.Connection, table: StoredTable, path: str, bookmarks: Bookmarks
) -> UnreadRange | None:
    location = table.place(path)
    if not table.has_rowid:
        return UnreadRange(table.name, location, None, None, None, True)

    def hash_row(rowid: int) -> str:
        # Exclude nulls so that a bookmark stays valid when a column is added to the table.
        row = (
            connection.execute(
                f"SELECT _rowid_, * FROM {table.sql} WHERE _rowid_ = ?", [rowid]
            ).fetchone()
            or ()
        )
        return hashlib.sha256(
            repr([cell for cell in enumerate(row) if cell[1] is not None]).encode()
        ).hexdigest()

    [(last_rowid,)] = connection.execute(f"SELECT max(_rowid_) FROM {table.sql}")
    bookmark_rowid, bookmark_digest = bookmarks.get(location, (None, None))
    bookmark_valid = (
        bookmark_rowid is not None and hash_row(bookmark_rowid) == bookmark_digest
    )
    if last_rowid is None or bookmark_valid and last_rowid == bookmark_rowid:
        return None
    first_rowid = bookmark_rowid + 1 if bookmark_valid else _MIN_ROWID
    return UnreadRange(
        table.name,
        location,
        first_rowid,
        last_rowid,
        hash_row(last_rowid),
        bookmark_rowid is not None and not bookmark_valid,
    )
