"""Tests for bookmark-based incremental loading from SQLite files."""

import pytest
from matchloom.sources.sqlite import SqliteFiles
from tests.support import rows_of
from tests.test_sqlite_source import create_sqlite_file

TABLES_DDL = "CREATE TABLE match_info (match_id); CREATE TABLE match_events (match_id, event_type, timestamp_ms);"


def game(match_id: str) -> str:
    """Return SQL that inserts a match with two identical events, which no key can distinguish from a duplicate load."""
    event = f"('{match_id}', 'CHAMPION_KILL', 1)"
    return f"INSERT INTO match_info VALUES ('{match_id}'); INSERT INTO match_events VALUES {event}, {event};"


@pytest.mark.parametrize(
    "step", [1, 10**12], ids=["dense row ids", "scattered row ids"]
)
def test_incremental_read_starts_after_bookmark_and_ends_at_captured_max_rowid(
    spark, tmp_path, step
):
    def insert_rows(*values: int) -> None:
        create_sqlite_file(
            path,
            "".join(
                f"INSERT INTO t (rowid, n) VALUES ({n * step}, {n});" for n in values
            ),
        )

    path = create_sqlite_file(
        tmp_path / "t.db", "CREATE TABLE t (n); CREATE TABLE empty (n);"
    )
    insert_rows(-1, 1)
    source = SqliteFiles(spark, path, rows_per_split=2)
    bookmarks = {
        row_range.place: (row_range.last, row_range.digest)
        for row_range in source.unread({})
    }
    create_sqlite_file(path, "ALTER TABLE t ADD COLUMN later;")
    assert len(bookmarks) == 1 and source.unread(bookmarks) == []
    insert_rows(2, 3, 4)
    incremental_source = source.narrowed(source.unread(bookmarks))
    insert_rows(5)
    assert rows_of(incremental_source.read("t"), "n") == [(2,), (3,), (4,)]
