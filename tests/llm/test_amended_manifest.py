"""Tests for incrementally updating a manifest using only the changed records."""

import pytest

from matchloom.llm.manifest import LeafSpec, Manifest, write_manifest
from matchloom.workspace import create_report_df
from tests.support import rows_of

LEAVES = LeafSpec(("doc_id", "source", "text"))

UNCHANGED_ROWS = [(doc_id, "web", f"text {doc_id}") for doc_id in range(0, 20, 2)] + [
    (None, None, None),
    (1, "books", ""),
]
REMOVED_ROWS = [
    (None, None, None),
    (7, "web", "old"),
    (3, "mail", "the only one of its source"),
]
ADDED_ROWS = [(7, "web", "new"), (1, "books", ""), (4, "code", "long " * 100_000)]


def make_dataset(spark, rows: list[tuple]):
    return create_report_df(
        spark, rows, "doc_id long, source string, text string"
    ).selectExpr("*", "'clash' AS digest")


@pytest.fixture(scope="module")
def earlier(spark, tmp_path_factory) -> Manifest:
    return write_manifest(
        make_dataset(spark, UNCHANGED_ROWS + REMOVED_ROWS),
        str(tmp_path_factory.mktemp("earlier")),
        LEAVES,
    )


def test_incremental_update_matches_full_rebuild(spark, earlier, tmp_path):
    amended = earlier.amended(
        str(tmp_path / "amended"),
        make_dataset(spark, ADDED_ROWS),
        make_dataset(spark, REMOVED_ROWS),
    )
    rebuilt = write_manifest(
        make_dataset(spark, UNCHANGED_ROWS + ADDED_ROWS),
        str(tmp_path / "whole"),
        LEAVES,
    )
    assert amended.root == rebuilt.root != earlier.root
    assert rows_of(amended.log()) == rows_of(rebuilt.log())


def test_removing_all_records_leaves_no_root(spark, earlier, tmp_path):
    empty_manifest = earlier.amended(
        str(tmp_path),
        make_dataset(spark, []),
        make_dataset(spark, UNCHANGED_ROWS + REMOVED_ROWS),
    )
    assert (empty_manifest.root, empty_manifest.records) == (None, 0)


def test_removing_missing_records_raises(spark, earlier, tmp_path):
    with pytest.raises(ValueError, match="2 of the removed"):
        earlier.amended(
            str(tmp_path),
            removed=make_dataset(
                spark, [(7, "web", "old")] * 2 + [(0, "web", "altered")]
            ),
        )
