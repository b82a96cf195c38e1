import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from matchloom.llm import queries
from matchloom.llm.__main__ import main
from matchloom.statements import get_job_sql
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    records,
    canonicalize_rows,
)
from tests.support import SimulatedCrash, assert_tables_equal


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.similar_documents, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(
            query(spark, sample_dir).toArrow(),
            pa.table(connection.sql(get_job_sql(query))),
        )


def test_document_shards_reports_size_in_bytes(spark, folder_of):
    results = records(
        queries.document_shards(spark, folder_of([(1, "é"), (2, None)])).orderBy(
            "doc_id"
        )
    )
    assert [(row["size"], row["text_crc32"]) for row in results] == [
        (3, zlib.crc32("é".encode())),
        (1, 0),
    ]
    assert all(
        row["law"] == "key" and row["grown_shard"] in (row["shard"], 16)
        for row in results
    )


def test_secret_findings_are_sorted_by_start_offset(spark, folder_of):
    # These credentials are fake.
    (result,) = queries.secret_findings(
        spark, folder_of([(1, f"😀 {'f' * 24} secret={'0' * 24}")])
    ).collect()
    spans = "hex:2:26,assign:27:58,hex:34:58"
    assert result == (1, 1, 0, 2, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_pii_findings_are_ordered_by_kind(spark, folder_of):
    # These contact details are fake.
    data_dir = folder_of([(1, "😀 call (415) 555-0134 from 10.0.0.1 or a@b.co")])
    (result,) = queries.personal_data_findings(spark, data_dir).collect()
    matches = "email:39:45,ip:27:35"
    assert result == (
        1,
        1,
        1,
        0,
        0,
        hashlib.sha256(matches.encode()).hexdigest(),
        f"{matches},phone:7:21",
    )


def test_pipeline_applies_every_stage(spark, folder_of):
    rows = [
        (1, "too short", "a"),
        (2, generate_text(2, 100), "a"),
        (3, generate_text(2, 100).capitalize(), "a"),
        (4, generate_text(4, 100), "a"),
        (5, generate_text(4, 101), "a"),
        (6, generate_text(6, 100), "b"),
    ]
    packed_ids = sorted(
        row["doc_id"] for row in records(corpus_pipeline.run(spark, folder_of(rows)))
    )
    assert packed_ids in ([3, 6, 6], [4, 6, 6])


def test_pipeline_handles_edge_case_and_empty_tables(spark, folder_of, rows):
    pieces = records(corpus_pipeline.run(spark, folder_of(rows)))
    assert bool(pieces) == bool(rows)
    assert all(zlib.crc32(piece["ids"]) == piece["ids_crc32"] for piece in pieces)


def run_stage(spark, name: str, rows: list[tuple]) -> list[dict]:
    docs = documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert name == "best_fit_packing" or result_df.dtypes == docs.dtypes
    return records(result_df)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, name):
    assert run_stage(spark, name, []) == []


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [7, 7, 7, None, None, -8, 2**63 - 1]),
        ("exact_dedup", [2, 3, 5, 6, 7, 7, None, -8, 2**63 - 1, 11, 12]),
        ("near_dedup", [1, 2, 3, 4, 6, 7, None, None, -8, 2**63 - 1, 11, 12]),
    ],
)
def test_filter_stage_handles_raw_edge_case_rows(spark, name, kept):
    assert Counter(
        row["doc_id"] for row in run_stage(spark, name, EDGE_CASE_ROWS)
    ) == Counter(kept)


def test_mixing_and_packing_handle_raw_edge_case_rows(spark):
    copy_counts = Counter(
        tuple(row.values())[:3]
        for row in run_stage(spark, "source_mixing", EDGE_CASE_ROWS)
    )
    assert {source for *_, source in copy_counts} == {"a", "b", "é", None}
    assert all(
        row[1].strip() and copies <= 3 * EDGE_CASE_ROWS.count(row)
        for row, copies in copy_counts.items()
    )
    first_piece_doc_ids = [
        row["doc_id"]
        for row in run_stage(spark, "best_fit_packing", EDGE_CASE_ROWS)
        if row["piece"] == 0
    ]
    assert Counter(first_piece_doc_ids) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    )


def test_pipeline_resumes_from_checkpoint_unless_input_changed(
    spark, folder_of, tmp_path, monkeypatch
):
    calls = []

    def make_spy_stage(name):
        def stage(_spark, docs, _data_dir):
            calls.append(name)
            if len(calls) == 2:
                raise SimulatedCrash(name)
            return docs

        return name, stage

    def run_and_count_rows():
        outputs = corpus_pipeline.run_resumably(spark, data_dir, str(tmp_path / "work"))
        return spark.read.parquet(outputs["second"]).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy_stage("first"), make_spy_stage("second")]
    )
    data_dir = folder_of([(1, "one")])
    with pytest.raises(SimulatedCrash):
        run_and_count_rows()
    assert (run_and_count_rows(), run_and_count_rows(), calls) == (
        1,
        1,
        ["first", "second", "second"],
    )
    documents(spark, [(2, "two")]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    assert (run_and_count_rows(), calls[3:]) == (2, ["first", "second"])


def test_cli_writes_full_result(spark, folder_of, tmp_path):
    main(
        [
            "exact_duplicates",
            folder_of([(1, "Same"), (2, "same")]),
            str(tmp_path / "result"),
        ]
    )
    written_df = spark.read.parquet(str(tmp_path / "result")).select(
        "doc_id", "keep_id"
    )
    assert canonicalize_rows(records(written_df)) == canonicalize_rows([(1, 2), (2, 2)])
