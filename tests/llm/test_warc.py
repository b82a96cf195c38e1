import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matchloom.llm.queries import archived_pages
from matchloom.llm.warc_archive import (
    Archive,
    archive_pages,
    archive_records,
    append_to_archive,
    read_records,
    replay_pages,
    write_archive,
)
from matchloom.llm.warc_records import read_warc_files, write_warc_files
from matchloom.workspace import create_report_df
from tests.llm.support import documents, records, canonicalize_rows


def record(warc_type: str, content_type: str, block: bytes) -> bytes:
    """Build a synthetic WARC record with non-canonical header formatting that re-serialization would not preserve."""
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\ncontent-length:{len(block)}\r\n"
    return header.encode() + b"X-Note: caf\xe9\r\n\r\n" + block + b"\r\n\r\n"


BINARY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    record("warcinfo", "application/warc-fields", b"software: none\r\n\r\n"),
    record(
        "response",
        "application/http",
        b"HTTP/1.1 200 OK\r\nServer: a\xff\r\n\r\n" + BINARY,
    ),
    record(
        "response", "application/http", b"HTTP/1.1 200 OK\r\nServer: b\r\n\r\n" + BINARY
    ),
    record(
        "response", "application/http", b"HTTP/1.1 200 OK\r\nServer: b\r\n\r\n" + BINARY
    ),
    record("resource", "application/octet-stream", BINARY),
    record("request", "application/http", b"GET / HTTP/1.1"),
    record("metadata", "text/plain", b""),
]


def make_pages_df(spark, rows) -> DataFrame:
    return documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def make_records_df(spark, raw_records) -> DataFrame:
    return create_report_df(
        spark, [(raw_record,) for raw_record in raw_records], "record binary"
    )


def collect_record_bytes(df: DataFrame) -> list[bytes]:
    return sorted(row["record"] for row in records(df))


def test_pages_are_archived_as_responses_and_revisits(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected, response_ids = [], {}
    for page_id, html, _ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", response_ids[payload])
            if payload in response_ids
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        response_ids.setdefault(payload, page_id)
    assert canonicalize_rows(
        records(archived_pages(spark, str(tmp_path)))
    ) == canonicalize_rows(expected)


def test_replay_returns_full_payload_for_every_page(
    spark, tmp_path, rows, without_broadcast
):
    write_archive(archive_pages(make_pages_df(spark, rows)), str(tmp_path))
    expected = [
        (page_id, url or "about:blank", (html or "").encode())
        for page_id, html, url in rows
    ]
    assert canonicalize_rows(
        records(replay_pages(spark, str(tmp_path)))
    ) == canonicalize_rows(expected)


def test_replay_returns_null_payload_for_orphaned_revisit(spark, tmp_path):
    archive = archive_pages(make_pages_df(spark, [(1, "same", "x"), (2, "same", "y")]))
    write_archive(
        Archive(archive.headers.filter("address IS NULL"), archive.payloads),
        str(tmp_path),
    )
    assert replay_pages(spark, str(tmp_path)).collect() == [(2, "y", None)]


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path):
    write_archive(
        archive_pages(make_pages_df(spark, [(1, "same", "x"), (2, "same", "y")] * 3)),
        str(tmp_path),
    )
    warc_text = b"".join(
        collect_record_bytes(read_records(spark, str(tmp_path)))
    ).decode()
    (response_id,) = re.findall(
        r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", warc_text
    )
    assert len(set(re.findall(r"WARC-Record-ID: (\S+)", warc_text))) == 6
    assert re.findall(r"WARC-Refers-To: (\S+)", warc_text) == [response_id] * 5


def test_page_records_are_well_formed_and_small_payloads_are_not_revisits(
    spark, tmp_path
):
    rows = [
        (1, "<p>é</p>", "http://a/\r\nPage-ID: 9"),
        (2, "<p>é</p>", None),
        (3, "ok", "x"),
        (4, "ok", "y"),
    ]
    write_archive(
        archive_pages(make_pages_df(spark, rows), min_revisit_bytes=3), str(tmp_path)
    )
    fields_by_page = {}
    for raw_record in collect_record_bytes(read_records(spark, str(tmp_path))):
        header, _, block = raw_record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        fields_by_page[fields["Page-ID"]] = fields
    assert [fields_by_page[page_id]["WARC-Type"] for page_id in "1234"] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert (
        fields_by_page["2"]["WARC-Refers-To"] == fields_by_page["1"]["WARC-Record-ID"]
    )
    assert fields_by_page["1"]["WARC-Target-URI"] == "http://a/%0D%0APage-ID:%209"
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 2


def test_third_party_records_round_trip_byte_for_byte(
    spark, tmp_path, without_broadcast
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:3]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS[3:]))
    )
    write_archive(
        archive_records(read_warc_files(spark, str(tmp_path / "in"))),
        str(tmp_path / "store"),
    )
    assert spark.read.parquet(str(tmp_path / "store" / "payloads")).count() == 3
    write_warc_files(
        read_records(spark, str(tmp_path / "store")), str(tmp_path / "out")
    )
    assert collect_record_bytes(
        read_warc_files(spark, str(tmp_path / "out"))
    ) == sorted(THIRD_PARTY_RECORDS)


def test_append_adds_all_records_and_deduplicates_payloads(spark, tmp_path):
    write_archive(
        archive_records(make_records_df(spark, THIRD_PARTY_RECORDS[:2])), str(tmp_path)
    )
    new_crawl = archive_records(make_records_df(spark, THIRD_PARTY_RECORDS[2:]))
    # Deliberately corrupted: a different payload under a content address that is already stored.
    with pytest.raises(ValueError, match="same address"):
        append_to_archive(
            Archive(
                new_crawl.headers, new_crawl.payloads.withColumn("payload", lit(b"x"))
            ),
            str(tmp_path),
        )
    append_to_archive(new_crawl, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 3
    assert collect_record_bytes(read_records(spark, str(tmp_path))) == sorted(
        THIRD_PARTY_RECORDS
    )


@pytest.mark.parametrize("copies", [0, 1])
def test_read_fails_on_missing_or_corrupted_payload(spark, tmp_path, copies):
    archive_records(
        make_records_df(spark, [THIRD_PARTY_RECORDS[4], None])
    ).headers.write.parquet(str(tmp_path / "headers"))
    # Deliberately corrupted: the payload does not hash to its content address.
    corrupted_payloads = pa.table(
        {"address": [hashlib.sha256(BINARY).digest()], "payload": [b"other"]}
    )
    pq.write_table(corrupted_payloads.slice(0, copies), tmp_path / "payloads")
    with pytest.raises(PySparkException, match="missing or damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_address_collision_is_rejected_before_headers_are_written(spark, tmp_path):
    archive = archive_records(make_records_df(spark, THIRD_PARTY_RECORDS))
    with pytest.raises(ValueError, match="same address"):
        write_archive(
            Archive(archive.headers, archive.payloads.withColumn("address", lit(b"x"))),
            str(tmp_path),
        )
    assert not (tmp_path / "headers").exists()


def test_truncated_record_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORDS[1][:-20])
    with pytest.raises(PySparkException, match="cut off"):
        read_warc_files(spark, str(tmp_path)).collect()
    with pytest.raises(PySparkException, match="malformed"):
        archive_records(
            make_records_df(spark, [THIRD_PARTY_RECORDS[1][:-30]])
        ).headers.collect()
