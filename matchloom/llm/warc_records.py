"""Build and parse binary WARC records (ISO 28500), and read and write WARC files."""

import gzip
import io
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    endswith,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    sha1,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from matchloom.llm.batches import CHUNK_BYTES
from matchloom.workspace import ship_library

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.I)


def build_header_block(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header block from the start line, the non-null fields and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(LINE_END, lit(start_line), *lines, lit(LINE_END))


def extract_header_field(block: Column, name: str) -> Column:
    """Return the value of a field in a header block, or null if it is missing or empty."""
    return nullif(
        regexp_extract(block, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def base32_sha1(payload: Column) -> Column:
    """Compute the conventional WARC payload digest, a Base32 SHA-1. Every ten hex digits map to eight Base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
        digits = (string.digits + string.ascii_uppercase)[:32]
        return translate(concat(*groups), digits, string.ascii_uppercase + "234567")

    return transform(array(sha1(payload)), hex_to_base32)[0]


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``warc_header``, ``http_header`` (possibly empty) and binary ``payload``.

    Concatenating the three parts and two CRLFs reproduces the record byte for byte. Null records are skipped. A record
    that has no header or does not end in two CRLFs fails the job.
    """
    blank_line = RECORD_END.decode()

    def extract_header(content: Column) -> Column:
        text = content.cast("string")
        header = concat(substring_index(text, blank_line, 1), lit(blank_line))
        return when(contains(content, lit(RECORD_END)), header)

    def strip_header(content_col: str, header_col: str) -> Column:
        return substr(col(content_col), octet_length(header_col) + 1)

    record = col("record").cast("binary")
    body = when(
        endswith(record, lit(RECORD_END)),
        substring(record, 1, length(record) - len(RECORD_END)),
    )
    is_http = extract_header_field(col("warc_header"), "Content-Type").startswith(
        "application/http"
    )
    return (
        records.filter(record.isNotNull())
        .select(body.alias("body"))
        .withColumn(
            "warc_header",
            coalesce(extract_header(col("body")), raise_error("malformed WARC record")),
        )
        .withColumn("block", strip_header("body", "warc_header"))
        .withColumn(
            "http_header",
            coalesce(when(is_http, extract_header(col("block"))), lit("")),
        )
        .select(
            "warc_header",
            "http_header",
            strip_header("block", "http_header").alias("payload"),
        )
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write each partition's ``record`` values as one gzipped WARC file in a new directory."""
    # The text writer passes bytes through unchanged and appends the final line feed.
    lines = records.select(substring("record", 1, length("record") - 1).cast("string"))
    lines.write.text(path, compression="gzip")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``record`` from plain or gzipped WARC files. Each task holds one raw file in memory at a time."""
    ship_library(spark)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(_parse_warc_batches, "record binary")
    )


def _parse_warc_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        for record in _iter_records(
            gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch({"record": pa.array(records, pa.binary())})
                records, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record header: {header[:80]!r}")
        body = stream.read(int(length_match[1]) + len(RECORD_END))
        if body[int(length_match[1]) :] != RECORD_END:
            raise ValueError(f"WARC record is cut off: {header[:80]!r}")
        yield header + body
