"""A content-addressed web archive that stores each payload once, keyed by SHA-256, separately from the record headers.

Headers are preserved byte for byte, so a join reconstructs the original records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from matchloom.llm.corpus import text_or_empty
from matchloom.llm.warc_records import (
    RECORD_END,
    base32_sha1,
    build_header_block,
    extract_header_field,
    split_records,
)
from matchloom.operators.keys import exclude_existing_keys
from matchloom.operators.skew import allow_skew_join
from matchloom.workspace import Scratch, materialize, release_shuffles

PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_COLLISION_MESSAGE = "different payloads have the same address"


@dataclass(frozen=True)
class Archive:
    """The header and payload tables of an archive.

    ``headers`` has each record's ``header`` bytes and payload ``address``, which is null if there is no payload.
    ``payloads`` has ``address`` and ``payload``, and may contain duplicates until the archive is written.
    """

    headers: DataFrame
    payloads: DataFrame


def content_address(payload: Column) -> Column:
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


def archive_records(records: DataFrame) -> Archive:
    """Build an archive from existing WARC records in the binary ``record`` column. Duplicate records are preserved."""
    parts = split_records(records).withColumn(
        "address", content_address(col("payload"))
    )
    header = concat("warc_header", "http_header").cast("binary")
    return Archive(
        parts.select(header.alias("header"), "address"),
        parts.select("address", "payload"),
    )


def archive_pages(
    pages: DataFrame, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE
) -> Archive:
    """Build an archive with one record per page from the ``page_id``, ``url`` and ``html`` columns.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the first by id and URL becomes a response
    record and the rest become revisit records. Null html is treated as empty. A null id sorts last and is omitted from
    the header. A null or empty URL becomes ``about:blank``, and line breaks and spaces in URLs are percent-encoded.
    Rows that are duplicates on all three columns each get a record with a unique id. Long pages are not truncated.
    Other columns are ignored, and empty input produces an empty archive.
    """
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("long")
    page_metadata = materialize(
        pages.select(
            struct(
                page_id.isNull().alias("unknown"),
                page_id.alias("id"),
                _target_uri(col("url")),
            ).alias("page"),
            unhex(sha2(payload, 256)).alias("digest"),
            base32_sha1(payload).alias("sha1"),
            length(payload).alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    first_pages = page_metadata.groupBy("digest").agg(F.min("page").alias("first"))
    is_revisit = expr("page != first OR repeat IS NOT NULL") & (
        col("size") >= min_revisit_bytes
    )
    headers = (
        _with_duplicate_index(page_metadata)
        .join(allow_skew_join(first_pages), "digest")
        .select(
            _page_header(is_revisit, date).cast("binary").alias("header"),
            when(~is_revisit & (col("size") > 0), col("digest")).alias("address"),
        )
    )
    return Archive(
        headers,
        pages.select(
            content_address(payload).alias("address"), payload.alias("payload")
        ),
    )


def write_archive(archive: Archive, path: str) -> None:
    """Write an archive to a new directory, payloads first so that no header references a missing payload.

    Payloads are deduplicated by comparing their bytes. Raises ValueError if different payloads share an address.
    """
    spark = archive.headers.sparkSession
    _distinct_payloads(archive).write.parquet(f"{path}/payloads", compression="zstd")
    release_shuffles(spark)
    _check_hash_collisions(_read_payloads(spark, path))
    archive.headers.write.parquet(f"{path}/headers", compression="zstd")


def append_to_archive(archive: Archive, path: str) -> None:
    """Append a later crawl to a stored archive, writing all of its headers and only its new payloads.

    If a payload differs from the bytes already stored at its address, ValueError is raised and nothing is written.
    An interrupted call can be retried, but rerunning a completed call appends duplicate records.
    """
    spark = archive.headers.sparkSession
    existing = _read_payloads(spark, path)
    with Scratch(spark) as scratch:
        incoming = scratch.table(_distinct_payloads(archive))
        _check_hash_collisions(incoming)
        if (
            not existing.join(incoming.toDF("address", "offered"), "address")
            .filter("payload != offered")
            .isEmpty()
        ):
            raise ValueError(_COLLISION_MESSAGE)
        exclude_existing_keys(incoming, existing, ["address"]).write.parquet(
            f"{path}/payloads", "append", compression="zstd"
        )
    archive.headers.write.parquet(f"{path}/headers", "append", compression="zstd")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every original ``record`` of a stored archive. A missing or corrupt payload fails the job."""
    parts = _join_payloads(_read_headers(spark, path), _read_payloads(spark, path))
    return parts.select(concat("header", "payload", lit(RECORD_END)).alias("record"))


def replay_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``payload`` for every response and revisit record in a stored archive.

    A revisit resolves to the payload of the response it refers to, or null if that record is not in the archive.
    ``page_id`` is null if the header has none. A missing or corrupt payload fails the job.
    """
    warc_header = substring_index(col("header").cast("string"), RECORD_END.decode(), 1)
    page_cols = [
        extract_header_field(warc_header, PAGE_ID).try_cast("long").alias("page_id"),
        extract_header_field(warc_header, "WARC-Target-URI").alias("url"),
    ]
    headers = _read_headers(spark, path)
    record_type = extract_header_field(warc_header, "WARC-Type")
    responses = headers.filter(record_type == "response").withColumn("found", lit(True))
    originals = responses.select(
        extract_header_field(warc_header, "WARC-Record-ID").alias("original"),
        "address",
        "found",
    ).distinct()
    revisits = headers.filter(record_type == "revisit").select(
        *page_cols,
        extract_header_field(warc_header, "WARC-Refers-To").alias("original"),
    )
    resolved_revisits = revisits.join(
        allow_skew_join(originals), "original", "left"
    ).drop("original")
    captures = responses.select(*page_cols, "address", "found").unionByName(
        resolved_revisits
    )
    replayed = _join_payloads(captures, _read_payloads(spark, path))
    return replayed.select(
        "page_id", "url", when(col("found"), col("payload")).alias("payload")
    )


def _join_payloads(df: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join the checksum-verified ``payload`` on ``address``. Rows with a null address get an empty payload.

    Payloads are read directly from their files, so Spark can split skewed join partitions when many rows share one.
    """
    joined = df.filter("address IS NOT NULL").join(payloads, "address", "left")
    integrity_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("address"))
    )
    verified_payload = when(
        content_address(col("payload")) == col("address"), col("payload")
    ).otherwise(integrity_error)
    without_payload = df.filter("address IS NULL").withColumn("payload", lit(b""))
    return joined.withColumn("payload", verified_payload).unionByName(without_payload)


def _with_duplicate_index(page_metadata: DataFrame) -> DataFrame:
    """Add ``repeat`` to materialized rows: null for the first row per page and payload, otherwise the row id."""
    group_stats = page_metadata.groupBy("page", "digest").agg(
        F.min("row").alias("first_row"), count("*").alias("rows")
    )
    joined = page_metadata.join(
        allow_skew_join(group_stats.filter("rows > 1")), ["page", "digest"], "left"
    )
    return joined.withColumn("repeat", when(col("row") > col("first_row"), col("row")))


def _distinct_payloads(archive: Archive) -> DataFrame:
    return (
        archive.payloads.filter(length("payload") > 0)
        .select("address", "payload")
        .distinct()
    )


def _check_hash_collisions(distinct_payloads: DataFrame) -> None:
    if not distinct_payloads.groupBy("address").count().filter("count > 1").isEmpty():
        raise ValueError(_COLLISION_MESSAGE)


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("header binary, address binary").parquet(f"{path}/headers")


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )


def _target_uri(url: Column) -> Column:
    target = coalesce(nullif(url.cast("string"), lit("")), lit("about:blank"))
    for char in "\t\n\r ":
        target = replace(target, lit(char), lit(f"%{ord(char):02X}"))
    return target.alias("target")


def _record_id(page: Column, *extra_keys: Column) -> Column:
    """Build a deterministic name-based UUID, so a page keeps its record id across reruns and task retries."""
    name_hash = md5(
        concat_ws(" ", page["id"], page["target"], F.hex("digest"), *extra_keys)
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_header(is_revisit: Column, date: str) -> Column:
    page, first_page = col("page"), col("first")
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(first_page),
        "WARC-Refers-To-Target-URI": first_page["target"],
        "WARC-Refers-To-Date": lit(date),
        REFERS_TO_PAGE_ID: first_page["id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, col("repeat")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["target"],
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        PAGE_ID: page["id"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size").cast("long")),
    }
    return concat(build_header_block("WARC/1.1", fields), http_header)
