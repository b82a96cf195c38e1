"""Small synthetic corpora and shared test helpers."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchloom.workspace import create_report_df

# Column names that the operators use internally, plus one that looks like a nested field.
CONFLICTING_COLUMN_NAMES = (
    *(
        "content",
        "copies",
        "count",
        "digest",
        "document",
        "draw",
        "failure_bits",
        "found",
        "ids",
        "kept",
        "length",
    ),
    *(
        "n_words",
        "node",
        "page",
        "payload",
        "rate",
        "row",
        "row_key",
        "salt",
        "size",
        "spans",
        "stripe",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(vocabulary) for _ in range(num_words)]
    words = [
        "".join(
            random.Random(word_id).choices(string.ascii_lowercase, k=3 + word_id % 6)
        )
        for word_id in word_ids
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "one", "b"),
    (5, "ONE", "b"),
    (6, "É ü K K 😀 \x00 \x1c   <|endoftext|>", "é"),
    (7, generate_text(7, 120), None),
    (7, generate_text(7, 120), None),
    (7, generate_text(8, 120), "a"),
    (None, generate_text(9, 90), "b"),
    (None, generate_text(9, 90), "b"),
    (None, None, None),
    (-8, generate_text(7, 120) + " more", "a"),
    (2**63 - 1, generate_text(10, 40_000), "b"),
    (11, "a" * 60_000, "a"),
    (12, "la " * 9_000, "a"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding extra columns to expose name collisions."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    df = create_report_df(
        spark, padded_rows, "doc_id long, text string, source string"
    ).repartition(partitions)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def canonicalize_rows(rows: Iterable) -> list[str]:
    """Convert rows of any type to a sorted list of strings for order-insensitive comparison."""
    return sorted(
        repr(tuple(row.values()) if isinstance(row, dict) else tuple(row))
        for row in rows
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
