"""Detect secrets using regular expressions for known formats and randomness tests for unknown ones.

Every sufficiently long token is tested for randomness. Shorter tokens pass those tests easily, so the p-value
threshold is calibrated over the whole corpus, per encoding and length bucket, to control the false discovery rate.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    inline,
    lit,
    map_from_arrays,
    sqrt,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchloom.llm.batches import iter_chunks
from matchloom.llm.corpus import doc_id, text_or_empty
from matchloom.llm.randomness import infer_encoding, randomness_p_value
from matchloom.llm.spans import SPAN_TYPE, SpanCoverage, Span
from matchloom.workspace import materialize, ship_library

# Known formats: an assignment to a credential-like name, a cloud access key ID, and a long hexadecimal string.
# These patterns also run on Arrow's RE2 engine, so they must not use lookarounds or backreferences.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        re.I | re.A,
    ),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{24,})"),
}
MIN_VALUE_LENGTH = 6

RANDOM_KIND = "random"

# Below this length, ordinary words can score as high as real keys, so the false discovery rate cannot be estimated.
MIN_TOKEN_LENGTH = 14
_TOKEN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}")
_TOKEN_PART_PATTERN = re.compile(rf"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}")

# Translation table that maps token characters to "x" and every other byte to a space.
_TOKEN_MASK = b"".join(
    b"x" if _TOKEN.match(chr(code) * MIN_TOKEN_LENGTH) else b" " for code in range(256)
)

# Number of bins in the p-value histogram. Tokens in bin 0 failed the randomness tests and are never reported.
NUM_P_VALUE_BINS = 200

# Structured tokens almost never score in this bin or above.
MIN_RANDOM_BIN = 40

_CANDIDATE_TYPE = pa.struct(
    {
        "span": SPAN_TYPE,
        "token_hash": pa.int64(),
        "stratum": pa.string(),
        "p_bin": pa.int32(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "matches": pa.list_(SPAN_TYPE),
        "candidates": pa.list_(_CANDIDATE_TYPE),
    }
)


class _Candidate(NamedTuple):
    span: Span
    token_hash: int
    stratum: str
    p_bin: int


def scan_secrets(docs_df: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's ``doc_id``, its known-format ``matches``, and its ``discoveries`` from the randomness tests.

    Both result columns are arrays of spans. An ``assign`` match covers the name as well as the value. Matches of
    different kinds may overlap, but a discovery is never contained in a match. Null or empty texts have no spans, and
    long texts are scanned without truncation. Null and duplicate IDs pass through unchanged. Other columns are
    ignored, and empty input produces empty output.
    """
    ship_library(docs_df.sparkSession)
    texts_df = docs_df.select(doc_id(), text_or_empty().alias("text"))
    scanned_df = materialize(
        texts_df.mapInArrow(_scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    )
    # Safe to collect: there is at most one row per encoding and power-of-two length bucket.
    thresholds = dict(
        compute_fdr_thresholds(
            scanned_df.select(inline("candidates")), false_discovery_rate
        ).collect()
    )
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<int>"),
    )
    accepted = F.filter(
        "candidates",
        lambda candidate: candidate["p_bin"] >= threshold_map[candidate["stratum"]],
    )
    return scanned_df.select("doc_id", "matches", accepted["span"].alias("discoveries"))


def compute_fdr_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the lowest ``p_bin`` per ``stratum`` that keeps the estimated FDR within ``false_discovery_rate``.

    Random tokens are distributed uniformly over the bins, while structured tokens concentrate in the low bins. The
    bins from ``MIN_RANDOM_BIN`` up therefore estimate the number of random tokens per bin (Storey 2002), and any
    excess counts as false positives. A stratum whose total excess is within sampling noise is treated as having no
    structured tokens. Duplicate tokens are counted once.
    """
    stratum_window = Window.partitionBy("stratum")
    tail_count = F.sum(
        when(col("p_bin") >= MIN_RANDOM_BIN, col("count")).otherwise(0)
    ).over(stratum_window)
    random_per_bin, noise_per_bin = (
        count / (NUM_P_VALUE_BINS - MIN_RANDOM_BIN)
        for count in (tail_count + 1, 2 * sqrt(tail_count))
    )
    has_excess = (
        F.sum("count").over(stratum_window)
        > (random_per_bin + noise_per_bin) * NUM_P_VALUE_BINS
    )
    num_reported = F.sum("count").over(stratum_window.orderBy(desc("p_bin")))
    estimated_fdr = when(
        has_excess,
        1 - random_per_bin * (NUM_P_VALUE_BINS - col("p_bin")) / num_reported,
    ).otherwise(0.0)
    return (
        candidates.groupBy("stratum", "p_bin")
        .agg(count_distinct("token_hash").alias("count"))
        .withColumn("false_share", estimated_fdr)
        .where((col("p_bin") > 0) & (col("false_share") <= false_discovery_rate))
        .groupBy("stratum")
        .agg(F.min("p_bin").alias("p_bin"))
    )


def _scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        matches = [
            _find_pattern_matches(text, kinds)
            for text, kinds in zip(texts, _prefilter_kinds(chunk["text"]))
        ]
        candidates = [
            list(_find_candidates(text, matched_spans))
            for text, matched_spans in zip(texts, matches)
        ]
        yield pa.record_batch(
            [chunk["doc_id"], matches, candidates], schema=_SCAN_SCHEMA
        )


def _prefilter_kinds(texts: pa.Array) -> list[list[str]]:
    """Return the names of the patterns that may match each text.

    RE2 rules out a pattern in a single pass, whereas ``re`` retries it at every character. RE2 also case-folds
    non-ASCII letters, so the prefilter can return false positives but never false negatives.
    """
    match_masks = (
        pc.match_substring_regex(
            texts, pattern.pattern, ignore_case=bool(pattern.flags & re.I)
        ).to_pylist()
        for pattern in PATTERNS.values()
    )
    return [list(compress(PATTERNS, row_mask)) for row_mask in zip(*match_masks)]


def _find_pattern_matches(text: str, kinds: Iterable[str]) -> list[Span]:
    return [
        Span(*match.span(), kind)
        for kind in kinds
        for match in PATTERNS[kind].finditer(text)
        if len(match["value"]) >= MIN_VALUE_LENGTH
    ]


def _find_candidates(text: str, matched_spans: list[Span]) -> Iterator[_Candidate]:
    """Yield the tokens not covered by pattern matches, with their randomness scores.

    A key may have a prefix or be embedded in a path, so if a whole token fails, its alphanumeric parts are tested too.
    """
    coverage = SpanCoverage(len(text), matched_spans)
    for token in _tokens(text):
        candidates = _score_uncovered_tokens([token], coverage)
        if not token[0].isalnum() and not any(
            candidate.p_bin for candidate in candidates
        ):
            candidates += _score_uncovered_tokens(
                _TOKEN_PART_PATTERN.finditer(text, *token.span()), coverage
            )
        yield from candidates


def _tokens(text: str) -> Iterator[re.Match]:
    """Yield all sufficiently long tokens, located by substring search in a mask with one byte per character."""
    mask = text.encode("ascii", "replace").translate(_TOKEN_MASK)
    end = 0
    while (start := mask.find(b"x" * MIN_TOKEN_LENGTH, end)) >= 0:
        token = _TOKEN.match(text, start)
        end = token.end()
        yield token


def _score_uncovered_tokens(
    tokens: Iterable[re.Match], coverage: SpanCoverage
) -> list[_Candidate]:
    scored_spans = (
        (Span(*token.span(), RANDOM_KIND), _score_token(token[0])) for token in tokens
    )
    return [
        _Candidate(span, *score)
        for span, score in scored_spans
        if score and not coverage.contains(span)
    ]


@lru_cache(maxsize=4_096)
def _score_token(token: str) -> tuple[int, str, int] | None:
    """Return the token's hash, stratum and p-value bin, or None if it fits no known encoding."""
    if not (encoding := infer_encoding(token)):
        return None
    p_bin = min(
        int(randomness_p_value(token, encoding) * NUM_P_VALUE_BINS),
        NUM_P_VALUE_BINS - 1,
    )
    return (
        xxhash.xxh3_64_intdigest(token.encode()) >> 1,
        f"{encoding}:{len(token).bit_length()}",
        p_bin,
    )
