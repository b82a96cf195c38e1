"""Tests for secret scanning. All keys, tokens and passwords in this module are fake."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from matchloom.llm import randomness, secret_scan
from matchloom.llm.randomness import ENCODINGS
from matchloom.llm.secret_scan import (
    MIN_RANDOM_BIN,
    MIN_TOKEN_LENGTH,
    NUM_P_VALUE_BINS,
    compute_fdr_thresholds,
    scan_secrets,
)
from matchloom.llm.spans import redacted
from matchloom.workspace import create_report_df
from tests.llm.support import documents, generate_text, records, canonicalize_rows

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "ſecret",
        "toKen",
        "TOKEN",
        "api_key",
        "apikey",
        "=",
        " = ",
        ":",
        '"',
        "'",
        "\t",
        "😀",
    ),
    *("abcde", "x", "AKIA", "0123456789AB", "0123456789ab", " ", "token=abc"),
]


def reference_secret_spans(text: str | None) -> list[dict]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    return [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def test_known_formats_match_brute_force(spark, rows):
    rng = random.Random(0)
    rows = rows + [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=40)), "a")
        for doc_id in range(len(rows))
    ]
    actual = records(scan_secrets(documents(spark, rows)).select("doc_id", "matches"))
    assert canonicalize_rows(actual) == canonicalize_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text, _ in rows
    )


@pytest.mark.parametrize(
    "statistic, freedom, tail",
    [(3.841, 1, 0.05), (9.21, 2, 0.01), (82.529, 63, 0.05), (0, 8, 1)],
)
def test_chi_squared_tail_matches_reference_tables(statistic, freedom, tail):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        tail, abs=1e-4
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_tokens_have_nearly_uniform_p_values(encoding):
    rng = random.Random(0)
    tokens = [
        "".join(rng.choices(ENCODINGS[encoding], k=rng.randint(16, 64)))
        for _ in range(2_000)
    ]
    p_values = [randomness.randomness_p_value(token, encoding) for token in tokens]
    assert np.quantile(p_values, [0.05, 0.5, 0.9]) == pytest.approx(
        [0.05, 0.5, 0.9], abs=0.06
    )
    assert randomness.infer_encoding(ENCODINGS[encoding]) == encoding


def test_each_randomness_test_detects_its_target_pattern():
    assert randomness.symbol_uniformity_p_value([1, 9] * 12, 16) < 1e-6
    assert randomness.class_uniformity("a" * 40, {"a": 0.5, "0": 0.5}) < 1e-6
    assert randomness.runs("a" * 20 + "0" * 20, {"a": 0.5, "0": 0.5}) < 1e-6
    assert randomness.serial_correlation_p_value(range(62), 62) < 1e-6


def test_detects_random_keys_among_identifiers(spark):
    rng = random.Random(1)
    alphabets = [
        ENCODINGS[name]
        for name in ("upper_hex", "base32", "base36", "base62", "base64", "base64url")
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 60)))
        for _ in range(300)
    ]
    keys += [
        "deploy/keys/for_the_staging_" + "".join(rng.choices(alphabets[3], k=24))
        for _ in range(20)
    ]
    separators = ["", "_", "-", "/"]
    case_fns = [str, str.title]
    identifiers = [
        rng.choice(separators).join(
            map(rng.choice(case_fns), generate_text(seed, 4).split())
        )
        + str(seed)
        for seed in range(3_000)
    ]
    identifiers += [string.ascii_letters + string.digits, "A1" * 20, "1234567890" * 3]
    results = records(
        scan_secrets(
            documents(
                spark, enumerate(f"see {token} here" for token in keys + identifiers)
            )
        )
    )
    flagged_ids = [row["doc_id"] for row in results if row["discoveries"]]
    true_positives = sum(doc_id < len(keys) for doc_id in flagged_ids)
    assert true_positives >= 0.9 * len(keys)
    assert true_positives >= 0.9 * len(flagged_ids)


def test_detects_letter_only_keys_but_not_long_words(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choices(ENCODINGS["base32"], k=16)) for _ in range(1_000)]
    words = ["".join(generate_text(seed, 4).split()) for seed in range(1_000)]
    results = records(
        scan_secrets(documents(spark, enumerate(keys + words))).filter(
            "size(discoveries) > 0"
        )
    )
    flagged_ids = {row["doc_id"] for row in results}
    letter_only_ids = {doc_id for doc_id, key in enumerate(keys) if key.isalpha()}
    assert len(letter_only_ids) > 20 and len(
        flagged_ids & letter_only_ids
    ) >= 0.9 * len(letter_only_ids)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 2


def test_min_token_length_is_smallest_at_which_plain_words_cannot_score_as_random():
    def max_p_value(length: int) -> float:
        # Uppercase letters are the worst case because they make up most of the base32 alphabet.
        class_probs = {"A": 26 / 32, "0": 6 / 32}
        p_values = [
            test_fn("A" * length, class_probs)
            for test_fn in (randomness.class_uniformity, randomness.runs)
        ]
        return randomness.chi_squared_tail(-2 * np.log(p_values).sum(), 8)

    assert (
        max_p_value(MIN_TOKEN_LENGTH)
        < MIN_RANDOM_BIN / NUM_P_VALUE_BINS
        <= max_p_value(MIN_TOKEN_LENGTH - 1)
    )


def test_fdr_threshold_increases_only_in_strata_with_many_structured_tokens(spark):
    uniform_bins = [p_bin for p_bin in range(NUM_P_VALUE_BINS) for _ in range(10)]
    strata = {
        "long": uniform_bins,
        "short": uniform_bins + [p_bin for p_bin in range(20) for _ in range(400)],
    }
    rows = [
        (stratum, p_bin, token_hash)
        for stratum, bins in strata.items()
        for token_hash, p_bin in enumerate(bins)
    ]
    duplicate_rows = [("long", 3, -1)] * 5_000
    candidates_df = create_report_df(
        spark, rows + duplicate_rows, "stratum string, p_bin int, token_hash long"
    )
    assert dict(compute_fdr_thresholds(candidates_df, 0.05).collect()) == {
        "long": 1,
        "short": 20,
    }


def test_overlapping_findings_are_redacted_once(spark):
    docs = documents(
        spark,
        [
            (1, f"😀 token = '{'0a' * 14}' and AKIA{'Z' * 16}."),
            (2, None),
            (3, "nothing"),
        ],
    )
    findings_df = scan_secrets(docs).join(docs.select("doc_id", "text"), "doc_id")
    redacted_texts = dict(
        findings_df.select("doc_id", redacted(col("text"), col("matches"))).collect()
    )
    assert redacted_texts == {1: "😀 <assign>' and <access>.", 2: None, 3: "nothing"}


def test_python_regexes_run_only_on_prefiltered_texts(monkeypatch):
    def spy_on(pattern: re.Pattern) -> Mock:
        return Mock(wraps=pattern, pattern=pattern.pattern, flags=pattern.flags)

    pattern_spies = {
        kind: spy_on(pattern) for kind, pattern in secret_scan.PATTERNS.items()
    }
    monkeypatch.setattr(secret_scan, "PATTERNS", pattern_spies)
    monkeypatch.setattr(secret_scan, "_TOKEN", token_spy := spy_on(secret_scan._TOKEN))
    secrets = {
        "assign": "é\0\nPassword = abcdef",
        "access": f"😀AKIA{'Z' * 16}",
        "hex": "0a" * 12,
    }
    texts = ["", generate_text(0, 200), *secrets.values()]
    (result_batch,) = secret_scan._scan_partition(
        [pa.record_batch({"doc_id": [None, 1, 1, 2, None], "text": texts})]
    )
    assert result_batch["doc_id"].to_pylist() == [None, 1, 1, 2, None]
    assert [
        span["kind"] for span in result_batch["matches"].flatten().to_pylist()
    ] == list(secrets)
    for kind, text in secrets.items():
        pattern_spies[kind].finditer.assert_called_once_with(text)
    token_spy.finditer.assert_not_called()


def test_token_spans_match_brute_force_on_unicode_text():
    rng = random.Random(3)
    fragments = [
        *string.printable,
        *"é이😀ſ\0\x80ÿ",
        *("aZ09+/_-" * 4)[:20],
        *("k" * length for length in range(10, 16)),
    ]
    texts = [
        "",
        "k" * 13,
        "k" * 14,
        *("".join(rng.choices(fragments, k=200)) for _ in range(300)),
    ]
    for text in texts:
        expected_spans = [
            match.span()
            for match in re.finditer(r"[A-Za-z0-9+/_-]+", text)
            if len(match[0]) >= MIN_TOKEN_LENGTH
        ]
        assert [token.span() for token in secret_scan._tokens(text)] == expected_spans


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_symbol_p_values_match_reference_formulas_exactly(encoding):
    rng = random.Random(5)
    alphabet_size = len(ENCODINGS[encoding])
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    samples = (
        rng.choices(range(alphabet_size), k=length)
        for length in (2, 14, 15, 40, 41, 100_000)
    )
    for values in map(
        bytes, [*samples, [0] * 14, [alphabet_size - 1] * 14, range(alphabet_size)]
    ):
        sum_squares = sum(count * count for count in Counter(values).values())
        uniformity_p_value = randomness.chi_squared_tail(
            sum_squares * alphabet_size / len(values) - len(values), alphabet_size - 1
        )
        sum_lag_products = sum(
            (prev - mean) * (curr - mean) for prev, curr in pairwise(values)
        )
        z_score = sum_lag_products / (variance * math.sqrt(len(values) - 1))
        assert (
            randomness.symbol_uniformity_p_value(values, alphabet_size)
            == uniformity_p_value
        )
        assert randomness.serial_correlation_p_value(
            values, alphabet_size
        ) == math.erfc(abs(z_score) / math.sqrt(2))


def test_tail_probabilities_are_cached_across_tokens_with_equal_counts(monkeypatch):
    monkeypatch.setattr(
        randomness,
        "chi_squared_tail",
        tail_spy := Mock(wraps=randomness.chi_squared_tail),
    )
    rng = random.Random(7)
    tokens = ["".join(rng.sample("aZ09bY18cX27dW36", 16)) for _ in range(50)]
    texts = ["", "é😀", *tokens]
    (result_batch,) = secret_scan._scan_partition(
        [pa.record_batch({"doc_id": [None, None, *[1] * len(tokens)], "text": texts})]
    )
    assert list(map(len, result_batch["candidates"].to_pylist())) == [
        0,
        0,
        *[1] * len(tokens),
    ]
    assert tail_spy.call_count <= len(tokens) + 2
