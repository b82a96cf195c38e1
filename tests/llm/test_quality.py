import random
from collections import Counter

import pytest

from matchloom.llm import quality
from matchloom.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    QualityPolicy,
    rule_bitmask,
)
from matchloom.llm.queries import quality_ablations, quality_verdicts
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    records,
    canonicalize_rows,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

WORDS = generate_text(1, 120).split()
LINES = [" ".join(WORDS[start : start + 10]) for start in range(0, 120, 10)]

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repetitive": " ".join(WORDS[:40] * 2),
    "many_symbols": " ".join(f"{word}#" for word in WORDS),
    "duplicate_lines": "\nmenu\nmenu\n".join(LINES),
    "short_words": " ".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=80)
    ),
    "long_words": " ".join(word * 6 for word in WORDS),
    "shouting": " ".join(WORDS).upper(),
    "many_digits": " ".join(str(number) for number in range(1_000, 1_080)),
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "cut_off_lines": "\n".join(f"{line}..." for line in LINES),
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark, rows):
    actual = records(
        quality.compute_quality_metrics(documents(spark, rows)).select(
            "doc_id", *METRIC_COLUMNS
        )
    )
    assert canonicalize_rows(actual) == canonicalize_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text, _ in rows
    )


def test_metrics_match_brute_force_on_random_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab  \n\n\r#é ", k=rng.randrange(60))) for _ in range(400)
    ]
    actual = records(
        quality.compute_quality_metrics(documents(spark, enumerate(texts))).select(
            "doc_id", *METRIC_COLUMNS
        )
    )
    assert canonicalize_rows(actual) == canonicalize_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    )


def test_each_rule_sets_its_own_bit(spark):
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    metrics_df = quality.compute_quality_metrics(
        documents(spark, enumerate(LOW_QUALITY_TEXTS.values()))
    )
    assert dict(metrics_df.select("doc_id", "failure_bits").collect()) == {
        bit: 1 << bit for bit in range(len(LOW_QUALITY_TEXTS))
    }


def test_base_rule_thresholds_are_inclusive(spark):
    word_lists = [
        WORDS[:50],
        WORDS[:15] + WORDS[30:60] + WORDS[:15],
        WORDS[:15] + WORDS[30:59] + WORDS[:15],
    ]
    metrics_df = quality.compute_quality_metrics(
        documents(spark, enumerate(map(" ".join, word_lists)))
    )
    assert dict(
        quality.apply_policy(metrics_df).select("doc_id", "kept").collect()
    ) == {0: True, 1: True, 2: False}


def test_policies_and_ablations_require_only_persisted_metrics(spark, tmp_path):
    two_minor_failures_text = "\n".join(f"- {line}..." for line in LINES)
    docs = documents(
        spark,
        enumerate([*LOW_QUALITY_TEXTS.values(), two_minor_failures_text, "BUY NOW"]),
    )
    quality.compute_quality_metrics(docs).write.parquet(str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    def get_accepted_ids(policy: QualityPolicy) -> list[int]:
        return sorted(
            row.doc_id
            for row in quality.apply_policy(metrics_df, policy).filter("kept").collect()
        )

    assert get_accepted_ids(BASE_POLICY) == list(range(2, 11))
    assert get_accepted_ids(CURRENT_POLICY) == [7, 8, 9]
    ablations = {
        row.rule: row[2:]
        for row in quality.compute_rule_ablations(
            metrics_df, [CURRENT_POLICY]
        ).collect()
    }
    assert ablations["too_short"] == (2, 1, 49, 0)
    assert ablations["shouting"] == (2, 1, 120, 0)
    assert ablations["bullet_list"] == (2, 1, 132, 0)
    assert ablations["many_digits"] == (1, 0, 0, 0)
    co_failures = {
        row.rule: row.always_with
        for row in quality.compute_rule_ablations(
            metrics_df.filter("doc_id = 11")
        ).collect()
    }
    assert (co_failures["shouting"], co_failures["repetitive"]) == (
        rule_bitmask(["too_short"]),
        None,
    )


def test_rejects_unknown_rules():
    with pytest.raises(ValueError, match="typo"):
        rule_bitmask(["typo"])


def test_filter_keeps_accepted_rows_and_preserves_schema(spark, rows):
    docs = documents(spark, rows)
    filtered_df = quality.drop_low_quality(docs)
    accepted_df = quality.apply_policy(quality.compute_quality_metrics(docs)).filter(
        "kept"
    )
    assert filtered_df.dtypes == docs.dtypes
    assert canonicalize_rows(
        records(filtered_df.select("doc_id"))
    ) == canonicalize_rows(records(accepted_df.select("doc_id")))


def test_verdicts_match_sample_labels(spark, sample_dir):
    metrics_df = quality.compute_quality_metrics(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    labelled_df = quality.apply_policy(metrics_df).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.filter(BASE_POLICY.accepts())
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.99
    )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        quality.drop_low_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("split(") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_queries_report_base_verdict_and_consistent_failure_counts(
    spark, data_root, sample_rows
):
    verdicts_df = quality_verdicts(spark, str(data_root / "sf0.001"))
    bigint_dtypes = [(name, "bigint") for name in ["doc_id", *METRIC_COLUMNS]]
    assert verdicts_df.dtypes[:8] == [
        *bigint_dtypes,
        ("base_failed", "boolean"),
        ("kept", "boolean"),
    ]
    expected_metrics = [
        (doc_id, *reference_metrics(text)) for doc_id, text, _ in sample_rows
    ]
    verdicts = records(verdicts_df)
    expected = [
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected_metrics
    ]
    assert canonicalize_rows(
        tuple(row.values())[:7] for row in verdicts
    ) == canonicalize_rows(expected)
    assert not any(row["base_failed"] and row["kept"] for row in verdicts)
    ablations = records(quality_ablations(spark, str(data_root / "sf0.001")))
    failure_counts = {
        rule: sum(row["failure_bits"] & rule_bitmask([rule]) > 0 for row in verdicts)
        for rule in quality.RULES
    }
    assert {
        row["rule"]: row["failing_documents"] for row in ablations
    } == failure_counts
