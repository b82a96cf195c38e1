"""Rule-based quality filtering: metrics are computed once per text, and each failed rule sets one bit in a bitmask.

Policies and ablations read only the metrics table, so evaluating another policy never rescans the texts. Only
built-in Spark functions are used, and computing the metrics requires no shuffle.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from matchloom.llm.corpus import WORD_PATTERN, doc_id, text_or_empty

REPEAT_WINDOW = 3

# Failure condition for each rule. A rule's position is its bit index in stored metrics, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "many_digits": "100 * n_digits > 40 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 50 * n_lines",
}


def rule_bitmask(rules: Sequence[str]) -> int:
    """Return the ``failure_bits`` mask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


def masked_failure_bits(rules: Sequence[str]) -> Column:
    return col("failure_bits").bitwiseAND(rule_bitmask(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def accepts(self, waived: str | None = None) -> Column:
        """Return whether a metrics row passes the policy, ignoring the ``waived`` rule if one is given."""
        fatal, minor = (
            [rule for rule in rules if rule != waived]
            for rules in (self.fatal, self.minor)
        )
        return (masked_failure_bits(fatal) == 0) & (
            bit_count(masked_failure_bits(minor)) <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repetitive"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "duplicate_lines",
        "short_words",
        "long_words",
        "shouting",
    ),
    minor=("many_digits", "bullet_list", "cut_off_lines"),
    tolerance=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics over the full text, and ``failure_bits`` for each row.

    Null or empty text has all-zero metrics and fails ``too_short``. Rows are evaluated independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input produces empty output.
    """
    return _evaluate_rules(docs, doc_id())


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the metrics table."""
    return metrics_df.withColumns(
        {"kept": policy.accepts(), "policy_version": lit(policy.version)}
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their original columns."""
    return (
        apply_policy(_evaluate_rules(docs, struct("*").alias("document")), policy)
        .filter("kept")
        .select("document.*")
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY),
) -> DataFrame:
    """Count, per policy and rule, the failing documents and the documents and words restored by waiving the rule.

    ``always_with`` is the bitmask of other rules that every failing document also fails, which reveals redundant
    rules. The metrics are pre-aggregated to one row per distinct ``failure_bits``. Empty input produces empty output.
    """
    bitmask_counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (masked_failure_bits([rule]) != 0).alias("failed"),
            (policy.accepts(waived=rule) & ~policy.accepts()).alias("restored"),
            col("failure_bits").bitwiseXOR(rule_bitmask([rule])).alias("other_bits"),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.minor)
    ]
    return (
        bitmask_counts_df.select("documents", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(IF(failed, documents, 0)) AS failing_documents"),
            expr("sum(IF(restored, documents, 0)) AS restored_documents"),
            expr("sum(IF(restored, words, 0)) AS restored_words"),
            expr("bit_and(other_bits) FILTER (WHERE failed) AS always_with"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = _let(
        words,
        lambda words: _let(lines, lambda lines: _text_metrics(text, words, lines)),
    )
    # The generator (inline) blocks predicate pushdown, which would otherwise recompute the metrics for every rule.
    metrics_df = docs.select(passthrough_col, inline(array(metrics)))
    rule_bits = [
        shiftleft(expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics_df.withColumn("failure_bits", reduce(operator.add, rule_bits))


def _text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once, by sorting within the row.

    Sorting integers is much faster than sorting strings, so each window is first packed into a long with its hash in
    the high 32 bits and its position in the low 32. Only windows that share a hash are then compared by text.
    """

    def encode_window(_word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(
                    *(words[start + offset] for offset in range(REPEAT_WINDOW))
                ).cast("long"),
                32,
            )
            + start
        )

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    candidate_keys = _filter_repeated_elements(
        transform(start_words, encode_window), lambda key: shiftright(key, 32)
    )
    repeated_windows = _filter_repeated_elements(
        transform(candidate_keys, decode_window), lambda window: window["text"]
    )
    covered_positions = transform(
        repeated_windows,
        lambda window: sequence(window["start"], window["start"] + REPEAT_WINDOW - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_repeated_elements(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` occurs more than once. The key must be the elements' leading sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            ),
        )

    return _let(sort_array(values), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]
