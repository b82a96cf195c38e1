import math
import random
import string
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from matchloom.llm.queries import language_model_scores
from matchloom.llm.text_scores import in_fold, save_text_model, score_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    records,
    split_words,
)


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 == 2


def reference_unigram_scores(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [[*split_words(ascii_lower(row[1])), None] for row in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for token in tokens
    )
    total = counts.total()
    return [
        (
            row[0],
            is_held_out(row[0]),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for row, tokens in zip(rows, tokenized_docs)
    ]


def count_bits_by_context(text: str | None, depth: int) -> Counter:
    """Count bits, keyed by (preceding bits of the same byte, preceding ``depth`` bytes in reverse order, bit value)."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    bit_counts = Counter()
    for ngram, count in Counter(
        data[start : start + depth + 1] for start in range(len(data) - depth)
    ).items():
        for position, bit in enumerate(bits := f"{ngram[-1]:08b}"):
            bit_counts[bits[:position], ngram[-2::-1], int(bit)] += count
    return bit_counts


class ReferenceContextTrees:
    """Recursive reference implementation of context tree weighting (CTW).

    A bit's probability is the ratio of the weighted probabilities of the training data with and without that bit.
    """

    def __init__(self, texts: list[str | None], depth: int):
        self._depth = depth
        self._counts = defaultdict(lambda: [0, 0])
        self._children = defaultdict(set)
        for (prefix, context, bit), count in sum(
            (count_bits_by_context(text, depth) for text in texts), Counter()
        ).items():
            for length in range(depth + 1):
                self._counts[prefix, context[:length]][bit] += count
                self._children[prefix, context[:length]].add(context[: length + 1])
        self._known = {}

    def log10(self, text: str | None) -> float:
        return math.fsum(
            count
            * (
                self._weighted(prefix, b"", (context, bit))
                - self._weighted(prefix, b"")
            )
            / math.log(10)
            for (prefix, context, bit), count in count_bits_by_context(
                text, self._depth
            ).items()
        )

    def _weighted(
        self, prefix: str, node: bytes, observation: tuple[bytes, int] | None = None
    ) -> float:
        observation = (
            observation if observation and observation[0].startswith(node) else None
        )
        if (prefix, node, observation) not in self._known:
            counts = list(self._counts[prefix, node])
            children = set(self._children[prefix, node])
            if observation:
                counts[observation[1]] += 1
                children.add(observation[0][: len(node) + 1])
            log_prob = (
                sum(math.lgamma(count + 0.5) for count in counts)
                - math.lgamma(sum(counts) + 1)
                - math.log(math.pi)
            )
            if len(node) < self._depth:
                split_log_prob = sum(
                    self._weighted(prefix, child, observation) for child in children
                )
                log_prob = max(log_prob, split_log_prob) + math.log(
                    (1 + math.exp(-abs(log_prob - split_log_prob))) / 2
                )
            self._known[prefix, node, observation] = log_prob
        return self._known[prefix, node, observation]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (repr(row[:-1]), row[-1]))

    assert [row[:-1] for row in sort_rows(actual)] == [
        row[:-1] for row in sort_rows(expected)
    ]
    assert [row[-1] for row in sort_rows(actual)] == pytest.approx(
        [row[-1] for row in sort_rows(expected)], 1e-7, 1e-5
    )


@pytest.mark.parametrize("depth, head_units", [(4, 40), (2, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(spark, depth, head_units):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 2**63 - 1] + [
        (n, generate_text(n, 30, vocabulary=40)) for n in range(20, 50)
    ]
    actual = records(
        score_texts(documents(spark, rows), in_fold(2, 7), depth, head_units)
    )
    reference = ReferenceContextTrees(
        [row[1] for row in rows if not is_held_out(row[0])], depth
    )
    assert any(row["held_out"] for row in actual)
    assert_close(
        [(row["doc_id"], row["score"]) for row in actual],
        [(row[0], reference.log10(row[1])) for row in rows],
    )
    assert_close(
        [tuple(row.values())[:6] for row in actual], reference_unigram_scores(rows)
    )


def test_merged_saved_models_match_single_model_trained_on_all_texts(spark, tmp_path):
    rows = [
        (1, None),
        (1, None),
        (None, "É a"),
        *((n, generate_text(n, 30, vocabulary=60)) for n in range(20, 60)),
    ]
    holdout_rows, train_rows = (
        [row for row in rows if is_held_out(row[0]) == held_out]
        for held_out in (True, False)
    )
    shards = {
        str(tmp_path / "first"): train_rows[:9],
        str(tmp_path / "rest"): train_rows[9:],
        str(tmp_path / "none"): [],
    }
    for path, shard in shards.items():
        save_text_model(documents(spark, shard), path)
    actual = records(
        score_texts(
            documents(spark, holdout_rows), lit(True), head_units=40, saved=list(shards)
        )
    )
    reference = ReferenceContextTrees([text for _, text in train_rows], 4)
    assert holdout_rows
    assert_close(
        [(row["doc_id"], row["score"]) for row in actual],
        [(n, reference.log10(text)) for n, text in holdout_rows],
    )
    assert_close(
        [tuple(row.values())[:6] for row in actual],
        [row for row in reference_unigram_scores(rows) if row[1]],
    )
    with pytest.raises(ValueError, match="depth"):
        score_texts(
            documents(spark, holdout_rows), lit(True), depth=3, saved=list(shards)
        )


def test_scores_match_hand_computed_example(spark):
    # Every node on the context path has seen the end marker once, so each of the marker's eight bits has
    # probability (1 + 1/2) / (1 + 1).
    (actual,) = records(score_texts(documents(spark, [(1, None)]), lit(None)))
    assert actual["score"] == pytest.approx(math.log10(Fraction(3, 4) ** 8))
    assert actual["base_score"] == pytest.approx(math.log10(2 / 3))


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_returns_no_rows(
    spark,
):
    (actual,) = records(
        score_texts(documents(spark, [(1, generate_text(1, 40_000))]), lit(True))
    )
    assert (actual["bits_per_byte"], actual["n_known"], actual["base_score"]) == (
        pytest.approx(8),
        0,
        0,
    )
    assert records(score_texts(documents(spark, []), lit(False))) == []


def test_held_out_prose_has_lower_bits_per_byte_than_noise(spark):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=600))
    rows = [
        (0, noise),
        *(
            (doc_id, generate_text(doc_id, 100, vocabulary=200))
            for doc_id in range(1, 100)
        ),
    ]
    scored_df = (
        score_texts(documents(spark, rows), col("doc_id") < 2)
        .filter("held_out")
        .orderBy("doc_id")
    )
    noise_bits_per_byte, prose_bits_per_byte = (
        row["bits_per_byte"] for row in records(scored_df)
    )
    assert prose_bits_per_byte < 2 < math.log2(27) < noise_bits_per_byte


def test_query_holds_out_one_of_seven_folds(spark, data_root, sample_rows):
    result_df = language_model_scores(spark, str(data_root / "sf0.001"))
    count_dtypes = [
        (name, "bigint") for name in ("n_tokens", "n_known", "train_tokens")
    ]
    score_dtypes = [
        (name, "double") for name in ("base_score", "score", "bits_per_byte")
    ]
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        *count_dtypes,
        *score_dtypes,
    ]
    assert_close(
        [tuple(row.values())[:6] for row in records(result_df)],
        reference_unigram_scores(sample_rows),
    )
