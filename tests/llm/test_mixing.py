import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from matchloom.llm import mixing
from matchloom.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_documents,
    plan_mix,
)
from matchloom.llm.queries import DEFAULT_MIX_CONFIG, source_mix
from tests.llm.support import documents, records, canonicalize_rows, split_words


def group_by_source(plan: list[dict]) -> dict[str | None, list[dict]]:
    groups = defaultdict(list)
    for row in plan:
        groups[row["source"]].append(row)
    return groups


def taken(rows: list[dict], multiplier_col: str = "copies") -> float:
    return sum(row["size"] * row[multiplier_col] for row in rows)


def make_mixed_length_docs(count: int) -> list[tuple]:
    rng = random.Random(0)
    sources = [("short", 60), ("long", 200)] * (count // 2)
    return [
        (doc_id, "w " * rng.randint(1, max_words), source)
        for doc_id, (source, max_words) in enumerate(sources)
    ]


def test_excess_from_capped_sources_is_fully_redistributed():
    targets = allocate_capped_targets(
        np.array([900, 90, 10, 0]), np.array([1.0, 2, 3, 1]), 1_000, 3
    )
    assert targets.tolist() == [700, 270, 30, 0]


def test_plan_approximates_source_targets_within_max_copies(spark, rows):
    plan = records(plan_mix(documents(spark, rows), DEFAULT_MIX_CONFIG))
    sizes = [(doc_id, source, len(split_words(text))) for doc_id, text, source in rows]
    assert canonicalize_rows(
        (row["doc_id"], row["source"], row["size"]) for row in plan
    ) == canonicalize_rows(sizes)
    assert all(
        0 <= row["copies"] <= 3 and abs(row["copies"] - row["rate"]) < 1 for row in plan
    )
    by_source = group_by_source(plan)
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(
        sum(size for *_, size in sizes)
    )
    for group in by_source.values():
        assert group[0]["source_size"] == sum(row["size"] for row in group)
        assert taken(group, "rate") == pytest.approx(group[0]["target"], rel=1e-6)
        assert (
            abs(taken(group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2 + 1
        )


def test_default_weights_cycle_in_code_point_order_with_nulls_last(spark):
    rows = [
        (doc_id, "w " * 9, source)
        for doc_id, source in enumerate([None, "é", "a", "B", "Z"])
    ]
    targets = dict(
        plan_mix(documents(spark, rows), DEFAULT_MIX_CONFIG)
        .select("source", "target")
        .collect()
    )
    assert targets == {"B": 5, "Z": 10, "a": 15, "é": 5, None: 10}


def test_rates_use_exponential_tilting_to_preserve_mean_length(spark):
    plan = records(
        plan_mix(
            documents(spark, make_mixed_length_docs(1_000)),
            MixConfig({"short": 1, "long": 2}, max_copies=9),
        )
    )

    def mean_log_length(rate_fn) -> float:
        return np.average(
            [math.log1p(row["size"]) for row in plan],
            weights=[row["size"] * rate_fn(row) for row in plan],
        )

    drift = mean_log_length(
        lambda row: row["target"] / row["source_size"]
    ) - mean_log_length(lambda row: 1)
    assert (
        abs(mean_log_length(lambda row: row["rate"]) - mean_log_length(lambda row: 1))
        < abs(drift) / 20
    )
    slopes = []
    for group in group_by_source(plan).values():
        log_lengths = np.log1p([row["size"] for row in group])
        log_rates = np.log([row["rate"] for row in group])
        slopes.append(np.polyfit(log_lengths, log_rates, 1)[0])
        assert np.ptp(log_rates - slopes[-1] * log_lengths) < 1e-9
    assert slopes[0] == pytest.approx(slopes[1]) and slopes[0] > 0


def test_rates_match_reference_bisection_solver(spark):
    plan = records(
        plan_mix(
            documents(spark, make_mixed_length_docs(400)),
            MixConfig({"short": 1, "long": 2}, max_copies=99),
        )
    )
    sizes, is_long = np.array(
        [(row["size"], row["source"] == "long") for row in plan]
    ).T
    feature = np.log1p(sizes) - np.average(np.log1p(sizes), weights=sizes)
    feature /= np.sqrt(np.average(feature**2, weights=sizes))
    low, high = -1.0, 1.0
    for _ in range(60):
        tilt = (low + high) / 2
        rates = np.exp(tilt * feature)
        rates *= (
            sizes.sum() * np.array([1, 2]) / 3 / np.bincount(is_long, sizes * rates)
        )[is_long]
        drift = (sizes * rates) @ feature / sizes.sum() + mixing.FEATURE_SLACK * tilt
        low, high = (low, tilt) if drift > 0 else (tilt, high)
    assert [row["rate"] for row in plan] == pytest.approx(rates, rel=1e-5)


def test_duplicate_rows_are_rounded_individually(spark):
    rows = [(1, "w " * 10, "a")] * 200 + [
        (doc_id, "w " * 10, "b") for doc_id in range(200)
    ]
    by_source = group_by_source(
        records(plan_mix(documents(spark, rows), DEFAULT_MIX_CONFIG))
    )
    assert (taken(by_source["a"]), taken(by_source["b"])) == (1_330, 2_670)


def test_source_mix_reports_sampled_word_counts(spark, data_root, sample_rows):
    result_df = source_mix(spark, str(data_root / "sf0.001"))
    assert [type_ for _, type_ in result_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert result_df.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    plan = records(result_df)
    assert {row["doc_id"]: row["size"] for row in plan} == {
        row[0]: len(split_words(row[1])) for row in sample_rows
    }
    assert all(
        row["taken"] in [copies * row["size"] for copies in range(4)] for row in plan
    )
    for group in group_by_source(plan).values():
        assert (
            abs(sum(row["taken"] for row in group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2 + 1
        )


def test_preserves_custom_feature_mean_and_excludes_unweighted_source(spark):
    sources = ["a"] * 300 + ["b"] * 100 + ["a"] * 100 + ["b"] * 300
    rows = [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)] + [
        (None, "w", "unwanted")
    ]
    plan = records(
        plan_mix(
            documents(spark, rows),
            MixConfig({"a": 3, "b": 1}, traits=[col("doc_id") < 400]),
        )
    )
    low_id_rows = [row for row in plan if row["doc_id"] in range(400)]
    assert taken(low_id_rows, "rate") / taken(plan, "rate") == pytest.approx(
        0.5, abs=0.005
    )
    assert taken(group_by_source(plan)["unwanted"]) == 0


def test_rounding_across_stripes_is_accurate_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MIN_STRIPE_ROWS", 50)
    rows = make_mixed_length_docs(3_000)
    config = MixConfig({"short": 1, "long": 1}, volume=1.2)
    plan = records(plan_mix(documents(spark, rows, 2), config))
    assert all(
        abs(taken(group) - group[0]["target"]) < 100
        for group in group_by_source(plan).values()
    )
    repartitioned_plan_df = plan_mix(documents(spark, rows[::-1], 9), config)
    assert dict(repartitioned_plan_df.select("doc_id", "copies").collect()) == {
        row["doc_id"]: row["copies"] for row in plan
    }


def test_mix_documents_emits_planned_copies_and_preserves_schema(spark, rows):
    docs = documents(spark, rows)
    mixed_df = mix_documents(docs, DEFAULT_MIX_CONFIG)
    plan = records(plan_mix(docs, DEFAULT_MIX_CONFIG))
    assert mixed_df.dtypes == docs.dtypes
    expected = [
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    ]
    assert canonicalize_rows(
        (row["doc_id"], len(split_words(row["text"]))) for row in records(mixed_df)
    ) == canonicalize_rows(expected)


def test_corpus_without_words_yields_empty_mix(spark):
    plan_df = plan_mix(documents(spark, [(1, None), (2, " ")]), DEFAULT_MIX_CONFIG)
    assert canonicalize_rows(
        records(plan_df.select("doc_id", "target", "copies"))
    ) == canonicalize_rows([(1, 0.0, 0), (2, 0.0, 0)])


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(documents(spark, make_mixed_length_docs(2)), DEFAULT_MIX_CONFIG)
