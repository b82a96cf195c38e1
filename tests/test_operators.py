"""Test the generic operators against brute-force references, with hot keys and broadcast joins disabled."""

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, spark_partition_id

from matchloom.operators.graph import connected_components, hop_counts
from matchloom.operators.history import as_of_join, with_rolling_aggregates
from matchloom.operators.numbering import with_row_numbers
from matchloom.operators.pairs import find_cooccurring_pairs
from matchloom.operators.skew import (
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    bloom_prefilter,
    salted_left_join,
    split_by_bloom_filter,
)
from matchloom.operators.slots import pivot_slots
from matchloom.sources import files
from matchloom.workspace import Scratch, create_report_df, create_scratch_folder
from tests.support import rows_of, with_settings

pytestmark = pytest.mark.usefixtures("without_broadcast")

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
history_strategy = st.lists(
    st.tuples(st.sampled_from("hhhhwc"), st.integers(0, 25)), min_size=60, max_size=120
)
HOT_KEYS = HotKeys("key", {"h": 9, "w": 2})


def make_history_df(spark, events):
    rows = [(row_id, *event) for row_id, event in enumerate(events)]
    return create_report_df(spark, rows, "id long, key string, time long")


def test_hot_keys_are_detected_and_salted_across_partitions(spark):
    df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    hot_keys = find_hot_keys(df, "key")
    assert set(hot_keys.pieces) == {"hot", None}

    lookup_df = df.groupBy("key").count()
    assert rows_of(salted_left_join(df, lookup_df, ["key"], hot_keys)) == rows_of(
        df.join(lookup_df, "key", "left")
    )
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_left_join(df, lookup_df, ["key"], hot_keys).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(
            task
            for key, task, _ in rows_of(joined_df, "key", "task", "count")
            if key == "hot"
        )
    assert len(rows_per_task) > 2 and max(rows_per_task.values()) < 1_800


def test_broadcast_if_small_respects_max_rows(spark):
    df = spark.range(5)
    assert (
        broadcast_if_small(df, max_rows=5) is not df
        and broadcast_if_small(df, max_rows=4) is df
    )


@few_examples
@given(history_strategy, history_strategy)
def test_as_of_join_finds_latest_fact_across_time_buckets(spark, probes, facts):
    facts = facts[::6]
    joined_df = as_of_join(
        make_history_df(spark, probes), make_history_df(spark, facts), HOT_KEYS, "fact"
    )

    def get_latest_fact_id(key, time):
        candidates = [
            (ts, row_id)
            for row_id, (fact_key, ts) in enumerate(facts)
            if fact_key == key and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    assert rows_of(joined_df.selectExpr("id", "fact.id AS found")) == [
        (row_id, get_latest_fact_id(*probe)) for row_id, probe in enumerate(probes)
    ]


@few_examples
@given(history_strategy, st.integers(1, 12))
def test_rolling_aggregates_use_strictly_earlier_rows_across_time_buckets(
    spark, events, window_size
):
    result_df = with_rolling_aggregates(
        make_history_df(spark, events), HOT_KEYS, window_size, seen=collect_list("id")
    )

    def get_preceding_ids(key, time):
        earlier = sorted(
            (ts, row_id)
            for row_id, (event_key, ts) in enumerate(events)
            if event_key == key and ts < time
        )
        return [row_id for _, row_id in earlier[-window_size:]]

    assert rows_of(result_df, "id", "seen") == [
        (row_id, get_preceding_ids(*event)) for row_id, event in enumerate(events)
    ]


def test_row_numbers_are_consecutive_across_partitions_with_skewed_sort_key(spark):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = (
            spark.range(500)
            .selectExpr("IF(id < 499, -id * id, 9000000000000000000) AS place")
            .repartition(5)
        )
        numbered_rows = rows_of(
            with_row_numbers(df, ["place"], "number", Scratch(spark), start=41)
        )
    assert [row_number for _, row_number in numbered_rows] == list(range(41, 541))


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    star_edges = [(leaf, 1500) for leaf in range(1000, 1500)]
    edges = [*zip(chain, chain[1:]), *star_edges, *combinations(range(2000, 2003), 2)]
    result_df = connected_components(
        create_report_df(spark, map(sorted, edges), "low int, high int")
    )
    assert rows_of(result_df) == [
        (node, node // 1000 * 1000)
        for node in sorted({node for edge in edges for node in edge})
    ]


def test_hop_counts_traverse_groups_and_are_null_for_unreachable_nodes(spark):
    groups = {1: "ab", 2: "bcd", 3: "de", 4: "xy", 5: "ez"}
    members_df = create_report_df(
        spark,
        [(node, key) for key in groups for node in groups[key]],
        "node string, `group` int",
    )
    result_df = hop_counts(
        members_df,
        create_report_df(spark, [("a",), ("nobody",), (None,)], "node string"),
    )
    assert dict(rows_of(result_df)) == {
        "a": 0,
        "b": 1,
        "c": 2,
        "d": 2,
        "e": 3,
        "z": 4,
        "x": None,
        "y": None,
    }


def test_cooccurring_pair_counts_are_exact_for_oversized_groups(spark):
    rng = random.Random(2)
    groups = [rng.sample(range(25), rng.choice([2, 3, 3, 6, 14])) for _ in range(30)]
    rows = [
        (member, group_id, group_id)
        for group_id, group in enumerate(groups)
        for member in group
    ]
    cooccurrences = [
        (pair, group_id)
        for group_id, group in enumerate(groups)
        for pair in combinations(sorted(group), 2)
    ]
    expected = [
        (
            *pair,
            count,
            sum(
                group_id for other_pair, group_id in cooccurrences if other_pair == pair
            ),
        )
        for pair, count in Counter(pair for pair, _ in cooccurrences).items()
        if count >= 3
    ]
    memberships_df = create_report_df(
        spark, rows, "member int, `group` int, weight int"
    )
    assert rows_of(
        find_cooccurring_pairs(memberships_df, 3, 3, Scratch(spark))
    ) == sorted(expected)


def test_connect_only_links_members_of_large_groups_without_enumerating_pairs(spark):
    large_groups_df = spark.range(80_000).selectExpr(
        "id div 4 AS member", "id % 4 AS `group`", "1 AS weight"
    )
    edges_df = find_cooccurring_pairs(
        large_groups_df.filter("`group` > 0 OR member % 2 = 0"),
        3,
        5,
        Scratch(spark),
        connect_only=True,
    )
    assert rows_of(edges_df, "low", "high") == sorted(
        [(0, 1), *((member % 2, member) for member in range(2, 20_000))]
    )


def test_two_large_groups_are_not_expanded_into_pairs(spark):
    large_groups_df = spark.range(200_000).selectExpr(
        "id div 2 AS member", "id % 2 AS `group`", "1 AS weight"
    )
    small_group_df = spark.range(2).selectExpr(
        "id AS member", "7L AS `group`", "1 AS weight"
    )
    assert rows_of(
        find_cooccurring_pairs(
            large_groups_df.union(small_group_df), 3, 5, Scratch(spark)
        )
    ) == [(0, 1, 3, 3)]


@pytest.mark.parametrize("values", [["a"], ["a", "b"]])
def test_pivot_slots_keeps_first_row_per_slot_including_nulls(spark, values):
    picks = [(1, 0, 5, 7, 7), (1, 0, 4, None, 8), (1, 9, 6, 3, 9)]
    df = create_report_df(spark, picks, "g int, slot int, n int, a int, b int")
    assert rows_of(pivot_slots(df, ["g"], "n", values), "first_row", "a") == [
        (4, [None] * 9 + [3])
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        (path,) = scratch.table(spark.range(1).coalesce(1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert create_scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared"}), "x"
    ).path.startswith("hdfs:/shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_cluster_session({}), "x")


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS hash")
    filtered_df = bloom_prefilter(df, df.filter("id < 5000"), "hash", 5_000)
    assert (
        filtered_df.filter("id < 5000").count() == 5_000 and filtered_df.count() < 8_000
    )


@pytest.mark.parametrize("wanted, expected", [(0, 0), (100, 100), (100, 10**9)])
def test_split_by_bloom_filter_assigns_each_row_to_exactly_one_side(
    spark, wanted, expected
):
    df = spark.range(1_000)
    candidates, non_matches = map(
        rows_of,
        split_by_bloom_filter(df, spark.range(wanted), "xxhash64(id)", expected),
    )
    assert sorted(candidates + non_matches) == rows_of(df) and all(
        row_id >= wanted for (row_id,) in non_matches
    )
