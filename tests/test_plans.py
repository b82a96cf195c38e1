"""Test physical plan properties that only matter at scale and that result checks would not catch."""

import re

import pytest

from matchloom.catalog import discover_jobs
from matchloom.operators.skew import allow_skew_join
from matchloom.plans.champions.pairs import counter_picks
from matchloom.plans.storage.layout import colocate_match_tables
from matchloom.statements import get_job_sql
from matchloom.streaming.collector import collect_matches_stream
from tests.support import assert_tables_equal, query_duckdb, with_settings

pytestmark = pytest.mark.usefixtures("without_broadcast")

# Maximum number of shuffles per job when no table is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "team_gold": 0,
    "unnest_bans": 0,
    "team_firsts": 1,
    "approx_gold_percentiles": 1,
    "clean_matches": 2,
    "player_rates": 2,
    "timeline_wide": 2,
    "team_objectives": 2,
    "match_detail": 3,
    "champion_role_counts": 3,
    "team_fights": 3,
    "counter_picks": 4,
    "champion_tier_list": 4,
    "mastery_win_rates": 5,
}


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(name, folder=sample_dir):
        discover_jobs()[name](spark, folder).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_jobs_meet_shuffle_budget_and_avoid_expensive_operators(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) <= SHUFFLE_BUDGETS[name]
    assert not re.search("Cartesian|Broadcast|Python|SinglePartition", plan)


def test_adhoc_query_pushes_filters_down_to_file_scan(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", plan_of("adhoc_sql_query"))
    )
    assert (
        "EqualTo(region,kr)" in pushed_filters
        and "GreaterThanOrEqual(game_creation," in pushed_filters
    )


def test_lineup_scan_is_pruned_to_five_player_columns(plan_of):
    schemas = re.findall(
        r"ReadSchema: struct<(.*position.*)>", plan_of("counter_picks")
    )
    assert schemas == [
        "id:bigint,match_id:string,team_id:int,position:string,champion_id:bigint"
    ]


def test_latest_rows_use_partial_window_limit_before_shuffle(plan_of):
    assert (
        len(re.findall(r"row_number\(\), 1, Partial", plan_of("player_context"))) == 2
    )


def test_draft_feature_lookups_add_no_shuffle(plan_of):
    plan = plan_of("draft_features")
    assert (
        count_shuffles(plan) == 1
        and "hashpartitioning(match_id" in plan
        and "partial_avg" in plan
    )


def test_streaming_collector_preserves_table_colocation(
    spark, sample_dir, plan_of, tmp_path
):
    root = str(tmp_path)
    colocate_match_tables(spark, sample_dir, root)
    collected_df = collect_matches_stream(spark, sample_dir, root, waves=1)
    assert_tables_equal(
        collected_df.toArrow(),
        query_duckdb(sample_dir, get_job_sql(collect_matches_stream)),
    )
    assert count_shuffles(plan_of("match_detail", root)) == 0


def test_allow_skew_join_splits_skewed_partition_when_joining_aggregate(spark, capsys):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 < 9, -1, id % 50) AS key"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with with_settings(spark, low_skew_thresholds):
        joined_df = df.join(allow_skew_join(df.groupBy("key").count()), "key", "left")
        assert len(joined_df.collect()) == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
