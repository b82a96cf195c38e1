"""Data quality and completeness checks for stored matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    count,
    count_if,
    expr,
    grouping_id,
    lit,
)

from matchloom.functions.matches import (
    has_valid_slot,
    match_exclusion_reason,
    slot_index,
)
from matchloom.game import SLOTS
from matchloom.plans import views
from matchloom.schema import (
    MATCH_EVENTS,
    MATCH_INFO,
    MATCH_TIMELINE,
    PLAYER_STATS,
    TEAM_STATS,
)
from matchloom.sources.store import Store


def _has_all_slots() -> Column:
    """Return an aggregate expression that uses a bitmask to check that a match's player rows cover all ten slots."""
    return bit_count(bit_or(call_function("shiftleft", lit(1), slot_index()))) == len(
        SLOTS
    )


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each match is usable for modelling, with the first exclusion reason if it is not.

    The reasons are, in order: ``queue`` (not ranked), ``outcome`` (undecided), ``early_surrender``,
    ``duration`` (a remake or unknown) and ``slots`` (a team is missing a role).
    """
    store = Store(spark, data_dir)
    slot_coverage = (
        store.read(PLAYER_STATS)
        .filter(has_valid_slot())
        .groupBy("match_id")
        .agg(count("*").alias("slot_rows"), _has_all_slots().alias("complete"))
    )
    reason = coalesce(
        match_exclusion_reason(),
        expr("CASE WHEN complete IS NOT TRUE THEN 'slots' END"),
    )
    return (
        store.read(MATCH_INFO)
        .join(slot_coverage, "match_id", "left")
        .select(
            "match_id",
            reason.isNull().alias("keep"),
            reason.alias("reason"),
            expr("int(coalesce(slot_rows, 0))").alias("slots_filled"),
        )
    )


def match_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches per patch and region that have both teams, all slots, a timeline and events.

    Timelines and events are only collected for some matches, so metrics based on them need this context.
    ``with_timeline_gaps`` counts the timelines that are missing a minute between their first and last.
    """
    store = Store(spark, data_dir)
    checks = {
        TEAM_STATS: {
            "with_both_teams": expr("any(team_id = 100) AND any(team_id = 200)")
        },
        PLAYER_STATS: {"with_ten_slots": _has_all_slots()},
        MATCH_TIMELINE: {
            "with_timeline": lit(True),
            "with_timeline_gaps": expr(
                "count(DISTINCT minute) <= bigint(max(minute)) - min(minute)"
            ),
        },
        MATCH_EVENTS: {"with_events": lit(True)},
    }
    coverage = views.matches(store)
    for table, flags in checks.items():
        per_match = (
            store.read(table)
            .groupBy("match_id")
            .agg(*(flag.alias(name) for name, flag in flags.items()))
        )
        coverage = coverage.join(per_match, "match_id", "left")
    counts = [count_if(name).alias(name) for flags in checks.values() for name in flags]
    return coverage.groupBy("patch", "region").agg(count("*").alias("games"), *counts)


def side_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team 100's win rate, the baseline for any model, rolled up by patch, region and tier.

    ``depth`` is the number of grouping columns; it distinguishes a subtotal from a group with a null key.
    """
    dimensions = ["patch", "region", "source_elo"]
    base_counts = (
        views.decided_matches(Store(spark, data_dir))
        .groupBy(*dimensions)
        .agg(count("*").alias("matches"), F.sum("team_100_win").alias("wins"))
    )
    return (
        base_counts.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("matches").alias("games"),
            (F.sum("wins") / F.sum("matches")).alias("team_100_winrate"),
        )
        .select("depth", *dimensions, "games", "team_100_winrate")
    )
