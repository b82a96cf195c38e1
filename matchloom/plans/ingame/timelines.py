"""Per-minute gold, experience and creep score (CS) metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from matchloom.functions.ingame import lane_lead, team_total
from matchloom.functions.matches import has_valid_slot
from matchloom.game import ROLES, SLOTS, timeline_column
from matchloom.plans import views
from matchloom.schema import MATCH_FEED, MATCH_TIMELINE, PLAYER_STATS
from matchloom.sources import feed
from matchloom.sources.store import Store

# Lead changes are first counted within buckets of this many minutes to bound the size of a window partition.
_TIME_BUCKET_MINUTES = 4096


def timeline_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the per-player frames in the match feed into one wide row per match and minute.

    Uses the first parseable delivery of each match, whether or not the match is stored.
    """
    deliveries = feed.parse(
        Store(spark, data_dir).read(MATCH_FEED), frames=feed.LIST_FIELDS["frames"]
    )
    return feed.build_timeline_rows(feed.first_deliveries(deliveries)).drop("entry_no")


def with_team_gold(timeline: DataFrame) -> DataFrame:
    """Add both teams' total gold and ``gold_diff``, team 100's lead. A total is null if any role's gold is null."""
    totals = {
        "team_100_gold": team_total(100, "gold"),
        "team_200_gold": team_total(200, "gold"),
    }
    return timeline.withColumns(totals).withColumn(
        "gold_diff", expr("team_100_gold - team_200_gold")
    )


def team_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's gold and team 100's lead per match and minute."""
    timeline = with_team_gold(Store(spark, data_dir).read(MATCH_TIMELINE))
    return timeline.select(
        "match_id", "minute", "team_100_gold", "team_200_gold", "gold_diff"
    )


def _winner_gold_leads(store: Store) -> DataFrame:
    """Return the eventual winner's gold ``lead`` per minute of each decided match, excluding tied minutes."""
    return (
        with_team_gold(store.read(MATCH_TIMELINE))
        .filter("gold_diff != 0")
        .join(views.decided_matches(store), "match_id")
        .selectExpr(
            "match_id",
            "winner",
            "minute",
            "IF(winner = 100, gold_diff, -gold_diff) AS lead",
        )
    )


def lane_leads(
    spark: SparkSession, data_dir: str, minutes: tuple[int, ...] = (10, 15)
) -> DataFrame:
    """Compute each champion's mean gold, experience and CS lead over its lane opponent at the given minutes.

    A lane is included if all three metrics are non-null for both sides, even if the opponent has no player row.
    """
    store = Store(spark, data_dir)
    metrics = ("gold", "xp", "cs")
    lane_structs = [
        struct(
            lit(role).alias("role"),
            *(lane_lead(role, metric).alias(metric) for metric in metrics),
        )
        for role in ROLES
    ]
    # Pre-aggregate per lane so each player row joins to one row per minute even if the timeline has duplicates.
    leads = (
        store.read(MATCH_TIMELINE)
        .filter(col("minute").isin(*minutes))
        .select("match_id", "minute", inline(array(*lane_structs)))
        .dropna(subset=metrics)
        .groupBy("match_id", "role", "minute")
        .agg(
            count("*").alias("readings"),
            *(F.sum(metric).alias(metric) for metric in metrics),
            expr("count_if(gold > 0) AS team_100_ahead"),
            expr("count_if(gold < 0) AS team_200_ahead"),
        )
    )
    return (
        store.read(PLAYER_STATS)
        .filter(has_valid_slot())
        .withColumnRenamed("position", "role")
        .join(leads, ["match_id", "role"])
        .groupBy("champion_id", "role", "minute")
        .agg(
            F.sum("readings").alias("games"),
            *(
                expr(
                    f"sum(IF(team_id = 100, {name}, -{name})) / sum(readings) AS {name}_lead"
                )
                for name in metrics
            ),
            expr(
                "sum(IF(team_id = 100, team_100_ahead, team_200_ahead)) / sum(readings) AS ahead_share"
            ),
        )
    )


def gold_lead_win_rates(
    spark: SparkSession, data_dir: str, max_bucket: int = 10
) -> DataFrame:
    """Compute the leading team's win rate by minute and gold lead, in buckets of 1,000 gold.

    Leads of ``max_bucket`` thousand or more share one bucket, and minutes with equal gold are excluded.
    """
    return (
        _winner_gold_leads(Store(spark, data_dir))
        .groupBy(
            "minute",
            expr(f"int(least(abs(lead) div 1000, {max_bucket:d}))").alias(
                "lead_thousands"
            ),
        )
        .agg(count("*").alias("games"), expr("count_if(lead > 0) AS leader_wins"))
        .withColumn("leader_winrate", expr("leader_wins / games"))
    )


def comeback_games(
    spark: SparkSession, data_dir: str, min_deficit: int = 1000
) -> DataFrame:
    """Find the matches whose winner was at least ``min_deficit`` gold behind at some point.

    Returns the maximum deficit, the first minute it occurred and the number of lead changes.
    """
    bucket_window = Window.partitionBy("match_id", "stretch").orderBy("minute")
    buckets = (
        _winner_gold_leads(Store(spark, data_dir))
        .withColumns(
            {
                "stretch": floor(col("minute") / _TIME_BUCKET_MINUTES),
                "ahead": col("lead") > 0,
            }
        )
        .withColumn("changed", col("ahead") != lag("ahead").over(bucket_window))
        .groupBy("match_id", "stretch", "winner")
        .agg(
            F.min(struct("lead", "minute")).alias("worst"),
            count_if("changed").alias("changes"),
            min_by("ahead", "minute").alias("opens_ahead"),
            max_by("ahead", "minute").alias("closes_ahead"),
        )
    )
    match_window = Window.partitionBy("match_id").orderBy("stretch")
    return (
        buckets.withColumn(
            "changed", col("opens_ahead") != lag("closes_ahead").over(match_window)
        )
        .groupBy("match_id", "winner")
        .agg(
            expr("-min(worst).lead AS max_deficit"),
            expr("min(worst).minute AS deficit_minute"),
            expr("int(sum(changes) + count_if(changed)) AS lead_changes"),
        )
        .filter(col("max_deficit") >= min_deficit)
    )


def approx_gold_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of gold by role and minute, across both teams.

    The percentiles come from mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    gold_columns = ", ".join(
        timeline_column(team, role, "gold") for team, role in SLOTS
    )
    # Grouping by minute only, with one sketch per role, keeps cardinality low enough to avoid sort-based aggregation.
    sketches = ", ".join(
        f"struct('{role}', count({role}), percentile_approx({role}, array(0.1, 0.5, 0.9), {accuracy:d}))"
        for role in ROLES
    )
    return (
        Store(spark, data_dir)
        .read(MATCH_TIMELINE)
        .selectExpr("minute", f"stack(2, {gold_columns}) AS ({', '.join(ROLES)})")
        .groupBy("minute")
        .agg(expr(f"array({sketches}) AS roles"))
        .selectExpr("minute", "inline(roles) AS (role, samples, p)")
        .filter("samples > 0")
        .selectExpr(
            "role", "minute", "samples", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
        )
    )
