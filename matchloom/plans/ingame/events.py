"""Objective and team fight metrics from the event log.

Only some matches have events. A match without any is treated as missing data and produces no rows, not zero counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    struct,
    when,
)

from matchloom.functions.ingame import OBJECTIVES, scoring_team, event_minute, objective
from matchloom.functions.matches import has_valid_team, team_won
from matchloom.game import TEAMS
from matchloom.plans import views
from matchloom.schema import DERIVED_FIELDS, MATCH_EVENTS, TEAM_STATS
from matchloom.sources.store import Store, open_target
from matchloom.workspace import materialize

_COUNTED_OBJECTIVES = ("dragon", "baron", "tower", "inhibitor", "herald")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``id``, keeping the lowest id and the row count as ``copies``.

    The event table has no natural key, so reloading a match duplicates its events. Derived columns take
    their first non-null value in id order.
    """
    dedup_columns = [field.name for field in MATCH_EVENTS.data_fields]
    derived_aggs = (
        expr(f"min_by({name}, id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in events.drop(*MATCH_EVENTS.columns).columns
    )
    return events.groupBy(*dedup_columns).agg(
        F.min("id").alias("id"), count("*").alias("copies"), *derived_aggs
    )


def _with_objective_credit(events: DataFrame) -> DataFrame:
    return events.withColumns({"objective": objective(), "credited": scoring_team()})


def dedupe_reloaded_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the event table with its deduplicated rows, and return each event with its number of copies."""
    store = open_target(spark, data_dir, target)
    table = store.widened(MATCH_EVENTS)
    events = materialize(deduplicate_events(store.read(table)))
    store.replace(table, events)
    return events.select(
        "id",
        "match_id",
        "event_type",
        "timestamp_ms",
        event_minute().alias("minute"),
        "copies",
    )


def team_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's dragons, barons, towers, inhibitors and heralds per match, ignoring duplicate events."""
    events = Store(spark, data_dir).read(MATCH_EVENTS)
    count_columns = [f"{name}_kills" for name in _COUNTED_OBJECTIVES]
    # Most events are champion kills. They only indicate that a match has a log, so filter them out before deduplicating.
    objective_events = _with_objective_credit(
        deduplicate_events(events.filter(objective().isin(*_COUNTED_OBJECTIVES)))
    )
    match_teams = events.select("match_id", explode(lit(list(TEAMS))).alias("credited"))
    return (
        objective_events.filter(col("credited").isin(*TEAMS))
        .unionByName(match_teams, allowMissingColumns=True)
        .groupBy("match_id", "credited")
        .agg(*(count_if(col("objective") == name) for name in _COUNTED_OBJECTIVES))
        .toDF("match_id", "team_id", *count_columns)
    )


def team_firsts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 0/1 flags per match and team for the first kill, tower, inhibitor, dragon, herald and baron.

    Timestamp ties are broken by the lowest id. Both teams get 0 for an objective that neither took.
    """
    first_team_aggs = [
        expr(
            f"min_by(credited, struct(timestamp_ms, id)) FILTER (WHERE objective = '{name}' AND credited IN {TEAMS})"
        ).alias(name)
        for name in OBJECTIVES
    ]
    return (
        _with_objective_credit(Store(spark, data_dir).read(MATCH_EVENTS))
        .groupBy("match_id")
        .agg(*first_team_aggs)
        .withColumn("team_id", explode(lit(list(TEAMS))))
        .selectExpr(
            "match_id",
            "team_id",
            *(f"smallint({name} <=> team_id) AS first_{name}" for name in OBJECTIVES),
        )
    )


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team row with its result, first-objective flags, objective counts and bans.

    A match without events falls back to the flags and counts that were loaded with it, if any. ``win`` is null
    for an undecided match.
    """
    store = Store(spark, data_dir)
    join_keys = ["match_id", "team_id"]
    event_stats = team_firsts(spark, data_dir).join(
        team_objectives(spark, data_dir), join_keys
    )
    derived_columns = [field.name for field in DERIVED_FIELDS[TEAM_STATS]]
    return (
        store.read(TEAM_STATS.widened(*DERIVED_FIELDS[TEAM_STATS]))
        .join(views.matches(store).select("match_id", "winner"), "match_id", "left")
        .join(
            event_stats.select(*join_keys, struct(*derived_columns).alias("logged")),
            join_keys,
            "left",
        )
        .select(
            "id",
            *join_keys,
            when(has_valid_team(), team_won()).alias("win"),
            *(coalesce(f"logged.{name}", name).alias(name) for name in derived_columns),
            *TEAM_STATS.without("id", *join_keys).columns,
        )
    )


def first_objective_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per patch and objective, the win rate of the team that takes it first and the mean time to do so."""
    store = Store(spark, data_dir)
    first_objectives = (
        _with_objective_credit(store.read(MATCH_EVENTS))
        .filter(f"objective IS NOT NULL AND credited IN {TEAMS}")
        .groupBy("match_id", "objective")
        .agg(F.min(struct("timestamp_ms", "id", "credited")).alias("taken"))
    )
    return (
        first_objectives.join(
            views.decided_matches(store).filter("patch_order IS NOT NULL"), "match_id"
        )
        .groupBy("patch", "objective")
        .agg(
            count("*").alias("games"),
            expr("avg(int(taken.credited = winner)) AS winrate"),
            expr("avg(taken.timestamp_ms) / 1000 AS mean_seconds"),
        )
    )


def team_fights(
    spark: SparkSession, data_dir: str, max_gap_ms: int = 15_000, min_kills: int = 3
) -> DataFrame:
    """Sessionize each match's champion kills into fights, and mark the team with more kills as the winner.

    Consecutive kills at most ``max_gap_ms`` apart belong to the same fight. A time bucket of that length cannot
    span two fights, so kills are pre-aggregated and the window processes at most one row per bucket.
    """
    count_columns = ["kills", "team_100_kills", "team_200_kills"]
    kills = deduplicate_events(
        Store(spark, data_dir).read(MATCH_EVENTS).filter("event_type = 'CHAMPION_KILL'")
    )
    buckets = kills.groupBy(
        "match_id", floor(col("timestamp_ms") / (max_gap_ms + 1))
    ).agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        count("*").alias("kills"),
        *(
            expr(f"count_if(killer_team_id = {team}) AS team_{team}_kills")
            for team in TEAMS
        ),
    )
    match_window = Window.partitionBy("match_id").orderBy("start_ms")
    return (
        buckets.withColumn(
            "pause", col("start_ms").cast("bigint") - lag("end_ms").over(match_window)
        )
        .withColumn("fight", count_if(col("pause") > max_gap_ms).over(match_window))
        .groupBy("match_id", "fight")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .filter(col("kills") >= min_kills)
        .withColumn(
            "winner",
            expr(
                "CASE sign(team_100_kills - team_200_kills) WHEN 1 THEN 100 WHEN -1 THEN 200 END"
            ),
        )
        .drop("fight")
    )
