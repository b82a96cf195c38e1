"""Backfill the derived columns loaded from the archive, and reconcile them against the stored games."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, struct

from matchloom.functions.ingame import event_minute
from matchloom.game import ROLES
from matchloom.operators.keys import union_all
from matchloom.operators.skew import allow_skew_join
from matchloom.plans.games.detail import player_rates, team_shares
from matchloom.plans.ingame.events import team_firsts, team_objectives
from matchloom.plans.ingame.timelines import with_team_gold
from matchloom.plans.loading.archive import load_archive
from matchloom.plans.loading.migrate import CUTOVER_TIME
from matchloom.schema import (
    DERIVED_FIELDS,
    MATCH_EVENTS,
    MATCH_INFO,
    MATCH_TIMELINE,
    PLAYER_STATS,
    TEAM_STATS,
    Field,
    Table,
    required,
)
from matchloom.sources.store import FILE, Change, Store, open_target
from matchloom.workspace import run_concurrently, materialize

DERIVED_DISAGREEMENTS = Table(
    "derived_disagreements",
    required("string", "table_name", "column_name", "match_id")
    + required("bigint", "row_id")
    + required("double", "loaded", "recomputed"),
    key=("table_name", "column_name", "row_id"),
)


def recomputed_columns(store: Store) -> dict[Table, DataFrame]:
    """Return, for each child table, ``id`` and the derived columns that can be recomputed from the stored rows.

    First-objective flags and objective counts require the match's events; shares require all five of a team's players.
    """
    spark = store.spark
    root = store.root
    team_key = ["match_id", "team_id"]
    players = store.read(PLAYER_STATS)
    full_teams = players.groupBy(team_key).count().filter(col("count") == len(ROLES))
    shares = team_shares(spark, root).join(
        players.join(allow_skew_join(full_teams), team_key, "left_semi"),
        "id",
        "left_semi",
    )
    event_stats = team_firsts(spark, root).join(team_objectives(spark, root), team_key)
    return {
        TEAM_STATS: store.read(TEAM_STATS).join(event_stats, team_key),
        PLAYER_STATS: player_rates(spark, root).join(shares, "id", "left"),
        MATCH_TIMELINE: with_team_gold(store.read(MATCH_TIMELINE)),
        MATCH_EVENTS: store.read(MATCH_EVENTS).withColumn("minute", event_minute()),
    }


def backfill_derived_columns(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tolerance: float = 0.01,
    load_time: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Backfill null derived columns from the stored games where possible, and report counts per column.

    Loaded values are never overwritten. Mismatches with the recomputed values go to ``derived_disagreements``; a rate
    may differ by ``tolerance`` (absolute or relative) because the collectors rounded. The archive is loaded first if
    the store has no derived columns yet. Only files with values to backfill are rewritten, all in one commit.
    """
    store = open_target(spark, data_dir, target)
    widened_tables = [
        table.widened(*fields) for table, fields in DERIVED_FIELDS.items()
    ]
    if all(store.widened(table) == table for table in DERIVED_FIELDS):
        load_archive(store, [MATCH_INFO, *widened_tables], load_time)
    store.create(*widened_tables)
    recomputed_dfs = recomputed_columns(store)

    def reconcile_table(table: Table) -> tuple[DataFrame, Change]:
        fields = DERIVED_FIELDS[table]
        values = struct(
            *(
                col(field.name).try_cast(field.type).alias(field.name)
                for field in fields
            )
        )
        loaded_df = store.read_with_files(table.widened(*fields)).select(
            "id", "match_id", FILE, *(f.name for f in fields)
        )
        joined_df = materialize(
            loaded_df.join(
                recomputed_dfs[table].select("id", values.alias("recomputed")),
                "id",
                "left",
            )
        )
        fillable_df = joined_df.filter(
            " OR ".join(
                f"{f.name} IS NULL AND recomputed.{f.name} IS NOT NULL" for f in fields
            )
        )
        fill_exprs = {
            field.name: coalesce(field.name, f"recomputed.{field.name}")
            for field in fields
        }
        updates_df = fillable_df.select("id", "recomputed")
        change = store.stage_rewrite(
            table,
            fillable_df,
            lambda df: df.join(updates_df, "id", "left").withColumns(fill_exprs),
        )
        return _cells(joined_df, table, tolerance), change

    comparisons, changes = zip(
        *run_concurrently(spark, reconcile_table, DERIVED_FIELDS)
    )
    comparisons = union_all(comparisons)
    store.commit(
        *changes,
        store.stage(
            DERIVED_DISAGREEMENTS, comparisons.filter("disagrees"), replace=True
        ),
    )
    return comparisons.groupBy("table_name", "column_name").agg(
        count("*").alias("row_count"),
        count("loaded").alias("kept"),
        expr("count_if(loaded IS NULL AND recomputed IS NOT NULL) AS filled"),
        expr("count_if(loaded IS NULL AND recomputed IS NULL) AS still_null"),
        count("disagrees").alias("compared"),
        count_if("disagrees").alias("disagreeing"),
    )


def _cells(joined_df: DataFrame, table: Table, tolerance: float) -> DataFrame:
    """Unpivot to one row per derived cell, with its ``loaded`` and ``recomputed`` values and a ``disagrees`` flag."""

    def format_stack_args(field: Field) -> str:
        field_tolerance = tolerance if field.type == "float" else 0.0
        return f"'{field.name}', double({field.name}), double(recomputed.{field.name}), {field_tolerance:g}D"

    fields = DERIVED_FIELDS[table]
    stack_expr = f"stack({len(fields)}, {', '.join(map(format_stack_args, fields))}) AS (column_name, loaded, recomputed, leeway)"
    unpivoted_df = joined_df.selectExpr(
        f"'{table.name}' AS table_name", "id AS row_id", "match_id", stack_expr
    )
    return unpivoted_df.withColumn(
        "disagrees",
        expr("abs(loaded - recomputed) > leeway * greatest(1, abs(recomputed))"),
    )
