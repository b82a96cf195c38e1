"""Routine updates and deletes on the match tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from matchloom.functions.matches import patch_order, normalize_code
from matchloom.game import MIN_GAME_SECONDS, POSITION_ALIASES, ROLES, TEAMS
from matchloom.operators.keys import count_all
from matchloom.schema import (
    MATCH_CHILD_TABLES,
    MATCH_EVENTS,
    MATCH_INFO,
    PLAYER_STATS,
    Table,
)
from matchloom.sources.mutations import delete_rows, update_rows
from matchloom.sources.store import Change, open_target
from matchloom.workspace import run_concurrently, create_report_df

# No game lasts this many seconds, so a larger duration was recorded in milliseconds.
MAX_DURATION_SECONDS = 20_000


def update_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalize region codes and convert millisecond durations to seconds; return all matches after the update."""
    store = open_target(spark, data_dir, target)
    in_millis = col("game_duration") > MAX_DURATION_SECONDS
    needs_update = in_millis | ~col("region").eqNullSafe(normalize_code("region"))
    updated_ids = (
        store.read(MATCH_INFO)
        .filter(needs_update)
        .select("match_id", lit(True).alias("updated"))
    )
    corrections = {
        "region": normalize_code("region"),
        "game_duration": when(in_millis, expr("game_duration div 1000")).otherwise(
            col("game_duration")
        ),
    }
    update_rows(store, MATCH_INFO, needs_update, corrections)
    matches_df = store.read(MATCH_INFO).select("match_id", *corrections)
    return matches_df.join(updated_ids, "match_id", "left").fillna(False, ["updated"])


def update_positions_checked(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Attempt three updates of player positions in order, and report which ones passed the constraint checks.

    The first maps the API's position aliases to roles, the second defaults the remaining invalid positions to mid,
    and the third sets empty positions to null. ``role_rows`` counts the rows with a valid role after each attempt.
    """
    store = open_target(spark, data_dir, target)
    position = col("position")
    mapped_role = coalesce(
        *(when(position == alias, role) for alias, role in POSITION_ALIASES.items())
    )
    updates = [
        (position.isin(*POSITION_ALIASES), mapped_role),
        (~position.isin(*ROLES), lit("mid")),
        (position == "", lit(None)),
    ]
    outcomes, valid_role_dfs = {}, {}
    for update_no, (condition, value) in enumerate(updates, start=1):
        outcomes[update_no] = update_rows(
            store, PLAYER_STATS, condition, {"position": value}
        )
        valid_role_dfs[update_no] = store.read(PLAYER_STATS).filter(
            position.isin(*ROLES)
        )
    role_counts = count_all(valid_role_dfs)
    rows = [
        (update_no, *outcome, outcome.applied, role_counts[update_no])
        for update_no, outcome in outcomes.items()
    ]
    return create_report_df(
        spark,
        rows,
        "update_no int, matched_rows bigint, violations bigint, applied boolean, role_rows bigint",
    )


def delete_rows_checked(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Attempt three deletes in order, and report which ones passed the constraint checks.

    They target remakes, matches without any player rows, and events credited to neither team.
    """
    store = open_target(spark, data_dir, target)
    played_ids = (
        store.read(PLAYER_STATS).select(col("match_id").alias("played")).distinct()
    )
    deletes = [
        (MATCH_INFO, col("game_duration") < MIN_GAME_SECONDS),
        (
            MATCH_INFO,
            ~played_ids.filter(
                col("played") == col("match_info.match_id").outer()
            ).exists(),
        ),
        (MATCH_EVENTS, ~col("killer_team_id").isin(*TEAMS)),
    ]
    attempts, remaining_dfs = {}, {}
    for delete_no, (table, condition) in enumerate(deletes, start=1):
        outcome = delete_rows(store, table, condition)
        attempts[delete_no] = (table.name, *outcome, outcome.applied)
        remaining_dfs[delete_no] = store.read(table)
    rows = [
        (delete_no, *attempts[delete_no], count)
        for delete_no, count in count_all(remaining_dfs).items()
    ]
    metrics_ddl = (
        "matched_rows bigint, blocked_rows bigint, applied boolean, rows_after bigint"
    )
    return create_report_df(
        spark, rows, f"delete_no int, table_name string, {metrics_ddl}"
    )


def purge_old_matches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    keep_from: int = 15_010,
) -> DataFrame:
    """Delete matches with a patch order below ``keep_from``, cascade to their child rows, and report row counts.

    Matches with an unknown patch are retained. Child rows are deleted first, so an interrupted purge leaves no
    orphans and selects the same matches when it is rerun.
    """
    store = open_target(spark, data_dir, target)
    tables = (MATCH_INFO, *MATCH_CHILD_TABLES)
    before_dfs = {(table, "before"): store.read(table) for table in tables}
    expired_ids = (
        store.read(MATCH_INFO)
        .filter(patch_order("game_version") < keep_from)
        .select("match_id")
    )

    def stage_purge(table: Table) -> Change:
        affected_df = store.read_with_files(table).join(
            expired_ids, "match_id", "left_semi"
        )
        return store.stage_rewrite(
            table, affected_df, lambda df: df.join(expired_ids, "match_id", "left_anti")
        )

    *child_changes, match_change = run_concurrently(
        spark, stage_purge, [*MATCH_CHILD_TABLES, MATCH_INFO]
    )
    store.commit(*child_changes)
    store.commit(match_change)

    counts = count_all(
        before_dfs | {(table, "after"): store.read(table) for table in tables}
    )
    rows = [
        (table.name, counts[table, "before"], counts[table, "after"])
        for table in tables
    ]
    return create_report_df(
        spark, rows, "table_name string, rows_before bigint, rows_after bigint"
    ).selectExpr(
        "table_name", "rows_before", "rows_before - rows_after AS deleted", "rows_after"
    )
