"""Source profiling, reconciliation and dry-run validation, without running a load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr

from matchloom.functions.json_text import typed_variant_sql, parse_json_column
from matchloom.operators.keys import first_per_key, union_all
from matchloom.plans.loading.loader import LOAD_QUARANTINE, Loader, Verdict
from matchloom.plans.loading.migrate import CUTOVER_TIME
from matchloom.schema import (
    CORE_TABLES,
    MATCH_CHILD_TABLES,
    MATCH_INFO,
    PLAYER_STATS,
    SOURCE_ROWS,
    Table,
)
from matchloom.sources.store import Store, open_target
from matchloom.workspace import Scratch, run_concurrently, materialize, spread


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON value types of each source column, and flag whether it exists in the target schema.

    Only rows that are well-formed JSON objects are counted. A column's five counts sum to its table's row count.
    """
    source = spread(Store(spark, data_dir).read(SOURCE_ROWS), "row_no")
    json_type_sql = """CASE left(schema_of_variant(value), 4)
        WHEN 'BIGI' THEN 'number' WHEN 'DECI' THEN 'number' WHEN 'DOUB' THEN 'number'
        WHEN 'STRI' THEN 'string' WHEN 'VOID' THEN 'null' ELSE 'other'
    END"""
    json_types = ("number", "string", "null", "other")
    target_columns = ", ".join(
        f"('{table.name}', '{name}')" for table in CORE_TABLES for name in table.columns
    )
    return (
        parse_json_column(source, "row_json", "map<string, variant>", "cells")
        .filter("cells IS NOT NULL")
        .selectExpr(
            "table_name", "posexplode_outer(cells) AS (place, column_name, value)"
        )
        .groupBy("table_name", "column_name", expr(json_type_sql).alias("kind"))
        # Each object yields one row at position 0 (or a null position if empty), so "opened" counts the objects.
        .agg(
            count("*").alias("cells"),
            expr("count_if(coalesce(place, 0) = 0) AS opened"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("cells").alias("present"),
            *(
                expr(f"sum(IF(kind = '{name}', cells, 0)) AS {name}_rows")
                for name in json_types
            ),
        )
        .withColumn(
            "absent_rows",
            F.sum("opened").over(Window.partitionBy("table_name")) - col("present"),
        )
        .filter("column_name IS NOT NULL")
        .withColumn(
            "in_target", expr(f"(table_name, column_name) IN ({target_columns})")
        )
        .drop("opened", "present")
    )


def reconcile_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and stored row counts for each table and match in the source, to trace a count mismatch.

    Every source row with a ``match_id`` is counted, valid or not. ``status`` is ``missing`` if the table has no
    stored rows for that match, and otherwise ``ok`` or ``mismatch``.
    """
    store = Store(spark, data_dir)
    tables = (MATCH_INFO, *MATCH_CHILD_TABLES)
    source = store.read(SOURCE_ROWS).filter(
        col("table_name").isin([table.name for table in tables])
    )
    source_keys = parse_json_column(
        spread(source, "row_no"), "row_json", "struct<match_id: variant>", "cells"
    ).selectExpr(
        "table_name",
        f"{typed_variant_sql('cells.match_id', 'string')} AS match_id",
        "true AS in_source",
    )
    stored_keys = (
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", "match_id", "false AS in_source"
        )
        for table in tables
    )
    status_sql = "CASE stored_count WHEN 0 THEN 'missing' WHEN source_count THEN 'ok' ELSE 'mismatch' END"
    return (
        union_all([source_keys.filter("match_id IS NOT NULL"), *stored_keys])
        .groupBy("table_name", "match_id")
        .agg(
            expr("count_if(in_source) AS source_count"),
            expr("count_if(NOT in_source) AS stored_count"),
        )
        .filter("source_count > 0")
        .withColumn("status", expr(status_sql))
    )


def _validate_tables(
    store: Store, loader: Loader, tables: Sequence[Table]
) -> dict[Table, Verdict]:
    """Split each table into accepted and rejected rows, treating valid source parents as already loaded."""

    def validate_child(table: Table) -> Verdict:
        parent_dfs = (store.read_or_empty(table.parent), results[table.parent].accepted)
        return loader.validate(
            table, union_all(df.select(*table.parent.key) for df in parent_dfs)
        )

    roots = [table for table in tables if not table.parent]
    children = [table for table in tables if table.parent]
    results = dict(zip(roots, run_concurrently(store.spark, loader.validate, roots)))
    return results | dict(
        zip(children, run_concurrently(store.spark, validate_child, children))
    )


def load_quarantine(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    load_time: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Quarantine every source row that a load would reject, and return each with its reason and offending column.

    The quarantine table keeps each row's raw text so that it can be fixed and reprocessed. It also retains rows
    from earlier runs, but the result always reflects only the current source.
    """
    store = open_target(spark, data_dir, target)
    with Scratch(spark) as scratch:
        loader = Loader(store, store.read(SOURCE_ROWS), load_time, scratch)
        loader.sort_source(CORE_TABLES)
        results = _validate_tables(store, loader, CORE_TABLES).values()
        rejected = materialize(
            union_all(result.rejected for result in results).hint("rebalance")
        )
        store.append(LOAD_QUARANTINE, loader.not_yet_quarantined(rejected))
    return rejected.select("row_no", "table_name", "reason", "column_name")


def load_conflicts(
    spark: SparkSession, data_dir: str, load_time: datetime = CUTOVER_TIME
) -> DataFrame:
    """Report the valid match and player rows that a load would skip as duplicate keys, and how much they differ.

    ``winner_row_no`` is the source row kept for the key, or null if the key is already stored.
    ``differing_columns`` counts the columns present in the skipped row whose values differ from the kept row's.
    """
    store = Store(spark, data_dir)
    loader = Loader(store, store.read(SOURCE_ROWS), load_time, Scratch(spark))
    results = _validate_tables(store, loader, [MATCH_INFO, PLAYER_STATS])
    return union_all(
        run_concurrently(
            spark,
            lambda table: _find_key_conflicts(table, results[table].accepted, store),
            results,
        )
    )


def _find_key_conflicts(table: Table, valid_df: DataFrame, store: Store) -> DataFrame:
    key_columns = list(table.key)
    value_columns = [
        field.name for field in table.data_fields if field.name not in key_columns
    ]
    candidates = (
        store.read(table)
        .join(valid_df, key_columns, "left_semi")
        .unionByName(valid_df, allowMissingColumns=True)
    )
    # Materialize the winners so adaptive query execution can split the join below if a key is heavily skewed.
    winners = materialize(
        first_per_key(
            candidates,
            key_columns,
            [asc_nulls_first("row_no"), *(["id"] if table.serial else [])],
        ).selectExpr(
            *key_columns,
            *(f"{name} AS winner_{name}" for name in ["row_no", *value_columns]),
        )
    )
    diff_sql = ", ".join(
        f"IF({name} <=> winner_{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        valid_df.join(winners, key_columns)
        .filter("row_no IS DISTINCT FROM winner_row_no")
        .selectExpr(
            "row_no",
            f"'{table.name}' AS table_name",
            "match_id",
            "winner_row_no",
            f"size(array_intersect(array({diff_sql}), named)) AS differing_columns",
        )
    )
