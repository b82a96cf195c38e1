"""Inserts, updates, deletes and upserts with database-style constraint enforcement.

Only files containing affected rows are rewritten, so a small correction to a large table stays cheap.

Values are cast with the same rules as a load: 2.5 becomes 3, and ``true`` is not a valid number.

An insert rejects invalid rows individually. An update or delete that would violate a constraint is rejected entirely,
and rows whose condition evaluates to null are not matched.
A correlated subquery references the outer row by table name, as in ``F.col("match_info.match_id").outer()``.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, expr, lit, struct, when

from matchloom.functions.loose_values import cast_value_sql
from matchloom.operators.constraints import (
    conform_to_schema,
    first_null_column,
    select_rows_to_insert,
    split_orphans,
)
from matchloom.operators.keys import count_all, union_all, exclude_existing_keys
from matchloom.operators.skew import allow_skew_join
from matchloom.schema import Field, Table, get_child_tables
from matchloom.sources.store import FILE, Store
from matchloom.workspace import Scratch, materialize


class Outcome(NamedTuple):
    """The number of rows a statement matched, and how many of those violated a constraint."""

    matched: int
    violations: int

    @property
    def applied(self) -> bool:
        return self.violations == 0


class InsertResult(NamedTuple):
    """Row counts and per-row outcomes of an insert.

    ``rows`` contains each input row's ``source_id`` and ``outcome``, plus the written column values for inserted rows.
    """

    inserted: int
    duplicate: int
    rejected: int
    rows: DataFrame


def insert_rows(
    store: Store, table: Table, source_df: DataFrame, load_time: datetime | None = None
) -> InsertResult:
    """Append typed rows that satisfy the table's constraints, assigning new ids and defaults for missing columns.

    ``source_df`` must have a unique ``source_id``, which defines the row order. A row's outcome is the first applicable
    of ``bad_type``, ``missing_required``, ``orphan``, ``duplicate`` and ``inserted``. Existing rows are never modified.
    """
    table = store.widened(table)
    target_types = {
        field.name: field.type
        for field in table.data_fields
        if field.name in source_df.columns
    }
    if unknown_columns := set(source_df.columns) - {"source_id", *target_types}:
        raise ValueError(f"cannot insert {sorted(unknown_columns)} into {table.name}")
    source_types = dict(source_df.dtypes)
    casts = {
        name: expr(cast_value_sql(type_, f"`{name}`", source_types[name]))
        for name, type_ in target_types.items()
    }
    cast_failures = (
        col(name).isNotNull() & value.isNull() for name, value in casts.items()
    )
    typed_df = source_df.withColumns(
        {**casts, "_misfit": array_contains(array(lit(False), *cast_failures), True)}
    )
    reject_reason = when(col("_misfit"), "bad_type").when(
        first_null_column(table.required).isNotNull(), "missing_required"
    )
    staging_table = table.without("id").widened(
        Field("source_id", "bigint"), Field("_misfit", "boolean")
    )

    with Scratch(store.spark) as scratch:
        staged_df = scratch.table(
            conform_to_schema(typed_df, staging_table, load_time).withColumn(
                "outcome", reject_reason
            )
        )
        valid_df, rejected_df = staged_df.filter("outcome IS NULL"), staged_df.filter(
            "outcome IS NOT NULL"
        )
        if table.parent:
            valid_df, orphans_df = split_orphans(
                valid_df, store.read_or_empty(table.parent), table.parent.key, scratch
            )
            rejected_df = rejected_df.unionByName(
                orphans_df.withColumn("outcome", lit("orphan"))
            )
        new_df = materialize(
            select_rows_to_insert(
                valid_df, table, store.read_or_empty(table), ["source_id"], scratch
            )
        )
        duplicates_df = valid_df.join(new_df, "source_id", "left_anti").withColumn(
            "outcome", lit("duplicate")
        )
        skipped_df = materialize(
            rejected_df.unionByName(duplicates_df).select("source_id", "outcome")
        )
    store.append(table, new_df)

    inserted_df = new_df.select(
        "source_id", lit("inserted").alias("outcome"), *table.columns
    )
    outcomes_df = inserted_df.unionByName(skipped_df, allowMissingColumns=True)
    counts = dict(outcomes_df.groupBy("outcome").count().collect())
    return InsertResult(
        counts.pop("inserted", 0),
        counts.pop("duplicate", 0),
        sum(counts.values()),
        outcomes_df,
    )


def update_rows(
    store: Store, table: Table, condition: Column, assignments: Mapping[str, Column]
) -> Outcome:
    """Update the rows matching ``condition``. All assignments are evaluated against the original row.

    A matched row is a violation if a new value cannot be cast, a required column is null, its natural key is no
    longer unique, its parent row does not exist, or the update changes a key referenced by child rows.
    """
    table = store.widened(table)
    target_types = {field.name: field.type for field in table.data_fields}
    if unknown_columns := set(assignments) - set(target_types):
        raise ValueError(f"cannot assign to {sorted(unknown_columns)} in {table.name}")
    id_columns = ["id"] if table.serial else list(table.key or table.columns)

    def apply_assignments(df: DataFrame) -> DataFrame:
        flagged_df = df.alias(table.name).withColumns(
            {"_selected": condition.eqNullSafe(True), "_was": struct(*id_columns)}
        )
        staged_df = flagged_df.withColumns(
            {
                f"_{name}": when(col("_selected"), value)
                for name, value in assignments.items()
            }
        )
        source_types = dict(staged_df.dtypes)
        casts = {
            name: cast_value_sql(
                target_types[name], f"`_{name}`", source_types[f"_{name}"]
            )
            for name in assignments
        }
        cast_failed_sql = " OR ".join(
            f"`_{name}` IS NOT NULL AND ({value}) IS NULL"
            for name, value in casts.items()
        )
        updated_columns = {
            name: expr(f"IF(_selected, {value}, `{name}`)")
            for name, value in casts.items()
        }
        return staged_df.withColumns(
            {**updated_columns, "_misfit": expr(cast_failed_sql or "false")}
        )

    updated_df = apply_assignments(store.read_with_files(table))
    with Scratch(store.spark) as scratch:
        constrained_columns = sorted({*table.required, *table.key})
        matched_df = scratch.table(
            updated_df.filter("_selected").select(
                FILE, "_was", "_misfit", *constrained_columns
            )
        )
        violations_df = _find_violations(
            store, table, updated_df, matched_df, set(assignments)
        )
        result = Outcome(
            **count_all({"matched": matched_df, "violations": violations_df})
        )
        if result.applied and result.matched:
            store.commit(store.stage_rewrite(table, matched_df, apply_assignments))
    return result


def _find_violations(
    store: Store,
    table: Table,
    updated_df: DataFrame,
    matched_df: DataFrame,
    assigned_columns: set[str],
) -> DataFrame:
    """Return the distinct matched rows that violate a constraint. Keys are checked only if they are assigned."""
    violation_dfs = [
        matched_df.filter(
            col("_misfit") | first_null_column(table.required).isNotNull()
        )
    ]
    key_columns = list(table.key)
    if assigned_columns & set(key_columns):
        duplicate_keys_df = (
            updated_df.join(matched_df, key_columns, "left_semi")
            .groupBy(*key_columns)
            .count()
            .filter("count > 1")
        )
        violation_dfs.append(
            matched_df.join(
                allow_skew_join(duplicate_keys_df), key_columns, "left_semi"
            )
        )
        if get_child_tables(table):
            changed_keys_df = matched_df.filter(
                col("_was") != struct(*key_columns)
            ).select("_was", "_was.*")
            violation_dfs.append(_find_referenced_rows(store, table, changed_keys_df))
    if table.parent and assigned_columns & set(table.parent.key):
        violation_dfs.append(
            exclude_existing_keys(
                matched_df, store.read_or_empty(table.parent), table.parent.key
            )
        )
    return union_all(df.select("_was") for df in violation_dfs).distinct()


def _find_referenced_rows(
    store: Store, parent: Table, parent_df: DataFrame
) -> DataFrame:
    """Return the rows of ``parent_df`` that are referenced by a child table."""
    key_columns = list(parent.key)
    child_keys_df = union_all(
        store.read_or_empty(child).select(*key_columns)
        for child in get_child_tables(parent)
    )
    return parent_df.join(
        child_keys_df.join(parent_df, key_columns, "left_semi").distinct(),
        key_columns,
        "left_semi",
    )


def delete_rows(store: Store, table: Table, condition: Column) -> Outcome:
    """Delete the rows matching ``condition``. Deletes do not cascade: a row with child rows is a violation."""
    table = store.widened(table)
    with Scratch(store.spark) as scratch:
        matched_df = scratch.table(
            store.read_with_files(table)
            .alias(table.name)
            .filter(condition)
            .select(FILE, *table.key)
        )
        violations_df = (
            _find_referenced_rows(store, table, matched_df)
            if get_child_tables(table)
            else matched_df.limit(0)
        )
        result = Outcome(
            **count_all({"matched": matched_df, "violations": violations_df})
        )
        if result.applied and result.matched:
            keep_condition = ~condition.eqNullSafe(True)
            store.commit(
                store.stage_rewrite(
                    table,
                    matched_df,
                    lambda df: df.alias(table.name).filter(keep_condition),
                )
            )
    return result


def upsert_rows(
    store: Store,
    table: Table,
    updates_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``updates_df``, which must have the table's columns, on the table's natural key.

    ``merge`` reduces rows to one per key and must accept its own output. It only sees keys present in ``updates_df``.
    """
    key_columns = list(table.key)
    keys_df = updates_df.select(*key_columns).distinct()

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        versions_df = existing_df.join(keys_df, key_columns, "left_semi").unionByName(
            updates_df, allowMissingColumns=True
        )
        return existing_df.join(keys_df, key_columns, "left_anti").unionByName(
            merge(versions_df)
        )

    store.commit(
        store.stage_rewrite(
            table,
            store.read_with_files(table).join(keys_df, key_columns, "left_semi"),
            merge_updates,
        )
    )
