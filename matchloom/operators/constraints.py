"""Enforce a table's schema and constraints: defaults, required columns, foreign keys and natural keys."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, monotonically_increasing_id

from matchloom.functions.times import timestamp_sql
from matchloom.operators.keys import first_per_key, exclude_existing_keys
from matchloom.operators.numbering import number_selected_rows, with_row_numbers
from matchloom.operators.skew import broadcast_if_small
from matchloom.schema import RuntimeDefault, Field, Table
from matchloom.workspace import Scratch


def default_sql(field: Field, load_time: datetime) -> str:
    """Return the SQL expression for a missing column's default value."""
    if field.default is RuntimeDefault.LOAD_TIME:
        return timestamp_sql(load_time)
    return f"CAST({'NULL' if field.default is None else repr(field.default)} AS {field.type})"


def conform_to_schema(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Select exactly the table's columns by name, casting to their types and filling missing ones with defaults."""
    input_columns = set(df.columns)
    now = load_time or datetime.now(UTC)

    def build_field_sql(field: Field) -> str:
        return (
            f"CAST(`{field.name}` AS {field.type})"
            if field.name in input_columns
            else default_sql(field, now)
        )

    return df.selectExpr(
        *(f"{build_field_sql(field)} AS `{field.name}`" for field in table.fields)
    )


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of a row's first null column among ``columns``, in code point order, or null if there is none."""
    if not columns:
        return lit(None).cast("string")
    return expr(
        "CASE "
        + " ".join(f"WHEN `{name}` IS NULL THEN '{name}'" for name in sorted(columns))
        + " END"
    )


def orphan_counts(
    df: DataFrame, parents_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the row ``count`` for each ``key`` of ``df`` missing from ``parents_df``. Shuffles one row per key."""
    all_keys_df = df.select(*key, lit(False).alias("is_parent")).union(
        parents_df.select(*key, lit(True))
    )
    counts_df = all_keys_df.groupBy(*key).agg(
        count("*").alias("count"), bool_or("is_parent").alias("has_parent")
    )
    return counts_df.filter("NOT has_parent").drop("has_parent")


def split_orphans(
    df: DataFrame, parents_df: DataFrame, key: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` exists in ``parents_df`` and orphan rows.

    Only keys are shuffled to find the missing parents. These are usually few enough to broadcast, which avoids
    shuffling the wide rows.
    """
    missing_keys_df = broadcast_if_small(
        scratch.table(
            exclude_existing_keys(df.select(*key).distinct(), parents_df, key)
        )
    )
    return df.join(missing_keys_df, list(key), "left_anti"), df.join(
        missing_keys_df, list(key), "left_semi"
    )


def next_id(existing_df: DataFrame) -> int:
    """Return the next id for a serial table: its maximum id plus one, or 1 if it is empty."""
    return (existing_df.agg(F.max("id")).first()[0] or 0) + 1


def with_surrogate_ids(df: DataFrame, start: int = 1) -> DataFrame:
    """Add unique ids from ``start`` to unordered, derived rows. The ids have gaps but require no shuffle."""
    return df.withColumn("id", monotonically_increasing_id() + start)


def select_rows_to_insert(
    df: DataFrame,
    table: Table,
    existing_df: DataFrame,
    order_by: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Return the rows of ``df`` to append to ``existing_df``, with insert-or-ignore semantics.

    Keeps the first row of each natural key unless the key already exists. Rows with a null key column never
    conflict, nor do rows of a table without a natural key. In a serial table, new rows get consecutive ids after
    the existing ones. The ``order_by`` columns must uniquely identify a row and define the source order.

    Rows are selected using only the key columns, so ``df`` is read twice and should be materialized.
    """
    keys_df = df.select(*dict.fromkeys([*order_by, *table.key]))
    has_integer_order = (
        len(order_by) == 1
        and order_by[0] not in table.key
        and dict(df.dtypes)[order_by[0]] in ("int", "bigint")
    )
    if table.key:
        has_complete_key = first_null_column(table.key).isNull()
        candidates_df = keys_df.filter(has_complete_key)
        if has_integer_order:
            deduplicated_df = candidates_df.groupBy(*table.key).agg(
                F.min(order_by[0]).alias(order_by[0])
            )
        else:
            deduplicated_df = first_per_key(candidates_df, table.key, order_by)
        new_keys_df = exclude_existing_keys(deduplicated_df, existing_df, table.key)
        keys_df = (
            new_keys_df
            if set(table.key) <= set(table.required)
            else new_keys_df.unionByName(keys_df.filter(~has_complete_key))
        )
    keys_df = keys_df.select(*order_by)
    if table.serial and has_integer_order:
        return number_selected_rows(
            df, keys_df, order_by[0], "id", scratch, start=next_id(existing_df)
        )
    if table.serial:
        keys_df = with_row_numbers(
            keys_df, order_by, "id", scratch, start=next_id(existing_df)
        )
    return df.join(keys_df, list(order_by))
