"""Pivot one row per slot into one row per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchloom.game import SLOTS


def pivot_slots(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group, with each of ``value_cols`` pivoted into an array indexed by slot.

    ``df`` must have a ``slot`` number. Duplicates in a slot are resolved by taking all values from the first row by
    ``order_col``; an empty slot yields nulls. ``first_row`` is the group's minimum ``order_col``. The aggregation
    buffer has a fixed width, so partial aggregation happens before the shuffle regardless of group size.
    """
    slots = range(len(SLOTS))
    if len(value_cols) == 1:
        agg_sql, element_template = (
            f"min_by({value_cols[0]}, {order_col})",
            "slot_{slot}",
        )
    else:
        # One aggregate per slot and value would generate a method too large for the JVM to compile.
        agg_sql, element_template = (
            f"min(struct({order_col} AS _order, {', '.join(value_cols)}))",
            "slot_{slot}.{value}",
        )
    slot_aggs = (
        expr(f"{agg_sql} FILTER (WHERE slot = {slot}) AS slot_{slot}") for slot in slots
    )
    array_exprs = (
        f"array({', '.join(element_template.format(slot=slot, value=value) for slot in slots)}) AS {value}"
        for value in value_cols
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.min(order_col).alias("first_row"), *slot_aggs)
        .selectExpr(*group_cols, "first_row", *array_exprs)
    )
