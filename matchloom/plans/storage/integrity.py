"""Validation of stored tables against their declared constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from matchloom.operators.constraints import first_null_column, orphan_counts
from matchloom.operators.keys import union_all
from matchloom.schema import CORE_TABLES, Table
from matchloom.sources.store import Store


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint of each stored core table.

    The library enforces constraints on its own writes, but Parquet enforces none on externally written files.
    ``required`` counts rows with a null in a required column, and ``parent`` counts orphan rows.
    ``natural_key`` and ``unique_id`` count duplicates, excluding the first row of each key or id.
    """
    store = Store.existing(spark, data_dir)
    return union_all(
        violations.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{rule}' AS rule",
            "coalesce(sum(count), 0) AS violations",
        )
        for table in CORE_TABLES
        if store.has(table)
        for rule, violations in _find_violations(store, table).items()
    )


def _find_violations(store: Store, table: Table) -> dict[str, DataFrame]:
    """Map each constraint of the table to a DataFrame whose ``count`` column sums to its violation count."""
    df = store.read(table)

    def count_duplicates(*key: str) -> DataFrame:
        return df.dropna(subset=key).groupBy(*key).agg((count("*") - 1).alias("count"))

    violations = {
        "required": df.filter(first_null_column(table.required).isNotNull()).withColumn(
            "count", lit(1)
        )
    }
    if table.serial:
        violations["unique_id"] = count_duplicates("id")
    if table.key:
        violations["natural_key"] = count_duplicates(*table.key)
    if table.parent:
        violations["parent"] = orphan_counts(
            df, store.read_or_empty(table.parent), table.parent.key
        )
    return violations
