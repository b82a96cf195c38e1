"""Plain-text SQL dumps that can be restored by either PostgreSQL or this library."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators.profile import table_value_counts
from matchloom.schema import CORE_TABLES, SUMMARY_TABLES
from matchloom.sources.sql_dump import restore_dump, write_dump
from matchloom.sources.store import Store
from matchloom.workspace import create_scratch_folder


def dump_store(store: Store, location: str) -> None:
    """Dump the store's core and summary tables to a new directory at ``location``."""
    write_dump(store, location, list(filter(store.has, CORE_TABLES + SUMMARY_TABLES)))


def restore_sql_dump(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    restore_to: str | None = None,
) -> DataFrame:
    """Write a SQL dump to ``location``, restore it into another store, and profile every restored column.

    The counts of rows, nulls, distinct values and text bytes can be reconciled with the live tables.
    """
    location = location or create_scratch_folder(spark, "dump").path
    dump_store(Store.existing(spark, data_dir), location)
    restored_store = Store(
        spark, restore_to or create_scratch_folder(spark, "store").path
    )
    tables = restore_dump(restored_store, location)
    return table_value_counts(
        {table.name: restored_store.read(table) for table in tables}, with_sizes=True
    ).select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
        "text_bytes",
    )
