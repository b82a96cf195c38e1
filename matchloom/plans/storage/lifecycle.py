"""Store initialization, row counts and backups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchloom.operators.keys import count_all, union_all
from matchloom.operators.profile import blank_counts
from matchloom.schema import CORE_TABLES, INCOMING_TABLES, PATCHES, Table
from matchloom.sources import files
from matchloom.sources.snapshot import restore_snapshot, write_snapshot
from matchloom.sources.store import Store
from matchloom.workspace import create_report_df, create_scratch_folder


def start_store(
    spark: SparkSession,
    root: str,
    snapshot: str | None = None,
    tables: Sequence[Table] = CORE_TABLES,
) -> Store:
    """Open the store at ``root`` and create any of ``tables`` that are missing.

    A store with no tables is first restored from ``snapshot``, if that path exists; later startups leave the
    data unchanged. The restore runs before table creation, so that an interrupted startup cannot leave an
    empty store that appears to be initialized.
    """
    store = Store(spark, root)
    if not store.tables() and snapshot and files.exists(spark, snapshot):
        restore_snapshot(store, snapshot)
    store.create(*tables)
    return store


def table_counts_and_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core table's row count and, if it has serial ids, the ``high_water`` mark they resume from.

    The high-water mark is the maximum id, or 1 for an empty table. A missing table is treated as empty.
    """
    store = Store.existing(spark, data_dir)
    return union_all(
        store.read_or_empty(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"bigint({'coalesce(max(id), 1)' if table.serial else 'NULL'}) AS high_water",
        )
        for table in CORE_TABLES
    )


def _create_backup(store: Store, location: str) -> Store:
    """Snapshot every table except the incoming ones, whose data is still available upstream."""
    incoming_names = {table.name for table in INCOMING_TABLES}
    tables = [table for table in store.tables() if table.name not in incoming_names]
    if not tables:
        raise FileNotFoundError(f"no tables to back up in {store.root}")
    return write_snapshot(store, location, tables)


def backup_snapshot(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Back up the stored tables to ``location``, and profile every column using only the backup.

    The counts of rows, nulls and empty strings can be reconciled with the live tables.
    """
    snapshot = _create_backup(
        Store(spark, data_dir),
        location or create_scratch_folder(spark, "snapshot").path,
    )
    return union_all(
        blank_counts(snapshot.read(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in snapshot.tables()
    )


def first_boot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restore drill: take a snapshot, start three scratch stores, and list the resulting tables of each.

    ``no_snapshot`` is a new store without a backup, ``restored`` a new store with one, and ``existing`` a store
    that already has a table and so must not be overwritten by the backup.
    """
    live_store = Store(spark, data_dir)
    drill_dir = create_scratch_folder(spark, "restore-drill").path
    snapshot_path = _create_backup(live_store, f"{drill_dir}/snapshot").root
    Store(spark, f"{drill_dir}/existing").append(PATCHES, live_store.read(PATCHES))

    table_dfs = {}
    for scenario, location in {
        "no_snapshot": f"{drill_dir}/absent",
        "restored": snapshot_path,
        "existing": snapshot_path,
    }.items():
        store = start_store(spark, f"{drill_dir}/{scenario}", location)
        table_dfs |= {
            (scenario, table.name): store.read(table) for table in store.tables()
        }
    report_rows = [
        (*key, len(table_dfs[key].columns), count)
        for key, count in count_all(table_dfs).items()
    ]
    return create_report_df(
        spark,
        report_rows,
        "scenario string, table_name string, column_count int, row_count bigint",
    )
