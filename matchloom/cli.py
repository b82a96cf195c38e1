"""The command line. Each command opens a store, calls one library function and prints what it reports."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from matchloom import catalog
from matchloom.plans.loading.database_files import load_database_files, load_new_rows
from matchloom.plans.loading.loader import Loader
from matchloom.plans.storage.adhoc import run_sql
from matchloom.plans.storage.dumps import dump_store
from matchloom.plans.storage.lifecycle import start_store
from matchloom.plans.storage.mirror import mirror_tables
from matchloom.plans.storage.publish import publish, publish_whole
from matchloom.schema import (
    COLLECTOR_TABLES,
    CORE_TABLES,
    SOURCE_ROWS,
    SUMMARY_TABLES,
    TABLES,
)
from matchloom.session import build_session
from matchloom.sources.jdbc import Database
from matchloom.sources.mutations import Outcome, delete_rows, insert_rows, update_rows
from matchloom.sources.snapshot import restore_snapshot
from matchloom.sources.sql_dump import restore_dump
from matchloom.sources.sqlite import SqliteFiles
from matchloom.sources.store import Store
from matchloom.streaming import (
    champion_totals,
    collector,
    drafts,
    monitor,
    ranks,
    raw_files,
)
from matchloom.streaming.landing import Landing
from matchloom.workspace import Scratch, temporary_results

STREAMS = {
    "collector": collector.start_collector,
    "raw-collector": raw_files.start_raw_collector,
    "monitor": monitor.start_monitor,
    "champion-totals": champion_totals.start_champion_totals,
    "current-ranks": ranks.start_current_ranks,
    "draft-assembly": drafts.start_draft_assembly,
    "scoring": drafts.start_scoring,
}

# JDBC properties and the environment variables that they are read from, to keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "MATCHLOOM_DB_USER", "password": "MATCHLOOM_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a table failed to load or a change was refused."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in catalog.discover_jobs().items():
            print(f"{name}: {catalog.get_job_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_results(spark):
        return args.handler(spark, args) or 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job."""
    job = catalog.discover_jobs()[args.job]
    types = get_type_hints(job)
    _write_or_show(
        job(
            spark,
            args.store,
            **{
                name: _parse_setting_value(text, types.get(name))
                for name, text in args.set
            },
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the store's tables."""
    _write_or_show(
        run_sql(
            Store(spark, args.store),
            args.text,
            {name: _parse_setting_value(text) for name, text in args.set},
        ),
        args,
    )


def _start(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create missing tables, and restore a snapshot if the store is new."""
    start_store(spark, args.store, args.snapshot, CORE_TABLES + SUMMARY_TABLES)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the tables that a snapshot or a SQL dump holds."""
    (restore_dump if args.sql else restore_snapshot)(
        Store(spark, args.store), args.backup
    )


def _dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the store's tables as a plain-text SQL dump."""
    dump_store(Store.existing(spark, args.store), args.folder)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load SQLite files or a table of source rows."""
    store = Store(spark, args.store)
    now = datetime.now(UTC)
    if args.sqlite:
        source = SqliteFiles(
            spark, args.sqlite, renames=dict(args.rename), ignored=args.ignore
        )
        if args.new_only:
            report = load_new_rows(source, store, now)
        else:
            report = load_database_files(source, store, now, matches=args.matches)
    elif args.matches or args.new_only:
        raise SystemExit("--matches and --new-only need --sqlite")
    else:
        rows = spark.read.schema(SOURCE_ROWS.ddl).parquet(args.source_rows)
        with Scratch(spark) as scratch:
            report = Loader(store, rows, now, scratch).load_all(COLLECTOR_TABLES)
    report.show(len(TABLES), truncate=60)
    return 0 if report.filter("status = 'failed'").isEmpty() else 1


def _insert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Insert the rows of a SQL query, but for those that would break a constraint."""
    store = Store(spark, args.store)
    offered = run_sql(store, args.query).withColumn(
        "source_id", monotonically_increasing_id()
    )
    done = insert_rows(store, TABLES[args.table], offered)
    print(
        f"{done.inserted} rows inserted, {done.duplicate} duplicates, {done.rejected} rejected"
    )
    return 1 if done.rejected else 0


def _update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update rows, unless that would break a constraint."""
    assignments = {column: expr(value) for column, value in args.set}
    return _get_exit_code(
        update_rows(
            Store(spark, args.store), TABLES[args.table], expr(args.where), assignments
        )
    )


def _delete(spark: SparkSession, args: argparse.Namespace) -> int:
    """Delete rows, unless children refer to them."""
    return _get_exit_code(
        delete_rows(Store(spark, args.store), TABLES[args.table], expr(args.where))
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the new rows of core tables to a relational database, and replace its summary tables."""
    store = Store(spark, args.store)
    database = _create_database_client(spark, args)
    for table in filter(store.has, CORE_TABLES + SUMMARY_TABLES):
        if args.table and table.name not in args.table:
            continue
        if table in SUMMARY_TABLES:
            publish_whole(database, table, store.read(table))
            print(table.name, f"replaced by {database.count(table)} rows")
        else:
            stored = store.widened(table)
            print(table.name, publish(database, stored, store.read(stored)))


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make tables of the store equal to those of a relational database."""
    mirror_tables(_create_database_client(spark, args), args.table, args.store).show(
        len(TABLES)
    )


def _create_database_client(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        name: os.environ[variable]
        for name, variable in CREDENTIAL_ENV_VARS.items()
        if variable in os.environ
    }
    return Database(spark, args.url, credentials, args.batch_size, args.connections)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream over a landing folder."""
    landing = Landing(args.landing, args.files_per_batch, args.interval)
    STREAMS[args.stream](Store(spark, args.store), landing).awaitTermination()


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _get_exit_code(outcome: Outcome) -> int:
    print(
        f"{'applied' if outcome.applied else 'refused'}: {outcome.matched} rows, {outcome.violations} violations"
    )
    return 0 if outcome.applied else 1


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_setting_value(text: str, expected: Any = None) -> Any:
    """A setting as the ``expected`` text or time. Anything else is read as JSON if it is that, else as text."""
    if expected is datetime:
        return datetime.fromisoformat(text)
    if expected in (str, str | None):
        return text
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchloom", description="Match analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs.")

    def command(handler, settings: str | None = None) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.set_defaults(handler=handler)
        added.add_argument("store", help="root folder of the store")
        if settings:
            added.add_argument(
                "--set", type=_assignment, action="append", default=[], metavar=settings
            )
        return added

    run = command(_run, "PARAMETER=VALUE")
    sql = command(_sql, "MARKER=VALUE")
    run.add_argument("job", choices=catalog.discover_jobs(), metavar="job")
    sql.add_argument("text")
    for reader in (run, sql):
        reader.add_argument(
            "--output", help="new folder for the whole result as Parquet"
        )
        reader.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )

    command(_start).add_argument("--snapshot")
    command(_dump).add_argument("folder")

    restore = command(_restore)
    restore.add_argument("backup")
    restore.add_argument(
        "--sql", action="store_true", help="the backup is a SQL dump, not a snapshot"
    )

    load = command(_load)
    load.add_argument(
        "--rename",
        type=_assignment,
        action="append",
        default=[],
        metavar="SQLITE_NAME=NAME",
    )
    load.add_argument("--ignore", action="append", default=[], metavar="TABLE.COLUMN")
    extent = load.add_mutually_exclusive_group()
    extent.add_argument(
        "--matches",
        metavar="CONDITION",
        help="load only these matches of the SQLite files",
    )
    extent.add_argument(
        "--new-only",
        action="store_true",
        help="go on where the last load with this option ended",
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--sqlite", metavar="PATTERN")
    source.add_argument("--source-rows", metavar="PATH")

    insert = command(_insert)
    insert.add_argument("table", choices=TABLES, metavar="table")
    insert.add_argument("query")

    for change in (command(_update, "COLUMN=SQL"), command(_delete)):
        change.add_argument("table", choices=TABLES, metavar="table")
        change.add_argument("--where", required=True, metavar="SQL")

    for handler in (_publish, _mirror):
        copy = command(handler)
        names = [table.name for table in COLLECTOR_TABLES]
        copy.add_argument(
            "url",
            help=f"JDBC URL; the login comes from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
        )
        copy.add_argument(
            "--table", action="append", choices=names, required=handler is _mirror
        )
        copy.add_argument("--batch-size", type=int, default=Database.batch_size)
        copy.add_argument("--connections", type=int, default=Database.connections)

    stream = command(_stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("landing")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help='keep running at this pace, such as "1 minute"'
    )
    return parser
