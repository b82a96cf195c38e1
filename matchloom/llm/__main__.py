"""Run a corpus query and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matchloom import catalog
from matchloom.llm import queries
from matchloom.session import build_session
from matchloom.workspace import temporary_results


def main(argv: Sequence[str] | None = None) -> None:
    jobs = catalog.get_jobs_from_modules([queries])
    parser = argparse.ArgumentParser(prog="matchloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=catalog.get_job_summary(job))
        subparser.add_argument(
            "corpus", help="folder that holds documents.parquet or pages.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.query)
    with temporary_results(spark):
        jobs[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
