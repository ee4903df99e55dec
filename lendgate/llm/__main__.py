"""Command-line interface with one subcommand per corpus report."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lendgate.llm import jobs
from lendgate.session import build_session
from lendgate.sources.folders import Folder

REPORTS = (
    jobs.page_texts,
    jobs.predicted_languages,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.fingerprint_neighbours,
    jobs.repeated_passages,
    jobs.license_report,
    jobs.personal_data_report,
    jobs.source_mix,
    jobs.token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and write it as Parquet under the report's name."""
    parser = argparse.ArgumentParser(
        prog="python -m lendgate.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder of documents.parquet or pages.parquet",
        )
        subparser.add_argument(
            "--out-dir", required=True, help="the folder in which the report is stored"
        )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    (Folder(spark, options.out_dir) / options.name).write(
        options.report(spark, options.data)
    )


if __name__ == "__main__":
    main()
