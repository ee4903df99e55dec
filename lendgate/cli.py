"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from lendgate.errors import InputError
from lendgate.models import delinquency, forecast, grades, limits, rejects, segments
from lendgate.plans import (
    campaign_audit,
    data_quality,
    database_campaign,
    eligibility,
    eligibility_history,
    estimates,
    exclusions,
    ingest,
    offer_book,
    policy_analysis,
    portfolio,
    preapproval,
    publication,
    sales_ledger,
    sales_reports,
    screening,
    topups,
)
from lendgate.session import build_session
from lendgate.sources.database import Database, DatabaseTable
from lendgate.sources.delimited import save_delimited
from lendgate.sources.dumps import DatabaseDumps, FolderDumps
from lendgate.sources.folders import Folder
from lendgate.sources.offer_tables import DatabaseOfferTable, FolderOfferTable
from lendgate.sources.tables import Tables
from lendgate.steps import agents, credit, offers, rules
from lendgate.streaming.decisions import (
    LiveBureauScreen,
    LiveEligibility,
    OfferPublisher,
)
from lendgate.streaming.job import StreamJob
from lendgate.streaming.loans import LoanState
from lendgate.streaming.sales import ActivitySpells, DailyBranchSales, ThresholdAlerts

# Every public function in these modules whose first parameter is ``spark`` becomes a subcommand.
JOB_MODULES = (
    *(
        preapproval,
        database_campaign,
        eligibility,
        screening,
        publication,
        topups,
        ingest,
        sales_ledger,
    ),
    *(policy_analysis, eligibility_history, campaign_audit, data_quality, exclusions),
    *(sales_reports, estimates, portfolio, offer_book),
    *(delinquency, grades, forecast, segments, limits, rejects),
    *(agents, credit, rules, offers),
)
STREAMING_JOBS = {
    "stream_eligibility": LiveEligibility,
    "stream_bureau_screen": LiveBureauScreen,
    "stream_offer_publish": OfferPublisher,
    "stream_daily_branch_sales": DailyBranchSales,
    "stream_gtv_threshold_alerts": ThresholdAlerts,
    "stream_activity_spells": ActivitySpells,
    "stream_loan_state": LoanState,
}

PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# The library's default dates are specific to one past campaign, so the CLI requires explicit dates.
# The exceptions are these two, which default to the current time, and the programme's fixed start date.
CLOCK_DEFAULTS = {
    "run_time": lambda: datetime.now().replace(microsecond=0),
    "run_date": date.today,
}
FIXED_DATE_PARAMS = ("onboarded_from",)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendgate").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = _call_with_options(options.job, spark, options)
    except InputError as error:
        print(f"lendgate: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamJob):
        result.start(options.interval, options.max_files).awaitTermination()
    else:
        _export(result, spark, options)
    return 0


def get_commands() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by subcommand name."""
    batch_jobs = {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
    return batch_jobs | STREAMING_JOBS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendgate", description="Credit pre-approval jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in get_commands().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--out-dir", required=True, help="the folder for all outputs"
        )
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--interval", help="keep running, and look for new files this often"
            )
            subparser.add_argument(
                "--max-files", type=int, help="the most files in one micro-batch"
            )
        else:
            subparser.add_argument(
                "--csv", action="store_true", help="also write the result as text files"
            )
        _add_options(subparser, job)
    return parser


def _iter_parameters(target: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter of a function or class constructor."""
    hints = get_type_hints(target.__init__ if inspect.isclass(target) else target)
    for name, parameter in inspect.signature(target).parameters.items():
        yield name, hints[name], parameter.default


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    database_help = 'a JSON file like {"url": "jdbc:...", "options": {...}}'
    for name, param_type, default in _iter_parameters(target):
        if name == "data":
            parser.add_argument("--data", help="the folder that holds <table>.parquet")
            parser.add_argument(
                "--source",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "PATH"),
            )
            parser.add_argument(
                "--database-sources", help="a JSON file that names tables in databases"
            )
        elif name == "columns":
            parser.add_argument(
                "--column",
                nargs=2,
                action="append",
                default=[],
                metavar=("THEIRS", "OURS"),
            )
        elif name == "database":
            parser.add_argument("--database", required=True, help=database_help)
        elif name == "offer_table":
            parser.add_argument(
                "--offer-table",
                required=True,
                help="a folder, or a table of --database",
            )
            parser.add_argument("--database", help=database_help)
        elif name == "dumps":
            parser.add_argument(
                "--dumps",
                required=True,
                help="a folder, or a table prefix in --database",
            )
            parser.add_argument("--database", help=database_help)
        elif is_dataclass(param_type):
            _add_options(parser, param_type)
        elif name not in ("spark", "sources", "out_dir"):
            _add_value_option(parser, name, param_type, default)


def _add_value_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    is_sequence = get_origin(param_type) in (tuple, Sequence)
    value_type = (
        get_args(param_type)[0]
        if is_sequence or isinstance(param_type, UnionType)
        else param_type
    )
    if value_type not in PARSERS:
        parser.set_defaults(**{name: default})
        return
    if name in CLOCK_DEFAULTS:
        default = CLOCK_DEFAULTS[name]()
    elif param_type is date and name not in FIXED_DATE_PARAMS:
        default = inspect.Parameter.empty
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=PARSERS[value_type],
        nargs="+" if is_sequence else None,
        **(
            {"required": True}
            if required
            else {"default": default, "help": f"default: {default}"}
        ),
    )


def _call_with_options(
    target: Callable, spark: SparkSession, options: argparse.Namespace
) -> Any:
    return target(
        **{
            name: _resolve_argument(name, param_type, spark, options)
            for name, param_type, _ in _iter_parameters(target)
        }
    )


def _resolve_argument(
    name: str, param_type: Any, spark: SparkSession, options: argparse.Namespace
) -> Any:
    match name:
        case "spark":
            return spark
        case "data" if "sources" in inspect.signature(options.job).parameters:
            return Tables(spark, options.data, **dict(options.source))
        case "data":
            return Tables(
                spark,
                options.data,
                **dict(options.source),
                **_load_database_sources(options),
            )
        case "sources":
            return _load_database_sources(options)
        case "columns":
            return dict(options.column)
        case "database":
            return _load_database_config(options)
        case "offer_table" if options.database:
            return DatabaseOfferTable(
                spark, _load_database_config(options), options.offer_table
            )
        case "offer_table":
            return FolderOfferTable(spark, options.offer_table)
        case "dumps" if options.database:
            return DatabaseDumps(
                spark,
                DatabaseTable(
                    _load_database_config(options), options.dumps, split_on="loan_id"
                ),
            )
        case "dumps":
            return FolderDumps(spark, options.dumps)
    return (
        _call_with_options(param_type, spark, options)
        if is_dataclass(param_type)
        else getattr(options, name)
    )


def _load_database_config(options: argparse.Namespace) -> Database:
    """Load connection settings from a JSON file, so passwords never appear in the process list."""
    return Database(**json.loads(Path(options.database).read_text()))


def _load_database_sources(options: argparse.Namespace) -> dict[str, DatabaseTable]:
    """Load the config file's ``tables``, each of which references an entry in its ``databases``."""
    if not options.database_sources:
        return {}
    config = json.loads(Path(options.database_sources).read_text())
    return {
        name: DatabaseTable(
            **{**table, "database": Database(**config["databases"][table["database"]])}
        )
        for name, table in config["tables"].items()
    }


def _export(df: DataFrame, spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a report under its subcommand name. Jobs that take ``out_dir`` save their own output."""
    output_folder = Folder(spark, options.out_dir)
    if "out_dir" not in inspect.signature(options.job).parameters:
        df = (output_folder / options.command).save(df)
    if options.csv:
        save_delimited(df, output_folder / f"{options.command}_csv")
