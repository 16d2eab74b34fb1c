"""Run any job from the command line: `python -m loanloom <job> <source_dir> [options]`.

CLI options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from loanloom.catalog import JOBS, Job
from loanloom.session import build_session
from loanloom.sources.warehouse import Warehouse

# Maps each job parameter type to its string parser and argparse metavar.
_VALUE_TYPES = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    int: (int, "N"),
    float: (float, "FACTOR"),
    str: (str, "PATH"),
}

# By default, Spark trims whitespace and escapes quotes in a way that other CSV readers do not support.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    parse, metavar = _VALUE_TYPES[
        next(iter(get_args(option.annotation)), option.annotation)
    ]
    subparser.add_argument(
        "--" + option.name.replace("_", "-"),
        type=parse,
        nargs="+" if get_origin(option.annotation) is Sequence else None,
        default=option.default,
        metavar=metavar,
        help=None if option.default in (None, ()) else f"default: {option.default}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Loan-portfolio cohort analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        subparser.add_argument(
            "source_dir",
            help="folder that holds the warehouse tables as <table>.parquet",
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder, not the screen",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="of --save",
        )
        subparser.add_argument(
            "--check-every-file",
            action="store_true",
            help="for its schema, not one file per table",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not started through spark-submit"
        )
    return parser


def _run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    spark = build_session(f"loanloom {args.job}", args.master)
    warehouse = Warehouse(spark, args.source_dir)
    warehouse.check(*warehouse.tables(), every_file=args.check_every_file)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, args.source_dir, **options)
    if args.save:
        result_df.write.save(
            args.save, args.format, **(_CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Validate the source schemas, run the job, and show or save its result. Return the exit code."""
    try:
        _run(build_parser().parse_args(argv))
    except (AnalysisException, FileExistsError, ValueError) as error:
        print(f"loanloom: {error}", file=sys.stderr)
        return 1
    return 0
