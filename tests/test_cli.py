"""Tests for the command-line interface."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom import cli
from loanloom.catalog import JOBS
from tests.support.results import rows
from tests.support.tables import loan


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_parses_options_to_job_argument_types():
    parse = cli.build_parser().parse_args
    forecast_args = parse(
        [
            "portfolio_forecast",
            "in",
            "--clock",
            "2020-04-01T06:00",
            "--mail-factor",
            "1.5",
            "--months",
            "3",
        ]
    )
    assert (
        forecast_args.clock,
        forecast_args.mail_factor,
        forecast_args.months,
        forecast_args.work_dir,
    ) == (datetime(2020, 4, 1, 6), 1.5, 3, None)
    load_args = parse(
        ["snapshot_archive_load", "in", "--months", "2020-01-01", "2020-02-01"]
    )
    assert load_args.months == [date(2020, 1, 1), date(2020, 2, 1)]


def test_runs_job_and_saves_result(spark, warehouse, work_dir):
    source_dir = warehouse(
        applications=[loan(1), loan(2, applicant_transaction_datetime="2020-02-10")]
    )
    assert (
        cli.main(
            [
                "application_cohorts",
                source_dir,
                "--report-date",
                "2020-01-31",
                "--save",
                work_dir,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(work_dir), "application_number") == [(1,)]


def test_reports_source_schema_mismatch(spark, tmp_path, capsys):
    pq.write_table(
        pa.table({"campaign": ["EXP-7"]}), Path(tmp_path, "mailings.parquet")
    )
    assert cli.main(["mailing_volume", str(tmp_path)]) == 1
    assert "mailings.book is missing" in capsys.readouterr().err
