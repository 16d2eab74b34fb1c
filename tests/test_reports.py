"""Tests for the five reports against hand-computed results, and for the month-end close and backfill jobs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.plans.main_book.jobs import event_ledger
from loanloom.plans.reports import history, jobs, layouts
from loanloom.plans.reports.close import month_end_close
from loanloom.plans.second_book.jobs import first_payment_default_90
from loanloom.sources.warehouse import SchemaError
from loanloom.storage.publishing import Publication
from tests.support.results import assert_matches_sql, rows, to_tuples
from tests.support.tables import (
    lead,
    make_retention_link,
    loan,
    make_lead_record,
    make_snapshot,
)

JANUARY = date(2020, 1, 31)
FEBRUARY = date(2020, 2, 29)


def test_mailings_are_grouped_with_unfunded_applications_only_in_california(
    spark, warehouse
):
    states = ("MO", "CA")
    offer = {
        "book": "main",
        "campaign": "EXP-7",
        "offer_date": "2020-01-02",
        "mailed": 5,
    }
    input_dir = warehouse(
        applications=[
            loan(n, state_code=s, loan_funded=0, customer_type="New - DM")
            for n, s in enumerate(states)
        ],
        mailings=[offer | {"state_code": state} for state in states],
    )
    total_cols = ("total_letters", "total_apps", "total_fpd_count")
    core_df = jobs.core_cohort_report(spark, input_dir)
    assert rows(core_df, "loan_type", *total_cols) == [
        ("Base Loan", 5, 0, 0),
        ("base loan", 0, 1, None),
    ]
    assert rows(jobs.plus_cohort_report(spark, input_dir), *total_cols) == [(5, 1, 0)]


def test_funnel_counts_join_fanout_on_one_row_and_drops_unmatched_months(
    spark, warehouse
):
    records = [
        make_lead_record(1, "parsed"),
        make_lead_record(1, "underwriting"),
        make_lead_record(1, "underwriting"),
        make_lead_record(2, "parsed"),
    ]
    input_dir = warehouse(
        applications=[loan(1, customer_type="New - Lead"), loan(2)],
        leads=[lead(1), lead(2, lead_created_at="2020-02-03")],
        lead_records=records,
    )
    report_df = jobs.core_cohort_report(spark, input_dir)
    assert rows(
        report_df,
        "source",
        "lead_created_month",
        "valid_looks",
        "purchased",
        "funded_count",
    ) == [
        ("Lead", JANUARY, 2, 2, None),
        ("Web", None, None, None, None),
    ]


def test_rerun_overwrites_staged_tables_and_duplicates_keep_eight_decimal_places(
    spark, warehouse, workspace, work_dir
):
    jobs.plus_cohort_report(
        spark, warehouse(applications=[loan(1, state_code="CA")]), work_dir=work_dir
    )
    flags = [{"application_number": 2, "duplicate_application_flg": False}] * 3
    input_dir = warehouse(
        applications=[loan(2, state_code="CA", loan_term_in_days=7)],
        duplicate_flags=flags,
    )
    report_df = jobs.plus_cohort_report(spark, input_dir, work_dir=work_dir)
    assert rows(report_df, "total_loans", "total_pmt") == [
        (3, Decimal("15428.57142858"))
    ]
    for staged_df in (
        spark.table("plus_loan_base"),
        workspace.table("plus_loan_base").read(),
    ):
        assert rows(staged_df, "application_number", "copies") == [(2, 3)]


def test_second_book_outcomes_use_report_date_snapshot(spark, warehouse):
    loans = [
        loan(n, book="second", channel=name)
        for n, name in enumerate(["late", "rescinded", "unseen"], start=1)
    ]
    snapshots = [
        make_snapshot(1, JANUARY, book="second", days_past_due=150),
        make_snapshot(
            2, JANUARY, book="second", loan_status_id=5, loan_sub_status_id=36
        ),
        make_snapshot(3, "2020-01-30", book="second"),
    ]
    report_df = jobs.second_book_cohort_report(
        spark, warehouse(applications=loans, loan_snapshots=snapshots)
    )
    assert rows(
        report_df,
        "source",
        "funding_month",
        "trans_month",
        "total_apps",
        "total_loans",
        "total_charge_off",
    ) == [
        ("late", JANUARY, 1, 1, 1, 0),
        ("late", JANUARY, None, 0, 0, 1),
        ("rescinded", None, None, 1, 0, 0),
        ("unseen", None, None, 1, 0, 0),
    ]


def test_default_is_cured_by_one_full_payment_by_fourth_installment(spark, warehouse):
    defaulted_fields = {
        "book": "second",
        "first_payment_default": 1,
        "first_payment_date": "2019-10-01",
    }
    installment_rows = [(1, 1, 0), (1, 4, 100), (2, 1, 0), (2, 4, 99), (3, 1, 0)]
    columns = ("loan_id", "installment_number", "amount_paid_to_period")
    input_dir = warehouse(
        applications=[loan(n, **defaulted_fields) for n in (1, 2, 3)],
        loan_snapshots=[
            make_snapshot(n, "2019-12-30", book="second") for n in (1, 2, 3)
        ],
        installments=[dict(zip(columns, row, strict=True)) for row in installment_rows],
    )
    assert rows(first_payment_default_90(spark, input_dir)) == [(1, 1, 0), (2, 2, 1)]


def test_retention_months_truncate_toward_zero(spark, warehouse):
    next_funded_dates = ["2019-11-05", "2019-11-06", "2020-01-03", "2020-01-04"]
    paid_off_loans = [loan(n, loan_paid_off_date="2019-12-05") for n in range(7)]
    next_loans = [
        loan(10 + n, loan_funded_date=day) for n, day in enumerate(next_funded_dates)
    ]
    refinance = loan(14, refinance_loan_flag=1)
    links = [
        *(make_retention_link(n, 10 + n) for n in range(5)),
        make_retention_link(5),
    ]
    input_dir = warehouse(
        applications=[*paid_off_loans, *next_loans, refinance], retention_links=links
    )
    report_rows = to_tuples(jobs.retention_report(spark, input_dir).toArrow())
    assert [row[2:] for row in report_rows] == [
        (0, 1, 1, 3),
        (1, 2, 2, 3),
        (2, 1, 1, 3),
        (None, 2, 0, 3),
    ]


@pytest.mark.parametrize(
    "job", [jobs.plus_cohort_report, jobs.second_book_cohort_report]
)
def test_reports_are_sorted_by_key_with_nulls_last(spark, messy_dir, job):
    keys_df = job(spark, messy_dir).select(*layouts.PLUS.keys)
    assert to_tuples(keys_df.toArrow()) == rows(keys_df)


def _list_published_files(output_dir: str) -> set[Path]:
    return set(Path(output_dir).glob("*/report_date=*/*.parquet"))


def test_failed_close_publishes_no_partial_report_and_resumes_remaining_reports(
    spark, messy_dir, work_dir, monkeypatch
):
    original_publish = Publication.publish

    def publish_with_write_failure(publication, report):
        if publication.name == "loc_cohort_report":
            report = report.withColumn(
                "total_apps", F.raise_error("disk full").cast("long")
            )
        original_publish(publication, report)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Publication, "publish", publish_with_write_failure)
        month_end_close(spark, messy_dir, output_dir=work_dir)
    files_after_failure = _list_published_files(work_dir)
    assert len({path.parent for path in files_after_failure}) == 4

    totals = rows(month_end_close(spark, messy_dir, output_dir=work_dir))
    files_after_retry = _list_published_files(work_dir)
    assert {
        path.parent.parent.name for path in files_after_retry ^ files_after_failure
    } == {"loc_cohort_report"}
    assert len(totals) == 5
    for name, report_date, row_count, letters, _, _, paid_off, _ in totals:
        published_df = spark.read.parquet(f"{work_dir}/{name}").filter(
            F.col("report_date") == report_date
        )
        assert (
            assert_matches_sql(published_df.drop("report_date"), name, messy_dir)
            == row_count
        )
        assert rows(published_df.agg(F.sum("total_paid_off"))) == [(paid_off,)]
        assert (letters is None) == (name == "retention_report")

    assert rows(month_end_close(spark, messy_dir, output_dir=work_dir)) == totals
    with pytest.raises(FileExistsError, match="published with"):
        month_end_close(
            spark, messy_dir, clock=datetime(2020, 3, 16), output_dir=work_dir
        )
    assert _list_published_files(work_dir) == files_after_retry


def test_close_writes_nothing_on_source_schema_mismatch(spark, warehouse, work_dir):
    input_dir = warehouse()
    (parquet_file,) = Path(input_dir, "fallback_rates.parquet").iterdir()
    pq.write_table(pa.table({"loan_num": ["1"]}), parquet_file)
    with pytest.raises(
        SchemaError,
        match="loan_num is string, not bigint; .*annualpercentrate is missing",
    ):
        month_end_close(spark, input_dir, output_dir=work_dir)
    assert not Path(work_dir).exists()


def test_backfill_matches_single_run_and_overwrites_only_rerun_month(
    spark, messy_dir, warehouse, workspace, work_dir
):
    backfill_df = history.report_backfill(spark, messy_dir, months=3, work_dir=work_dir)
    grouped_ledger = event_ledger(spark, messy_dir, report_date=JANUARY).groupBy(
        *history.BACKFILL_KEYS
    )
    original_rows = rows(backfill_df)
    assert [row[1:] for row in original_rows if row[0] == JANUARY] == rows(
        grouped_ledger.sum(*history.BACKFILL_MEASURES)
    )

    corrected_dir = warehouse(applications=[loan()])
    january_rows = rows(
        history.report_backfill(
            spark, corrected_dir, report_date=JANUARY, months=1, work_dir=work_dir
        )
    )
    assert len(january_rows) == 1
    stored_rows = rows(workspace.table("report_history").read())
    assert set(stored_rows) == {
        row for row in original_rows if row[0] != JANUARY
    } | set(january_rows)


def test_restatement_lists_only_changed_values(spark, warehouse):
    input_dir = warehouse(
        applications=[loan(1, loan_funded_date=JANUARY), loan(2)],
        loan_snapshots=[
            make_snapshot(n, day, principal_balance=n)
            for n in (1, 2)
            for day in (JANUARY, FEBRUARY)
        ],
    )
    assert [row[-6:] for row in rows(history.report_restatement(spark, input_dir))] == [
        (1, "total_principal", 3, 4, 1, False),
        (2, "total_principal", 0, 2, 2, True),
    ]
