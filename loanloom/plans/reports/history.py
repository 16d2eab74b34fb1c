"""Backfill and restatement jobs that span multiple monthly runs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom import policy
from loanloom.functions.dates import last_day_of, require_month_ends
from loanloom.functions.labels import is_product
from loanloom.operators import reruns
from loanloom.plans.main_book.book import MainBook
from loanloom.plans.reports import layouts
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.workspace import Workspace

_VOLUME_MEASURES = ("total_letters", "total_apps", "total_loans", "total_amount_funded")
_RUNOFF_MEASURES = (
    "total_paid_off",
    "total_charge_off",
    "total_refi",
    "total_principal",
)

BACKFILL_KEYS = ("product", "app_month", "funding_month")
BACKFILL_MEASURES = (*_VOLUME_MEASURES, "subsequent_draws", *_RUNOFF_MEASURES)
RESTATED_MEASURES = (*_VOLUME_MEASURES, *_RUNOFF_MEASURES)


def report_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.REPORT_DATE,
    months: int = 12,
    clock: datetime = policy.AS_OF_TIMESTAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill the last `months` monthly runs in one job, to track each cohort's totals across runs.

    `report_history` is partitioned by report date, and only the backfilled partitions are overwritten.
    """
    require_month_ends(report_date)
    if months < 1:
        raise ValueError("a backfill covers at least one month")
    report_dates = [
        last_day_of(report_date, -months_ago) for months_ago in range(months)
    ]
    book = MainBook(Warehouse(spark, source_dir), report_date, clock)
    workspace = Workspace(spark, work_dir)
    history_table = workspace.table("report_history", partition_by="report_date")
    with workspace.scratch() as materialize:
        loans = materialize(book.loans())
        branches = [
            reruns.with_effective_date(branch) for branch in book.ledger_branches(loans)
        ]
        branches.append(
            reruns.build_effective_dated_draw_entries(book.monthly_draws(), loans)
        )
        runs = reruns.compute_monthly_runs(
            branches, report_dates, BACKFILL_KEYS, BACKFILL_MEASURES
        )
        history_table.replace_partitions(runs, report_dates)
    return history_table.read(report_dates)


def report_restatement(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.REPORT_DATE,
    old_report_date: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the installment loan report values that changed since `old_report_date` (default: prior month end)."""
    old_report_date = old_report_date or last_day_of(report_date, -1)
    require_month_ends(old_report_date, report_date)
    report_dates = sorted({old_report_date, report_date})
    book = MainBook(Warehouse(spark, source_dir), report_dates[-1])
    layout = layouts.CORE
    loans = Workspace(spark, work_dir).stage(
        book.loans().filter(is_product(layout.product)), "restated_loans"
    )
    branches = book.ledger_branches(loans)
    entries = [
        reruns.with_effective_date(branch.filter(is_product(layout.product)))
        for branch in branches
    ]
    runs = reruns.compute_monthly_runs(
        entries, report_dates, layout.keys, RESTATED_MEASURES
    )
    return reruns.diff_runs(
        runs, old_report_date, report_date, layout.keys, RESTATED_MEASURES
    )
