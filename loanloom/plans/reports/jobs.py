"""The five monthly reports.

A cohort is a group of loans with the same application month, funding month and labels. The four cohort
reports track each cohort by `trans_month`, its month on book. The report date is a cutoff for applications, mail
and snapshots; fundings, outcomes, draws and leads are included regardless of date.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.concurrency import run_concurrently
from loanloom.functions.labels import is_product
from loanloom.operators import draws, leads, ledger, retention
from loanloom.plans.main_book.book import MainBook
from loanloom.plans.reports import layouts
from loanloom.plans.reports.layouts import ReportLayout, sort_report
from loanloom.plans.second_book.book import SecondBook
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.workspace import Workspace


def build_main_book_reports(
    book: MainBook, workspace: Workspace, report_layouts: Sequence[ReportLayout]
) -> list[DataFrame]:
    """Build one or more main-book reports from shared staging tables.

    Stages `<prefix>_loan_base` and `<prefix>_cohort_table`, plus `<prefix>_draws` and `<prefix>_lead_master`
    if any report needs them. The prefix is the report's name, or `main` when building multiple reports.
    """
    prefix = report_layouts[0].name if len(report_layouts) == 1 else policy.MAIN_BOOK
    keys = [
        key
        for key in ledger.DIMENSIONS
        if any(key in layout.keys for layout in report_layouts)
    ]
    measures = [
        name
        for name in ledger.MEASURES
        if any(name in layout.measures for layout in report_layouts)
    ]
    product_filter = F.col("product").isin(
        [layout.product for layout in report_layouts]
    )

    def stage_cohorts() -> DataFrame:
        loans = workspace.stage(
            book.loans(fallback_apr=True).filter(product_filter), f"{prefix}_loan_base"
        )
        branches = book.ledger_branches(loans)
        if any(layout.has_draws for layout in report_layouts):
            branches.append(
                workspace.stage(
                    draws.build_draw_events(book.monthly_draws(), loans),
                    f"{prefix}_draws",
                )
            )
        cohorts = ledger.rollup(
            [branch.filter(product_filter) for branch in branches], keys, measures
        )
        return workspace.stage(cohorts, f"{prefix}_cohort_table")

    def stage_leads() -> DataFrame | None:
        if not any(layout.has_lead_funnel for layout in report_layouts):
            return None
        return workspace.stage(book.lead_master(), f"{prefix}_lead_master")

    cohort_table, lead_master = run_concurrently(
        workspace.spark, stage_cohorts, stage_leads
    )
    return [
        _apply_layout(layout, cohort_table, lead_master) for layout in report_layouts
    ]


def _apply_layout(
    layout: ReportLayout, cohort_table: DataFrame, lead_master: DataFrame | None
) -> DataFrame:
    report = cohort_table.filter(is_product(layout.product))
    if report.columns != [*layout.keys, *layout.measures]:
        # A shared cohort table is grouped by the keys of all its reports, so re-aggregate to this report's grain.
        report = report.groupBy(*layout.keys).agg(
            *(F.sum(name).alias(name) for name in layout.measures)
        )
    report = report.withColumnsRenamed(layout.renamed)
    if layout.has_lead_funnel:
        return leads.attach_lead_funnel(report, leads.lead_funnel(lead_master))
    return sort_report(report, layout.keys)


def core_cohort_report(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.REPORT_DATE,
    clock: datetime = policy.AS_OF_TIMESTAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the installment loan cohort report: mail, applications, fundings, outcomes, aged principal and leads."""
    book = MainBook(Warehouse(spark, source_dir), report_date, clock)
    return build_main_book_reports(book, Workspace(spark, work_dir), [layouts.CORE])[0]


def loc_cohort_report(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.REPORT_DATE,
    clock: datetime = policy.AS_OF_TIMESTAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the credit line cohort report.

    Covers approved lines, initial and subsequent draws, outcomes, aged principal and leads.
    """
    book = MainBook(Warehouse(spark, source_dir), report_date, clock)
    return build_main_book_reports(book, Workspace(spark, work_dir), [layouts.LOC])[0]


def plus_cohort_report(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.REPORT_DATE,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the California loan cohort report, with three customer types and two aging buckets, sorted by key."""
    book = MainBook(Warehouse(spark, source_dir), report_date)
    return build_main_book_reports(book, Workspace(spark, work_dir), [layouts.PLUS])[0]


def second_book_cohort_report(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.SECOND_BOOK_REPORT_DATE,
    clock: datetime = policy.AS_OF_TIMESTAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the second-book cohort report, with payoffs, charge-offs and rescissions from snapshots, sorted by key."""
    book = SecondBook(Warehouse(spark, source_dir), report_date, clock)
    layout = layouts.SECOND_BOOK
    loans = Workspace(spark, work_dir).stage(
        book.loans(), "second_book_report_loan_base"
    )
    return sort_report(
        ledger.rollup(book.ledger_branches(loans), layout.keys, layout.measures),
        layout.keys,
    )


def retention_report(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.REPORT_DATE,
    window_start: date = policy.PAYOFF_WINDOW_START,
    window_end: date = policy.PAYOFF_WINDOW_END,
) -> DataFrame:
    """Count paid-off loans followed by a new loan, by payoff month and time to the new loan, sorted by key."""
    read = Warehouse(spark, source_dir).read
    pairs = retention.retention_pairs(
        read("applications"), read("retention_links"), window_start, window_end
    )
    return sort_report(
        retention.build_retention_cohorts(pairs, report_date), layouts.RETENTION_KEYS
    )
