"""Loan-level jobs for the main book. Output rows are repeated according to their multiplicity (`copies`)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators import applications, draws, events, ledger, mail, receivables
from loanloom.operators.copies import COPIES, expand_copies, expand_stored_copies
from loanloom.plans.main_book.book import MainBook
from loanloom.policy import AS_OF_TIMESTAMP, REPORT_DATE
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.workspace import Workspace


def application_cohorts(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Label non-duplicate applications with product, customer type, state group and source."""
    read = Warehouse(spark, source_dir).read
    labelled = applications.label_cohorts(
        read("applications"), read("duplicate_flags"), report_date
    )
    return expand_copies(
        labelled.select(
            "application_number",
            "application_date",
            *applications.COHORT_LABELS,
            COPIES,
        )
    )


def loan_base(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage `loan_base`: milestones, amounts, APR and monthly payment of every eligible application."""
    loans = MainBook(Warehouse(spark, source_dir), report_date).loans(fallback_apr=True)
    return Workspace(spark, work_dir).stage(expand_copies(loans), "loan_base")


def origination_events(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build each application's origination event: volume, weighted APR and default, payment, NPV and term."""
    loans = MainBook(Warehouse(spark, source_dir), report_date).loans(fallback_apr=True)
    return expand_copies(events.build_origination_events(loans))


def outcome_events(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build each loan's payoff, charge-off and refinance events, with the month on book they are recorded in."""
    return expand_copies(
        events.build_outcome_events(
            MainBook(Warehouse(spark, source_dir), report_date).loans()
        )
    )


def aged_balances(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Split each loan's month-end principal into current, 30-day and 60-day aging buckets."""
    book = MainBook(Warehouse(spark, source_dir), report_date)
    return receivables.aged_balances(book.balances(), book.loans())


def receivable_events(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each loan's aged month-end principal by month on book."""
    book = MainBook(Warehouse(spark, source_dir), report_date)
    return receivables.build_receivable_events(book.balances(), book.loans())


def draw_events(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    clock: datetime = AS_OF_TIMESTAMP,
) -> DataFrame:
    """Return subsequent draws on each credit line, by draw month and month on book."""
    book = MainBook(Warehouse(spark, source_dir), report_date, clock)
    return draws.build_draw_events(book.monthly_draws(), book.loans())


def event_ledger(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    clock: datetime = AS_OF_TIMESTAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Union all main-book events into the additive ledger that the cohort reports aggregate."""
    book = MainBook(Warehouse(spark, source_dir), report_date, clock)
    loans = Workspace(spark, work_dir).stage(
        book.loans(fallback_apr=True), "ledger_loans"
    )
    branches = {
        "origination": expand_stored_copies(events.build_origination_events(loans)),
        "receivable": receivables.build_receivable_events(book.balances(), loans),
        "draw": draws.build_draw_events(book.monthly_draws(), loans),
        "mail": mail.build_mail_entries(mail.mailing_volume(book.mailings())),
    }
    tagged_branches = [
        branch.withColumn("event_type", F.lit(event_type))
        for event_type, branch in branches.items()
    ]
    return ledger.union_branches(
        [*tagged_branches, expand_stored_copies(events.build_outcome_entries(loans))]
    )


def line_utilization(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Compute the monthly utilization of each approved credit line."""
    warehouse = Warehouse(spark, source_dir)
    monthly_draws = MainBook(warehouse, clock=clock).monthly_draws()
    return draws.line_utilization(monthly_draws, warehouse.read("applications"))


def draws_as_known(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute point-in-time monthly draws as of each month-end close, to explain differences between reruns."""
    read = Warehouse(spark, source_dir).read
    return draws.compute_point_in_time_draws(
        read("draws"), read("business_calendar"), report_date
    )


def funding_turnaround(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute funding turnaround in business days, by application month and product."""
    warehouse = Warehouse(spark, source_dir)
    loans = MainBook(warehouse, report_date).loans()
    return applications.funding_turnaround(loans, warehouse.read("business_calendar"))
