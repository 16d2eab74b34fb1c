"""Jobs for the second loan book. Loan-level output rows are repeated according to their multiplicity (`copies`)."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import business_calendar, cash, second_book
from loanloom.operators.copies import expand_copies
from loanloom.plans.second_book.book import SecondBook
from loanloom.policy import AS_OF_TIMESTAMP, SECOND_BOOK_REPORT_DATE
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.workspace import Workspace


def snapshot_outcomes(
    spark: SparkSession, source_dir: str, *, report_date: date = SECOND_BOOK_REPORT_DATE
) -> DataFrame:
    """Return payoff, charge-off and rescission flags for second-book loans from the report date's snapshots."""
    return SecondBook(Warehouse(spark, source_dir), report_date).outcomes()


def first_payment_default_90(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Flag whether each second-book loan's first payment was still unpaid 90 days after its due date."""
    return expand_copies(
        SecondBook(Warehouse(spark, source_dir), clock=clock).default_verdicts()
    )


def second_book_loan_base(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = SECOND_BOOK_REPORT_DATE,
    clock: datetime = AS_OF_TIMESTAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage `second_book_loan_base`, treating rescinded loans and loans without a snapshot as unfunded."""
    loans = SecondBook(Warehouse(spark, source_dir), report_date, clock).loans()
    return Workspace(spark, work_dir).stage(
        expand_copies(loans), "second_book_loan_base"
    )


def business_day_deadlines(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Offset each first payment date by +/- five business days and indicate whether its default flag is final."""
    read = Warehouse(spark, source_dir).read
    return business_calendar.compute_first_payment_deadlines(
        read("applications"), read("business_calendar"), clock.date()
    )


def first_payment_cure_rates(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Compute the share of missed first payments cured within 90 days, by month and channel."""
    warehouse = Warehouse(spark, source_dir)
    default_flags = SecondBook(warehouse, clock=clock).default_verdicts()
    return second_book.first_payment_cure_rates(
        warehouse.read("applications"), default_flags
    )


def installment_collection_curve(
    spark: SparkSession, source_dir: str, *, report_date: date = SECOND_BOOK_REPORT_DATE
) -> DataFrame:
    """Compare cumulative actual and scheduled payments, by first due month and installment number."""
    return cash.build_collection_curve(
        Warehouse(spark, source_dir).read("installments"), report_date
    )
