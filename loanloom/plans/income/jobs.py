"""Jobs that compute contractual interest, interest paid and portfolio yield."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators import allocation, amortization, receivables
from loanloom.operators.applications import fill_missing_apr
from loanloom.plans.main_book.book import MainBook
from loanloom.policy import REPORT_DATE
from loanloom.sources.warehouse import Warehouse


def amortization_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each funded loan's payment schedule, with the interest, principal and remaining balance per payment."""
    read = Warehouse(spark, source_dir).read
    return amortization.build_amortization_schedules(
        fill_missing_apr(read("applications"), read("fallback_rates"))
    )


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each posting to fees, interest and principal, and compute the remaining balances.

    Payments apply to fees first, then interest. Reversals apply only to principal, and write-offs clear all three.
    """
    read = Warehouse(spark, source_dir).read
    return allocation.allocate_postings(
        allocation.filter_replayable_postings(read("loan_transactions")),
        read("applications"),
    )


def portfolio_yield(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly interest, fees, write-offs and recoveries per product, as annualized rates on principal."""
    book = MainBook(Warehouse(spark, source_dir), report_date)
    read, loans = book.warehouse.read, book.loans()
    postings = allocation.filter_replayable_postings(read("loan_transactions")).filter(
        F.col("transaction_date") <= report_date
    )
    vintage_balances = receivables.compute_vintage_balances(
        receivables.sum_balances(book.balances()), loans, report_date
    )
    return allocation.compute_monthly_yield(
        allocation.replay_daily_balances(postings, read("applications")),
        loans,
        vintage_balances,
    )
