"""Jobs that analyze the status snapshots of both loan books."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import delinquency, roll_rates, sketches, snapshots
from loanloom.policy import REPORT_DATE
from loanloom.sources.warehouse import Warehouse, read_snapshots_in_small_splits
from loanloom.storage.workspace import Workspace


def _read_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).read("loan_snapshots")


def delinquency_aging(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute month-end aging for all twelve delinquency buckets, including those that the reports exclude."""
    read = Warehouse(spark, source_dir).read
    return delinquency.compute_month_end_aging(
        read("loan_snapshots"), read("business_calendar"), report_date
    )


def roll_rate_matrix(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute month-to-month loan transitions between delinquency buckets, payoff and charge-off."""
    transitions = roll_rates.count_month_end_transitions(
        read_snapshots_in_small_splits(spark, source_dir), report_date
    )
    return roll_rates.roll_rate_matrix(transitions)


def roll_rate_projection(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    months: int = 24
) -> DataFrame:
    """Project the loans open on the report date through the delinquency buckets using historical roll rates."""
    transitions = roll_rates.count_month_end_transitions(
        read_snapshots_in_small_splits(spark, source_dir), report_date
    )
    return roll_rates.roll_forward(transitions, report_date, months)


def delinquency_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each period in which a loan was past due, with its peak delinquency and cure date."""
    return delinquency.find_delinquency_spells(
        read_snapshots_in_small_splits(spark, source_dir)
    )


def early_delinquency_vintages(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the share of each vintage ever over 30 or 60 days past due in its first 90, 180 and 360 days."""
    read = Warehouse(spark, source_dir).read
    loan_snapshots = read_snapshots_in_small_splits(spark, source_dir)
    return delinquency.compute_early_delinquency(
        read("applications"), loan_snapshots, report_date
    )


def charge_off_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute principal, recoveries and net loss for each charge-off; the reports only provide counts."""
    read = Warehouse(spark, source_dir).read
    loan_snapshots = read_snapshots_in_small_splits(spark, source_dir)
    return delinquency.charge_off_exposure(
        read("applications"), loan_snapshots, read("loan_transactions")
    )


def daily_portfolio_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily open loans and principal, forward-filling snapshots over days missing from the archive."""
    return snapshots.compute_daily_balance(
        read_snapshots_in_small_splits(spark, source_dir)
    )


def largest_delinquent_loans(
    spark: SparkSession, source_dir: str, *, list_size: int = 20
) -> DataFrame:
    """Build the collections worklist: the largest past-due loans per aging bucket and snapshot date."""
    return delinquency.rank_largest_past_due(
        read_snapshots_in_small_splits(spark, source_dir), list_size
    )


def approx_delinquent_loans(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active and past-due loans by month, year and all time from staged HyperLogLog sketches."""
    monthly_sketches = sketches.build_monthly_loan_sketches(
        _read_snapshots(spark, source_dir)
    )
    return sketches.estimate_distinct_loans_by_period(
        Workspace(spark, work_dir).stage(monthly_sketches, "monthly_loan_sketches")
    )


def approx_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of principal per day and book, for current and past-due loans."""
    return sketches.estimate_balance_quantiles(_read_snapshots(spark, source_dir))
