"""Credit line draw metrics, computed from bitemporal draw records."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, ranges
from loanloom.functions.dates import (
    completed_months_between,
    month_end_after,
    month_end_sequence,
)
from loanloom.functions.numbers import MONEY_TOTAL_TYPE, sum_money, divide_if_positive
from loanloom.operators.business_calendar import filter_to_month_ends
from loanloom.operators.copies import COPIES, weight_by_copies
from loanloom.operators.events import with_cohort_months
from loanloom.operators.joins import salted_join

DRAW_EVENT_COLUMNS = (
    "loan_num",
    "app_month",
    "funding_month",
    "draw_month",
    "cust_type",
    "product",
    "loan_type",
    "state_adj",
    "source",
    "trans_month",
    "subsequent_draws",
)


def is_completed() -> Column:
    """Return whether the draw is completed and has a non-null effective date."""
    return (F.col("draw_status_id") == policy.COMPLETED_DRAW_STATUS) & F.isnotnull(
        "draw_effective_date"
    )


def draw_month() -> Column:
    """Return the month end of the draw's effective date."""
    return F.last_day("draw_effective_date").alias("draw_month")


def get_subsequent_posting_ids(transactions: DataFrame) -> DataFrame:
    """Return the IDs of transactions that can post a subsequent draw: any non-null type except origination."""
    non_originations = transactions.filter(
        F.col("transaction_type") != policy.ORIGINATION
    )
    return non_originations.select(F.col("transaction_id").alias("loan_transaction_id"))


def aggregate_monthly_subsequent_draws(
    draws: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Count and sum the draws after a credit line's initial draw, per loan number and month."""
    return (
        draws.filter(is_completed() & ranges.is_current(as_of))
        .join(
            get_subsequent_posting_ids(transactions), "loan_transaction_id", "left_semi"
        )
        .groupBy(F.col("loan_id").alias("loan_num"), draw_month())
        .agg(F.count("*").alias("draw_count"), F.sum("draw_amount").alias("drawn"))
    )


def count_line_cohorts(loans: DataFrame) -> DataFrame:
    """Count credit line rows, including duplicates, per loan number and cohort across all servicing systems."""
    credit_lines = with_cohort_months(
        loans.filter(labels.is_product(policy.LOC) & F.isnotnull("loan_num"))
    )
    cohort_keys = ("app_month", "funding_month", "cust_type", "state_adj", "source")
    return credit_lines.groupBy("loan_num", *cohort_keys).agg(
        F.sum(COPIES).alias(COPIES)
    )


def build_draw_entries(monthly_draws: DataFrame, line_cohorts: DataFrame) -> DataFrame:
    """Build ledger entries for subsequent draws. Draws with no matching credit line get null cohort columns.

    Months on book are counted between month ends, so a draw in a month shorter than the funding month is booked
    one month early.
    """
    draws_with_cohorts = monthly_draws.join(line_cohorts, "loan_num", "left").fillna(
        {COPIES: 1}
    )
    entries = draws_with_cohorts.withColumns(
        {
            "product": F.lit(policy.LOC),
            "loan_type": F.lit(policy.DRAW_LOAN_TYPE),
            "trans_month": completed_months_between("funding_month", "draw_month") + 1,
            "subsequent_draws": weight_by_copies("drawn").cast(MONEY_TOTAL_TYPE),
        }
    )
    return entries.drop(COPIES)


def build_draw_events(monthly_draws: DataFrame, loans: DataFrame) -> DataFrame:
    """Return subsequent draws per credit line, cohort and draw month."""
    return build_draw_entries(monthly_draws, count_line_cohorts(loans)).select(
        *DRAW_EVENT_COLUMNS
    )


def line_utilization(monthly_draws: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute each line's cumulative drawn amount and utilization for every month with a subsequent draw."""
    is_credit_line = labels.in_book(policy.MAIN_BOOK) & F.col("state_code").isin(
        *policy.LOC_STATES
    )
    credit_lines = applications.filter(
        is_credit_line & labels.is_serviced() & labels.is_funded()
    )
    cumulative_window = Window.partitionBy("loan_num").orderBy("draw_month")
    draw_history = monthly_draws.withColumn(
        "drawn", F.zeroifnull("drawn").cast(MONEY_TOTAL_TYPE)
    )
    draw_history = draw_history.withColumn(
        "drawn_later", F.sum("drawn").over(cumulative_window)
    )
    cum_drawn = F.zeroifnull("loan_actual_amount") + F.col("drawn_later")
    return salted_join(credit_lines, draw_history, ["loan_num"], "inner").select(
        "application_number",
        "draw_month",
        "loan_num",
        F.col("loan_approved_amount").alias("line_amount"),
        "draw_count",
        "drawn",
        cum_drawn.alias("cum_drawn"),
        divide_if_positive(cum_drawn, "loan_approved_amount").alias("utilization"),
    )


def _first_close_at_or_after(timestamp: Column) -> Column:
    """Return the first month end whose close (midnight after its last day) is at or after the timestamp."""
    return F.last_day(timestamp - F.expr("INTERVAL 1 MICROSECOND"))


def compute_point_in_time_draws(
    draws: DataFrame, calendar: DataFrame, report_date: date
) -> DataFrame:
    """Compute each month's draw totals as of every month-end close.

    Each record version is valid for a contiguous range of closes. Versions are pre-aggregated by range, so only
    a few rows per month are exploded into one row per close.
    """
    valid_from_close = _first_close_at_or_after(
        F.greatest("effective.lower", "asserted.lower")
    )
    expired_from_close = _first_close_at_or_after(
        F.least("effective.upper", "asserted.upper")
    )
    range_totals = (
        draws.filter(is_completed() & ranges.is_versioned())
        .groupBy(
            draw_month(),
            F.greatest(valid_from_close, F.lit(policy.FIRST_MONTH_END)).alias(
                "first_close"
            ),
            F.least(month_end_after(expired_from_close, -1), F.lit(report_date)).alias(
                "last_close"
            ),
        )
        .agg(
            F.count("*").alias("draw_count"), F.sum("draw_amount").alias("draw_amount")
        )
    )
    closes = range_totals.withColumn(
        "close_date", F.explode(month_end_sequence("first_close", "last_close"))
    )
    first_reported_amount = F.first("draw_amount").over(
        Window.partitionBy("draw_month").orderBy("close_date")
    )
    return (
        filter_to_month_ends(closes, "close_date", calendar, report_date)
        .groupBy("close_date", "draw_month")
        .agg(
            F.sum("draw_count").alias("draw_count"),
            sum_money("draw_amount").alias("draw_amount"),
        )
        .withColumn("restated_by", F.col("draw_amount") - first_reported_amount)
    )
