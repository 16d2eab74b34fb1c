"""Customer retention: which paid-off loans were followed by a new loan, and how soon."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.dates import calendar_months_between
from loanloom.functions.numbers import flag, safe_divide, total, integer_divide
from loanloom.operators.copies import (
    COPIES,
    collapse_duplicates,
    multiply_copies,
    weight_by_copies,
)
from loanloom.operators.joins import salted_join

LOAN_KEY = ["loan_num", "lms"]
SUCCESSOR_KEY = ["retention_loan_num", "retention_lms"]


def get_successor_loans(applications: DataFrame) -> DataFrame:
    """Return the loans that qualify as repeat borrowing, keyed by `SUCCESSOR_KEY`. Refinances are excluded."""
    is_funded_non_refinance = labels.is_funded() & (F.col("refinance_loan_flag") == 0)
    return applications.filter(
        labels.in_book(policy.MAIN_BOOK) & is_funded_non_refinance
    ).select(
        F.col("loan_num").alias("retention_loan_num"),
        F.col("lms").alias("retention_lms"),
        F.col("loan_funded_date").alias("retention_funded_date"),
        F.when(F.isnotnull("previous_customer"), labels.customer_type()).alias(
            "next_cust_type"
        ),
    )


def retention_pairs(
    applications: DataFrame, links: DataFrame, window_start: date, window_end: date
) -> DataFrame:
    """Pair each loan paid off in the window with the borrower's next loan, if any. `copies` counts duplicates.

    Loans with no row in `links` are excluded.
    """
    paid_off = applications.filter(
        labels.in_book(policy.MAIN_BOOK)
        & ~F.col("state_code").isin(*policy.RETENTION_EXCLUDED_STATES)
        & F.col("loan_paid_off_date").between(window_start, window_end)
    )
    linked = paid_off.join(
        collapse_duplicates(links.select(*LOAN_KEY, *SUCCESSOR_KEY), "links"), LOAN_KEY
    )
    successors = collapse_duplicates(get_successor_loans(applications), "successors")
    pairs = salted_join(
        linked, successors, SUCCESSOR_KEY, "left", spread_by=["application_number"]
    ).select(
        "application_number",
        F.when(labels.is_funded(), F.col("loan_paid_off_date")).alias("paid_off_date"),
        labels.customer_type().alias("cust_type"),
        flag(F.isnotnull("successors")).alias("retention_count"),
        "retention_funded_date",
        F.datediff("loan_paid_off_date", "loan_funded_date").alias("paid_off_days"),
        F.datediff("retention_funded_date", "loan_paid_off_date").alias(
            "retention_days"
        ),
        "next_cust_type",
        "links",
        "successors",
    )
    return multiply_copies(pairs, "links", "successors")


def build_retention_cohorts(pairs: DataFrame, report_date: date) -> DataFrame:
    """Count payoffs and repeat loans by payoff month, customer type and retention month (30-day periods).

    Borrowers who have not returned have a null `retention_month`, so a cohort's size is the sum of all its rows.
    `max_month` is the number of months for which the cohort has been observed.
    """
    retention_month = (
        integer_divide("retention_days", policy.DAYS_PER_MONTH) + 1
    ).cast("int")
    return (
        pairs.groupBy(
            F.last_day("paid_off_date").alias("paid_month"),
            "cust_type",
            retention_month.alias("retention_month"),
        )
        .agg(
            F.sum(COPIES).alias("total_paid_off"),
            F.sum(weight_by_copies("retention_count")).alias("total_retention"),
        )
        .withColumn(
            "max_month", calendar_months_between("paid_month", F.lit(report_date)) + 1
        )
    )


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Compute the cumulative retention rate of each payoff cohort for every observed month."""
    month = F.col("months_since_payoff")
    return_month = F.when(F.col("retention_month") < 1, 1).otherwise(
        F.col("retention_month")
    )
    return (
        cohorts.filter(F.col("max_month") >= 1)
        .withColumn("months_since_payoff", F.explode(F.sequence(F.lit(1), "max_month")))
        .groupBy("paid_month", "cust_type", month)
        .agg(
            F.sum("total_paid_off").alias("cohort_size"),
            total(F.when(return_month == month, F.col("total_retention"))).alias(
                "returned"
            ),
            total(F.when(return_month <= month, F.col("total_retention"))).alias(
                "cum_returned"
            ),
        )
        .withColumn("retention_rate", safe_divide("cum_returned", "cohort_size"))
    )
