"""Predicates and aging buckets for loan status snapshots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions.numbers import integer_divide


def is_active() -> Column:
    """Check whether the loan is active."""
    return F.col("loan_status_id") == policy.ACTIVE_STATUS


def is_closed_as(*sub_statuses: int) -> Column:
    """Check whether the loan is closed with one of the given sub-statuses."""
    is_closed = F.col("loan_status_id") == policy.CLOSED_STATUS
    return is_closed & F.col("loan_sub_status_id").isin(*sub_statuses)


def is_past_due() -> Column:
    """Check whether the loan is at least one day past due."""
    return F.col("days_past_due") > 0


def is_receivable() -> Column:
    """Check whether the balance is a receivable: the loan was disbursed and not rescinded or voided."""
    is_disbursed = F.col("loan_status_text").isin(*policy.FUNDED_STATUS_TEXTS)
    return is_disbursed & ~F.col("loan_sub_status_id").isin(
        *policy.CANCELLED_SUB_STATUSES
    )


def aging_bucket() -> Column:
    """Round days past due up to a multiple of 30, capped at 330. Negative or null values give null."""
    days_past_due = F.col("days_past_due")
    bucket_width = policy.AGING_BUCKET_DAYS
    capped_days = F.least(days_past_due, F.lit(policy.LAST_AGING_BUCKET))
    return F.when(
        days_past_due >= 0,
        integer_divide(capped_days + (bucket_width - 1), bucket_width) * bucket_width,
    ).cast("int")
