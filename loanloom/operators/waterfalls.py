"""Reconcile the reports to their sources, itemizing exclusions by reason and any double counting.

Each excluded row is attributed to the first matching reason, so the columns reconcile exactly from source to report.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, status
from loanloom.functions.numbers import sum_money, total
from loanloom.operators.copies import COPIES, weight_by_copies
from loanloom.operators.receivables import AGING_BUCKETS_BY_COLUMN


def _first_matching_reason(reasons: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(condition, name) for name, condition in reasons.items()))


def application_waterfall(
    applications: DataFrame, duplicate_flags: DataFrame, report_date: date
) -> DataFrame:
    """Reconcile the applications received to the loan base row count, by book and month."""
    is_duplicate = F.col("duplicate_application_flg")
    flag_summary = duplicate_flags.groupBy("application_number").agg(
        F.count_if(~is_duplicate).alias(COPIES),
        F.bool_or(is_duplicate).alias("is_flagged"),
    )
    application_date = F.col("applicant_transaction_datetime").cast("date")
    has_no_copies = F.col(COPIES) == 0
    exclusion_reasons = {
        "undated": application_date.isNull(),
        "after_report_date": application_date > report_date,
        "duplicates": has_no_copies & F.col("is_flagged"),
        "without_verdict": has_no_copies,
        "without_state": labels.in_book(policy.MAIN_BOOK) & F.isnull("state_code"),
    }
    reason = F.col("reason")
    return (
        applications.join(flag_summary, "application_number", "left")
        .fillna({COPIES: 1})
        .withColumn("reason", _first_matching_reason(exclusion_reasons))
        .groupBy("book", F.last_day(application_date).alias("app_month"))
        .agg(
            F.count("*").alias("received"),
            *(F.count_if(reason == name).alias(name) for name in exclusion_reasons),
            total(F.when(reason.isNull(), F.col(COPIES) - 1)).alias("counted_again"),
            total(F.when(reason.isNull(), F.col(COPIES))).alias("reported"),
        )
    )


def principal_waterfall(month_end_snapshots: DataFrame, loans: DataFrame) -> DataFrame:
    """Reconcile the main book's archived principal to the principal in the ledger, by month end."""
    grouped_loans = loans.filter(labels.is_serviced()).groupBy(
        F.col("loan_num").alias("loan_id")
    )
    exclusion_reasons = {
        "not_owed": ~status.is_receivable().eqNullSafe(True),
        "unaged": status.aging_bucket().isNull(),
        "over_60_days": ~status.aging_bucket().isin(
            *AGING_BUCKETS_BY_COLUMN["principal"]
        ),
    }
    reason = F.col("reason")
    balance = F.col("balance")
    return (
        month_end_snapshots.filter(labels.in_book(policy.MAIN_BOOK))
        .groupBy(
            "loan_id",
            "snapshot_date",
            _first_matching_reason(exclusion_reasons).alias("reason"),
        )
        .agg(F.sum("principal_balance").alias("balance"))
        .join(grouped_loans.agg(F.sum(COPIES).alias(COPIES)), "loan_id", "left")
        .withColumn(
            "reason",
            F.coalesce(reason, F.when(F.isnull(COPIES), "without_application")),
        )
        .groupBy("snapshot_date")
        .agg(
            sum_money(balance).alias("archived"),
            *(
                sum_money(F.when(reason == name, balance)).alias(name)
                for name in (*exclusion_reasons, "without_application")
            ),
            sum_money(
                F.when(reason.isNull(), weight_by_copies(balance) - balance)
            ).alias("counted_again"),
            sum_money(F.when(reason.isNull(), weight_by_copies(balance))).alias(
                "reported"
            ),
        )
    )
