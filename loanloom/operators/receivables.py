"""Month-end principal of main-book loans, by aging bucket.

Snapshots are pre-aggregated per loan and day before joining, which reduces even the suspense account to a few rows
per month. Exact decimal sums are expensive, so large intermediate results carry a single `balance` and its
`aging_bucket`, and are only pivoted into the four report columns in the final aggregate.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, status
from loanloom.functions.columns import ColumnOrName
from loanloom.functions.dates import completed_months_between
from loanloom.functions.numbers import MONEY_TOTAL_TYPE
from loanloom.operators.applications import COHORT_LABELS
from loanloom.operators.copies import weight_by_copies
from loanloom.operators.events import LOAN_COLUMNS, with_cohort_months

# The aging buckets that each principal column covers. Balances further past due are not reported.
AGING_BUCKETS_BY_COLUMN = {
    "current_principal": (0,),
    "t30dpd_principal": (30,),
    "t60dpd_principal": (60,),
    "principal": (0, 30, 60),
}
LEDGER_COLUMN_NAMES = {
    "current_principal": "total_current_principal",
    "t30dpd_principal": "total_30dpd_principal",
    "t60dpd_principal": "total_60dpd_principal",
    "principal": "total_principal",
}
VINTAGE_KEYS = ("product", "funding_month", "snapshot_date")


def get_reported_balances(month_end_snapshots: DataFrame) -> DataFrame:
    """Return the snapshot balances reported as principal, including duplicates and corrections.

    A paid-ahead snapshot (negative days past due) has no aging bucket, but still produces a row of zeros.
    """
    is_within_dpd_limit = F.col("days_past_due") <= max(
        AGING_BUCKETS_BY_COLUMN["principal"]
    )
    return month_end_snapshots.filter(
        labels.in_book(policy.MAIN_BOOK) & status.is_receivable() & is_within_dpd_limit
    ).select(
        F.col("loan_id").alias("loan_num"),
        "snapshot_date",
        status.aging_bucket().alias("aging_bucket"),
        F.col("principal_balance").alias("balance"),
    )


def _aging_column_exprs() -> dict[str, Column]:
    bucket = F.col("aging_bucket")
    balance = F.col("balance")
    return {
        name: F.when(bucket.isin(*buckets), balance).otherwise(0)
        for name, buckets in AGING_BUCKETS_BY_COLUMN.items()
    }


def _sum_by_bucket(balances: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return balances.groupBy(*keys, "aging_bucket").agg(
        F.sum("balance").alias("balance")
    )


def _pivot_aging_buckets(balances: DataFrame, *keys: str) -> DataFrame:
    return balances.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in _aging_column_exprs().items())
    )


def sum_balances(balances: DataFrame) -> DataFrame:
    """Sum balances per loan, month end and aging bucket. The operation is idempotent."""
    return _sum_by_bucket(balances, "loan_num", "snapshot_date")


def _attribute_to_loans(balances: DataFrame, loans: DataFrame) -> DataFrame:
    return (
        sum_balances(balances)
        .join(loans, "loan_num")
        .withColumn("balance", weight_by_copies("balance"))
    )


def _attribute_with_months_on_book(balances: DataFrame, loans: DataFrame) -> DataFrame:
    attributed = _attribute_to_loans(
        balances, with_cohort_months(loans.filter(labels.is_serviced()))
    )
    return attributed.withColumn(
        "trans_month", completed_months_between("funding_date", "snapshot_date") + 1
    )


def aged_balances(balances: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute aged principal per month end for every application that references the loan, funded or not."""
    columns = (
        "application_number",
        "snapshot_date",
        "lms",
        "loan_num",
        "application_date",
        "funding_date",
    )
    amounts = [
        weight_by_copies(name).cast(MONEY_TOTAL_TYPE).alias(name)
        for name in AGING_BUCKETS_BY_COLUMN
    ]
    pivoted = _pivot_aging_buckets(balances, "loan_num", "snapshot_date")
    return pivoted.join(loans.filter(labels.is_serviced()), "loan_num").select(
        *columns, *COHORT_LABELS, *amounts
    )


def build_receivable_events(balances: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate aged principal per application and month on book.

    Two month ends can fall in the same month on book, in which case they are summed: for a loan funded on
    January 31, both that day and February 29 are in month 1.
    """
    events = _pivot_aging_buckets(
        _attribute_with_months_on_book(balances, loans), *LOAN_COLUMNS, "trans_month"
    )
    return events.withColumnsRenamed(LEDGER_COLUMN_NAMES)


def build_receivable_entries(balances: DataFrame, loans: DataFrame) -> DataFrame:
    """Build the ledger branch of aged principal, grouped by cohort, month on book and month end instead of by loan."""
    cohort_keys = ("app_month", "funding_month", *COHORT_LABELS)
    totals = _sum_by_bucket(
        _attribute_with_months_on_book(balances, loans),
        *cohort_keys,
        "trans_month",
        "snapshot_date"
    )
    return totals.withColumns(
        {
            LEDGER_COLUMN_NAMES[name]: expr
            for name, expr in _aging_column_exprs().items()
        }
    )


def compute_vintage_balances(
    balances: DataFrame, loans: DataFrame, report_date: date
) -> DataFrame:
    """Compute aged principal per product, funding month and month end through the report date."""
    reported = balances.filter(F.col("snapshot_date") <= report_date)
    attributed = reported.join(
        with_cohort_months(loans.filter(labels.is_serviced())), "loan_num"
    )
    return _pivot_aging_buckets(
        attributed.withColumn("balance", weight_by_copies("balance")), *VINTAGE_KEYS
    )
