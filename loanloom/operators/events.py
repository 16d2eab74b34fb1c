"""Origination and outcome events for the ledger, derived from the loan base.

`trans_month` is the month on book. It is calculated differently for each event type, and the published reports
depend on these differences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.dates import calendar_months_between, completed_months_between
from loanloom.functions.numbers import MONEY_TOTAL_TYPE, flag, integer_divide
from loanloom.operators.applications import COHORT_LABELS
from loanloom.operators.copies import COPIES

LOAN_COLUMNS = (
    "application_number",
    "lms",
    "loan_num",
    "app_month",
    "funding_month",
    *COHORT_LABELS,
)

# Maps each outcome event type to the ledger measure that counts it.
OUTCOME_MEASURES = {
    "payoff": "total_paid_off",
    "charge_off": "total_charge_off",
    "refi": "total_refi",
}


def with_cohort_months(loans: DataFrame) -> DataFrame:
    """Add the application and funding month ends that identify a loan's cohort."""
    month_columns = {
        "app_month": F.last_day("application_date"),
        "funding_month": F.last_day("funding_date"),
    }
    return loans.withColumns(month_columns)


def build_origination_events(loans: DataFrame) -> DataFrame:
    """Build each application's month 1 ledger entry, with measures named after the report columns.

    `total_apr` and `total_fpd_count` are weighted by amount, so dividing their sums by the amount funded
    gives a cohort's average APR and its first payment default rate.
    """
    amount = F.col("loan_amount")
    term = F.col("loan_term")
    truncated_months = integer_divide(term, policy.DAYS_PER_MONTH)
    rounded_months = F.round(term / policy.DAYS_PER_MONTH).cast("long")
    term_months = F.when(labels.is_product(policy.PLUS), truncated_months).otherwise(
        rounded_months
    )
    return with_cohort_months(loans).select(
        *LOAN_COLUMNS,
        F.when(F.isnotnull("funding_date"), 1).alias("trans_month"),
        F.col("applied").cast("long").alias("total_apps"),
        F.col("loan_funded").cast("long").alias("total_loans"),
        amount.cast(MONEY_TOTAL_TYPE).alias("total_amount_funded"),
        F.col("line_amount").cast(MONEY_TOTAL_TYPE).alias("total_line_approved"),
        (F.col("loan_apr") * amount).cast("decimal(38,6)").alias("total_apr"),
        term_months.alias("total_loan_term"),
        F.col("monthly_pmt").alias("total_pmt"),
        F.col("loan_npv").cast(MONEY_TOTAL_TYPE).alias("total_npv"),
        (F.col("fpd") * amount).cast(MONEY_TOTAL_TYPE).alias("total_fpd_count"),
        COPIES,
    )


def _outcome_struct(event_type: str, event_date: Column, trans_month: Column) -> Column:
    return F.struct(
        F.lit(event_type).alias("event_type"),
        event_date.alias("event_date"),
        trans_month.alias("trans_month"),
    )


def build_outcome_events(loans: DataFrame) -> DataFrame:
    """Build each loan's payoff, charge-off and refinance events in a single scan.

    A charge-off suppresses the payoff event but not the refinance event, and is booked two months earlier than
    a payoff on the same date would be.
    """
    paid_off_date = F.col("paid_off_date")
    charge_off_date = F.col("charge_off_date")
    refi_date = F.col("refi_date")
    outcomes = F.array(
        _outcome_struct(
            "payoff",
            F.when(charge_off_date.isNull(), paid_off_date),
            completed_months_between("funding_date", paid_off_date) + 1,
        ),
        _outcome_struct(
            "charge_off",
            charge_off_date,
            completed_months_between("funding_date", charge_off_date) - 1,
        ),
        _outcome_struct(
            "refi", refi_date, calendar_months_between("funding_date", refi_date)
        ),
    )
    return (
        with_cohort_months(loans)
        .filter(F.coalesce(paid_off_date, charge_off_date, refi_date).isNotNull())
        .select("*", F.inline(outcomes))
        .filter(F.isnotnull("event_date"))
        .select("event_type", *LOAN_COLUMNS, "event_date", "trans_month", COPIES)
    )


def build_outcome_entries(loans: DataFrame) -> DataFrame:
    """Build ledger entries from the outcome events, with a 0/1 measure for each event type."""
    flags = {
        measure: flag(F.col("event_type") == event_type)
        for event_type, measure in OUTCOME_MEASURES.items()
    }
    return build_outcome_events(loans).withColumns(flags)
