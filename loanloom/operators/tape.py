"""Build the loan tape: one row per funded loan, with its terms, latest status, delinquency history and payments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.dates import calendar_months_between, is_month_end
from loanloom.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from loanloom.operators.snapshots import LOAN, STATUS_COLUMNS

HISTORY_MONTHS = 24
MAX_DELINQUENCY_CODE = 9
NO_DATA_CODE = "-"

TAPE_KEY = ["book", "lms", "loan_num"]
TERM_COLUMNS = (
    "state_code",
    "loan_funded_date",
    "loan_actual_amount",
    "loan_term_in_days",
    "payment_amount",
    "effective_apr",
)


def _get_origination_terms(applications: DataFrame, report_date: date) -> DataFrame:
    funded = applications.filter(
        labels.is_funded() & (F.col("loan_funded_date") <= report_date)
    ).dropna(subset=TAPE_KEY)
    return (
        funded.groupBy(TAPE_KEY)
        .agg(F.min(F.struct("application_number", *TERM_COLUMNS)).alias("first"))
        .select(*TAPE_KEY, "first.*")
    )


def _aggregate_statuses(snapshots: DataFrame, report_date: date) -> DataFrame:
    """Compute each loan's latest snapshot and delinquency history in a single scan.

    Partial aggregation reduces each loan to at most 25 rows before the shuffle.
    """
    months_ago = calendar_months_between("snapshot_date", F.lit(report_date))
    month_index = F.when(
        is_month_end("snapshot_date") & (months_ago < HISTORY_MONTHS), months_ago
    ).alias("slot")
    days_past_due = F.col("newest.days_past_due")
    delinquency_code = F.least(
        F.greatest(F.ceil(days_past_due / policy.AGING_BUCKET_DAYS), F.lit(0)),
        F.lit(MAX_DELINQUENCY_CODE),
    ).cast("string")
    codes_by_month = F.map_from_entries(
        F.collect_list(
            F.when(
                F.isnotnull("slot") & days_past_due.isNotNull(),
                F.struct("slot", delinquency_code),
            )
        )
    )
    history = F.transform(
        F.sequence(F.lit(0), F.lit(HISTORY_MONTHS - 1)),
        lambda month: F.col("marks")[month],
    )
    return (
        snapshots.filter(F.col("snapshot_date") <= report_date)
        .groupBy(*LOAN, month_index)
        .agg(
            F.max(F.struct("snapshot_date", "snapshot_id", *STATUS_COLUMNS)).alias(
                "newest"
            )
        )
        .groupBy(
            "book",
            F.lit(policy.SNAPSHOT_LMS).alias("lms"),
            F.col("loan_id").alias("loan_num"),
        )
        .agg(F.max("newest").alias("newest"), codes_by_month.alias("marks"))
        .select(
            *TAPE_KEY,
            "newest.*",
            F.array_join(history, "", NO_DATA_CODE).alias("delinquency_history")
        )
        .drop("snapshot_id")
    )


def _aggregate_payments(transactions: DataFrame, report_date: date) -> DataFrame:
    transaction_date = F.col("transaction_date")
    amount = F.col("amount")
    return (
        transactions.filter(
            (F.col("transaction_type") == policy.PAYMENT)
            & (transaction_date <= report_date)
        )
        .groupBy(F.col("loan_id").alias("loan_num"))
        .agg(
            F.sum(amount).cast(MONEY_TOTAL_TYPE).alias("total_paid"),
            F.max(F.when(amount > 0, transaction_date)).alias("last_payment_date"),
        )
        .withColumns(
            {"book": F.lit(policy.MAIN_BOOK), "lms": F.lit(policy.SNAPSHOT_LMS)}
        )
    )


def loan_tape(
    applications: DataFrame,
    snapshots: DataFrame,
    transactions: DataFrame,
    report_date: date,
) -> DataFrame:
    """Return one row per loan as of a month end, with the terms of its first funded application.

    `delinquency_history` has one code for each of the last 24 month ends, latest first: the months past due, rounded
    up and capped at 9, or a dash if unknown. `total_paid` is net of reversals. Other fields are null if the loan has
    no matching records.
    """
    return (
        _get_origination_terms(applications, report_date)
        .join(_aggregate_statuses(snapshots, report_date), TAPE_KEY, "left")
        .join(_aggregate_payments(transactions, report_date), TAPE_KEY, "left")
        .fillna({"delinquency_history": NO_DATA_CODE * HISTORY_MONTHS})
    )


def compute_control_totals(tape: DataFrame) -> DataFrame:
    """Compute the loan count and total principal per book, so recipients can validate their copy of the tape."""
    return tape.groupBy("book").agg(
        F.count("*").alias("loans"), sum_money("principal_balance").alias("principal")
    )
