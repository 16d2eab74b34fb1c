"""Operators for the second loan book, whose outcomes are derived from status snapshots instead of milestone dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, status
from loanloom.functions.dates import completed_months_between
from loanloom.functions.numbers import flag, sum_money, safe_divide, integer_divide
from loanloom.operators.business_calendar import is_seasoned
from loanloom.operators.copies import COPIES, collapse_duplicates, multiply_copies
from loanloom.operators.events import with_cohort_months
from loanloom.operators.joins import salted_join

# Placeholder loan number shared by all unapproved applications in this book.
UNAPPROVED_LOAN_NUM = 0


def snapshot_outcomes(snapshots: DataFrame, report_date: date) -> DataFrame:
    """Return payoff, charge-off and rescission flags for each snapshot on the report date."""
    is_repaid = status.is_closed_as(*policy.PAID_OFF_SUB_STATUSES) & (
        F.col("principal_balance") <= 0
    )
    is_disbursed = F.col("loan_status_id").isin(
        policy.ACTIVE_STATUS, policy.CLOSED_STATUS
    )
    is_report_snapshot = labels.in_book(policy.SECOND_BOOK) & (
        F.col("snapshot_date") == report_date
    )
    return snapshots.filter(is_report_snapshot).select(
        "loan_id",
        flag(is_repaid).alias("paid_off"),
        flag(is_disbursed & (F.col("days_past_due") >= policy.CHARGE_OFF_DAYS)).alias(
            "charge_off"
        ),
        flag(status.is_closed_as(policy.RESCINDED_SUB_STATUS)).alias("rescission"),
    )


def _sum_payments_through_cure_period(installments: DataFrame) -> DataFrame:
    """Return the amount paid by the end of the cure period for each loan that has a first installment."""
    installment_number = F.col("installment_number")
    schedule = installments.withColumnRenamed("loan_id", "loan_num")
    first_installments = collapse_duplicates(
        schedule.filter(installment_number == 1).select("loan_num"),
        "first_installments",
    )
    cure_installments = schedule.filter(
        installment_number == policy.CURE_INSTALLMENT
    ).select("loan_num", "amount_paid_to_period")
    return salted_join(
        collapse_duplicates(cure_installments, "cure_installments"),
        first_installments,
        ["loan_num"],
        "inner",
    )


def _prefilter_by_decision_day(snapshot_keys: DataFrame, loans: DataFrame) -> DataFrame:
    """Filter snapshot keys to the range of loan numbers evaluated on each date, without shuffling the keys.

    Loan numbers are sequential, so the filter is highly selective. The ranges have one row per date, which keeps
    them small enough to broadcast.
    """
    loan_ranges = loans.groupBy("snapshot_date").agg(
        F.min("loan_num").alias("least"), F.max("loan_num").alias("greatest")
    )
    in_range = F.col("loan_num").between(F.col("least"), F.col("greatest"))
    return (
        snapshot_keys.join(F.broadcast(loan_ranges), "snapshot_date")
        .filter(in_range)
        .select(*snapshot_keys.columns)
    )


def compute_first_payment_default_90(
    applications: DataFrame,
    snapshots: DataFrame,
    installments: DataFrame,
    calendar: DataFrame,
    today: date,
) -> DataFrame:
    """Flag whether each loan's first payment was still unpaid 90 days after its due date (FPD90).

    A loan is only evaluated if it has a snapshot on that date and installments 1 and 4. `copies` counts the
    combinations of those matching rows.
    """
    in_book = labels.in_book(policy.SECOND_BOOK)
    loans = applications.filter(
        in_book & (F.col("loan_num") > UNAPPROVED_LOAN_NUM)
    ).select(
        "application_number",
        "loan_num",
        "payment_amount",
        F.date_add("first_payment_date", policy.CURE_DAYS).alias("snapshot_date"),
        (is_seasoned(calendar, today) & (F.col("first_payment_default") == 0)).alias(
            "paid_on_time"
        ),
    )
    join_keys = ["loan_num", "snapshot_date"]
    snapshot_keys = (
        snapshots.filter(in_book).select("loan_id", "snapshot_date").toDF(*join_keys)
    )
    snapshot_counts = collapse_duplicates(
        _prefilter_by_decision_day(snapshot_keys, loans), "snapshots"
    )
    matched_snapshots = snapshot_counts.join(
        loans.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    loans_with_snapshots = salted_join(loans, matched_snapshots, join_keys, "inner")
    loans_with_payments = loans_with_snapshots.join(
        _sum_payments_through_cure_period(installments), "loan_num"
    )
    is_paid = F.col("paid_on_time") | (
        F.col("amount_paid_to_period") >= F.col("payment_amount")
    )
    weighted_loans = multiply_copies(
        loans_with_payments, "snapshots", "first_installments", "cure_installments"
    )
    return weighted_loans.select(
        "application_number", "loan_num", (1 - flag(is_paid)).alias("fpd_90"), COPIES
    )


def loan_base(
    eligible_applications: DataFrame, fpd_flags: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Join each eligible application to its FPD90 flag and loan outcome; `copies` counts duplicate rows.

    A loan that is rescinded, or has no snapshot on the report date, counts as unfunded, though it can
    still have defaulted or been charged off.
    """
    loan_fpd_flags = fpd_flags.groupBy("loan_num", "fpd_90").agg(
        F.sum(COPIES).alias("verdicts")
    )
    loan_outcomes = collapse_duplicates(
        outcomes.withColumnRenamed("loan_id", "loan_num"), "outcomes"
    )
    joined = salted_join(
        eligible_applications,
        loan_fpd_flags.join(loan_outcomes, "loan_num", "full"),
        ["loan_num"],
        "left",
        spread_by=["application_number"],
        placeholder=F.col("loan_num") == UNAPPROVED_LOAN_NUM,
    )
    is_funded = labels.is_funded()
    is_not_rescinded = F.col("rescission") == 0
    counts_as_funded = is_funded & is_not_rescinded
    return multiply_copies(joined, COPIES, "verdicts", "outcomes").select(
        "application_number",
        "loan_num",
        "application_date",
        labels.customer_tier().alias("cust_type"),
        labels.state_group(policy.SECOND_BOOK_ITEMIZED_STATES).alias("state_adj"),
        F.col("channel").alias("source"),
        "applied",
        F.when(is_not_rescinded, F.col("loan_funded"))
        .otherwise(0)
        .alias("loan_funded"),
        F.when(counts_as_funded, F.col("loan_funded_date")).alias("funding_date"),
        F.when(counts_as_funded, F.col("loan_paid_off_date")).alias("paid_off_date"),
        F.when(is_funded, F.col("fpd_90")).alias("fpd"),
        F.when(counts_as_funded & (F.col("paid_off") == 1), 1).alias("paid_off"),
        F.when(is_funded & (F.col("charge_off") == 1), 1).alias("charge_off"),
        F.when(counts_as_funded, F.col("loan_actual_amount"))
        .otherwise(0)
        .alias("loan_amount"),
        F.when(counts_as_funded, F.col("effective_apr"))
        .otherwise(0)
        .cast("decimal(9,4)")
        .alias("loan_apr"),
        F.when(counts_as_funded, F.col("loan_term_in_days"))
        .otherwise(0)
        .alias("loan_term"),
        COPIES,
    )


def ledger_branches(loans: DataFrame) -> list[DataFrame]:
    """Return the book's originations and outcomes as separate inputs to the ledger.

    Snapshots do not record the charge-off date, so charge-offs have no month on book.
    """
    cohorts = with_cohort_months(loans).withColumn("product", F.lit(policy.CORE))
    amount = F.col("loan_amount")
    is_payoff = F.isnull("charge_off")
    originations = cohorts.withColumns(
        {
            "trans_month": F.when(F.isnotnull("funding_date"), 1),
            "total_apps": F.col("applied"),
            "total_loans": F.col("loan_funded"),
            "total_amount_funded": amount,
            "total_apr": F.col("loan_apr") * amount,
            "total_loan_term": integer_divide("loan_term", policy.DAYS_PER_MONTH),
            "total_fpd_count": F.col("fpd") * amount,
        }
    )
    outcomes = cohorts.filter(
        F.isnotnull("paid_off") | F.isnotnull("charge_off")
    ).withColumns(
        {
            "trans_month": F.when(
                is_payoff, completed_months_between("funding_date", "paid_off_date") + 1
            ),
            "total_paid_off": flag(is_payoff),
            "total_charge_off": flag(~is_payoff),
        }
    )
    return [originations, outcomes]


def first_payment_cure_rates(
    applications: DataFrame, fpd_flags: DataFrame
) -> DataFrame:
    """Compute the cure rate of first payment defaults by first payment month and channel."""
    missed_first_payment = (F.col("first_payment_default") == 1) & F.isnotnull(
        "first_payment_date"
    )
    defaults = applications.filter(
        labels.in_book(policy.SECOND_BOOK) & labels.is_funded() & missed_first_payment
    )
    max_fpd_flags = fpd_flags.groupBy("application_number").agg(
        F.max("fpd_90").alias("verdict")
    )
    fpd_flag = F.col("verdict")
    return (
        defaults.join(max_fpd_flags, "application_number", "left")
        .groupBy(
            F.last_day("first_payment_date").alias("first_payment_month"), "channel"
        )
        .agg(
            F.count("*").alias("defaults"),
            F.count_if(fpd_flag == 0).alias("cured"),
            F.count_if(fpd_flag == 1).alias("still_defaulted"),
            F.count_if(fpd_flag.isNull()).alias("undecided"),
            sum_money(F.when(fpd_flag == 1, F.col("loan_actual_amount"))).alias(
                "still_defaulted_amount"
            ),
        )
        .withColumn(
            "cure_rate", safe_divide("cured", F.col("cured") + F.col("still_defaulted"))
        )
    )
