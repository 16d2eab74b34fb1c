"""Prepayment speeds of installment loans, measured against their contractual amortization schedules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.columns import let
from loanloom.functions.dates import month_end_after
from loanloom.functions.numbers import sum_money, prorate, safe_divide
from loanloom.operators import amortization
from loanloom.operators.roll_rates import STATES
from loanloom.operators.snapshots import LOAN

_LOAN_TERM_COLUMNS = (
    *(
        "loan_funded_date",
        "first_payment_date",
        "loan_term_in_days",
        "loan_number_of_payments",
    ),
    *("loan_actual_amount", "payment_amount", "effective_apr"),
)


def get_scheduled_loans(applications: DataFrame) -> DataFrame:
    """Return the terms of each serviced installment loan, taken from its first application that has a schedule."""
    is_credit_line = (
        labels.in_book(policy.MAIN_BOOK) & F.col("state_code").isin(*policy.LOC_STATES)
    ).eqNullSafe(True)
    return (
        applications.filter(
            amortization.has_schedule() & labels.is_serviced() & ~is_credit_line
        )
        .groupBy(F.col("loan_num").alias("loan_id"), "book")
        .agg(
            *(
                F.min_by(name, "application_number").alias(name)
                for name in _LOAN_TERM_COLUMNS
            )
        )
    )


def compute_loan_prepayments(loans: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the `prepaid` principal for each month in which a loan started current and was not charged off.

    The `expected` balance is the opening balance, reduced in proportion to the scheduled balance. Each loan has few
    months, so they are collected into one row before the join. Its schedule is then computed once and never shuffled.
    """
    opening_balance = F.col("principal_balance")
    closing_balance = F.col("next_balance")
    is_performing = (F.col("from_state") == STATES.index("current")) & (
        F.col("to_state") != STATES.index("charged_off")
    )
    histories = (
        transitions.filter(
            is_performing & (opening_balance > 0) & closing_balance.isNotNull()
        )
        .groupBy(*LOAN)
        .agg(
            F.collect_list(
                F.struct("month_end", opening_balance, closing_balance)
            ).alias("months")
        )
    )

    def with_scheduled_balances(schedule: Column, month: Column) -> Column:
        month_ends = month["month_end"], month_end_after(month["month_end"], 1)
        scheduled = F.array(
            *(amortization.scheduled_balance(schedule, day) for day in month_ends)
        )
        return month.withField("month_end", month_ends[1]).withField(
            "scheduled", scheduled
        )

    months = let(
        amortization.build_installment_array(),
        lambda schedule: F.transform(
            "months", lambda month: with_scheduled_balances(schedule, month)
        ),
    )
    scheduled = F.col("scheduled")
    expected = F.col("expected")
    return (
        histories.join(loans, list(LOAN))
        .select(
            *LOAN,
            F.last_day("loan_funded_date").alias("funding_month"),
            F.inline(months)
        )
        .filter(scheduled[0] > 0)
        .withColumn("expected", prorate(opening_balance, scheduled[1], scheduled[0]))
        .withColumn(
            "prepaid",
            F.least(F.greatest(expected - closing_balance, F.lit(0)), expected),
        )
    )


def compute_prepayment_speeds(prepayments: DataFrame) -> DataFrame:
    """Compute the monthly (SMM) and annualized (CPR) prepayment rates per book, vintage and month."""
    return (
        prepayments.groupBy("book", "funding_month", "month_end")
        .agg(
            F.count("*").alias("loans"),
            sum_money("expected").alias("expected_principal"),
            sum_money("prepaid").alias("prepaid_principal"),
        )
        .withColumn(
            "monthly_rate", safe_divide("prepaid_principal", "expected_principal")
        )
        .withColumn("annual_rate", 1 - (1 - F.col("monthly_rate")) ** 12)
    )
