"""Loan amortization schedules. Each schedule is computed as an array within the loan's row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import labels
from loanloom.functions.columns import let, scan_states
from loanloom.functions.interest import BALANCE_TYPE, simple_interest
from loanloom.functions.numbers import MONEY_TOTAL_TYPE


def _installment_struct(
    number: Column, day: Column, interest: Column, principal: Column, balance: Column
) -> Column:
    amounts = {"interest": interest, "principal": principal, "balance": balance}
    return F.struct(
        number.alias("payment_number"),
        day.cast("int").alias("day"),
        *(amount.cast(BALANCE_TYPE).alias(name) for name, amount in amounts.items()),
    )


def has_schedule() -> Column:
    """Return whether an application is a funded loan with valid repayment terms."""
    valid_amounts = (
        (F.col("loan_actual_amount") > 0)
        & (F.col("payment_amount") > 0)
        & (F.col("effective_apr") >= 0)
    )
    starts_in_term = F.datediff("first_payment_date", "loan_funded_date").between(
        1, F.col("loan_term_in_days")
    )
    return (
        labels.is_funded()
        & valid_amounts
        & (F.col("loan_number_of_payments") > 0)
        & starts_in_term
    )


def build_installment_array() -> Column:
    """Build a loan's installments at its `effective_apr`, each with its `day` after funding and remaining `balance`.

    Due dates are evenly spaced from the first payment to maturity. Each payment covers the interest accrued since the
    previous one. The rest repays principal, clamped between zero and the balance. The final payment clears the balance.
    """
    count = F.col("loan_number_of_payments")
    term = F.col("loan_term_in_days")
    amount = F.col("loan_actual_amount")
    first_day = F.datediff("first_payment_date", "loan_funded_date")
    zero = F.lit(0)

    def next_installment(prev: Column, number: Column) -> Column:
        numerator = (number - 1).cast("long") * (term - first_day)
        day = first_day + F.call_function(
            "div", numerator, F.greatest(count - 1, F.lit(1))
        )
        balance = prev["balance"]

        def apply_payment(interest: Column) -> Column:
            regular_principal = F.least(
                F.greatest(F.col("payment_amount") - interest, zero), balance
            )
            principal = F.when(number == count, balance).otherwise(regular_principal)
            return _installment_struct(
                number, day, interest, principal, balance - principal
            )

        return let(
            simple_interest(balance, F.col("effective_apr"), day - prev["day"]),
            apply_payment,
        )

    states = scan_states(
        F.sequence(F.lit(1), count),
        _installment_struct(zero, zero, zero, zero, amount),
        next_installment,
    )
    return F.slice(states, 2, count)


def scheduled_balance(schedule: Column, as_of_date: Column) -> Column:
    """Return the balance of a `build_installment_array` schedule after all payments due by `as_of_date`."""
    due_payments = F.filter(
        schedule,
        lambda payment: payment["day"] <= F.datediff(as_of_date, "loan_funded_date"),
    )
    return F.coalesce(F.array_min(due_payments["balance"]), F.col("loan_actual_amount"))


def build_amortization_schedules(applications: DataFrame) -> DataFrame:
    """Return one row per installment for every loan that has a schedule."""
    return (
        applications.filter(has_schedule())
        .select(
            "application_number",
            "loan_funded_date",
            F.inline(build_installment_array()),
        )
        .withColumn("payment", F.col("interest") + F.col("principal"))
        .select(
            "application_number",
            "payment_number",
            F.date_add("loan_funded_date", "day").alias("due_date"),
            *(
                F.col(name).cast(MONEY_TOTAL_TYPE)
                for name in ("payment", "interest", "principal", "balance")
            ),
        )
    )
