"""Estimate the allowance for expected charge-offs by projecting open principal with the past year's roll rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_end_sequence
from loanloom.functions.numbers import array_sum, sum_money, safe_divide
from loanloom.operators.roll_rates import OPEN_STATES, STATES

_OPEN_STATE_INDICES = range(len(OPEN_STATES))
_CHARGED_OFF_INDEX = STATES.index("charged_off")


def aggregate_principal_transitions(loan_transitions: DataFrame) -> DataFrame:
    """Sum the open `balance` and the amount `carried` to the next month by book, month end and state transition.

    Null and negative balances count as 0. Each loan carries the smaller of its two balances, which excludes new draws.
    """
    balance, next_balance = (
        F.greatest(name, F.lit(0)) for name in ("principal_balance", "next_balance")
    )
    return loan_transitions.groupBy("book", "month_end", "from_state", "to_state").agg(
        F.sum(balance).alias("balance"),
        F.sum(F.least(balance, next_balance)).alias("carried"),
    )


def _dot_product(left: Column, right: Column) -> Column:
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))


def _cumulative_loss_rates(transition_matrix: Column, horizon_months: int) -> Column:
    """Return the share of each open state's principal that is charged off within `horizon_months`.

    Each row of `transition_matrix` holds the roll rates to the open states and then to charge-off, whose loss rate
    is 1.
    """

    def extend_horizon(loss_rates: Column, _month: Column) -> Column:
        return F.transform(
            transition_matrix,
            lambda row: _dot_product(row, F.array_append(loss_rates, 1.0)),
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), horizon_months),
        F.lit([0.0] * len(_OPEN_STATE_INDICES)),
        extend_horizon,
    )


def compute_allowance_rollforward(
    transitions: DataFrame, report_date: date, history_months: int, horizon_months: int
) -> DataFrame:
    """Compute each book's allowance and provision at every month end from its first through `report_date`.

    A month's roll rates use the transitions that ended in that month or the previous `history_months` - 1, so later
    data never changes its row. Only `transitions`, a few dozen rows per month, is exploded across the later months.
    """
    age = F.col("age")
    from_state = F.col("from_state")
    to_state = F.col("to_state")

    def sum_if(name: str, condition: Column) -> Column:
        return sum_money(F.when(condition, F.col(name)))

    def roll_rates_from(state: int) -> Column:
        is_observed = (
            age.between(1, history_months)
            & (from_state == state)
            & to_state.isNotNull()
        )
        carried = (
            sum_if("carried", is_observed & (to_state == target))
            for target in (*_OPEN_STATE_INDICES, _CHARGED_OFF_INDEX)
        )
        return F.array(
            *(safe_divide(amount, sum_if("balance", is_observed)) for amount in carried)
        )

    report_months = F.posexplode(
        month_end_sequence("month_end", F.lit(report_date))
    ).alias("age", "month_end")
    allowance = _dot_product(
        F.col("by_state").cast("array<double>"),
        _cumulative_loss_rates(F.col("rates"), horizon_months),
    )
    prev_allowance = F.lag("allowance", 1, 0.0).over(
        Window.partitionBy("book").orderBy("month_end")
    )
    return (
        transitions.select(*transitions.drop("month_end").columns, report_months)
        .groupBy("book", "month_end")
        .agg(
            sum_if("balance", age == 0).alias("open_principal"),
            sum_if("carried", (age == 1) & (to_state == _CHARGED_OFF_INDEX)).alias(
                "charged_off_principal"
            ),
            F.array(
                *(
                    sum_if("balance", (age == 0) & (from_state == state))
                    for state in _OPEN_STATE_INDICES
                )
            ).alias("by_state"),
            F.array(*map(roll_rates_from, _OPEN_STATE_INDICES)).alias("rates"),
        )
        .select(
            "book",
            "month_end",
            "open_principal",
            allowance.alias("allowance"),
            "charged_off_principal",
        )
        .withColumn(
            "provision",
            F.col("allowance")
            - prev_allowance
            + F.col("charged_off_principal").cast("double"),
        )
    )
