"""Roll rates: loan transitions between delinquency states from one month end to the next."""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import status
from loanloom.functions.dates import is_month_end_pushdown, month_end_after
from loanloom.functions.numbers import array_sum, sum_money, safe_divide, total
from loanloom.operators.snapshots import deduplicate_snapshots, loan_timeline_window

# States are encoded as indices into `STATES` until the final output, to keep strings out of aggregates and windows.
OPEN_STATES = ("current", "dpd30", "dpd60", "dpd90")
STATES = (*OPEN_STATES, "paid_off", "charged_off")
_STATE_INDICES = range(len(STATES))


def _state_index() -> Column:
    days_past_due = F.col("days_past_due")
    open_state = F.least(
        F.greatest(F.ceil(days_past_due / policy.AGING_BUCKET_DAYS), F.lit(0)),
        F.lit(len(OPEN_STATES) - 1),
    )
    return (
        F.when(status.is_active() & days_past_due.isNotNull(), open_state.cast("int"))
        .when(
            status.is_closed_as(*policy.PAID_OFF_SUB_STATUSES), STATES.index("paid_off")
        )
        .when(
            status.is_closed_as(policy.CHARGED_OFF_SUB_STATUS),
            STATES.index("charged_off"),
        )
    )


def _state_name(index_column: str) -> Column:
    return F.get(F.lit(list(STATES)), index_column)


def build_loan_transitions(snapshots: DataFrame, report_date: date) -> DataFrame:
    """Return one row per open loan and `month_end`, with its state and balance at that month end and the next.

    States are indices into `STATES`. If the next state is unknown, `to_state` and `next_balance` are null.
    """
    month_ends = snapshots.filter(
        is_month_end_pushdown("snapshot_date") & (F.col("snapshot_date") <= report_date)
    )
    value_columns = ["from_state", "principal_balance"]
    states = deduplicate_snapshots(
        month_ends.withColumn("from_state", _state_index()), value_columns
    )
    next_date, next_state, next_balance = (
        F.lead(name).over(loan_timeline_window())
        for name in ("snapshot_date", *value_columns)
    )
    has_next_state = (
        next_date == month_end_after("snapshot_date", 1)
    ) & next_state.isNotNull()
    return (
        states.withColumns(
            {
                "to_state": F.when(has_next_state, next_state),
                "next_balance": F.when(has_next_state, next_balance),
            }
        )
        .filter(F.col("from_state") < len(OPEN_STATES))
        .withColumnRenamed("snapshot_date", "month_end")
    )


def count_month_end_transitions(snapshots: DataFrame, report_date: date) -> DataFrame:
    """Count open loans and sum their principal by book, month end, state and next state (null if unknown)."""
    grouped = build_loan_transitions(snapshots, report_date).groupBy(
        "book", "month_end", "from_state", "to_state"
    )
    return grouped.agg(
        F.count("*").alias("loans"), sum_money("principal_balance").alias("principal")
    )


def roll_rate_matrix(transition_counts: DataFrame) -> DataFrame:
    """Compute each observed transition's share of all those with the same book, month end and starting state."""
    from_state_total = F.sum("loans").over(
        Window.partitionBy("book", "month_end", "from_state")
    )
    return (
        transition_counts.filter(F.isnotnull("to_state"))
        .withColumn("roll_rate", safe_divide("loans", from_state_total))
        .withColumns({name: _state_name(name) for name in ("from_state", "to_state")})
    )


def _build_markov_inputs(transition_counts: DataFrame, report_date: date) -> DataFrame:
    """Return one row per book with its loan counts per state on the report date and its 6x6 transition matrix.

    A state with no observed outgoing transitions is treated as absorbing.
    """

    def count_loans_by_state(state_column: str, condition: Column) -> Column:
        counts = [
            total(F.when(condition & (F.col(state_column) == state), F.col("loans")))
            for state in _STATE_INDICES
        ]
        return F.array(*counts).cast("array<double>")

    def normalize_row(counts: Column, from_state: Column) -> Column:
        row_total = array_sum(counts)
        return F.transform(
            counts,
            lambda n, to_state: F.coalesce(
                safe_divide(n, row_total), (from_state == to_state).cast("double")
            ),
        )

    count_matrix = F.array(
        *(
            count_loans_by_state("to_state", F.col("from_state") == state)
            for state in _STATE_INDICES
        )
    )
    initial_counts = count_loans_by_state(
        "from_state", F.col("month_end") == report_date
    )
    book_counts = transition_counts.groupBy("book").agg(
        initial_counts.alias("opening"), count_matrix.alias("moved")
    )
    return book_counts.select(
        "book", "opening", F.transform("moved", normalize_row).alias("chances")
    )


def roll_forward(
    transition_counts: DataFrame, report_date: date, months: int
) -> DataFrame:
    """Project expected loan counts per state by applying each book's historical roll rates to report-date open loans."""

    def append_next_month(acc: Column, _month: Column) -> Column:
        counts = F.element_at(acc, -1)
        probabilities = F.col("chances")
        next_counts = F.transform(
            counts,
            lambda _, j: reduce(
                add, (counts[i] * probabilities[i][j] for i in _STATE_INDICES)
            ),
        )
        return F.concat(acc, F.array(next_counts))

    initial = F.array("opening").cast("array<array<double>>")
    projection = F.aggregate(
        F.array_repeat(F.lit(0), months), initial, append_next_month
    )
    return (
        _build_markov_inputs(transition_counts, report_date)
        .filter(F.array_max("opening") > 0)
        .select("book", F.posexplode(projection).alias("months_ahead", "held"))
        .select(
            "book",
            "months_ahead",
            F.posexplode("held").alias("loan_state", "expected_loans"),
        )
        .withColumn("loan_state", _state_name("loan_state"))
    )
