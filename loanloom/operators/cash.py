"""Vintage cash flows, payback and internal rate of return (IRR), and collection curves."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.dates import calendar_months_between
from loanloom.functions.numbers import array_sum, sum_money, safe_divide

# Transaction types summed into each cash column.
CASH_COLUMNS = {
    "disbursed": (policy.ORIGINATION, policy.ADVANCE),
    "collected": (policy.PAYMENT,),
    "written_off": (policy.WRITE_OFF,),
}

# Bisection iterations for the discount factor; enough for double precision even when the factor is tiny.
BISECTION_STEPS = 128


def compute_cash_flows(applications: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute monthly disbursements, collections, write-offs and cumulative net cash per main-book vintage."""
    vintages = (
        applications.filter(
            labels.in_book(policy.MAIN_BOOK) & labels.is_serviced() & labels.is_funded()
        )
        .filter(F.isnotnull("loan_funded_date"))
        .groupBy(F.col("loan_num").alias("loan_id"))
        .agg(F.last_day(F.min("loan_funded_date")).alias("funding_month"))
    )
    txn_type = F.col("transaction_type")
    cash_types = [name for names in CASH_COLUMNS.values() for name in names]
    monthly_totals = (
        transactions.filter(
            txn_type.isin(cash_types)
            & F.isnotnull("transaction_date")
            & F.isnotnull("amount")
        )
        .groupBy(
            "loan_id",
            F.last_day("transaction_date").alias("month_end"),
            "transaction_type",
        )
        .agg(F.sum("amount").alias("amount"))
    )
    month_index = F.greatest(
        calendar_months_between("funding_month", "month_end"), F.lit(0)
    )
    sums = [
        sum_money(F.when(txn_type.isin(*types), F.col("amount"))).alias(name)
        for name, types in CASH_COLUMNS.items()
    ]
    return (
        monthly_totals.join(vintages, "loan_id")
        .groupBy("funding_month", month_index.alias("month_index"))
        .agg(*sums)
        .withColumn("net_cash", F.col("collected") - F.col("disbursed"))
        .withColumn(
            "cum_net_cash",
            F.sum("net_cash").over(
                Window.partitionBy("funding_month").orderBy("month_index")
            ),
        )
    )


def _solve_irr(flows: Column) -> Column:
    """Solve for the positive IRR of date-ordered cash flows that begin with an outflow.

    Bisects on the discount factor 1 / (1 + rate), which lies between 0 and 1 for any positive rate.
    Periods are counted from the first cash flow so that the leading term cannot underflow.
    """
    first_month = F.get(flows, 0)["month_index"]

    def present_value(factor: Column) -> Column:
        return array_sum(
            F.transform(
                flows,
                lambda flow: flow["cash"]
                * factor ** (flow["month_index"] - first_month),
            )
        )

    def bisect(low: Column, step: Column) -> Column:
        mid = low + F.pow(F.lit(0.5), step)
        return F.when(present_value(mid) <= 0, mid).otherwise(low)

    return (
        safe_divide(
            F.lit(1),
            F.aggregate(
                F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), F.lit(0.0), bisect
            ),
        )
        - 1
    )


def compute_payback_and_irr(cash_flows: DataFrame) -> DataFrame:
    """Compute the payback month and monthly IRR of each vintage in the `compute_cash_flows` output.

    Both are null unless cumulative net cash changes sign exactly once, from negative to positive, which guarantees
    a unique IRR. Each vintage's collected array has at most one cash flow per month.
    """
    month = F.col("month_index")
    cum_net_cash = F.col("cum_net_cash")
    flow = F.struct(month, F.col("net_cash").cast("double").alias("cash"))
    vintages = cash_flows.groupBy("funding_month").agg(
        F.sum("disbursed").alias("total_disbursed"),
        F.sum("collected").alias("total_collected"),
        F.max(F.when(cum_net_cash < 0, month)).alias("last_negative"),
        F.min(F.when(cum_net_cash > 0, month)).alias("first_positive"),
        F.sort_array(F.collect_list(F.when(F.col("net_cash") != 0, flow))).alias(
            "flows"
        ),
    )
    is_net_positive = F.col("total_collected") > F.col("total_disbursed")
    has_paid_back = is_net_positive & (F.col("last_negative") < F.col("first_positive"))
    return vintages.select(
        "funding_month",
        "total_disbursed",
        "total_collected",
        F.when(has_paid_back, F.col("first_positive")).alias("payback_month"),
        F.when(has_paid_back, _solve_irr(F.col("flows"))).alias("monthly_irr"),
    )


def build_collection_curve(installments: DataFrame, report_date: date) -> DataFrame:
    """Compare cumulative paid and scheduled amounts by first due month and installment number."""
    deduplicated = installments.groupBy("loan_id", "installment_number").agg(
        F.min("due_date").alias("due_date"),
        F.zeroifnull(F.max("amount_due")).alias("amount_due"),
        F.zeroifnull(F.max("amount_paid_to_period")).alias("paid"),
    )
    running_window = Window.partitionBy("loan_id").orderBy("installment_number")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    schedule_cols = {
        "first_due_month": F.last_day(F.min("due_date").over(full_window)),
        "scheduled": F.sum("amount_due").over(running_window),
    }
    return (
        deduplicated.withColumns(schedule_cols)
        .filter(F.col("due_date") <= report_date)
        .groupBy("first_due_month", "installment_number")
        .agg(
            F.count("*").alias("loans"),
            sum_money("scheduled").alias("scheduled"),
            sum_money("paid").alias("paid"),
            F.count_if(F.col("paid") < F.col("scheduled")).alias("loans_behind"),
        )
        .withColumn("collection_rate", safe_divide("paid", "scheduled"))
    )
