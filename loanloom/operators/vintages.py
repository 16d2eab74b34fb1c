"""Curves and ratios by vintage, defined as the loans of one product that were funded in the same month.

Loans are aggregated first, so window functions run over monthly or daily totals, never over individual loans.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions import labels
from loanloom.functions.dates import calendar_months_between, month_end_sequence
from loanloom.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide, total
from loanloom.operators import events
from loanloom.operators.copies import COPIES, count_copies, weight_by_copies

VINTAGE_KEY = ["product", "funding_month"]


def _filter_funded_loans(loans: DataFrame, report_date: date) -> DataFrame:
    return events.with_cohort_months(loans.filter(F.col("funding_date") <= report_date))


def _months_on_book(report_date: date) -> Column:
    return calendar_months_between("funding_month", F.lit(report_date))


def compute_outcome_curves(loans: DataFrame, report_date: date) -> DataFrame:
    """Compute cumulative payoffs, charge-offs and refinances by vintage and month on book, up to the report date."""
    outcome_columns = {"payoff": "paid_off", "charge_off": "charge_off", "refi": "refi"}
    month_spine = (
        events.with_cohort_months(loans)
        .filter(F.col("funding_month") <= report_date)
        .groupBy(*VINTAGE_KEY)
        .agg(F.sum(COPIES).alias("loans"))
        .withColumn(
            "month_on_book",
            F.explode(F.sequence(F.lit(1), _months_on_book(report_date) + 1)),
        )
    )
    outcome_counts = (
        events.build_outcome_events(loans)
        .filter(F.col("event_date") <= report_date)
        .groupBy(
            *VINTAGE_KEY, F.greatest("trans_month", F.lit(1)).alias("month_on_book")
        )
        .agg(
            *(
                count_copies(F.col("event_type") == event_type).alias(name)
                for event_type, name in outcome_columns.items()
            )
        )
    )
    cumulative_window = Window.partitionBy(*VINTAGE_KEY).orderBy("month_on_book")
    return (
        month_spine.join(outcome_counts, [*VINTAGE_KEY, "month_on_book"], "left")
        .withColumns(
            {
                f"cum_{name}": F.sum(F.zeroifnull(name)).over(cumulative_window)
                for name in outcome_columns.values()
            }
        )
        .withColumns(
            {
                f"{name}_rate": safe_divide(f"cum_{name}", "loans")
                for name in outcome_columns.values()
            }
        )
        .drop(*outcome_columns.values())
    )


def compute_runoff_curves(loans: DataFrame, receivable_entries: DataFrame) -> DataFrame:
    """Compute each vintage's principal by month on book, relative to the amount funded on loans that have snapshots."""
    funded_amounts = (
        events.with_cohort_months(loans.filter(labels.is_serviced()))
        .groupBy(*VINTAGE_KEY)
        .agg(sum_money(weight_by_copies("loan_amount")).alias("amount_funded"))
    )
    past_due = sum_money("total_30dpd_principal") + sum_money("total_60dpd_principal")
    balances = receivable_entries.groupBy(*VINTAGE_KEY, "trans_month").agg(
        sum_money("total_principal").alias("principal"),
        past_due.alias("past_due_principal"),
    )
    previous_month_window = (
        Window.partitionBy(*VINTAGE_KEY).orderBy("trans_month").rangeBetween(-1, -1)
    )
    return balances.join(funded_amounts, VINTAGE_KEY).select(
        *VINTAGE_KEY,
        "trans_month",
        "amount_funded",
        "principal",
        "past_due_principal",
        safe_divide("principal", "amount_funded").alias("outstanding_share"),
        safe_divide("past_due_principal", "principal").alias("past_due_share"),
        (F.col("principal") - F.sum("principal").over(previous_month_window)).alias(
            "principal_change"
        ),
    )


def compute_unit_economics(originations: DataFrame) -> DataFrame:
    """Compute the funding rate and per-loan averages by month, with subtotals over product, customer type and source."""
    dimensions = ("product", "cust_type", "source")
    measures = {
        "apps": "total_apps",
        "loans": "total_loans",
        "amount_funded": "total_amount_funded",
        "term_months": "total_loan_term",
        "npv": "total_npv",
        "apr_amount": "total_apr",
        "fpd_amount": "total_fpd_count",
    }
    # Pre-aggregate to the finest grain, because the cube replicates each input row once per grouping set.
    pre_aggregated = originations.groupBy("app_month", *dimensions).agg(
        *(
            total(weight_by_copies(measure)).alias(name)
            for name, measure in measures.items()
        )
    )
    return (
        pre_aggregated.cube("app_month", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("subtotal_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .filter(F.col("subtotal_level") < 2 ** len(dimensions))
        .select(
            "app_month",
            "subtotal_level",
            *dimensions,
            "apps",
            "loans",
            "amount_funded",
            safe_divide("loans", "apps").alias("funding_rate"),
            safe_divide("amount_funded", "loans").alias("average_amount"),
            safe_divide("term_months", "loans").alias("average_term_months"),
            safe_divide("npv", "loans").alias("npv_per_loan"),
            safe_divide("apr_amount", "amount_funded").alias("weighted_apr"),
            safe_divide("fpd_amount", "amount_funded").alias("fpd_rate"),
        )
    )


def add_exit_columns(loans: DataFrame) -> DataFrame:
    """Add the date and cause of each loan's earliest outcome. Ties resolve to charge-off first, then refinance."""
    date_columns_by_cause = {
        "charged_off": "charge_off_date",
        "refinanced": "refi_date",
        "paid_off": "paid_off_date",
    }
    exit_date = F.least(*date_columns_by_cause.values())
    exit_cause = F.coalesce(
        *(
            F.when(F.col(date_column) == exit_date, cause)
            for cause, date_column in date_columns_by_cause.items()
        )
    )
    return loans.withColumns({"exit_date": exit_date, "exit_cause": exit_cause})


def _fill_missing_months(
    monthly_counts: DataFrame, count_columns: Sequence[str], report_date: date
) -> DataFrame:
    """Fill each product's missing months with zero counts, up to the report date."""
    next_month_end = F.lead("month_end").over(
        Window.partitionBy("product").orderBy("month_end")
    )
    intervals = monthly_counts.withColumn(
        "quiet_until", F.least(F.add_months(next_month_end, -1), F.lit(report_date))
    )
    months = F.posexplode(month_end_sequence("month_end", "quiet_until")).alias(
        "gap", "month_end"
    )
    filled_counts = [
        F.when(F.col("gap") == 0, F.col(name)).otherwise(0).alias(name)
        for name in count_columns
    ]
    return intervals.select("product", months, *count_columns).select(
        "product", "month_end", *filled_counts
    )


def compute_count_rollforward(loans: DataFrame, report_date: date) -> DataFrame:
    """Compute the monthly loan count roll-forward per product: opening count, fundings, exits and closing count."""
    count_columns = ("funded", "paid_off", "refinanced", "charged_off")
    exit_month = F.last_day(F.greatest("exit_date", "funding_date"))
    movements = F.array(
        F.struct(
            F.col("funding_month").alias("month_end"), F.lit("funded").alias("movement")
        ),
        F.struct(exit_month.alias("month_end"), F.col("exit_cause").alias("movement")),
    )
    monthly_counts = (
        add_exit_columns(_filter_funded_loans(loans, report_date))
        .select("product", COPIES, F.inline(movements))
        .groupBy("product", "month_end")
        .agg(
            *(
                count_copies(F.col("movement") == name).alias(name)
                for name in count_columns
            )
        )
    )
    net_change = (
        F.col("funded") - F.col("paid_off") - F.col("refinanced") - F.col("charged_off")
    )
    closing_count = F.sum(net_change).over(
        Window.partitionBy("product").orderBy("month_end")
    )
    return _fill_missing_months(monthly_counts, count_columns, report_date).select(
        "product",
        "month_end",
        (closing_count - net_change).alias("opening_loans"),
        *count_columns,
        closing_count.alias("closing_loans"),
    )


def compute_survival_curve(loans: DataFrame, report_date: date) -> DataFrame:
    """Compute Kaplan-Meier survival and Aalen-Johansen charge-off incidence by product and customer type.

    Loans that are still open on the report date are right-censored at that date.
    """
    has_exited = F.col("exit_date") <= report_date
    is_charge_off = F.col("exit_cause") == "charged_off"
    duration = F.greatest(
        F.datediff(F.least("exit_date", F.lit(report_date)), "funding_date"), F.lit(0)
    )
    counts_by_duration = (
        add_exit_columns(_filter_funded_loans(loans, report_date))
        .groupBy("product", "cust_type", duration.alias("days_on_book"))
        .agg(
            F.sum(COPIES).alias("at_risk"),
            count_copies(has_exited & is_charge_off).alias("charged_off"),
            count_copies(has_exited & ~is_charge_off).alias("repaid"),
        )
    )
    segment_window = Window.partitionBy("product", "cust_type")
    cumulative_window = segment_window.orderBy("days_on_book")
    exit_count = F.col("charged_off") + F.col("repaid")
    incidence_increment = F.lag("survival", default=1.0).over(
        cumulative_window
    ) * safe_divide("charged_off", "at_risk")
    return (
        counts_by_duration.withColumn(
            "at_risk",
            F.sum("at_risk").over(segment_window.orderBy(F.desc("days_on_book"))),
        )
        .filter(exit_count > 0)
        .withColumn(
            "survival",
            F.product(1 - safe_divide(exit_count, "at_risk")).over(cumulative_window),
        )
        .withColumn("charge_off_incidence", incidence_increment)
        .withColumn(
            "charge_off_incidence",
            F.sum("charge_off_incidence").over(cumulative_window),
        )
    )


def forecast_losses(
    loans: DataFrame, report_date: date, horizon_months: int
) -> DataFrame:
    """Forecast each vintage's charged-off amount at the horizon.

    Adds the observed loss to the loss expected in the remaining months, based on the loss rates of older vintages.
    """
    loss_month = F.greatest(
        calendar_months_between("funding_date", "charge_off_date"), F.lit(0)
    )
    amounts = (
        _filter_funded_loans(loans, report_date)
        .groupBy(
            *VINTAGE_KEY,
            F.when(F.isnotnull("charge_off_date"), loss_month).alias("loss_month"),
        )
        .agg(F.sum(weight_by_copies("loan_amount")).alias("amount"))
    )
    loss_triangle = (
        amounts.withColumn(
            "month", F.explode(F.sequence(F.lit(0), F.lit(horizon_months)))
        )
        .groupBy(
            *VINTAGE_KEY, _months_on_book(report_date).alias("age_months"), "month"
        )
        .agg(
            sum_money("amount").alias("amount_funded"),
            sum_money(
                F.when(F.col("loss_month") == F.col("month"), F.col("amount"))
            ).alias("loss"),
        )
    )
    is_observed = F.col("month") <= F.col("age_months")
    month_window = Window.partitionBy("product", "month")
    pooled_loss, pooled_exposure = (
        F.sum(F.when(is_observed, F.col(name))).over(month_window)
        for name in ("loss", "amount_funded")
    )
    observed_loss = F.sum(F.when(is_observed, F.col("loss"))).cast(MONEY_TOTAL_TYPE)
    future_loss = F.col("amount_funded") * total(F.when(~is_observed, F.col("rate")))
    return (
        loss_triangle.withColumn("rate", safe_divide(pooled_loss, pooled_exposure))
        .groupBy(*VINTAGE_KEY, "age_months", "amount_funded")
        .agg(
            observed_loss.alias("observed_loss"),
            (observed_loss + future_loss).alias("projected_loss"),
        )
    )
