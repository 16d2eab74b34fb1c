"""Monthly portfolio forecast per product, projected from vintage curves.

1. New customer loans are driven by marketing volume. Letters and purchased leads are extrapolated from their
   recent linear trend and multiplied by their recent conversion rate.
2. Curves estimated from recent activity at each vintage age are applied to every historical and projected vintage,
   giving payoffs, charge-offs, draws, outstanding principal, returning customer loans and refinances.
3. These follow-on loans form new vintages, so fundings are computed iteratively, one month at a time.

The portfolio is first aggregated by product, vintage and month. The projection reads only that history.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.columns import ColumnOrName, as_column
from loanloom.functions.dates import calendar_months_between, month_end_after
from loanloom.functions.numbers import array_sum, divide_if_positive, safe_divide, total
from loanloom.operators.copies import COPIES, weight_by_copies
from loanloom.operators.events import with_cohort_months
from loanloom.operators.joins import salted_join
from loanloom.operators.retention import LOAN_KEY, SUCCESSOR_KEY
from loanloom.operators.vintages import add_exit_columns

# Maps each marketing volume measure to the new loan measure it drives.
CHANNEL_LOAN_MEASURES = {"letters": "mail_loans", "leads_bought": "lead_loans"}

# Loans projected from their trend alone: other new customers, and follow-on loans with no known previous loan.
TRENDED_LOAN_MEASURES = ("other_new_loans", "unlinked_returning", "unlinked_refinance")

# Maps each vintage curve measure to the vintage size measure it is proportional to.
CURVE_BASE_MEASURES = {
    "linked_returning": "loans_funded",
    "linked_refinance": "loans_funded",
    "paid_off": "loans_funded",
    "refinanced": "loans_funded",
    "charged_off": "loans_funded",
    "charged_off_amount": "amount_funded",
    "subsequent_draws": "amount_funded",
    "principal": "amount_funded",
}
VINTAGE_SIZE_MEASURES = ("loans_funded", "amount_funded")

# Maps each forecast metric to the history measures that sum to it.
FORECAST_METRICS = {
    "letters": ("letters",),
    "leads_bought": ("leads_bought",),
    "new_loans": (*CHANNEL_LOAN_MEASURES.values(), "other_new_loans"),
    "returning_loans": ("linked_returning", "unlinked_returning"),
    "refinance_loans": ("linked_refinance", "unlinked_refinance"),
    **{
        name: (name,)
        for name in (*VINTAGE_SIZE_MEASURES, *CURVE_BASE_MEASURES)
        if not name.startswith("linked_")
    },
}


def _aggregate_history(
    rows: DataFrame, vintage: ColumnOrName, month: ColumnOrName, **measures: Column
) -> DataFrame:
    keys = [
        "product",
        as_column(vintage).alias("vintage"),
        as_column(month).alias("month_end"),
    ]
    sums = [F.sum(value).cast("double").alias(name) for name, value in measures.items()]
    totals = rows.groupBy(*keys).agg(*sums)
    return totals.unpivot(
        ["product", "vintage", "month_end"], list(measures), "measure", "value"
    )


def _with_previous_funding_month(
    funded_loans: DataFrame, links: DataFrame
) -> DataFrame:
    """Add the funding month of the borrower's previous loan, or null if it is unlinked or in a later month."""
    funding_months = funded_loans.groupBy(*LOAN_KEY).agg(
        F.min("funding_month").alias("forerunner_month")
    )
    predecessors = (
        salted_join(links, funding_months, LOAN_KEY, "inner")
        .groupBy(*SUCCESSOR_KEY)
        .agg(F.max("forerunner_month"))
        .toDF(*LOAN_KEY, "forerunner_month")
    )
    previous_month = F.col("forerunner_month")
    joined = salted_join(
        funded_loans, predecessors, LOAN_KEY, "left", spread_by=["application_number"]
    )
    return joined.withColumn(
        "forerunner_month",
        F.when(previous_month <= F.col("funding_month"), previous_month),
    )


def _aggregate_fundings_by_source(
    funded_loans: DataFrame, links: DataFrame
) -> DataFrame:
    """Count funded loans by source, attributing linked follow-on loans to the previous loan's vintage."""
    is_refinance = F.col("loan_type") == policy.REFINANCE_LOAN_TYPE
    is_new = ~is_refinance & (F.col("cust_type") == policy.NEW_CUSTOMER)
    is_linked = ~is_new & F.isnotnull("forerunner_month")
    source_measure = (
        F.when(is_new & (F.col("source") == policy.MAIL_SOURCE), "mail_loans")
        .when(is_new & (F.col("source") == policy.LEAD_SOURCE), "lead_loans")
        .when(is_new, "other_new_loans")
        .when(
            is_refinance,
            F.when(is_linked, "linked_refinance").otherwise("unlinked_refinance"),
        )
        .otherwise(
            F.when(is_linked, "linked_returning").otherwise("unlinked_returning")
        )
    )
    vintage = F.when(is_linked, F.col("forerunner_month")).otherwise(
        F.col("funding_month")
    )
    return (
        _with_previous_funding_month(funded_loans, links)
        .withColumns(
            {
                "vintage": vintage,
                "month_end": F.col("funding_month"),
                "measure": source_measure,
            }
        )
        .groupBy("product", "vintage", "month_end", "measure")
        .agg(F.sum(COPIES).cast("double").alias("value"))
    )


def _aggregate_exits(funded_loans: DataFrame) -> DataFrame:
    cause = F.col("exit_cause")
    return _aggregate_history(
        add_exit_columns(funded_loans).filter(cause.isNotNull()),
        "funding_month",
        F.last_day(F.greatest("exit_date", "funding_date")),
        **{
            name: F.when(cause == name, F.col(COPIES))
            for name in ("paid_off", "refinanced", "charged_off")
        },
        charged_off_amount=F.when(
            cause == "charged_off", weight_by_copies("loan_amount")
        ),
    )


def portfolio_history(
    loans: DataFrame,
    links: DataFrame,
    receivables: DataFrame,
    draws: DataFrame,
    mailings: DataFrame,
    lead_master: DataFrame,
) -> DataFrame:
    """Aggregate the `value` of each `measure` by product, vintage and month.

    Marketing measures use their own month as the vintage.
    """
    purchased_leads = (
        lead_master.filter(F.col("purchased") == 1)
        .groupBy("lead_id")
        .agg(
            F.min("lead_created_month").alias("month"),
            F.min("state").alias("state_code"),
        )
        .withColumn("product", labels.product())
    )
    funded_loans = with_cohort_months(loans.filter(F.isnotnull("funding_date")))
    size_measures = {
        "loans_funded": F.col(COPIES),
        "amount_funded": weight_by_copies("loan_amount"),
    }
    aggregates = [
        _aggregate_history(
            funded_loans, "funding_month", "funding_month", **size_measures
        ),
        _aggregate_fundings_by_source(funded_loans, links),
        _aggregate_exits(funded_loans),
        _aggregate_history(
            receivables,
            "funding_month",
            "snapshot_date",
            principal=F.col("total_principal"),
        ),
        _aggregate_history(
            draws,
            "funding_month",
            "draw_month",
            subsequent_draws=F.col("subsequent_draws"),
        ),
        _aggregate_history(
            mailings, "app_month", "app_month", letters=F.col("total_letters")
        ),
        _aggregate_history(purchased_leads, "month", "month", leads_bought=F.lit(1)),
    ]
    return (
        reduce(DataFrame.unionByName, aggregates)
        .dropna()
        .filter(F.col("vintage") <= F.col("month_end"))
    )


def _build_lag_grid(history: DataFrame, report_date: date, lookback: int) -> DataFrame:
    """Pivot the history into a dense grid with one row per product and `lag`.

    Curve measures hold the total across all vintages at an age of `lag` months within the lookback window. All
    other measures hold the value from `lag` months before the report date.
    """
    months_ago = calendar_months_between("month_end", F.lit(report_date))
    measure = F.col("measure")
    is_curve = measure.isin(*CURVE_BASE_MEASURES)
    observed = history.filter((months_ago >= 0) & (~is_curve | (months_ago < lookback)))
    lagged = observed.withColumn(
        "lag",
        F.when(is_curve, calendar_months_between("vintage", "month_end")).otherwise(
            months_ago
        ),
    )
    max_lag = F.greatest(F.max("lag"), F.lit(lookback - 1))
    lag_spine = lagged.groupBy("product").agg(
        F.explode(F.sequence(F.lit(0), max_lag)).alias("lag")
    )
    measures = (
        *CHANNEL_LOAN_MEASURES,
        *CHANNEL_LOAN_MEASURES.values(),
        *TRENDED_LOAN_MEASURES,
        *VINTAGE_SIZE_MEASURES,
        *CURVE_BASE_MEASURES,
    )
    return (
        lagged.unionByName(lag_spine, allowMissingColumns=True)
        .groupBy("product", "lag")
        .agg(
            *(
                total(F.when(measure == name, F.col("value"))).alias(name)
                for name in measures
            )
        )
    )


def _estimate_assumptions(grid: DataFrame, lookback: int) -> DataFrame:
    """Estimate each product's trends, conversion rates, and arrays of vintage sizes (newest first) and curves."""
    exposure_window = (
        Window.partitionBy("product").orderBy("lag").rowsBetween(0, lookback - 1)
    )
    rates = {
        name: F.zeroifnull(divide_if_positive(name, F.sum(size).over(exposure_window)))
        for name, size in CURVE_BASE_MEASURES.items()
    }

    def lookback_value(name: str) -> Column:
        return F.when(F.col("lag") < lookback, F.col(name))

    def lookback_ratio(numerator: str, denominator: str) -> Column:
        return F.zeroifnull(
            divide_if_positive(
                F.sum(lookback_value(numerator)), F.sum(lookback_value(denominator))
            )
        )

    def fit_trend(name: str) -> Column:
        regression_args = (lookback_value(name), -F.col("lag"))
        return F.struct(
            F.regr_intercept(*regression_args).alias("level"),
            F.regr_slope(*regression_args).alias("slope"),
        )

    sorted_by_lag = F.sort_array(
        F.collect_list(F.struct("lag", *VINTAGE_SIZE_MEASURES, *CURVE_BASE_MEASURES))
    )
    return (
        grid.withColumns(rates)
        .groupBy("product")
        .agg(
            *(
                fit_trend(name).alias(name)
                for name in (*CHANNEL_LOAN_MEASURES, *TRENDED_LOAN_MEASURES)
            ),
            *(
                lookback_ratio(loans, volume).alias(f"{volume}_yield")
                for volume, loans in CHANNEL_LOAN_MEASURES.items()
            ),
            lookback_ratio("amount_funded", "loans_funded").alias("average_amount"),
            *(
                sorted_by_lag[name].alias(name)
                for name in (*VINTAGE_SIZE_MEASURES, *CURVE_BASE_MEASURES)
            ),
        )
    )


def _convolve_vintages(vintages: ColumnOrName, curve: ColumnOrName) -> Column:
    """Sum each vintage's size times the curve rate at its age. Vintages must be ordered newest first."""
    return array_sum(F.zip_with(vintages, curve, lambda size, rate: size * rate))


def _project_exogenous_measures(
    months_ahead: Column, volume_factors: dict[str, float]
) -> dict[str, Column]:
    """Project the measures that do not depend on earlier vintages for a future month."""
    projected = {
        name: F.greatest(
            F.col(f"{name}.level") + F.col(f"{name}.slope") * months_ahead, F.lit(0.0)
        )
        for name in (*CHANNEL_LOAN_MEASURES, *TRENDED_LOAN_MEASURES)
    }
    for volume, loans in CHANNEL_LOAN_MEASURES.items():
        projected[volume] *= volume_factors[volume]
        projected[loans] = projected[volume] * F.col(f"{volume}_yield")
    return projected


def forecast_portfolio(
    history: DataFrame,
    report_date: date,
    months: int,
    lookback: int,
    mail_factor: float = 1.0,
    lead_factor: float = 1.0,
) -> DataFrame:
    """Forecast each product's metrics for the months after the report date, using history up to that date.

    `mail_factor` and `lead_factor` scale the projected letters and purchased leads for what-if scenarios.
    """
    if months < 1 or lookback < 2:
        raise ValueError(
            "a forecast needs at least one month ahead and two months to look back on"
        )
    volume_factors = {"letters": mail_factor, "leads_bought": lead_factor}
    follow_on_curve = F.zip_with(
        "linked_returning",
        "linked_refinance",
        lambda returning, refinance: returning + refinance,
    )

    def prepend_next_vintage(vintages: Column, months_ahead: Column) -> Column:
        exogenous = _project_exogenous_measures(months_ahead, volume_factors)
        exogenous_loans = reduce(
            add,
            (
                exogenous[name]
                for name in (*CHANNEL_LOAN_MEASURES.values(), *TRENDED_LOAN_MEASURES)
            ),
        )
        initial_loans = exogenous_loans + _convolve_vintages(
            F.array_prepend(vintages, 0.0), follow_on_curve
        )
        # Same-month follow-on loans can have follow-on loans of their own, so sum them as a geometric series.
        return F.array_prepend(
            vintages,
            F.coalesce(
                divide_if_positive(initial_loans, 1 - follow_on_curve[0]), initial_loans
            ),
        )

    month_offset = F.col("months_ahead")
    horizon = F.sequence(F.lit(1), F.lit(months))
    all_vintages = F.aggregate(
        horizon, F.col("loans_funded").cast("array<double>"), prepend_next_vintage
    )
    future_vintages = F.slice("all_vintages", months - month_offset + 1, month_offset)
    vintages = {
        "loans_funded": F.concat(future_vintages, "loans_funded"),
        "amount_funded": F.concat(
            F.transform(
                future_vintages, lambda loan_count: loan_count * F.col("average_amount")
            ),
            "amount_funded",
        ),
    }
    measures = {
        **_project_exogenous_measures(month_offset, volume_factors),
        **{size: F.col(size)[0] for size in VINTAGE_SIZE_MEASURES},
        **{
            name: _convolve_vintages(size, name)
            for name, size in CURVE_BASE_MEASURES.items()
        },
    }
    return (
        _estimate_assumptions(_build_lag_grid(history, report_date, lookback), lookback)
        .withColumn("all_vintages", all_vintages)
        .withColumn("months_ahead", F.explode(horizon))
        .withColumns(vintages)
        .select(
            "product",
            month_end_after(F.lit(report_date), month_offset).alias("month_end"),
            "months_ahead",
            *(
                reduce(add, map(measures.get, components)).alias(metric)
                for metric, components in FORECAST_METRICS.items()
            ),
        )
    )


def compare_with_actuals(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Join each forecast metric to its actual value and compute the relative error."""
    join_keys = ["product", "month_end", "figure"]
    measure = F.col("measure")
    metric = F.coalesce(
        *(
            F.when(measure.isin(*components), name)
            for name, components in FORECAST_METRICS.items()
        )
    )
    actuals = (
        history.withColumn("figure", metric)
        .groupBy(*join_keys)
        .agg(F.sum("value").alias("actual"))
    )
    return (
        forecast.unpivot(
            ["product", "month_end", "months_ahead"],
            list(FORECAST_METRICS),
            "figure",
            "forecast",
        )
        .join(actuals, join_keys, "left")
        .fillna({"actual": 0.0})
        .withColumn(
            "relative_error",
            safe_divide(F.col("forecast") - F.col("actual"), F.abs("actual")),
        )
    )
