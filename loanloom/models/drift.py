"""Measure feature drift between a model's training period and each later vintage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.joins import salted_join
from loanloom.operators.running import BLOCK_COLUMN, with_running_aggregates

CATEGORICAL_FEATURES = (
    "state_code",
    "previous_customer",
    "customer_type",
    "latest_campaign",
    "refinance_loan_flag",
)
NUMERIC_FEATURES = (
    "loan_actual_amount",
    "loan_approved_amount",
    "payment_amount",
    "loan_term_in_days",
    "effective_apr",
    "loan_expected_npv_initial",
)
NUM_QUANTILE_BINS = 10

# Additive smoothing for each bin's loan count, so that the logarithm stays finite for empty bins.
SMOOTHING = 0.5


def count_feature_values(loans: DataFrame, train_before: date) -> DataFrame:
    """Count loans by feature, value (`category` or `number`) and `funding_month`, which is null for the baseline."""

    def feature_struct(name: str, category: Column, number: Column) -> Column:
        fields = category.cast("string").alias("category"), number.cast(
            "decimal(20,4)"
        ).alias("number")
        return F.struct(F.lit(name).alias("input_name"), *fields)

    funded_date = F.col("loan_funded_date")
    null = F.lit(None)
    features = [
        feature_struct(name, F.col(name), null) for name in CATEGORICAL_FEATURES
    ]
    features += [feature_struct(name, null, F.col(name)) for name in NUMERIC_FEATURES]
    month = F.when(funded_date >= train_before, F.last_day(funded_date)).alias(
        "funding_month"
    )
    unpivoted = loans.filter(funded_date.isNotNull()).select(
        month, F.inline(F.array(*features))
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("loans"))


def _compute_bin_edges(counts: DataFrame) -> DataFrame:
    """Compute the exact baseline deciles of each numeric feature. Values are sorted in blocks about 1% wide."""
    number = F.col("number")
    baseline = counts.filter(F.isnull("funding_month") & number.isNotNull()).select(
        "input_name", number, "loans"
    )
    with_blocks = baseline.withColumn(BLOCK_COLUMN, F.floor(F.asinh(number) * 100))
    totals = baseline.groupBy("input_name").agg(F.sum("loans").alias("total"))
    return (
        with_running_aggregates(with_blocks, ["input_name"], ["number"], "loans", F.sum)
        .join(F.broadcast(totals), "input_name")
        .groupBy("input_name")
        .agg(
            F.array(
                *(
                    F.min(
                        F.when(
                            F.col("running_loans") * NUM_QUANTILE_BINS
                            >= F.col("total") * decile,
                            number,
                        )
                    )
                    for decile in range(1, NUM_QUANTILE_BINS)
                )
            ).alias("edges")
        )
    )


def count_by_bin(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_feature_values` by `bin`: a category, a zero-based decile index, or missing."""
    decile = F.size(
        F.filter(F.coalesce("edges", F.array()), lambda edge: edge < F.col("number"))
    )
    bin_value = F.when(F.isnotnull("number"), decile.cast("string")).otherwise(
        F.col("category")
    )
    # Safe to broadcast: the edges have one row per numeric feature.
    with_edges = counts.join(
        F.broadcast(_compute_bin_edges(counts)), "input_name", "left"
    )
    bin_label = F.coalesce(F.concat(F.lit("="), bin_value), F.lit("missing")).alias(
        "bin"
    )
    return with_edges.groupBy("funding_month", "input_name", bin_label).agg(
        F.sum("loans").alias("loans")
    )


def compute_psi(bin_counts: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and later month, over bins non-empty on either side.

    For smoothed month and baseline counts m and b with totals M and B, PSI = sum(m ln(m/b)) / M - sum(b ln(m/b)) / B.
    Both sums are first computed from the baseline as if the month had no loans, then corrected for the bins present in
    that month. This avoids cross joining months with all baseline bins, however many campaigns there are.
    """

    def psi_terms(loans: Column, baseline_loans: Column) -> tuple[Column, Column]:
        log_ratio = F.log((loans + SMOOTHING) / (baseline_loans + SMOOTHING))
        return (loans + SMOOTHING) * log_ratio, (baseline_loans + SMOOTHING) * log_ratio

    is_baseline = F.isnull("funding_month")
    baseline_count = F.col("baseline_loans")
    baseline = bin_counts.filter(is_baseline).select(
        "input_name", "bin", F.col("loans").alias("baseline_loans")
    )
    monthly = salted_join(
        bin_counts.filter(~is_baseline), baseline, ["input_name", "bin"], "left"
    )
    empty_terms = psi_terms(F.lit(0), baseline_count)
    terms = psi_terms(F.col("loans"), F.zeroifnull(baseline_count))
    sum_cols = ("month_sum", "baseline_sum")
    corrections = {
        name: actual - F.zeroifnull(empty)
        for name, actual, empty in zip(sum_cols, terms, empty_terms)
    }
    contributions = baseline.withColumns(
        {**dict(zip(sum_cols, empty_terms)), "bin_count": F.lit(1)}
    ).unionByName(
        monthly.withColumns(
            {
                **corrections,
                "bin_count": baseline_count.isNull().cast("int"),
                "baseline_loans": F.lit(0),
            }
        ),
        allowMissingColumns=True,
    )
    additive_cols = ("baseline_loans", "bin_count", *sum_cols)
    feature_window = Window.partitionBy("input_name")
    smoothing = F.col("bin_count") * SMOOTHING
    psi = F.col("month_sum") / (F.col("loans") + smoothing) - F.col("baseline_sum") / (
        baseline_count + smoothing
    )
    return (
        contributions.groupBy("funding_month", "input_name")
        .agg(*(F.sum(name).alias(name) for name in ("loans", *additive_cols)))
        .withColumns(
            {
                name: F.col(name)
                + F.max(F.when(is_baseline, F.col(name))).over(feature_window)
                for name in additive_cols
            }
        )
        .filter(~is_baseline & baseline_count.isNotNull())
        .select(
            "funding_month",
            "input_name",
            "baseline_loans",
            "loans",
            "bin_count",
            psi.alias("stability_index"),
        )
    )
