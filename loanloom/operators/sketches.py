"""Approximate aggregations using fixed-size sketches, which are merged before the shuffle and so tolerate skew."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions import ranges, status

# 2^15 registers give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this amount, a double preserves cent precision.
MAX_EXACT_DOUBLE_AMOUNT = 10**13

# Tracking this many reasons limits the count error to 0.2% of the rows, so a 1.75% threshold returns every
# reason with a share of at least 2% and none below 1.5%.
MAX_TRACKED_REASONS = 2000
MIN_FREQUENT_SHARE = 0.0175


def build_monthly_loan_sketches(snapshots: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the distinct active and past-due loans per book and month."""
    loan_id = F.col("loan_id")
    return (
        snapshots.filter(status.is_active())
        .groupBy("book", F.trunc("snapshot_date", "month").alias("month_start"))
        .agg(
            F.max("snapshot_date").alias("last_snapshot_date"),
            F.hll_sketch_agg(loan_id, HLL_LG_CONFIG_K).alias("active_loans"),
            F.hll_sketch_agg(
                F.when(status.is_past_due(), loan_id), HLL_LG_CONFIG_K
            ).alias("past_due_loans"),
        )
    )


def estimate_distinct_loans_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct loan counts per month, per year and over all time by merging the monthly sketches."""
    period_starts = {
        "month": F.col("month_start"),
        "year": F.trunc("month_start", "year"),
        "all": F.lit(None),
    }
    periods = [
        F.struct(
            F.lit(period_type).alias("period_type"),
            start.cast("date").alias("period_start"),
        )
        for period_type, start in period_starts.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("active_loans", "past_due_loans")
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("book", "period_type", "period_start")
        .agg(F.max("last_snapshot_date").alias("last_snapshot_date"), *estimates)
    )


def estimate_balance_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of open principal per book and day, for current and past-due loans.

    The sketch stores doubles. Estimates too large to keep cent precision are joined back to the source to recover
    the exact amount. That scan skips every file that has no balance of this size.
    """
    group_keys = ["book", "snapshot_date", "is_past_due"]
    balance = F.col("principal_balance")
    estimate = F.col("estimate")
    balances = snapshots.filter(
        status.is_active() & balance.isNotNull() & F.isnotnull("days_past_due")
    ).withColumns(
        {"is_past_due": status.is_past_due(), "estimate": balance.cast("double")}
    )
    quantiles = F.percentile_approx(
        estimate, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    large_balances = balances.filter(
        (balance >= MAX_EXACT_DOUBLE_AMOUNT) | (balance <= -MAX_EXACT_DOUBLE_AMOUNT)
    )
    amount = F.coalesce(
        "stored", estimate.try_cast(snapshots.schema["principal_balance"].dataType)
    )
    return (
        balances.groupBy(*group_keys)
        .agg(F.count("*").alias("snapshot_count"), quantiles.alias("quantiles"))
        .select(
            *group_keys,
            "snapshot_count",
            F.posexplode("quantiles").alias("position", "estimate")
        )
        .join(
            large_balances.groupBy(*group_keys, "estimate").agg(
                F.min(balance).alias("stored")
            ),
            [*group_keys, "estimate"],
            "left",
        )
        .groupBy(*group_keys, "snapshot_count")
        .agg(
            *(
                F.max(F.when(F.col("position") == index, amount)).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def find_frequent_reject_reasons(leads: DataFrame, as_of: datetime) -> DataFrame:
    """Find each provider's most frequent reject reasons without shuffling the long tail of one-off error messages."""
    max_results = int(2 / MIN_FREQUENT_SHARE)
    top_reasons = F.call_function(
        "approx_top_k",
        F.col("reject_reason"),
        F.lit(max_results),
        F.lit(MAX_TRACKED_REASONS),
    )
    return (
        leads.filter(ranges.is_current(as_of) & F.isnotnull("reject_reason"))
        .groupBy("lead_provider")
        .agg(top_reasons.alias("top"), F.count("*").alias("provider_rows"))
        .select(
            "lead_provider",
            F.inline("top").alias("reject_reason", "estimated_rows"),
            "provider_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("provider_rows") * MIN_FREQUENT_SHARE)
    )
