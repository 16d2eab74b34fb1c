"""Deduplicate the snapshot archive to one row per loan and day, and derive loan histories from it.

The archive can be heavily skewed toward a single account, so raw rows are never sorted directly. They are first
aggregated by day, which starts before the shuffle and leaves each loan with at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.functions import status
from loanloom.functions.numbers import flag, sum_money

# `loan_id` comes first because Spark sorts fastest when the leading key has high cardinality.
LOAN = ("loan_id", "book")

STATUS_COLUMNS = (
    "loan_status_id",
    "loan_sub_status_id",
    "days_past_due",
    "principal_balance",
)
CARRY_FORWARD_DAYS = 30


def loan_timeline_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by snapshot date."""
    return Window.partitionBy(*LOAN).orderBy("snapshot_date")


def deduplicate_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per loan and day, taking `columns` from the latest correction (highest `snapshot_id`)."""
    # Separate numeric aggregates allow hash aggregation, whereas a single struct aggregate would force a sort.
    latest_values = [F.max_by(name, "snapshot_id").alias(name) for name in columns]
    return snapshots.groupBy(*LOAN, "snapshot_date").agg(*latest_values)


def build_deduplicated_timelines(
    snapshots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate snapshots and add `next_date`, leaving rows partitioned and sorted for `loan_timeline_window`."""
    return deduplicate_snapshots(snapshots, columns).withColumn(
        "next_date", F.lead("snapshot_date").over(loan_timeline_window())
    )


def get_latest_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each loan's latest snapshot, by date and then `snapshot_id`. Can be reapplied to its own output."""
    latest = F.max(F.struct("snapshot_date", "snapshot_id", *columns))
    return (
        snapshots.groupBy(*LOAN).agg(latest.alias("newest")).select(*LOAN, "newest.*")
    )


def assign_run_number(is_run_start: Column) -> Column:
    """Number each loan's runs of consecutive snapshots using a running count of `is_run_start`."""
    return F.sum(flag(is_run_start)).over(
        loan_timeline_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def build_status_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each loan's status and sub-status. The latest period has a null `valid_to`."""
    status_columns = ["loan_status_id", "loan_sub_status_id"]
    same_status, same_sub_status = (
        F.col(name).eqNullSafe(F.lag(name).over(loan_timeline_window()))
        for name in status_columns
    )
    return (
        build_deduplicated_timelines(snapshots, [*status_columns, "days_past_due"])
        .withColumn("is_change", ~(same_status & same_sub_status))
        .withColumn("period", assign_run_number(F.col("is_change")))
        .groupBy("book", "loan_id", "period")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
            F.max("loan_status_id").alias("loan_status_id"),
            F.max("loan_sub_status_id").alias("loan_sub_status_id"),
            F.count("*").alias("snapshot_count"),
            F.max("days_past_due").alias("max_days_past_due"),
        )
        .drop("period")
    )


def compute_daily_balance(snapshots: DataFrame) -> DataFrame:
    """Compute open loans and principal per book and day, forward-filling each snapshot for up to 30 missing days.

    Snapshots are aggregated by validity interval first, so only the aggregates are exploded into daily rows.
    """
    max_snapshot_date = snapshots.agg(F.max("snapshot_date")).scalar()
    valid_through = F.least(
        F.date_sub("next_date", 1), F.date_add("snapshot_date", CARRY_FORWARD_DAYS)
    )
    # Packing the metrics into a struct shuffles one `snapshot_id` for all of them, and just a null for inactive loans.
    metrics = F.when(
        status.is_active(),
        F.struct(status.is_past_due().alias("is_past_due"), "principal_balance"),
    )
    principal = F.col("figures.principal_balance")
    interval_totals = (
        build_deduplicated_timelines(
            snapshots.withColumn("figures", metrics), ["figures"]
        )
        .withColumn("stands_until", valid_through)
        .filter(F.isnotnull("figures"))
        .groupBy("book", "snapshot_date", "stands_until")
        .agg(
            F.count("*").alias("open_loans"),
            F.sum(principal).alias("principal"),
            F.sum(F.when(F.col("figures.is_past_due"), principal)).alias(
                "past_due_principal"
            ),
        )
    )
    return (
        interval_totals.withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(0), F.datediff("stands_until", "snapshot_date"))
            ),
        )
        .withColumn("balance_date", F.date_add("snapshot_date", "offset"))
        .filter(F.col("balance_date") <= max_snapshot_date)
        .groupBy("book", "balance_date")
        .agg(
            F.sum("open_loans").alias("open_loans"),
            sum_money("principal").alias("principal"),
            sum_money("past_due_principal").alias("past_due_principal"),
        )
    )
