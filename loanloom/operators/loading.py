"""Data cleaning and change detection for the tables maintained by the load jobs."""

from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import ranges
from loanloom.functions.numbers import sum_money, total
from loanloom.operators.snapshots import LOAN, STATUS_COLUMNS, deduplicate_snapshots

REQUIRED_SNAPSHOT_COLUMNS = (
    "days_past_due",
    "principal_balance",
    "loan_sub_status_id",
    "loan_status_text",
)
LEAD_STATE_COLUMNS = ("lead_status", "purchase_decision", "purchase_price")

# Sized so that a task can aggregate and sort its snapshots in about 300 MB.
SNAPSHOTS_PER_TASK = 500_000


def snapshot_quarantine_reason() -> Column:
    """Return the first validation failure for a snapshot, or null if it is valid."""
    null_checks = [
        F.when(F.isnull(name), f"null_{name}") for name in REQUIRED_SNAPSHOT_COLUMNS
    ]
    return F.coalesce(
        *null_checks,
        F.when(~F.col("loan_status_text").isin(*policy.STATUS_TEXTS), "unknown_status"),
    )


def get_quarantined_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the distinct invalid snapshots with their `quarantine_reason`."""
    return (
        snapshots.filter(snapshot_quarantine_reason().isNotNull())
        .distinct()
        .withColumn("quarantine_reason", snapshot_quarantine_reason())
    )


def estimate_partition_count(snapshots: DataFrame) -> int:
    """Return the partition count needed for at most `SNAPSHOTS_PER_TASK` rows each. Triggers a count action."""
    return ceil(snapshots.count() / SNAPSHOTS_PER_TASK)


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid snapshot per loan and day, range-partitioned by day and loan to bound task size.

    Nearly every row is already unique per loan and day, so partial aggregation would only increase the shuffle size.
    The rows are shuffled once, unaggregated, and can then be written by day or month without another shuffle. A
    skewed account is split across partitions by day.
    """
    num_partitions = max(
        snapshots.sparkSession.sparkContext.defaultParallelism,
        estimate_partition_count(snapshots),
    )
    # Encode the status as an integer, since aggregating strings would force a sort-based aggregate.
    status_texts = F.lit(list(policy.STATUS_TEXTS))
    status_index = F.array_position(status_texts, F.col("loan_status_text")).cast("int")
    valid = snapshots.filter(snapshot_quarantine_reason().isNull()).withColumn(
        "status", status_index
    )
    partitioned = valid.drop("loan_status_text").repartitionByRange(
        num_partitions, "snapshot_date", *LOAN
    )
    latest = deduplicate_snapshots(
        partitioned, ["snapshot_id", "status", *STATUS_COLUMNS, "archived_at"]
    )
    return latest.withColumn(
        "loan_status_text", F.element_at(status_texts, F.col("status"))
    ).select(*snapshots.columns)


def reconcile_snapshots(
    received: DataFrame, stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Reconcile received row counts against the rows actually written, per book and day."""
    keys = ["book", "snapshot_date"]
    # Count distinct ids with 64-bit bitmaps. The count is exact, and consecutive ids shuffle as one row.
    word_index = F.shiftright("snapshot_id", 6)
    bit_mask = F.expr("shiftleft(1L, int(snapshot_id & 63))")
    distinct_count = F.bit_count(F.bit_or(bit_mask)).alias("unique")
    received_counts = received.groupBy(*keys, word_index.alias("word")).agg(
        F.count("*").alias("received"), distinct_count
    )
    stored_totals = stored.groupBy(*keys).agg(
        F.count("*").alias("stored"), F.sum("principal_balance").alias("principal")
    )
    quarantined_counts = quarantined.groupBy(*keys).agg(
        F.count("*").alias("quarantined")
    )
    return (
        received_counts.unionByName(stored_totals, allowMissingColumns=True)
        .unionByName(quarantined_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            total("received").alias("rows_in"),
            (total("received") - total("unique")).alias("rows_repeated"),
            total("quarantined").alias("rows_quarantined"),
            (total("unique") - total("quarantined") - total("stored")).alias(
                "rows_superseded"
            ),
            total("stored").alias("rows_stored"),
            sum_money("principal").alias("stored_principal"),
        )
    )


def get_lead_states_as_of(leads: DataFrame, clock: datetime) -> DataFrame:
    """Return each lead's status, decision and price as of `clock`, using the latest version if several are current."""
    latest = F.max(F.struct("asserted.lower", *LEAD_STATE_COLUMNS))
    state_columns = [latest[name].alias(name) for name in LEAD_STATE_COLUMNS]
    return leads.filter(ranges.is_current(clock)).groupBy("lead_id").agg(*state_columns)


def compute_changes(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old` into `new`. Deletes contain the old values."""
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    payload = F.coalesce(after, before)
    return (
        old.select(key, F.struct(*columns).alias("before"))
        .join(new.select(key, F.struct(*columns).alias("after")), key, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            key,
            change_type.alias("change_type"),
            *(payload[name].alias(name) for name in columns),
        )
    )


def apply_changes(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes in `changes` to `rows`."""
    upserts = changes.filter(F.col("change_type") != "delete").drop("change_type")
    return rows.join(changes, key, "left_anti").unionByName(upserts)
