"""Streaming jobs for applications, loan status snapshots and draws."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, ranges, status
from loanloom.functions.dates import is_month_end_pushdown
from loanloom.functions.numbers import sum_money, total
from loanloom.operators import draws, snapshots
from loanloom.operators.applications import (
    apply_duplicate_exceptions,
    find_duplicate_exceptions,
)
from loanloom.operators.copies import count_copies, weight_by_copies
from loanloom.operators.joins import salted_join
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.table import SHARD_COLUMN, compute_shard
from loanloom.storage.workspace import Workspace
from loanloom.streaming.runner import IncrementalAggregator, run_stream

# Sort order used to select the latest version of each draw.
DRAW_VERSION_ORDER = (
    "asserted_from",
    "effective_from",
    "is_open",
    "draw_status_id",
    "draw_amount",
    "draw_effective_date",
    "loan_transaction_id",
)


def _compute_cohort_totals(applications: DataFrame, exceptions: DataFrame) -> DataFrame:
    is_funded = labels.is_funded()
    funded_amount = F.when(is_funded, weight_by_copies("loan_actual_amount"))
    return (
        apply_duplicate_exceptions(
            applications.filter(F.isnotnull("applicant_transaction_datetime")),
            exceptions,
        )
        .groupBy(
            "book",
            F.last_day("applicant_transaction_datetime").alias("app_month"),
            F.when(is_funded, F.last_day("loan_funded_date")).alias("funding_month"),
        )
        .agg(
            total(weight_by_copies("applied")).alias("total_apps"),
            count_copies(is_funded).alias("total_loans"),
            sum_money(funded_amount).alias("total_amount_funded"),
            sum_money(F.when(F.col("first_payment_default") == 1, funded_amount)).alias(
                "total_fpd_amount"
            ),
        )
    )


def _merge_cohort_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in totals.columns if name.startswith("total_")
    ]
    return totals.groupBy("book", "app_month", "funding_month").agg(*sum_exprs)


def stream_origination_cohorts(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain `origination_cohorts`: application and funding totals by cohort.

    Each batch's totals are added to the stored totals exactly once, because the same commit records the batch ID.
    Exceptions derived from the duplicate flags are cached and recomputed only when the flag files change.
    """
    warehouse = Warehouse(spark, source_dir)
    workspace = Workspace(spark, work_dir)
    cohorts_table = workspace.table("origination_cohorts")
    exceptions_table = workspace.table("duplicate_exceptions")

    @lru_cache(maxsize=1)
    def stage_exceptions(_flag_files: frozenset) -> DataFrame:
        exceptions_table.overwrite(
            find_duplicate_exceptions(warehouse.read("duplicate_flags"))
        )
        return exceptions_table.read()

    def apply_batch(applications: DataFrame, batch_id: int) -> None:
        exceptions = stage_exceptions(
            frozenset(warehouse.files("duplicate_flags").items())
        )
        cohorts_table.merge(
            _compute_cohort_totals(applications, exceptions),
            _merge_cohort_totals,
            batch_id,
        )

    return run_stream(
        cohorts_table, warehouse.stream("applications"), apply_batch, poll_seconds
    )


def _deduplicate_snapshots(rows: DataFrame) -> DataFrame:
    return snapshots.deduplicate_snapshots(
        rows, ["snapshot_id", "aging_bucket", "principal_balance"]
    )


def _compute_bucket_totals(loans: DataFrame) -> DataFrame:
    return (
        loans.filter(F.isnotnull("aging_bucket"))
        .groupBy("book", "snapshot_date", "aging_bucket")
        .agg(
            F.count("*").alias("loans"),
            sum_money("principal_balance").alias("principal"),
        )
    )


def stream_month_end_aging(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain `month_end_aging`. Corrected snapshots replace the ones counted earlier."""
    workspace = Workspace(spark, work_dir)
    # Keep snapshots with a null aging bucket, since they may correct an earlier snapshot that had a bucket.
    aging_bucket = F.when(status.is_receivable(), status.aging_bucket()).alias(
        "aging_bucket"
    )
    month_end_snapshots = (
        Warehouse(spark, source_dir)
        .stream("loan_snapshots")
        .filter(is_month_end_pushdown("snapshot_date"))
        .select(
            *snapshots.LOAN,
            "snapshot_date",
            "snapshot_id",
            aging_bucket,
            "principal_balance",
        )
    )
    aggregator = IncrementalAggregator(
        detail=workspace.table("month_end_loans", partition_by="snapshot_date"),
        keys=(*snapshots.LOAN, "snapshot_date"),
        absorb=_deduplicate_snapshots,
        summary=workspace.table("month_end_aging"),
        summarize=_compute_bucket_totals,
    )
    return run_stream(
        aggregator.summary, month_end_snapshots, aggregator.update, poll_seconds
    )


def _get_earliest_alerts(candidates: DataFrame) -> DataFrame:
    earliest_alert = F.min(
        F.struct("alert_date", "snapshot_id", "days_past_due", "principal_balance")
    )
    alerts = candidates.groupBy(*snapshots.LOAN, "threshold_days").agg(
        earliest_alert.alias("earliest")
    )
    return alerts.select(
        "book", "loan_id", "threshold_days", "earliest.*", compute_shard("loan_id")
    )


def stream_delinquency_alerts(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain `delinquency_alerts`: the first date on which each loan reached 1, 31, 61 and 150 days past due.

    A late-arriving snapshot with an earlier date updates the alert. Alerts are never retracted.
    """
    workspace = Workspace(spark, work_dir)
    candidates = (
        Warehouse(spark, source_dir)
        .stream("loan_snapshots")
        .filter(F.col("days_past_due") >= min(policy.ALERT_THRESHOLDS))
        .select(
            *snapshots.LOAN,
            F.explode(F.lit(list(policy.ALERT_THRESHOLDS))).alias("threshold_days"),
            F.col("snapshot_date").alias("alert_date"),
            "snapshot_id",
            "days_past_due",
            "principal_balance",
            compute_shard("loan_id"),
        )
        .filter(F.col("days_past_due") >= F.col("threshold_days"))
    )
    alerts_table = workspace.table("delinquency_alerts", partition_by=SHARD_COLUMN)

    def apply_batch(rows: DataFrame, batch_id: int) -> None:
        alerts_table.merge(rows, _get_earliest_alerts, batch_id, snapshots.LOAN)

    return run_stream(alerts_table, candidates, apply_batch, poll_seconds).drop(
        "snapshot_id", SHARD_COLUMN
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(F.struct(*DRAW_VERSION_ORDER, "is_later_draw"))
    return (
        versions.groupBy("draw_id")
        .agg(latest_version.alias("newest"))
        .select("draw_id", "newest.*", compute_shard("draw_id"))
    )


def build_id_range_filter(rows: DataFrame, name: str) -> Column:
    """Build a pushdown predicate that matches a superset of the IDs in column `name` of `rows`.

    IDs are bucketed by their distance from the maximum ID on a base-1.25 log scale. This yields at most 200 ranges:
    recent IDs get narrow ranges, and an isolated old ID adds only a single-value range.
    """
    distance = rows.agg(F.max(name)).scalar().cast("double") - F.col(name).cast(
        "double"
    )
    bucketed_df = rows.filter(F.isnotnull(name)).withColumn(
        "step", F.floor(F.log(1.25, distance + 1))
    )
    id_ranges = bucketed_df.groupBy("step").agg(F.min(name), F.max(name)).collect()
    return F.expr(
        " OR ".join(
            f"`{name}` >= {low} AND `{name}` <= {high}" for _, low, high in id_ranges
        )
        or "false"
    )


def _flag_subsequent_draws(versions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Flag subsequent draws by joining incoming versions to transactions, scanning only the batch's ID ranges."""
    postings = draws.get_subsequent_posting_ids(transactions).filter(
        build_id_range_filter(versions, "loan_transaction_id")
    )
    flagged_postings = postings.withColumn("is_later_draw", F.lit(True))
    return salted_join(
        versions,
        flagged_postings,
        ["loan_transaction_id"],
        "left",
        spread_by=["draw_id", "asserted_from"],
    )


def _compute_draw_subtotals(newest: DataFrame) -> DataFrame:
    return (
        newest.filter(F.col("is_open") & F.col("is_later_draw") & draws.is_completed())
        .groupBy(SHARD_COLUMN, draws.draw_month())
        .agg(
            F.count("*").alias("draw_count"),
            sum_money("draw_amount").alias("subsequent_draws"),
        )
    )


def stream_draw_totals(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain `draw_totals`: subsequent draws by month. A newer version can update or retract a draw."""
    warehouse = Warehouse(spark, source_dir)
    workspace = Workspace(spark, work_dir)
    versions = (
        warehouse.stream("draws")
        .filter(ranges.is_versioned())
        .withColumns(
            {
                "asserted_from": F.col("asserted.lower"),
                "effective_from": F.col("effective.lower"),
                "is_open": F.isnull("effective.upper") & F.isnull("asserted.upper"),
            }
        )
        .select("draw_id", *DRAW_VERSION_ORDER, compute_shard("draw_id"))
    )
    aggregator = IncrementalAggregator(
        detail=workspace.table("newest_draw_versions", partition_by=SHARD_COLUMN),
        keys=("draw_id",),
        absorb=_get_latest_versions,
        summary=workspace.table("draw_subtotals"),
        summarize=_compute_draw_subtotals,
    )
    totals_table = workspace.table("draw_totals")

    def apply_batch(rows: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice, so persist it to avoid repeating the transaction lookup.
        flagged_df = _flag_subsequent_draws(
            rows, warehouse.read("loan_transactions")
        ).persist()
        try:
            aggregator.update(flagged_df, batch_id)
        finally:
            flagged_df.unpersist()
        sum_exprs = [
            F.sum(name).alias(name) for name in ("draw_count", "subsequent_draws")
        ]
        totals_table.overwrite(
            aggregator.summary.read().groupBy("draw_month").agg(*sum_exprs)
        )

    return run_stream(totals_table, versions, apply_batch, poll_seconds)
