"""Loads and incremental refreshes.

Rerun a job with the same `work_dir` to update its existing table. Every change is a single atomic commit, so an
interrupted job leaves the previous table version readable and is safe to retry.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.dates import last_day_of
from loanloom.operators import loading, receivables, snapshots
from loanloom.operators.business_calendar import filter_to_month_ends
from loanloom.plans.main_book.book import MainBook
from loanloom.policy import AS_OF_TIMESTAMP, INCREMENTAL_SINCE, REPORT_DATE
from loanloom.sources import extract
from loanloom.sources.arrivals import iter_pending_batches
from loanloom.sources.warehouse import Warehouse, read_snapshots_in_small_splits
from loanloom.storage.table import SHARD_COLUMN, compute_shard
from loanloom.storage.workspace import Workspace, small_shuffle_partitions


def snapshot_archive_load(
    spark: SparkSession,
    source_dir: str,
    *,
    months: Sequence[date] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Load the snapshot archive, deduplicated to one row per loan and day, and reconcile it against the input.

    Writes `snapshot_archive` and `snapshot_quarantine`, both partitioned by `snapshot_month`. If `months` is
    given, only those partitions are loaded and overwritten. Any date within a month selects that month.
    """
    warehouse = Warehouse(spark, source_dir, small_splits=True)
    workspace = Workspace(spark, work_dir)
    warehouse.check("loan_snapshots", remember_in=workspace)
    raw_snapshots = warehouse.read("loan_snapshots")
    month_ends = [last_day_of(day) for day in months]
    if month_ends:
        month_filters = (
            F.col("snapshot_date").between(end.replace(day=1), end)
            for end in month_ends
        )
        raw_snapshots = raw_snapshots.filter(reduce(or_, month_filters))

    def write_table(table_name: str, df: DataFrame, rebalance: bool) -> DataFrame:
        table = workspace.table(
            table_name,
            partition_by="snapshot_month",
            sort_by=["snapshot_date"],
            rebalance=rebalance,
        )
        df = df.withColumn("snapshot_month", F.last_day("snapshot_date"))
        if month_ends:
            table.replace_partitions(df, month_ends)
            return table.read(month_ends)
        table.overwrite(df)
        return table.read()

    loaded_snapshots, quarantined_snapshots = run_concurrently(
        spark,
        partial(
            write_table,
            "snapshot_archive",
            loading.clean_snapshots(raw_snapshots),
            rebalance=False,
        ),
        partial(
            write_table,
            "snapshot_quarantine",
            loading.get_quarantined_snapshots(raw_snapshots),
            rebalance=True,
        ),
    )
    return loading.reconcile_snapshots(
        raw_snapshots, loaded_snapshots, quarantined_snapshots
    )


def lead_extract_load(
    spark: SparkSession,
    source_dir: str,
    *,
    extract_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load a text extract of the versioned lead table into `lead_versions`, with typed range bounds.

    Rows with a missing, malformed or empty range are written to `lead_quarantine`. If `extract_dir` is not
    given, the extract is first exported from the warehouse's lead table.
    """
    workspace = Workspace(spark, work_dir)
    if extract_dir is None:
        extract_dir = workspace.new_path("lead_extract")
        extract.write_extract(Warehouse(spark, source_dir).read("leads"), extract_dir)
    with workspace.scratch() as materialize:
        # Parsing all columns once also ensures that both tables agree on which records are corrupt.
        validated_rows = materialize(
            extract.validate_rows(extract.read_extract(spark, extract_dir))
        )
        workspace.stage(extract.get_quarantined_rows(validated_rows), "lead_quarantine")
        return workspace.stage(extract.get_valid_rows(validated_rows), "lead_versions")


def receivables_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    incremental_since: datetime = INCREMENTAL_SINCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh aged principal by vintage from new and late-arriving snapshots.

    Each batch is merged into `month_end_balances`, which holds principal per loan, month end and aging bucket.
    `vintage_receivables` is aggregated from that table using the current applications, so a snapshot can arrive
    before its application, and the report date can advance, without rescanning the archive.
    """
    warehouse = Warehouse(spark, source_dir)
    workspace = Workspace(spark, work_dir)
    table = workspace.table("month_end_balances", partition_by="snapshot_date")
    for batch, batch_df in iter_pending_batches(warehouse, table, incremental_since):
        month_end_snapshots = filter_to_month_ends(
            batch_df, "snapshot_date", warehouse.read("business_calendar")
        )
        table.merge(
            receivables.get_reported_balances(month_end_snapshots),
            receivables.sum_balances,
            batch,
        )
    vintage_balances = receivables.compute_vintage_balances(
        table.read(), MainBook(warehouse, report_date).loans(), report_date
    )
    return workspace.stage(vintage_balances, "vintage_receivables")


def loan_status_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    incremental_since: datetime = INCREMENTAL_SINCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert each loan's latest snapshot into `loan_status`. Late-arriving rows never overwrite a newer snapshot."""
    table = Workspace(spark, work_dir).table("loan_status", partition_by=SHARD_COLUMN)
    columns = (
        "book",
        "loan_id",
        "snapshot_id",
        "snapshot_date",
        *snapshots.STATUS_COLUMNS,
        compute_shard("loan_id"),
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        return snapshots.get_latest_snapshots(df, snapshots.STATUS_COLUMNS).select(
            *columns
        )

    for batch, batch_df in iter_pending_batches(
        Warehouse(spark, source_dir, small_splits=True), table, incremental_since
    ):
        table.merge(batch_df.select(*columns), keep_latest, batch)
    return table.read().drop(SHARD_COLUMN)


def current_leads_merge(
    spark: SparkSession,
    source_dir: str,
    *,
    clock: datetime = AS_OF_TIMESTAMP,
    incremental_since: datetime = INCREMENTAL_SINCE,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge lead states as of `clock` into `current_leads`, and return the applied inserts, updates and deletes.

    If the table does not exist, it is first initialized as of `incremental_since`.
    """
    workspace = Workspace(spark, work_dir)
    leads = Warehouse(spark, source_dir).read("leads")
    table = workspace.table("current_leads", partition_by=SHARD_COLUMN)
    if not table.exists:
        table.overwrite(
            loading.get_lead_states_as_of(leads, incremental_since).select(
                "*", compute_shard("lead_id")
            )
        )
    lead_states = loading.get_lead_states_as_of(leads, clock)
    changes = loading.compute_changes(
        table.read(), lead_states, "lead_id", loading.LEAD_STATE_COLUMNS
    )
    staged_changes = workspace.stage(changes, "current_lead_changes")
    sharded_changes = staged_changes.select("*", compute_shard("lead_id"))
    if affected_partitions := table.partitions_of(sharded_changes):
        table.replace_partitions(
            loading.apply_changes(
                table.read(affected_partitions), sharded_changes, "lead_id"
            ),
            affected_partitions,
        )
    return staged_changes


def loan_status_history(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Collapse the snapshot archive into `loan_status_history`, with one row per period of unchanged status."""
    archive = read_snapshots_in_small_splits(spark, source_dir)
    with small_shuffle_partitions(
        spark, at_least=loading.estimate_partition_count(archive)
    ):
        return Workspace(spark, work_dir).stage(
            snapshots.build_status_history(archive), "loan_status_history"
        )
