"""Streaming jobs for leads and lead records.

The underlying events are partitioned by day rather than by lead, so a batch rewrites only the affected days, even for
a lead with years of continuous link calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators import lead_activity
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.table import SHARD_COLUMN, compute_shard
from loanloom.storage.workspace import Workspace
from loanloom.streaming.runner import IncrementalAggregator, run_stream


def stream_lead_volume(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    poll_seconds: int | None = None
) -> DataFrame:
    """Maintain `lead_volume`: lead count and purchase rate per provider over a one-day sliding window.

    The sliding window surfaces volume spikes early.
    """
    workspace = Workspace(spark, work_dir)
    aggregator = IncrementalAggregator(
        detail=workspace.table("lead_volume_slots", partition_by="window_day"),
        keys=("lead_id",),
        absorb=lead_activity.distinct_slots,
        summary=workspace.table("lead_volume"),
        summarize=lead_activity.sliding_volume,
    )
    slots = lead_activity.assign_volume_slots(
        Warehouse(spark, source_dir).stream("leads")
    )
    return run_stream(aggregator.summary, slots, aggregator.update, poll_seconds).drop(
        "window_day"
    )


def stream_lead_application_match(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    poll_seconds: int | None = None
) -> DataFrame:
    """Maintain `lead_matches`: each purchased lead joined to the application that followed within a week, if any."""
    read_stream = Warehouse(spark, source_dir).stream
    workspace = Workspace(spark, work_dir)
    aggregator = IncrementalAggregator(
        detail=workspace.table("lead_match_events", partition_by="purchase_day"),
        keys=("lead_id", "happened_at"),
        absorb=lambda events: events.distinct(),
        summary=workspace.table("lead_matches", partition_by="purchase_day"),
        summarize=lead_activity.match_applications,
    )
    events = lead_activity.union_purchases_and_applications(
        read_stream("leads"), read_stream("lead_records")
    )
    return run_stream(aggregator.summary, events, aggregator.update, poll_seconds).drop(
        "purchase_day"
    )


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    key_columns = [name for name in calls.columns if name != "first_batch"]
    return calls.groupBy(*key_columns).agg(F.min("first_batch").alias("first_batch"))


def _add_shard_column(df: DataFrame) -> DataFrame:
    return df.select("*", compute_shard("lead_id"))


def stream_lead_visits(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    poll_seconds: int | None = None
) -> DataFrame:
    """Maintain `lead_visits`: each lead's link calls sessionized into visits. A late call can merge two visits.

    The `link_calls` table records the batch in which each call first appeared. Only a batch's new calls are
    merged into the stored visits, and a replayed batch selects the same calls again.
    """
    workspace = Workspace(spark, work_dir)
    calls_table = workspace.table("link_calls", partition_by="call_day")
    visits_table = workspace.table("lead_visits", partition_by=SHARD_COLUMN)

    def apply_batch(calls: DataFrame, batch_id: int) -> None:
        tagged_calls = calls.withColumn("first_batch", F.lit(batch_id).cast("long"))
        affected_days = calls_table.merge(
            tagged_calls, _deduplicate_calls, batch_id, ("lead_id", "recorded_at")
        )
        partial_sessions = lead_activity.build_partial_sessions(
            calls_table.read(affected_days).filter(F.col("first_batch") == batch_id)
        )
        visits_table.merge(
            _add_shard_column(partial_sessions),
            lambda df: _add_shard_column(lead_activity.merge_sessions(df)),
            batch_id,
            ["lead_id"],
        )

    calls = lead_activity.extract_link_calls(
        Warehouse(spark, source_dir).stream("lead_records")
    )
    return run_stream(visits_table, calls, apply_batch, poll_seconds).drop(SHARD_COLUMN)
