"""Query runner and incremental aggregation shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.storage.table import Table, create_empty_df

Transform = Callable[[DataFrame], DataFrame]


def run_stream(
    table: Table,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    poll_seconds: int | None,
) -> DataFrame:
    """Process all micro-batches available since the table's checkpoint and return the table's contents.

    If `poll_seconds` is set, keep polling for new files at that interval until the query is stopped.
    """
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        stream_df.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", table.folder.path("_checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        # No input files yet. Create the table from an empty batch whose ID precedes the first real batch.
        apply_batch(create_empty_df(stream_df.sparkSession, stream_df.schema), -1)
    return table.read()


@dataclass(frozen=True)
class IncrementalAggregator:
    """Merges each batch into a detail table and refreshes the summary for the affected partitions.

    `absorb` reduces existing and new detail rows with the same `keys`, and must be insensitive to duplicate rows.
    `summarize` must preserve the detail table's partition column.
    """

    detail: Table
    keys: Sequence[str]
    absorb: Transform
    summary: Table
    summarize: Transform

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch. If the job stops between the detail and summary commits, a replay repairs the summary."""
        affected_partitions = self.detail.merge(
            batch_df, self.absorb, batch_id, self.keys
        )
        if self.summary.exists and not affected_partitions:
            return
        refreshed_df = self.summarize(self.detail.read(affected_partitions))
        if self.summary.partition_by:
            self.summary.replace_partitions(refreshed_df, affected_partitions)
        elif self.summary.exists:
            is_stale = (
                F.col(self.detail.partition_by).cast("string").isin(affected_partitions)
            )
            self.summary.overwrite(
                self.summary.read().filter(~is_stale).unionByName(refreshed_df)
            )
        else:
            self.summary.overwrite(refreshed_df)
