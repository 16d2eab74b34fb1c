"""Use row and entry counts to decide how much of a stored lookup table to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of entries to broadcast. This many short entries take about 64 MB as a hash table.
MOST_BROADCAST = 1_000_000


def broadcast_if_small(
    lookup_df: DataFrame, entries_per_row: Column | int = 1
) -> DataFrame:
    """Add a broadcast hint if the table's total entry count is within the limit. Larger tables use a shuffle join."""
    total_entries = lookup_df.agg(F.sum(F.lit(entries_per_row))).first()[0] or 0
    return F.broadcast(lookup_df) if total_entries <= MOST_BROADCAST else lookup_df


def split_hot_keys(
    lookup_df: DataFrame, count_column: str, max_hot_keys: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the table into at most `max_hot_keys` rows with the highest counts, and the rest (None if there are none).

    The hot keys can be broadcast, which keeps them from skewing the join with the remaining rows.
    """
    bit_length = F.length(F.bin(count_column))
    for bucket, row_count in sorted(
        lookup_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        max_hot_keys -= row_count
        if max_hot_keys < 0:
            return lookup_df.filter(bit_length > bucket), lookup_df.filter(
                bit_length <= bucket
            )
    return lookup_df, None
