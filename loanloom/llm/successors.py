"""Compute a global `lead` over a key without sorting the whole table in a single task.

The table is range-partitioned in one shuffle, using a bounded sample of the keys as boundaries. The first row of each
range is also replicated to the end of the preceding range, so that every range can be processed independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import private_name

ROWS_PER_RANGE = 16
MAX_RANGES = 2**16


def _get_range_upper_bounds(keys: DataFrame) -> list[int]:
    """Return ascending upper bounds for at most roughly MAX_RANGES ranges. The last bound is the maximum key."""
    count, max_key = keys.agg(F.count("key"), F.max("key")).first()
    is_bound = (
        F.pmod(F.xxhash64("key"), F.lit(max(ROWS_PER_RANGE, count // MAX_RANGES))) == 0
    )
    return sorted(
        {
            max_key or 0,
            *(row.key for row in keys.dropna().filter(is_bound).distinct().collect()),
        }
    )


def _find_range_index(key: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the bounds that are less than the key, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) < key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def with_successor(
    df: DataFrame, key: str, value: str, output: str, *, descending: bool = False
) -> DataFrame:
    """Add an `output` column with the next row's `value`, ordered by the integer `key`. The last row wraps around.

    All rows are preserved. A row with a null key neither has nor is a successor. The key should be unique: rows that
    share a key are ordered by value and sorted in a single task. Uses only Spark SQL.
    """
    # Ranges are sorted in descending order. Bitwise NOT reverses the order without the risk of overflow.
    sort_key = (
        F.col(key).cast("long")
        if descending
        else F.bitwise_not(F.col(key).cast("long"))
    )
    bound_keys = _get_range_upper_bounds(df.select(sort_key.alias("key")))
    bounds = F.split(F.lit(",".join(map(str, bound_keys))), ",").cast("array<long>")
    range_col, replica_col, partition_col = map(
        private_name, ("own", "is_guest", "visited")
    )
    null_salt = -1 - F.pmod(F.hash(value), F.lit(MAX_RANGES))
    ranged = df.withColumn(
        range_col,
        F.when(sort_key.isNull(), null_salt).otherwise(
            _find_range_index(sort_key, bounds, len(bound_keys))
        ),
    )
    replica_flags = F.when(
        F.get(bounds, range_col) == sort_key, F.lit([False, True])
    ).otherwise(F.lit([False]))
    exploded = ranged.withColumn(replica_col, F.explode(replica_flags))
    exploded = exploded.withColumn(
        partition_col,
        F.when(F.col(replica_col), (F.col(range_col) + 1) % len(bound_keys)).otherwise(
            F.col(range_col)
        ),
    )
    next_value = F.lead(value).over(
        Window.partitionBy(partition_col).orderBy(replica_col, sort_key.desc(), value)
    )
    result = exploded.withColumn(output, F.when(sort_key.isNotNull(), next_value))
    return result.filter(~F.col(replica_col)).drop(
        range_col, replica_col, partition_col
    )
