"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COLUMN = "block"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: str | Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add `running_<name>` for each value column: `agg_func` over the group's rows up to and including the current one.

    `df` must have a `block` column that is non-decreasing along `order_by`, and `agg_func` must be able to merge
    its own partial results, as `sum` and `min` can. Each block is then processed independently, seeded with one
    extra row that holds the aggregate of all preceding blocks.
    """
    columns = [value_columns] if isinstance(value_columns, str) else value_columns
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        df.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(agg_func(name).alias(name) for name in columns))
        .withColumns(
            {name: agg_func(name).over(preceding_blocks_window) for name in columns}
        )
        .withColumn("_is_data", F.lit(False))
    )
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(
        "_is_data", *order_by
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn("_is_data", F.lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {f"running_{name}": agg_func(name).over(running_window) for name in columns}
        )
        .filter("_is_data")
        .drop("_is_data")
    )
