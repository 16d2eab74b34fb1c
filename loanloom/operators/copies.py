"""Represent duplicate rows as counts to avoid join fan-out.

The source tables declare almost no unique keys, and the reports count a row once per join match. In a naive
join, a key duplicated on both sides produces its whole cross product in one task. Instead, a side that may have
duplicates is collapsed to distinct rows with a `copies` column, joins multiply these counts, and sums are
weighted by them. Only row-level results are expanded again, as their last step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, as_column
from loanloom.functions.numbers import total

COPIES = "copies"
COPIES_PER_CHUNK = 1024


def collapse_duplicates(df: DataFrame, count_as: str = COPIES) -> DataFrame:
    """Return distinct rows with their occurrence counts. Duplicates are partially aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_as))


def multiply_copies(df: DataFrame, *count_cols: str) -> DataFrame:
    """Replace the count columns of a join with their product, `copies`. An unmatched side counts as 1."""
    product = F.lit(1).cast("long")
    for name in count_cols:
        product *= F.coalesce(name, F.lit(1))
    return df.withColumn(COPIES, product).drop(
        *(name for name in count_cols if name != COPIES)
    )


def weight_by_copies(value: ColumnOrName) -> Column:
    """Multiply `value` by `copies`. Exact for integers and for up to six decimal places."""
    value, copies = as_column(value), F.col(COPIES)
    # Nearly every row has a single copy, so skip the wide decimal multiplication in that case.
    return F.when(copies == 1, value).otherwise(value * copies)


def count_copies(condition: Column) -> Column:
    """Count matching rows like `count_if`, weighted by `copies`."""
    return total(F.when(condition, F.col(COPIES)))


def expand_copies(df: DataFrame, number_as: str | None = None) -> DataFrame:
    """Repeat each row `copies` times (must be at least 1). If given, `number_as` names a zero-based copy index column.

    Rows are split into chunks and rebalanced before exploding, so that no single task expands all of a hot row.
    """
    copies = F.col(COPIES)
    offsets = F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK))
    partition_key = F.hash(
        "_offset",
        *(name for name, dtype in df.dtypes if not dtype.startswith("decimal"))
    )
    chunks = df.withColumn("_offset", F.explode(offsets)).withColumn(
        "_spread", partition_key
    )
    chunk_end = F.least(copies, F.col("_offset") + COPIES_PER_CHUNK) - 1
    return (
        chunks.hint("rebalance", "_spread")
        .withColumn(number_as or "_copy", F.explode(F.sequence("_offset", chunk_end)))
        .drop(COPIES, "_offset", "_spread", "_copy")
    )


def expand_stored_copies(df: DataFrame) -> DataFrame:
    """Expand rows like `expand_copies`, for input read directly from a stored table and so cheap to scan twice.

    Only rows with more than `COPIES_PER_CHUNK` copies are shuffled, and their scan skips files that contain none.
    """
    is_hot = F.col(COPIES) > COPIES_PER_CHUNK
    unshuffled = df.filter(~is_hot).withColumn(
        COPIES, F.explode(F.array_repeat(F.lit(True), F.col(COPIES).cast("int")))
    )
    return unshuffled.drop(COPIES).unionByName(expand_copies(df.filter(is_hot)))
