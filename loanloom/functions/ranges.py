"""Half-open time ranges, stored as `struct<lower, upper>` with null for an unbounded side.

A bitemporal (versioned) row has two ranges: `effective` is its valid time and `asserted` is its system time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.dates import timestamp_ntz_literal

_RANGE_LITERAL_PATTERN = r'\A\[("[^",]+")?,("[^",]+")?\)\z'


def contains(col_name: str, timestamp: Column) -> Column:
    """Check whether the range column contains the timestamp. A null range gives false."""
    lower = F.col(f"{col_name}.lower")
    upper = F.col(f"{col_name}.upper")
    return (
        F.isnotnull(col_name)
        & (lower.isNull() | (lower <= timestamp))
        & (upper.isNull() | (upper > timestamp))
    )


def is_current(as_of: datetime) -> Column:
    """Check whether a bitemporal row is both effective and asserted at `as_of`."""
    timestamp = timestamp_ntz_literal(as_of)
    return contains("effective", timestamp) & contains("asserted", timestamp)


def is_versioned() -> Column:
    """Check whether the `effective` and `asserted` ranges are both non-null."""
    return F.isnotnull("effective") & F.isnotnull("asserted")


def is_empty(col_name: str) -> Column:
    """Check whether the range is empty, meaning that both bounds are set and `lower >= upper`."""
    return F.coalesce(
        F.col(f"{col_name}.lower") >= F.col(f"{col_name}.upper"), F.lit(False)
    )


def to_literal(col_name: str) -> Column:
    """Format the range column as the string `["lower","upper")`, leaving an unbounded side empty."""

    def quote_bound(bound: str) -> Column:
        text = F.col(f"{col_name}.{bound}").cast("string")
        return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))

    literal = F.concat(
        F.lit("["), quote_bound("lower"), F.lit(","), quote_bound("upper"), F.lit(")")
    )
    return F.when(F.isnotnull(col_name), literal)


def from_literal(col_name: str) -> Column:
    """Parse a string column into a range, returning null for null or malformed input."""
    is_valid = F.col(col_name).rlike(_RANGE_LITERAL_PATTERN)
    bounds = []
    for side, bound in ((1, "lower"), (-1, "upper")):
        text = F.btrim(F.substring_index(col_name, ",", side), F.lit('[")'))
        timestamp = F.when(text != "", text).try_cast("timestamp_ntz")
        is_valid &= (text == "") | timestamp.isNotNull()
        bounds.append(timestamp.alias(bound))
    return F.when(is_valid, F.struct(*bounds))
