"""Date arithmetic that is independent of the session time zone."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, as_column


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of month boundaries crossed: January 31 to February 1 is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def completed_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of complete months: January 31 to February 29 is 0.

    This differs from Spark's `months_between`, which treats any two month ends as a whole number of months apart.
    """
    # With 32 days per month, the day-of-month difference can remove an incomplete final month but never add one.
    scaled_days = (
        calendar_months_between(start, end) * 32
        + F.dayofmonth(end)
        - F.dayofmonth(start)
    )
    return (scaled_days / 32).cast("int")


def month_end_after(day: ColumnOrName, months: ColumnOrName | int) -> Column:
    """Return the last day of the month that is `months` months after `day`."""
    return F.last_day(F.add_months(day, months))


def month_end_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month ends from `start`'s month through `end`'s, or null if that range is empty."""
    num_months = calendar_months_between(start, end)
    offsets = F.when(num_months >= 0, F.sequence(F.lit(0), num_months))
    return F.transform(offsets, lambda offset: month_end_after(start, offset))


def is_month_end(day: ColumnOrName) -> Column:
    """Check whether the date is the last day of its month."""
    return as_column(day) == F.last_day(day)


def is_in_dates(col_name: str, dates: Sequence[date]) -> Column:
    """Build the equivalent of `isin` with one JVM call instead of several per date."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"`{col_name}` IN ({literals})") if dates else F.lit(False)


def is_month_end_pushdown(col_name: str) -> Column:
    """Build an equivalent of `is_month_end` that supports predicate pushdown, so scans can skip files.

    Only comparisons with date literals are pushed down to Parquet, so month ends in the expected years are enumerated.
    """
    min_date = date(2010, 1, 1)
    max_date = date(2039, 12, 31)
    is_out_of_range = (F.col(col_name) < min_date) | (F.col(col_name) > max_date)
    return is_month_end(col_name) & (
        is_in_dates(col_name, month_ends_between(min_date, max_date)) | is_out_of_range
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would apply a time zone, but the tables are timezone-naive."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the Unix epoch, unaffected by daylight saving time."""
    days = F.unix_date(as_column(timestamp).cast("date")).cast("long")
    minutes = (days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
    return minutes * 60_000_000 + (
        F.date_part(F.lit("SECOND"), timestamp) * 1_000_000
    ).cast("long")


def last_day_of(day: date, month_offset: int = 0) -> date:
    """Return the last day of `day`'s month, shifted by `month_offset` months. Used for job arguments."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, monthrange(year, month + 1)[1])


def month_ends_between(start: date, end: date) -> list[date]:
    """Return the month ends from `start` to `end`, inclusive. Used for job arguments."""
    num_months = (end.year - start.year) * 12 + end.month - start.month
    month_ends = (last_day_of(start, offset) for offset in range(num_months + 1))
    return [day for day in month_ends if day <= end]


def require_month_ends(*dates: date) -> None:
    """Raise ValueError if any of the dates is not the last day of a month."""
    for day in dates:
        if day != last_day_of(day):
            raise ValueError(f"{day} is not the last day of a month")
