"""Month-end filters and business-day arithmetic.

The calendar has one row per day regardless of portfolio size, so it is safe to broadcast and to sort in a
single partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions.dates import (
    is_month_end_pushdown,
    is_in_dates,
    month_ends_between,
)


def filter_to_calendar_days(
    rows: DataFrame, day: str, calendar: DataFrame
) -> DataFrame:
    """Keep rows whose `day` is in the calendar."""
    return rows.join(
        F.broadcast(calendar), F.col(day) == F.col("calendar_date"), "left_semi"
    )


def filter_to_month_ends(
    rows: DataFrame, day: str, calendar: DataFrame, report_date: date | None = None
) -> DataFrame:
    """Keep rows whose `day` is a month end in the calendar, from `FIRST_MONTH_END` through `report_date` if given."""
    if report_date is None:
        predicate = is_month_end_pushdown(day) & (F.col(day) >= policy.FIRST_MONTH_END)
    else:
        # Unlike a `last_day` predicate, a list of dates is pushed down to the scan, which skips files for other days.
        predicate = is_in_dates(
            day, month_ends_between(policy.FIRST_MONTH_END, report_date)
        )
    return filter_to_calendar_days(rows.filter(predicate), day, calendar)


def _is_business_day() -> Column:
    return (F.weekday("calendar_date") < 5) & ~F.col("is_holiday")


def add_business_days(
    rows: DataFrame, day: str, calendar: DataFrame, **shifts: int
) -> DataFrame:
    """Add a column per shift: the nth business day strictly after `day`, or before it if n is negative.

    The result is null if `day` is missing from the calendar or the shifted date is outside its range.
    """
    if 0 in shifts.values():
        raise ValueError("a shift must be at least one business day")
    shifted = calendar.withColumn(
        "business_day", F.when(_is_business_day(), F.col("calendar_date"))
    )
    for name, days in shifts.items():
        shift_expr = f"{'lead' if days > 0 else 'lag'}(business_day, {abs(days)})"
        shifted = shifted.withColumn(
            name, F.expr(f"{shift_expr} IGNORE NULLS OVER (ORDER BY calendar_date)")
        )
    lookup = shifted.select(F.col("calendar_date").alias(day), *shifts)
    return rows.join(F.broadcast(lookup), day, "left").select(*rows.columns, *shifts)


def count_business_days(
    rows: DataFrame, start_col: str, end_col: str, calendar: DataFrame
) -> DataFrame:
    """Add `business_days`, the count in (`start_col`, `end_col`], or null if either date is not in the calendar."""
    day_index = calendar.select(
        "calendar_date",
        F.count_if(_is_business_day()).over(Window.orderBy("calendar_date")),
    )
    return (
        rows.join(F.broadcast(day_index.toDF(start_col, "_first")), start_col, "left")
        .join(F.broadcast(day_index.toDF(end_col, "_last")), end_col, "left")
        .select(
            *rows.columns, (F.col("_last") - F.col("_first")).alias("business_days")
        )
    )


def is_seasoned(calendar: DataFrame, today: date) -> Column:
    """Return whether enough business days have passed for a bounced first payment to have been reported."""
    prior_days = calendar.filter(
        _is_business_day() & (F.col("calendar_date") < today)
    ).select("calendar_date")
    cutoff = (
        prior_days.orderBy(F.desc("calendar_date"))
        .offset(policy.SEASONING_BUSINESS_DAYS - 1)
        .limit(1)
    )
    return F.coalesce(F.col("first_payment_date") <= cutoff.scalar(), F.lit(False))


def compute_first_payment_deadlines(
    applications: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Return each first payment date, the dates five business days before and after it, and whether it is seasoned."""
    days = policy.SEASONING_BUSINESS_DAYS
    payments = applications.select("application_number", "first_payment_date")
    dated = payments.filter(F.isnotnull("first_payment_date"))
    shifted = add_business_days(
        dated,
        "first_payment_date",
        calendar,
        five_days_before=-days,
        five_days_after=days,
    )
    return shifted.withColumn("is_seasoned", is_seasoned(calendar, today))
