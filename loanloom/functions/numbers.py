"""Sums, ratios and flags with the types and null handling that the reports use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(38,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 for empty or all-null input."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array as a double, treating null elements as 0."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def integer_divide(numerator: ColumnOrName, denominator: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", as_column(numerator), F.lit(denominator))


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute `amount * numerator / denominator`, rounded half up to cents with no intermediate rounding.

    All inputs must be non-negative.
    """
    amount, numerator, denominator = (
        (value * 100).cast("decimal(18,0)")
        for value in (amount, numerator, denominator)
    )
    cents = F.call_function(
        "div", amount * numerator + integer_divide(denominator, 2), denominator
    )
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)")
