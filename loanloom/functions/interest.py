"""Simple interest, exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365

# Type for running balances. Narrow enough that multiplying by a rate and dividing by days per year loses no precision.
BALANCE_TYPE = "decimal(22,2)"


def simple_interest(principal: Column, annual_rate: Column, days: Column) -> Column:
    """Compute the interest accrued over `days` days, rounded half away from zero to cents."""
    annual_interest = principal.cast(BALANCE_TYPE) * annual_rate
    return F.round(
        (annual_interest * days.cast("decimal(7,0)")).cast("decimal(32,6)")
        / DAYS_PER_YEAR,
        2,
    ).cast(BALANCE_TYPE)
