"""Predicates and cohort labels for application and mailing columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom import policy


def in_book(book: str) -> Column:
    """Check whether the row belongs to the given loan book."""
    return F.col("book") == book


def is_funded() -> Column:
    """Check whether the application was funded."""
    return F.col("loan_funded") == 1


def is_serviced() -> Column:
    """Check whether the loan is in the loan management system (LMS) that provides snapshots and transactions."""
    return F.col("lms") == policy.SNAPSHOT_LMS


def is_product(name: str) -> Column:
    """Check whether the row has the given product label."""
    return F.col("product") == name


def product() -> Column:
    """Return the main-book product sold in the row's state, or null if the state is null."""
    state = F.col("state_code")
    return (
        F.when(state.isin(*policy.PLUS_STATES), policy.PLUS)
        .when(state.isin(*policy.LOC_STATES), policy.LOC)
        .when(state.isNotNull(), policy.CORE)
    )


def state_group(reported_states: Sequence[str]) -> Column:
    """Group states outside `reported_states` under `policy.OTHER_STATES`. Null states stay null."""
    state = F.col("state_code")
    return F.when(~state.isin(*reported_states), policy.OTHER_STATES).otherwise(state)


def customer_type() -> Column:
    """Return `Previous` for customers who have borrowed before, otherwise `New`."""
    has_borrowed = F.col("previous_customer").isin(
        policy.VIP_CODE, policy.RETURNING_CODE
    )
    return F.when(has_borrowed, policy.PREVIOUS_CUSTOMER).otherwise(policy.NEW_CUSTOMER)


def customer_tier() -> Column:
    """Like `customer_type`, but split previous customers into `VIP` and `Returning`."""
    code = F.col("previous_customer")
    return (
        F.when(code == policy.VIP_CODE, policy.VIP_CUSTOMER)
        .when(code == policy.RETURNING_CODE, policy.RETURNING_CUSTOMER)
        .otherwise(policy.NEW_CUSTOMER)
    )


def loan_type() -> Column:
    """Return `refi` for a refinance loan, otherwise `base loan`."""
    is_refinance = F.col("refinance_loan_flag") == 1
    return F.when(is_refinance, policy.REFINANCE_LOAN_TYPE).otherwise(
        policy.BASE_LOAN_TYPE
    )


def marketing_source() -> Column:
    """Return the `customer_type` column with its prefix stripped: `Other` for previous customers, null if unknown.

    A value N characters shorter than the prefix loses its first N characters, so `Other` becomes `ther`.
    This is preserved for compatibility with published reports, which contain such labels.
    """
    raw_label = F.col("customer_type")
    shortfall = policy.SOURCE_PREFIX_LENGTH - F.char_length(raw_label)
    strip_length = F.when(shortfall > 0, shortfall).otherwise(
        policy.SOURCE_PREFIX_LENGTH
    )
    stripped_label = F.substr(raw_label, strip_length + 1)
    return F.when(raw_label == policy.PREVIOUS_CUSTOMER, policy.OTHER_SOURCE).otherwise(
        stripped_label
    )


def is_non_test_campaign(col_name: str) -> Column:
    """Check that the campaign in the given column is not a test mailing."""
    return ~F.col(col_name).startswith(policy.TEST_CAMPAIGN_PREFIX)
