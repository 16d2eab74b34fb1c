"""Direct-mail volume, attributed to the month in which responses are expected."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.operators.business_calendar import filter_to_calendar_days


def _response_date() -> Column:
    return F.date_add("offer_date", policy.MAIL_RESPONSE_DAYS)


def _response_month() -> Column:
    overrides = [
        F.when(labels.in_book(book) & F.col("campaign").isin(*campaigns), month)
        for book, campaigns_by_month in policy.PINNED_CAMPAIGNS.items()
        for month, campaigns in campaigns_by_month.items()
    ]
    return F.coalesce(*overrides, F.last_day(_response_date()))


def filter_reported_mailings(
    mailings: DataFrame, calendar: DataFrame, report_dates: dict[str, date]
) -> DataFrame:
    """Return the mailings reportable as of each book's report date, with their cohort columns.

    `counts_from` is the date from which a mailing is reported: the response date for main-book Core and LOC,
    and the offer date for all others.
    """
    is_main_book = labels.in_book(policy.MAIN_BOOK)
    product = F.when(is_main_book, labels.product()).otherwise(policy.CORE)
    state = F.when(is_main_book, labels.state_group(policy.MAIN_BOOK_ITEMIZED_STATES))
    uses_response_date = is_main_book & (product != policy.PLUS)
    labelled = filter_to_calendar_days(
        mailings.filter(labels.is_non_test_campaign("campaign")), "offer_date", calendar
    ).select(
        "book",
        _response_month().alias("app_month"),
        product.alias("product"),
        state.otherwise(labels.state_group(policy.SECOND_BOOK_ITEMIZED_STATES)).alias(
            "state_adj"
        ),
        F.when(uses_response_date, _response_date())
        .otherwise(F.col("offer_date"))
        .alias("counts_from"),
        F.col("mailed").alias("total_letters"),
    )
    report_date = F.coalesce(
        *(F.when(labels.in_book(book), day) for book, day in report_dates.items())
    )
    in_scope = F.col("book").isin(*report_dates) & F.isnotnull("product")
    return labelled.filter(in_scope & (F.col("counts_from") <= report_date))


def mailing_volume(reported_mailings: DataFrame) -> DataFrame:
    """Sum letters by book, response month, product and state group."""
    total_letters = F.sum("total_letters").alias("total_letters")
    return reported_mailings.groupBy("book", "app_month", "product", "state_adj").agg(
        total_letters
    )


def build_mail_entries(mailings: DataFrame) -> DataFrame:
    """Convert mailings, or their aggregated volume, to ledger entries labelled as new-customer direct mail."""
    return mailings.withColumns(
        {
            "cust_type": F.lit(policy.NEW_CUSTOMER),
            "loan_type": F.lit(policy.MAIL_LOAN_TYPE),
            "source": F.lit(policy.MAIL_SOURCE),
        }
    )
