"""Lead master table and conversion funnel, from the provider's offer to a funded loan."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, ranges
from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.functions.numbers import flag
from loanloom.operators.copies import (
    COPIES,
    collapse_duplicates,
    multiply_copies,
    weight_by_copies,
)
from loanloom.operators.joins import salted_join

LOAN_OUTCOME_COLUMNS = (
    "loan_funded",
    "first_payment_default",
    "first_payment_due",
    "loan_expected_npv_initial",
    "loan_expected_npv_adjusted",
)
MASTER_COLUMNS = (
    "lead_id",
    "lead_uuid",
    "lead_created_at",
    "price_point",
    "state",
    "reject_reason",
    "purchase_decision",
    "purchase_date",
    "purchase_price",
    "offer_amount",
    "credit_report_pulled",
    "purchased",
    "redirected",
    "accepted",
    "website_landed",
    "offer_accepted",
    "lead_provider",
    "dm_offer",
    "application_number",
    *LOAN_OUTCOME_COLUMNS,
    "lead_created_month",
)

# A lead's application records are joined in up to this many hash buckets, so a hot lead does not skew one task.
APPLICATION_BUCKETS = 1024


def is_purchased() -> Column:
    """Return whether the decision on this version of the lead was to purchase it."""
    return F.col("purchase_decision") == policy.PURCHASED_DECISION


def is_record(record_type: str) -> Column:
    """Return whether the lead record has the given type."""
    return F.col("record_type") == record_type


def is_redirect() -> Column:
    """Return whether the tracked link is the redirect to the lender's site."""
    return F.col("url_type") == policy.REDIRECT_URL


def eligible_leads(leads: DataFrame, as_of: datetime) -> DataFrame:
    """Return the current versions of leads that passed initial screening, with their funnel stage flags."""
    reason = F.col("reject_reason")
    passed_screening = reason.isNull() | ~reason.isin(*policy.SCREENED_OUT_REASONS)
    is_in_date_range = F.col("lead_created_at") >= timestamp_ntz_literal(
        policy.FIRST_LEAD_TIMESTAMP
    )
    provider = F.when(
        F.col("lead_provider") == policy.MAIN_PROVIDER_ID, policy.MAIN_PROVIDER_NAME
    )
    return leads.filter(
        ranges.is_current(as_of) & is_in_date_range & passed_screening
    ).select(
        "lead_id",
        "lead_uuid",
        "lead_created_at",
        F.last_day("lead_created_at").alias("lead_created_month"),
        provider.otherwise(policy.OTHER_PROVIDER_NAME).alias("lead_provider"),
        "price_point",
        "reject_reason",
        "purchase_decision",
        "purchase_date",
        "purchase_price",
        "offer_amount",
        flag(reason.isin(*policy.CREDIT_PULL_REASONS) | is_purchased()).alias(
            "credit_report_pulled"
        ),
        flag(F.isnotnull("purchase_date")).alias("purchased"),
        flag(F.col("lead_status") == policy.ACCEPTED_STATUS).alias("accepted"),
    )


def _is_current_application(as_of: datetime) -> Column:
    return is_record("application") & ranges.is_current(as_of)


def _application_bucket() -> Column:
    return F.pmod(F.hash("application_number"), APPLICATION_BUCKETS)


def _aggregate_lead_facts(records: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate lead records to one row per lead in a single scan.

    Each row holds the distinct states and activities with their counts, plus a summary of the other record types.
    Duplicates are counted before the shuffle, so array sizes are bounded by the number of distinct states and flags.
    """
    is_parsed = is_record("parsed")
    is_activity = is_record("activity")
    count = F.col("count")
    is_fact = (
        is_parsed
        | is_activity
        | is_record("underwriting")
        | (is_record("url") & is_redirect())
    )
    clicks = F.greatest("count_clicked_marketing_url", "count_clicked_redirect_url")
    activity = F.struct(
        "website_landed", "offer_accepted", count.alias("activity_records")
    )
    return (
        records.filter(is_fact | _is_current_application(as_of))
        .groupBy(
            "lead_id",
            "record_type",
            F.when(is_parsed, F.col("state_code")).alias("state"),
            F.when(is_activity, flag(clicks > 0)).alias("website_landed"),
            F.when(is_activity, F.col("offer_accepted")).alias("offer_accepted"),
            F.when(is_record("application"), _application_bucket()).alias("part"),
        )
        .count()
        .groupBy("lead_id")
        .agg(
            F.collect_list(
                F.when(is_parsed, F.struct("state", count.alias("parsed_records")))
            ).alias("states"),
            F.collect_list(F.when(is_activity, activity)).alias("activities"),
            F.collect_list("part").alias("application_parts"),
            F.sum(F.when(is_record("underwriting"), count)).alias(
                "underwriting_records"
            ),
            F.max(flag(is_record("url"))).alias("redirected"),
        )
    )


def _join_application_outcomes(
    records: DataFrame, applications: DataFrame, as_of: datetime
) -> DataFrame:
    current_records = records.filter(_is_current_application(as_of))
    links = current_records.select(
        "lead_id", "application_number", flag(F.isnotnull("campaign")).alias("dm_offer")
    )
    main_book = applications.filter(labels.in_book(policy.MAIN_BOOK))
    outcomes = main_book.select("application_number", *LOAN_OUTCOME_COLUMNS)
    distinct_links = collapse_duplicates(links, "application_records").withColumn(
        "part", _application_bucket()
    )
    return salted_join(
        distinct_links, outcomes, ["application_number"], "left", spread_by=["lead_id"]
    )


def lead_master(
    leads: DataFrame, records: DataFrame, applications: DataFrame, as_of: datetime
) -> DataFrame:
    """Join each eligible, parsed lead to its redirect, site visit, application and loan outcome.

    A lead counts once for every combination of its parsed, underwriting, application and activity
    records; `copies` holds that count. Tracked link calls do not contribute to this fan-out.
    """
    master = (
        salted_join(
            eligible_leads(leads, as_of),
            _aggregate_lead_facts(records, as_of),
            ["lead_id"],
            "inner",
        )
        .select("*", F.inline("states"))
        .select("*", F.inline_outer("activities"))
        .withColumn("part", F.explode_outer("application_parts"))
        .join(
            _join_application_outcomes(records, applications, as_of),
            ["lead_id", "part"],
            "left",
        )
        .fillna(0, ["website_landed", "dm_offer"])
    )
    count_columns = (
        "parsed_records",
        "underwriting_records",
        "activity_records",
        "application_records",
    )
    return multiply_copies(master, *count_columns).select(*MASTER_COLUMNS, COPIES)


def lead_funnel(master: DataFrame) -> DataFrame:
    """Count credit pulls, purchases, funded loans and loans with a first payment due, by lead creation month."""
    return (
        master.filter(F.col("credit_report_pulled") == 1)
        .groupBy("lead_created_month")
        .agg(
            F.sum(COPIES).alias("valid_looks"),
            F.sum(weight_by_copies("purchased")).alias("purchased"),
            F.sum(weight_by_copies("loan_funded")).alias("funded_count"),
            F.sum(weight_by_copies("first_payment_due")).alias("loans_due"),
        )
    )


def attach_lead_funnel(cohorts: DataFrame, funnel: DataFrame) -> DataFrame:
    """Join each month's funnel to a single anchor row of a cohort table to avoid double counting in report totals.

    The anchor row holds the lead-sourced new customers who were funded in the month they applied. Months without
    an anchor row have no funnel metrics. The funnel has one row per month, so it is small enough to broadcast.
    """
    is_anchor_row = (
        (F.col("funding_month") == F.col("app_month"))
        & (F.col("cust_type") == policy.NEW_CUSTOMER)
        & (F.col("loan_type") == policy.BASE_LOAN_TYPE)
        & (F.col("state_adj") == policy.OTHER_STATES)
        & (F.col("source") == policy.LEAD_SOURCE)
        & (F.col("trans_month") == 1)
    )
    is_same_month = F.col("app_month") == F.col("lead_created_month")
    return cohorts.join(F.broadcast(funnel), is_same_month & is_anchor_row, "left")
