"""Labeled datasets for training and scoring the models.

Each function returns the key columns, the `case_date` used for the time-based split, and the `label`. All remaining
columns are point-in-time features, using only information known on that date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, status
from loanloom.functions.dates import is_month_end_pushdown
from loanloom.functions.numbers import flag, divide_if_positive
from loanloom.operators import leads, retention, snapshots
from loanloom.operators.joins import salted_join

RETURN_HORIZON_DAYS = 90
WARNING_HORIZON_DAYS = 120
WARNING_MAX_DAYS_PAST_DUE = 30


def _filter_main_book_loans(applications: DataFrame) -> DataFrame:
    return applications.filter(labels.in_book(policy.MAIN_BOOK) & labels.is_funded())


def _funding_features() -> list[Column]:
    return [
        F.col("state_code"),
        F.col("previous_customer"),
        F.col("customer_type"),
        F.substring_index("latest_campaign", "-", 1).alias("mailing_list"),
        F.col("refinance_loan_flag"),
        F.col("effective_apr").cast("double").alias("apr"),
        F.log("loan_actual_amount").alias("log_amount"),
        F.log("loan_term_in_days").alias("log_term"),
        divide_if_positive("payment_amount", "loan_actual_amount").alias(
            "payment_burden"
        ),
        divide_if_positive("loan_expected_npv_initial", "loan_actual_amount").alias(
            "expected_margin"
        ),
    ]


def label_first_payment_defaults(applications: DataFrame) -> DataFrame:
    """Return main-book loans as of their funding date, labeled by whether the first payment was missed."""
    return (
        _filter_main_book_loans(applications)
        .filter(F.col("first_payment_default").isin(0, 1))
        .select(
            "application_number",
            F.col("loan_funded_date").alias("case_date"),
            F.col("first_payment_default").alias("label"),
            *_funding_features(),
        )
    )


def label_lead_conversions(
    lead_versions: DataFrame, lead_records: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return purchased leads as of their creation date, labeled by whether any of their applications was funded."""
    purchased = (
        lead_versions.filter(leads.is_purchased() & F.isnotnull("lead_created_at"))
        .groupBy("lead_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in (
                    "lead_created_at",
                    "lead_provider",
                    "price_point",
                    "offer_amount",
                )
            )
        )
    )
    funded = applications.filter(labels.is_funded())
    conversions = lead_records.filter(leads.is_record("application")).join(
        funded, "application_number", "left_semi"
    )
    lead_attributes = (
        lead_records.filter(leads.is_record("parsed"))
        .select("lead_id", "state_code")
        .unionByName(
            conversions.select("lead_id", F.lit(1).alias("label")),
            allowMissingColumns=True,
        )
        .groupBy("lead_id")
        .agg(F.min("state_code").alias("state_code"), F.max("label").alias("label"))
    )
    return purchased.join(lead_attributes, "lead_id", "left").select(
        "lead_id",
        F.col("lead_created_at").cast("date").alias("case_date"),
        F.zeroifnull("label").alias("label"),
        "state_code",
        F.col("lead_provider").cast("string").alias("provider"),
        F.floor(F.hour("lead_created_at") / 6).cast("string").alias("quarter_of_day"),
        F.log1p("price_point").alias("log_price"),
        F.log("offer_amount").alias("log_offer"),
    )


def label_returns_after_payoff(
    applications: DataFrame, retention_links: DataFrame
) -> DataFrame:
    """Return main-book loans as of their cash payoff date, labeled by whether a new loan was funded within 90 days."""
    next_funded_date = F.min("retention_funded_date").alias("retention_funded_date")
    successors = (
        retention.get_successor_loans(applications)
        .groupBy(*retention.SUCCESSOR_KEY)
        .agg(next_funded_date)
    )
    matched_links = salted_join(
        retention_links, successors, retention.SUCCESSOR_KEY, "inner"
    )
    next_loans = matched_links.groupBy(*retention.LOAN_KEY).agg(next_funded_date)
    repaid = _filter_main_book_loans(applications).filter(
        F.col("refinance_payoff_flag") == 0
    )
    days_open = F.greatest(
        F.datediff("loan_paid_off_date", "loan_funded_date"), F.lit(0)
    )
    return salted_join(
        repaid, next_loans, retention.LOAN_KEY, "left", spread_by=["application_number"]
    ).select(
        "application_number",
        F.col("loan_paid_off_date").alias("case_date"),
        flag(
            F.datediff("retention_funded_date", "loan_paid_off_date")
            < RETURN_HORIZON_DAYS
        ).alias("label"),
        *_funding_features(),
        "first_payment_default",
        F.when(
            F.isnotnull("loan_funded_date"),
            divide_if_positive(days_open, "loan_term_in_days"),
        ).alias("term_used"),
        flag(F.col("loan_charge_off_date") <= F.col("loan_paid_off_date")).alias(
            "was_charged_off"
        ),
    )


def label_charge_off_warnings(
    snapshot_history: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return open main-book loans at most 30 days past due at each month end, labeled by charge-off within 120 days."""
    first_application = F.min_by(
        F.struct("loan_funded_date", *_funding_features()), "application_number"
    )
    loans = (
        _filter_main_book_loans(applications)
        .filter(labels.is_serviced())
        .groupBy(F.col("loan_num").alias("loan_id"))
        .agg(
            F.min("loan_charge_off_date").alias("charge_off_date"),
            first_application.alias("funding"),
        )
    )
    month_ends = snapshot_history.filter(
        labels.in_book(policy.MAIN_BOOK) & is_month_end_pushdown("snapshot_date")
    )
    prior_months_window = snapshots.loan_timeline_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_past_due = F.col("days_past_due")
    days_to_charge_off = F.datediff("charge_off_date", "snapshot_date")
    age_days = F.datediff("snapshot_date", "funding.loan_funded_date")
    return (
        snapshots.deduplicate_snapshots(
            month_ends, ["loan_status_id", "days_past_due", "principal_balance"]
        )
        .withColumn(
            "late_months", F.count_if(status.is_past_due()).over(prior_months_window)
        )
        .filter(status.is_active() & (days_past_due <= WARNING_MAX_DAYS_PAST_DUE))
        .join(loans, "loan_id")
        .filter(days_to_charge_off.isNull() | (days_to_charge_off > 0))
        .select(
            "loan_id",
            "snapshot_date",
            F.col("snapshot_date").alias("case_date"),
            flag(days_to_charge_off <= WARNING_HORIZON_DAYS).alias("label"),
            "funding.*",
            "late_months",
            flag(status.is_past_due()).alias("is_late"),
            F.log1p(F.greatest(days_past_due, F.lit(0))).alias("log_days_late"),
            F.ceil(F.greatest(days_past_due, F.lit(0)) / 7)
            .cast("string")
            .alias("weeks_late"),
            age_days.alias("age"),
            F.log1p(age_days).alias("log_age"),
            (F.log("principal_balance") - F.col("funding.log_amount")).alias(
                "log_share_owed"
            ),
        )
        .drop("loan_funded_date")
    )
