"""Conversion and acquisition cost metrics for direct mail and purchased leads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.numbers import sum_money, divide_if_positive, safe_divide, total
from loanloom.operators import ledger


def mail_response_rates(mailings: DataFrame, originations: DataFrame) -> DataFrame:
    """Compute new-customer response and funding rates for reported mailings by month, product and state group."""
    keys = ("app_month", "product", "state_adj")
    is_response = (F.col("cust_type") == policy.NEW_CUSTOMER) & (
        F.col("source") == policy.MAIL_SOURCE
    )
    measures = ("total_letters", "total_apps", "total_loans", "total_amount_funded")
    totals = ledger.rollup([mailings, originations.filter(is_response)], keys, measures)
    measure_columns = [
        F.zeroifnull(name).alias(name.removeprefix("total_")) for name in measures
    ]
    return totals.select(*keys, *measure_columns).withColumns(
        {
            "response_rate": divide_if_positive("apps", "letters"),
            "funding_rate": divide_if_positive("loans", "apps"),
            "funded_per_letter": divide_if_positive("amount_funded", "letters"),
        }
    )


def _aggregate_campaign_responses(applications: DataFrame) -> DataFrame:
    """Count applications and loans per campaign and day. The median uses daily counts to avoid sorting raw rows."""
    is_funded = labels.is_funded()
    day = F.col("applicant_transaction_datetime").cast("date")
    daily = (
        applications.filter(labels.is_non_test_campaign("latest_campaign"))
        .groupBy("book", F.col("latest_campaign").alias("campaign"), day.alias("day"))
        .agg(
            F.count("*").alias("apps"),
            F.count(day).alias("dated_apps"),
            F.count_if(is_funded).alias("loans"),
            F.sum(F.when(is_funded, F.col("loan_actual_amount"))).alias(
                "amount_funded"
            ),
            F.count_if(is_funded & (F.col("first_payment_default") == 1)).alias(
                "first_payment_defaults"
            ),
        )
    )
    campaign_window = Window.partitionBy("book", "campaign")
    reaches_median = 2 * F.sum("dated_apps").over(
        campaign_window.orderBy("day")
    ) >= F.sum("dated_apps").over(campaign_window)
    return daily.withColumn("upper_half_day", F.when(reaches_median, F.col("day")))


def campaign_performance(mailings: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute letters, applications, loans, defaults and the median application date per non-test campaign."""
    non_test_mailings = mailings.filter(labels.is_non_test_campaign("campaign"))
    return (
        non_test_mailings.unionByName(
            _aggregate_campaign_responses(applications), allowMissingColumns=True
        )
        .groupBy("book", "campaign")
        .agg(
            total("mailed").alias("letters"),
            F.min("offer_date").alias("first_offer_date"),
            total("apps").alias("apps"),
            total("loans").alias("loans"),
            sum_money("amount_funded").alias("amount_funded"),
            total("first_payment_defaults").alias("first_payment_defaults"),
            divide_if_positive(total("apps"), total("mailed")).alias("response_rate"),
            F.min("upper_half_day").alias("median_application_date"),
        )
    )


def build_provider_funnel(lead_master: DataFrame) -> DataFrame:
    """Count distinct leads at each funnel stage by week, provider and state. A lead may skip a stage."""
    stages = {
        "credit_pulls": F.col("credit_report_pulled") == 1,
        "purchased": F.col("purchased") == 1,
        "redirected": F.col("redirected") == 1,
        "accepted": F.col("accepted") == 1,
        "landed": F.col("website_landed") == 1,
        "offers_accepted": F.col("offer_accepted") == 1,
        "dm_offers": F.col("dm_offer") == 1,
        "applied": F.isnotnull("application_number"),
        "funded": labels.is_funded(),
    }
    keys = ("lead_created_week", "lead_provider", "state")
    # Aggregate to one row per lead first: ten distinct counts in one aggregate would expand every row tenfold.
    return (
        lead_master.withColumn("lead_created_week", F.trunc("lead_created_at", "week"))
        .groupBy(*keys, "lead_id")
        .agg(
            *(F.bool_or(condition).alias(stage) for stage, condition in stages.items())
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("lead_count"),
            *(F.count_if(stage).alias(stage) for stage in stages)
        )
    )


def compute_acquisition_cost(lead_master: DataFrame) -> DataFrame:
    """Compute spend, cost per loan and expected NPV of purchased leads by month, provider and price point."""
    keys = ("lead_created_month", "lead_provider", "price_point")
    is_funded = labels.is_funded()
    return (
        lead_master.filter(F.col("purchased") == 1)
        .groupBy(*keys, "lead_id")
        .agg(
            F.max("purchase_price").alias("price"),
            F.bool_or(is_funded).alias("is_funded"),
            F.max(F.when(is_funded, F.col("loan_expected_npv_adjusted"))).alias(
                "value"
            ),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("leads_bought"),
            F.count_if("is_funded").alias("loans"),
            sum_money("price").alias("spend"),
            sum_money("value").alias("expected_npv"),
        )
        .withColumn("cost_per_loan", safe_divide("spend", "loans"))
        .withColumn("npv_after_spend", F.col("expected_npv") - F.col("spend"))
    )
