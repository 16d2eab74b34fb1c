"""Delinquency aging, delinquency spells and charge-off losses."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, status
from loanloom.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide
from loanloom.operators.business_calendar import filter_to_month_ends
from loanloom.operators.joins import salted_join
from loanloom.operators.snapshots import (
    LOAN,
    deduplicate_snapshots,
    assign_run_number,
    loan_timeline_window,
)

EARLY_HORIZON_DAYS = (90, 180, 360)
EARLY_THRESHOLD_DAYS = (30, 60)


def compute_month_end_aging(
    snapshots: DataFrame, calendar: DataFrame, report_date: date
) -> DataFrame:
    """Total snapshots and principal by book, month end and aging bucket, including duplicates and corrections."""
    receivables = filter_to_month_ends(
        snapshots.filter(status.is_receivable()), "snapshot_date", calendar, report_date
    )
    book_total = F.sum("principal").over(Window.partitionBy("book", "snapshot_date"))
    return (
        receivables.groupBy(
            "book", "snapshot_date", status.aging_bucket().alias("aging_bucket")
        )
        .agg(
            F.count("*").alias("snapshot_count"),
            sum_money("principal_balance").alias("principal"),
        )
        .withColumn("principal_share", safe_divide("principal", book_total))
    )


def find_delinquency_spells(snapshots: DataFrame) -> DataFrame:
    """Return each run of a loan's consecutive past-due snapshots, with its peak days past due and cure date."""
    daily_snapshots = deduplicate_snapshots(
        snapshots, ["days_past_due", "principal_balance"]
    )
    flagged = daily_snapshots.filter(F.isnotnull("days_past_due")).withColumns(
        {
            "was_current": F.lag("days_past_due", default=0).over(
                loan_timeline_window()
            )
            <= 0,
            "next_date": F.lead("snapshot_date").over(loan_timeline_window()),
        }
    )
    return (
        flagged.filter(status.is_past_due())
        .withColumn("spell_number", assign_run_number(F.col("was_current")).cast("int"))
        .groupBy("book", "loan_id", "spell_number")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshot_count"),
            F.max("days_past_due").alias("peak_days_past_due"),
            F.min_by("principal_balance", "snapshot_date").alias("opening_principal"),
            F.max_by("next_date", "snapshot_date").alias("cured_on"),
        )
    )


def rank_largest_past_due(snapshots: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` largest past-due loans per book, date and aging bucket, with their share of the bucket.

    Grouping sets produce the loan rows and bucket totals in one scan of the snapshots. Each total ranks ahead of its
    loans and the first window computes only that rank, so Spark applies the top-N limit per task before the shuffle.
    """
    bucket_cols = ["book", "snapshot_date", "aging_bucket"]
    loan_cols = ["loan_id", "days_past_due"]
    is_delinquent = (
        status.is_active() & status.is_past_due() & (F.col("principal_balance") > 0)
    )
    # A non-delinquent snapshot can supersede a delinquent one, so it is shuffled too, but with a null payload.
    arrears = F.when(is_delinquent, F.struct("days_past_due", "principal_balance"))
    loans_and_totals = (
        deduplicate_snapshots(snapshots.withColumn("arrears", arrears), ["arrears"])
        .filter(F.isnotnull("arrears"))
        .select(*LOAN, "snapshot_date", "arrears.*")
        .withColumn("aging_bucket", status.aging_bucket())
        .groupingSets([bucket_cols, bucket_cols + loan_cols], *bucket_cols, *loan_cols)
        .agg(
            F.sum("principal_balance").alias("principal"),
            F.grouping("loan_id").alias("is_total"),
        )
    )
    rank_window = Window.partitionBy(*bucket_cols).orderBy(
        F.desc("is_total"), F.desc("principal"), "loan_id"
    )
    return (
        loans_and_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .withColumn(
            "bucket_share",
            safe_divide("principal", F.first("principal").over(rank_window)),
        )
        .filter(F.col("is_total") == 0)
        .select(
            *bucket_cols,
            (F.col("place") - 1).alias("list_rank"),
            *loan_cols,
            F.col("principal")
            .cast(snapshots.schema["principal_balance"].dataType)
            .alias("principal_balance"),
            "bucket_share",
        )
    )


def compute_early_delinquency(
    applications: DataFrame, snapshots: DataFrame, report_date: date
) -> DataFrame:
    """Compute the share of each vintage ever over 30 and 60 days past due within 90, 180 and 360 days of funding."""
    loans = (
        applications.filter(labels.is_serviced() & labels.is_funded())
        .dropna(subset=["loan_num", "loan_funded_date"])
        .groupBy(F.col("loan_num").alias("loan_id"), "book")
        .agg(F.min("loan_funded_date").alias("funded_on"))
    )
    delinquent_snapshots = (
        snapshots.filter(F.col("days_past_due") > min(EARLY_THRESHOLD_DAYS))
        .groupBy(*LOAN, "snapshot_date")
        .agg(F.max("days_past_due").alias("days_past_due"))
    )
    age = F.datediff("snapshot_date", "funded_on")
    horizon = F.col("horizon_days")
    first_delinquency_ages = [
        F.min(F.when((age >= 0) & (F.col("days_past_due") > days), age)).alias(
            f"age_at_{days}"
        )
        for days in EARLY_THRESHOLD_DAYS
    ]
    dpd_counts = [
        F.count_if(F.col(f"age_at_{days}") <= horizon).alias(f"ever_{days}")
        for days in EARLY_THRESHOLD_DAYS
    ]
    return (
        loans.join(delinquent_snapshots, list(LOAN), "left")
        .groupBy(*LOAN, "funded_on")
        .agg(*first_delinquency_ages)
        .withColumn("horizon_days", F.explode(F.lit(list(EARLY_HORIZON_DAYS))))
        .filter(F.date_add("funded_on", horizon) <= report_date)
        .groupBy("book", F.last_day("funded_on").alias("funding_month"), "horizon_days")
        .agg(F.count("*").alias("loans"), *dpd_counts)
        .withColumns(
            {
                f"ever_{days}_rate": safe_divide(f"ever_{days}", "loans")
                for days in EARLY_THRESHOLD_DAYS
            }
        )
    )


def _build_daily_account_activity(
    charge_offs: DataFrame, snapshots: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per charged-off loan and day with a balance, payment or charge-off."""
    in_scope = snapshots.filter(
        labels.in_book(policy.MAIN_BOOK) & F.isnotnull("principal_balance")
    )
    balances = in_scope.select(
        "loan_id",
        F.col("snapshot_date").alias("day"),
        "snapshot_id",
        "principal_balance",
    )
    payments = (
        transactions.filter(
            (F.col("transaction_type") == policy.PAYMENT)
            & F.isnotnull("transaction_date")
        )
        .groupBy("loan_id", F.col("transaction_date").alias("day"))
        .agg(F.sum("amount").alias("paid"))
    )
    charge_off_events = (
        charge_offs.select("loan_num", "charge_off_date")
        .toDF("loan_id", "day")
        .distinct()
    )
    return (
        balances.unionByName(payments, allowMissingColumns=True)
        .unionByName(
            charge_off_events.withColumn("is_charge_off", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("loan_id", "day")
        .agg(
            F.max_by("principal_balance", "snapshot_id").alias("balance"),
            F.sum("paid").alias("paid"),
            F.bool_or("is_charge_off").alias("is_charge_off"),
        )
        # Unlike a semi-join, an inner join is not pushed below the aggregate, so skewed loans are reduced first.
        .join(charge_off_events.select("loan_id").distinct(), "loan_id")
    )


def _compute_balance_and_recoveries(daily_activity: DataFrame) -> DataFrame:
    """Compute the latest balance as of each charge-off and the total payments after it.

    Windows read each loan's activity once in date order, which avoids joining every charge-off to the full history.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("day")
    running_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recovered = F.zeroifnull(F.sum("paid").over(full_window)) - F.zeroifnull(
        F.sum("paid").over(running_window)
    )
    metrics = daily_activity.select(
        F.col("loan_id").alias("loan_num"),
        F.col("day").alias("charge_off_date"),
        F.max(F.when(F.isnotnull("balance"), F.col("day")))
        .over(running_window)
        .alias("snapshot_date"),
        F.last("balance", ignorenulls=True).over(running_window).alias("exposure"),
        recovered.alias("recovered"),
        "is_charge_off",
    )
    return metrics.filter("is_charge_off").drop("is_charge_off")


def charge_off_exposure(
    applications: DataFrame, snapshots: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each charged-off main-book loan's last known principal, subsequent recoveries and net loss."""
    charge_offs = (
        applications.filter(
            labels.in_book(policy.MAIN_BOOK) & labels.is_serviced() & labels.is_funded()
        )
        .select(
            "application_number",
            "loan_num",
            F.col("loan_charge_off_date").alias("charge_off_date"),
        )
        .filter(F.isnotnull("charge_off_date"))
    )
    metrics = _compute_balance_and_recoveries(
        _build_daily_account_activity(charge_offs, snapshots, transactions)
    )
    join_keys = ["loan_num", "charge_off_date"]
    return (
        salted_join(
            charge_offs, metrics, join_keys, "left", spread_by=["application_number"]
        )
        .withColumn("recovered", F.zeroifnull("recovered").cast(MONEY_TOTAL_TYPE))
        .select(*charge_offs.columns, "snapshot_date", "exposure", "recovered")
        .withColumn("net_loss", F.col("exposure") - F.col("recovered"))
    )
