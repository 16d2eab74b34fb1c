"""Data quality checks that validate the source tables against the reports' assumptions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels, status
from loanloom.functions.dates import month_end_sequence
from loanloom.functions.numbers import safe_divide, total
from loanloom.operators import snapshots as archive
from loanloom.operators.business_calendar import filter_to_month_ends
from loanloom.operators.joins import has_null_key, salted_join

LOAN_KEY = ["loan_num", "lms", "book"]


def _violates(requirement: Column) -> Column:
    return ~requirement.eqNullSafe(True)


def _application_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which an application violates it."""
    first_outcome_date = F.least("loan_paid_off_date", "loan_charge_off_date")
    is_main_payoff = labels.in_book(policy.MAIN_BOOK) & F.isnotnull(
        "loan_paid_off_date"
    )
    common_rules = {
        "no_application_time": F.isnull("applicant_transaction_datetime"),
        "bad_state": _violates(F.col("state_code").rlike(r"\A[A-Z]{2}\z")),
        "unfunded_outcome": _violates(labels.is_funded())
        & first_outcome_date.isNotNull(),
    }
    funded_rules = {
        "no_loan_key": has_null_key(["lms", "loan_num"]),
        "no_funding_date": F.isnull("loan_funded_date"),
        "bad_amount": _violates(F.col("loan_actual_amount") > 0),
        "bad_term": _violates(F.col("loan_term_in_days") > 0),
        "outcome_before_funding": first_outcome_date < F.col("loan_funded_date"),
        "unclassified_payoff": is_main_payoff
        & _violates(F.col("refinance_payoff_flag").isin(0, 1)),
        "shared_loan_key": ~has_null_key(LOAN_KEY) & F.isnull("is_sole_holder"),
    }
    return common_rules | {
        name: labels.is_funded() & condition for name, condition in funded_rules.items()
    }


def with_rule_violations(applications: DataFrame) -> DataFrame:
    """Add `broken_rules`, an array of the names of the rules that each application violates.

    Flagging applications with a unique loan key, rather than those with a duplicate one, lets the join use the
    unique application number. This avoids skew when many applications share a loan key.
    """
    unique_key_applications = (
        applications.filter(labels.is_funded())
        .groupBy(*LOAN_KEY)
        .agg(
            F.min("application_number").alias("application_number"),
            (F.count("*") == 1).alias("is_sole_holder"),
        )
        .filter("is_sole_holder")
        .drop(*LOAN_KEY)
    )
    violations = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in _application_rules().items()))
    )
    joined = applications.join(unique_key_applications, "application_number", "left")
    return joined.select(*applications.columns, violations.alias("broken_rules"))


def check_join_integrity(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return a one-row summary of how an equi-join would drop or fan out left rows, without running the join.

    Both inputs must contain only their join keys, in the same order. Rows are counted per key in one shuffle.
    """
    keys = left_keys.columns
    is_left = F.col("is_left")
    key_counts = (
        left_keys.withColumn("is_left", F.lit(True))
        .union(right_keys.dropna().withColumn("is_left", F.lit(False)))
        .groupBy(*keys)
        .agg(F.count_if(is_left).alias("rows"), F.count_if(~is_left).alias("matches"))
    )
    left_count = F.col("rows")
    match_count = F.col("matches")
    categories = {
        "null_key_rows": has_null_key(keys),
        "unmatched_rows": ~has_null_key(keys) & (match_count == 0),
        "single_match_rows": match_count == 1,
        "multi_match_rows": match_count > 1,
    }
    return key_counts.filter(left_count > 0).agg(
        total(left_count).alias("left_rows"),
        *(
            total(F.when(condition, left_count)).alias(name)
            for name, condition in categories.items()
        ),
        total(left_count * match_count).alias("joined_rows"),
        F.zeroifnull(F.max(match_count)).alias("max_matches"),
    )


def find_snapshot_gaps(
    snapshots: DataFrame, calendar: DataFrame, report_date: date
) -> DataFrame:
    """Return the month ends that fall between two of a loan's snapshots but have no snapshot.

    Only a month's first and last snapshots can border a gap, so daily rows are aggregated by month first.
    """
    latest = F.max(F.struct("snapshot_date", "snapshot_id", "principal_balance"))
    monthly = snapshots.groupBy(
        *archive.LOAN, F.last_day("snapshot_date").alias("month")
    ).agg(
        F.min("snapshot_date").alias("first_date"),
        latest["snapshot_date"].alias("previous_date"),
        latest["principal_balance"].alias("previous_principal"),
    )
    next_date = F.lead("first_date").over(
        Window.partitionBy(*archive.LOAN).orderBy("month")
    )
    gap_start = F.greatest(
        F.date_add("previous_date", 1), F.lit(policy.FIRST_MONTH_END)
    )
    gap_end = F.least(F.add_months("next_date", -1), F.lit(report_date))
    gaps = (
        monthly.withColumn("next_date", next_date)
        .filter(F.isnotnull("next_date"))
        .withColumn("month_end", F.explode(month_end_sequence(gap_start, gap_end)))
        .select(
            "book",
            "loan_id",
            "month_end",
            "previous_date",
            "next_date",
            "previous_principal",
        )
    )
    return filter_to_month_ends(gaps, "month_end", calendar, report_date)


def find_outcome_mismatches(
    applications: DataFrame, snapshots: DataFrame, report_date: date
) -> DataFrame:
    """Return main-book loans whose milestone dates and latest snapshot imply different outcomes."""
    in_book = labels.in_book(policy.MAIN_BOOK)
    loans = applications.filter(
        in_book
        & labels.is_serviced()
        & labels.is_funded()
        & (F.col("loan_funded_date") <= report_date)
    )
    milestone_outcome = (
        F.when(F.col("loan_charge_off_date") <= report_date, "charged_off")
        .when(F.col("loan_paid_off_date") <= report_date, "paid_off")
        .otherwise("open")
    )
    snapshot_outcome = (
        F.when(status.is_active(), "open")
        .when(status.is_closed_as(*policy.PAID_OFF_SUB_STATUSES), "paid_off")
        .when(status.is_closed_as(policy.CHARGED_OFF_SUB_STATUS), "charged_off")
        .when(status.is_closed_as(*policy.CANCELLED_SUB_STATUSES), "cancelled")
        .when(F.isnull("snapshot_date"), "missing")
        .otherwise("unknown")
    )
    in_scope = snapshots.filter(in_book & (F.col("snapshot_date") <= report_date))
    statuses = archive.get_latest_snapshots(
        in_scope, ["loan_status_id", "loan_sub_status_id", "principal_balance"]
    )
    lookup = statuses.withColumnRenamed("loan_id", "loan_num")
    return (
        salted_join(
            loans, lookup, ["loan_num"], "left", spread_by=["application_number"]
        )
        .withColumns({"by_dates": milestone_outcome, "by_snapshot": snapshot_outcome})
        .filter(F.col("by_dates") != F.col("by_snapshot"))
        .select(
            "application_number",
            "loan_num",
            "by_dates",
            "by_snapshot",
            "snapshot_date",
            "principal_balance",
        )
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding the stratum size and each row's sampling weight.

    Rows are ranked by a hash of their unique `key`, so the sample is independent of storage layout. The window
    computes only a rank, which lets Spark limit each task to `size` rows per stratum before the shuffle.
    """
    hash_window = Window.partitionBy(*strata).orderBy(F.xxhash64(F.lit(seed), key), key)
    sampled = df.withColumn("sample_number", F.row_number().over(hash_window)).filter(
        F.col("sample_number") <= size
    )
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(size))).alias(
        "sample_weight"
    )
    other_cols = [name for name in df.columns if name not in strata]
    return sampled.join(stratum_sizes, list(strata)).select(
        *strata, "sample_number", "stratum_size", weight, *other_cols
    )
