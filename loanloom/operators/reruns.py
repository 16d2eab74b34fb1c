"""Compute multiple monthly runs in a single pass over the ledger.

Advancing the report date only adds entries. Each entry of the latest run is therefore assigned an effective
date, the ledger is aggregated once with that date as an extra grouping key, and every earlier run is derived
from those small subtotals. The sources are read once regardless of the number of runs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import sum_money
from loanloom.operators import draws, ledger
from loanloom.operators.copies import COPIES


def with_effective_date(branch: DataFrame) -> DataFrame:
    """Add `counts_from` if missing: the application month or, for balances, the snapshot date if that is later."""
    if "counts_from" in branch.columns:
        return branch
    if "snapshot_date" in branch.columns:
        return branch.withColumn(
            "counts_from", F.greatest("app_month", "snapshot_date")
        )
    return branch.withColumn("counts_from", F.col("app_month"))


def build_effective_dated_draw_entries(
    monthly_draws: DataFrame, loans: DataFrame
) -> DataFrame:
    """Build draw entries for every run: a null cohort before the credit line's application month, then its cohort."""
    line_cohorts = draws.count_line_cohorts(loans)
    placeholder_cohorts = line_cohorts.groupBy("loan_num").agg(
        F.min("app_month").alias("counts_until"), F.lit(1).alias(COPIES)
    )
    return with_effective_date(
        draws.build_draw_entries(
            monthly_draws,
            line_cohorts.unionByName(placeholder_cohorts, allowMissingColumns=True),
        )
    )


def compute_monthly_runs(
    branches: Sequence[DataFrame],
    report_dates: Sequence[date],
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the effective-dated ledger's totals as of each report date. Report dates must be month ends."""
    totals = ledger.rollup(branches, [*keys, *ledger.VALIDITY_COLUMNS], measures)
    valid_from = F.col("counts_from")
    valid_until = F.col("counts_until")
    report_date = F.col("report_date")
    return (
        totals.withColumn("report_date", F.explode(F.lit(list(report_dates))))
        .filter(
            (valid_from.isNull() | (valid_from <= report_date))
            & (valid_until.isNull() | (report_date < valid_until))
        )
        .groupBy("report_date", *keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def diff_runs(
    runs: DataFrame,
    old_date: date,
    new_date: date,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return every key and measure whose value differs between two runs. Nulls and missing rows are treated as 0."""
    is_old = F.col("report_date") == old_date
    is_new = F.col("report_date") == new_date
    old_value, new_value = (
        sum_money(F.when(in_run, F.col("value"))) for in_run in (is_old, is_new)
    )
    return (
        runs.unpivot(["report_date", *keys], list(measures), "measure", "value")
        .groupBy(*keys, "measure")
        .agg(
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            (new_value - old_value).alias("difference"),
            (~F.bool_or(is_old)).alias("is_new_row"),
        )
        .filter(F.col("difference") != 0)
    )
