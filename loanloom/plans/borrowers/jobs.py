"""Jobs that traverse the links from each loan to the borrower's next loan."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import borrowers, retention
from loanloom.operators.copies import expand_copies
from loanloom.policy import PAYOFF_WINDOW_END, PAYOFF_WINDOW_START, REPORT_DATE
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.workspace import Workspace


def retention_pairs(
    spark: SparkSession,
    source_dir: str,
    *,
    window_start: date = PAYOFF_WINDOW_START,
    window_end: date = PAYOFF_WINDOW_END,
) -> DataFrame:
    """Return each paid-off loan with its duration in days, the borrower's next loan and the gap between them."""
    read = Warehouse(spark, source_dir).read
    return expand_copies(
        retention.retention_pairs(
            read("applications"), read("retention_links"), window_start, window_end
        )
    )


def retention_curve(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    window_start: date = PAYOFF_WINDOW_START,
    window_end: date = PAYOFF_WINDOW_END,
) -> DataFrame:
    """Compute the cumulative share of paid-off borrowers who took another loan, by observation month."""
    read = Warehouse(spark, source_dir).read
    pairs = retention.retention_pairs(
        read("applications"), read("retention_links"), window_start, window_end
    )
    return retention.retention_curve(
        retention.build_retention_cohorts(pairs, report_date)
    )


def borrower_chains(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Assign a shared identifier to all of a borrower's loans by following next-loan links transitively."""
    links = Warehouse(spark, source_dir).read("retention_links")
    return Workspace(spark, work_dir).iterate(
        partial(borrowers.chains, links), "borrower_chains"
    )


def borrower_lifetime_value(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Attribute all of a borrower's loans to the borrower's acquisition month and channel."""
    read = Warehouse(spark, source_dir).read
    workspace = Workspace(spark, work_dir)
    compute = partial(
        borrowers.lifetime_value, read("applications"), read("retention_links")
    )
    return workspace.iterate(compute, "borrower_lifetime_value")


def refinance_depth(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Trace each refinance back to its original loan and count the rollovers."""
    read = Warehouse(spark, source_dir).read
    workspace = Workspace(spark, work_dir)
    compute = partial(
        borrowers.refinance_depth, read("applications"), read("retention_links")
    )
    return workspace.iterate(compute, "refinance_depth")
