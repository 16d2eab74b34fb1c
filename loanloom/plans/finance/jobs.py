"""Accounting and investor reporting jobs: credit loss allowance, prepayment speeds and the loan tape."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.dates import require_month_ends
from loanloom.operators import allowance, prepayment, tape
from loanloom.operators.roll_rates import build_loan_transitions
from loanloom.policy import REPORT_DATE
from loanloom.sources.warehouse import Warehouse, read_snapshots_in_small_splits
from loanloom.storage.workspace import Workspace


def credit_loss_allowance(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    history_months: int = 12,
    horizon_months: int = 24,
) -> DataFrame:
    """Compute each book's month-end credit loss allowance and monthly provision expense.

    The allowance is the outstanding principal expected to charge off within `horizon_months`, based on the roll rates
    of the last `history_months`. The provision is the amount added to the allowance after the month's charge-offs.
    """
    require_month_ends(report_date)
    transitions = allowance.aggregate_principal_transitions(
        build_loan_transitions(
            read_snapshots_in_small_splits(spark, source_dir), report_date
        )
    )
    return allowance.compute_allowance_rollforward(
        transitions, report_date, history_months, horizon_months
    )


def prepayment_speeds(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly and annualized prepayment rates for each installment loan vintage."""
    read = Warehouse(spark, source_dir).read
    snapshots = read_snapshots_in_small_splits(spark, source_dir)
    loans = prepayment.get_scheduled_loans(read("applications"))
    transitions = build_loan_transitions(snapshots, report_date)
    return prepayment.compute_prepayment_speeds(
        prepayment.compute_loan_prepayments(loans, transitions)
    )


def loan_tape(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every funded loan's terms, latest status, payments and delinquency history, with control totals.

    Writes `loan_tape`, then computes `loan_tape_totals` from the written data. Both tables are partitioned by
    `report_date`, and a rerun overwrites only its own partition.
    """
    require_month_ends(report_date)
    warehouse = Warehouse(spark, source_dir, small_splits=True)
    workspace = Workspace(spark, output_dir)
    source_tables = ("applications", "loan_snapshots", "loan_transactions")
    warehouse.check(*source_tables, remember_in=workspace)

    def publish_partition(table_name: str, df: DataFrame) -> DataFrame:
        table = workspace.table(table_name, partition_by="report_date", rebalance=False)
        table.replace_partitions(
            df.withColumn("report_date", F.lit(report_date)), [report_date]
        )
        return table.read([report_date]).drop("report_date")

    published_tape = publish_partition(
        "loan_tape", tape.loan_tape(*map(warehouse.read, source_tables), report_date)
    )
    publish_partition("loan_tape_totals", tape.compute_control_totals(published_tape))
    return published_tape
