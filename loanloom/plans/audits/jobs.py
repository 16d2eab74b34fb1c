"""Data quality jobs that find records the reports would silently drop, double-count or misinterpret."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions import labels
from loanloom.operators import audits, leads, overlaps, waterfalls
from loanloom.plans.main_book.book import MainBook
from loanloom.policy import AS_OF_TIMESTAMP, MAIN_BOOK, REPORT_DATE
from loanloom.sources.warehouse import Warehouse, read_snapshots_in_small_splits
from loanloom.storage.workspace import Workspace

VERSIONED_TABLES = {"leads": "lead_id", "draws": "draw_id"}


def application_validation(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine applications that would distort the reports, and return their rule violations.

    All applications are written to `checked_applications` in one commit, partitioned into `valid` and `quarantined`.
    """
    warehouse = Warehouse(spark, source_dir)
    warehouse.check("applications")
    validation_status = F.when(F.size("broken_rules") == 0, "valid").otherwise(
        "quarantined"
    )
    table = Workspace(spark, work_dir).table(
        "checked_applications", partition_by="verdict", rebalance=False
    )
    table.overwrite(
        audits.with_rule_violations(warehouse.read("applications")).withColumn(
            "verdict", validation_status
        )
    )
    rule_name = F.explode("broken_rules").alias("rule_name")
    return table.read(["quarantined"]).select("application_number", rule_name, "book")


def join_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that each report join drops or duplicates, since the sources have no key constraints."""
    read = Warehouse(spark, source_dir).read
    applications = read("applications")
    draws = read("draws")
    main_book = applications.filter(labels.in_book(MAIN_BOOK))
    joins = {
        "duplicate_flag": (
            applications.select("application_number"),
            read("duplicate_flags").select("application_number"),
        ),
        "snapshot_loan": (
            read("loan_snapshots").select("loan_id", "book"),
            applications.filter(labels.is_serviced()).select("loan_num", "book"),
        ),
        "draw_loan": (draws.select("loan_id"), main_book.select("loan_num")),
        "draw_transaction": (
            draws.select("loan_transaction_id"),
            read("loan_transactions").select("transaction_id"),
        ),
        "successor": (
            read("retention_links").select("retention_loan_num", "retention_lms"),
            main_book.select("loan_num", "lms"),
        ),
        "lead_underwriting": (
            read("leads").select("lead_id"),
            read("lead_records")
            .filter(leads.is_record("underwriting"))
            .select("lead_id"),
        ),
    }
    results = (
        audits.check_join_integrity(*sides).select(F.lit(name).alias("join_name"), "*")
        for name, sides in joins.items()
    )
    return reduce(DataFrame.unionByName, results)


def version_overlap_audit(
    spark: SparkSession,
    source_dir: str,
    *,
    clock: datetime = AS_OF_TIMESTAMP,
    work_dir: str | None = None
) -> DataFrame:
    """Find leads and draws with overlapping versions, which the reports would double-count."""
    read = Warehouse(spark, source_dir).read
    versions_per_table = [
        read(table).select(
            F.col(key).alias("entity_id"),
            F.lit(table).alias("table_name"),
            "effective",
            "asserted",
        )
        for table, key in VERSIONED_TABLES.items()
    ]
    versions = reduce(DataFrame.unionByName, versions_per_table)
    workspace = Workspace(spark, work_dir)
    compute = partial(
        overlaps.conflicting_versions, versions, ["entity_id", "table_name"], clock
    )
    conflicts = workspace.iterate(compute, "version_conflicts")
    return conflicts.select(
        "table_name", "entity_id", "version_count", "conflict_pairs", "current_versions"
    )


def snapshot_gap_audit(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find missing month-end snapshots, which drop a loan's principal from the reports or make it look unfunded."""
    read = Warehouse(spark, source_dir).read
    return audits.find_snapshot_gaps(
        read("loan_snapshots"), read("business_calendar"), report_date
    )


def outcome_reconciliation(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find loans whose outcome differs between the milestone dates and the status snapshots."""
    read = Warehouse(spark, source_dir).read
    return audits.find_outcome_mismatches(
        read("applications"),
        read_snapshots_in_small_splits(spark, source_dir),
        report_date,
    )


def loan_audit_sample(
    spark: SparkSession, source_dir: str, *, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of loans for spot checks, stratified by book and funding month."""
    applications = Warehouse(spark, source_dir).read("applications")
    loans = (
        applications.filter(labels.is_funded() & F.isnotnull("loan_funded_date"))
        .withColumn("funding_month", F.last_day("loan_funded_date"))
        .select(
            "book",
            "funding_month",
            "application_number",
            "loan_num",
            "loan_actual_amount",
        )
    )
    return audits.stratified_sample(
        loans, ["book", "funding_month"], "application_number", sample_size, seed
    )


def application_waterfall(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Reconcile applications received to those reported, itemizing exclusions by reason and any double counting."""
    read = Warehouse(spark, source_dir).read
    return waterfalls.application_waterfall(
        read("applications"), read("duplicate_flags"), report_date
    )


def principal_waterfall(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Reconcile the principal in the servicer's archive to the reported principal, by month end."""
    book = MainBook(Warehouse(spark, source_dir), report_date)
    return waterfalls.principal_waterfall(book.month_end_snapshots(), book.loans())
