"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from loanloom.catalog import JOBS
from loanloom.models.cases import label_charge_off_warnings
from loanloom.sources.warehouse import Warehouse

# Jobs with no writes, so a single plan covers the whole job, plus two that stage only their loans.
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if not {"work_dir", "output_dir"} & set(job.__kwdefaults__ or ())
]
LAZY_JOBS += ["event_ledger", "report_restatement"]


@pytest.fixture(scope="module")
def plan_of(spark, messy_dir):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(job_name: str) -> str:
        result_df: DataFrame = JOBS[job_name](session, messy_dir)
        return result_df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_jobs_avoid_python_udfs_and_cross_joins_and_broadcast_only_daily_rows(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    for broadcast_subplan in plan.split("BroadcastExchange")[1:]:
        is_daily_aggregate = re.search(
            r"HashAggregate\(keys=\[snapshot_date#\d+\],",
            broadcast_subplan.split("Exchange")[0],
        )
        assert (
            is_daily_aggregate
            or re.search(r"FileScan parquet \[(\w+)", broadcast_subplan)[1]
            == "calendar_date"
        )


def test_ledger_snapshot_scan_has_filter_pushdown_and_column_pruning(plan_of):
    (scan,) = find_file_scans(plan_of("event_ledger"), "loan_snapshots")
    assert "In(snapshot_date" in scan and "EqualTo(book,main)" in scan
    assert "archived_at" not in scan and "snapshot_id" not in scan


def test_restatement_scans_snapshots_once_for_both_runs(plan_of):
    assert len(find_file_scans(plan_of("report_restatement"), "loan_snapshots")) == 1


@pytest.mark.parametrize("name", ["largest_delinquent_loans", "loan_audit_sample"])
def test_top_n_jobs_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_loan_timeline_windows_share_one_shuffle_and_sort(plan_of):
    post_dedup_plan = plan_of("delinquency_spells").partition(
        "HashAggregate(keys=[loan_id"
    )[0]
    assert post_dedup_plan.count("Exchange") == post_dedup_plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "name", ["delinquency_spells", "daily_portfolio_balance", "charge_off_exposure"]
)
def test_timelines_scan_balances_once_and_partially_aggregate_before_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    (balance_scan,) = (
        scan
        for scan in find_file_scans(plan, "loan_snapshots")
        if "principal_balance" in scan
    )
    assert (
        "Sample" not in plan
        and "partial_max_by"
        in plan.partition(balance_scan)[0].rpartition("Exchange")[2]
    )


def test_roll_rates_and_charge_off_warnings_push_down_month_end_filter(
    spark, messy_dir, plan_of
):
    (scan,) = find_file_scans(plan_of("roll_rate_matrix"), "loan_snapshots")
    assert "In(snapshot_date" in scan.partition("PushedFilters")[2]
    read = Warehouse(spark, messy_dir).read
    labeled_df = label_charge_off_warnings(read("loan_snapshots"), read("applications"))
    assert "In(snapshot_date" in spark._jvm.PythonSQLUtils.explainString(
        labeled_df._jdf.queryExecution(), "formatted"
    )


def test_funnel_scans_lead_records_twice_and_ledger_reads_staged_loans(plan_of):
    assert len(find_file_scans(plan_of("lead_funnel"), "lead_records")) == 2
    assert find_file_scans(plan_of("event_ledger"), "applications") == []


def test_payment_allocation_scans_and_shuffles_transactions_once(spark, messy_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    allocated_df = JOBS["payment_allocation"](session, messy_dir)
    assert allocated_df.collect()
    final_plan = (
        allocated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        len(find_file_scans(final_plan, "loan_transactions")) == 1
        and final_plan.count("ReusedExchange") == 2
    )
    assert "Exchange" not in final_plan.partition("SortMergeJoin")[0]
