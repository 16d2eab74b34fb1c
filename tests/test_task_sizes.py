"""Test that full-archive jobs scale by task count rather than task size, and avoid unnecessary shuffles."""

from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from loanloom.catalog import JOBS
from loanloom.operators import loading
from loanloom.sources.warehouse import Warehouse
from tests.support.results import assert_matches_sql
from tests.support.tables import loan, make_snapshot, write_warehouse


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Create a warehouse whose archive is a single 72 MB file, mostly synthetic padding in an unused column."""
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(60)]
    archive = [
        make_snapshot(number, day, days_past_due=number * day.day)
        for day in days
        for number in range(12)
    ]
    loans = [loan(number, loan_charge_off_date="2020-02-20") for number in range(12)]
    source_dir = write_warehouse(
        tmp_path_factory.mktemp("bulky"), applications=loans, loan_snapshots=archive
    )
    (file,) = Path(source_dir, "loan_snapshots.parquet").iterdir()
    padded = pq.read_table(file).append_column(
        "padding", pa.array([bytes(100_000)] * len(archive))
    )
    pq.write_table(
        padded, file, row_group_size=12, compression="none", use_dictionary=False
    )
    return source_dir


@pytest.fixture
def busy_cluster(spark) -> SparkSession:
    """Create a session that partitions scans by input size only, regardless of available cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def count_tasks_by_stage(
    session: SparkSession, name: str, source_dir: str
) -> list[int]:
    """Run a job, validate its result, and return the task count of each stage."""
    context = session.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert assert_matches_sql(JOBS[name](session, source_dir), name, source_dir)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return [stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage]


def test_small_splits_preserve_session_config_and_return_rows_in_same_session(
    busy_cluster, bulky_dir
):
    original_conf = busy_cluster.conf.getAll
    archive = Warehouse(busy_cluster, bulky_dir, small_splits=True).read(
        "loan_snapshots"
    )
    base = Warehouse(busy_cluster, bulky_dir).read("loan_snapshots")
    assert (archive.rdd.getNumPartitions(), base.rdd.getNumPartitions()) == (5, 1)
    assert busy_cluster.conf.getAll == original_conf
    archive.createTempView("archive")
    assert archive.schema == base.schema and sorted(
        busy_cluster.table("archive").collect()
    ) == sorted(base.collect())


def test_small_splits_respect_session_partition_config(busy_cluster, bulky_dir):
    warehouse = Warehouse(busy_cluster, bulky_dir, small_splits=True)
    busy_cluster.conf.set("spark.sql.files.minPartitionNum", "20")
    assert warehouse.read("loan_snapshots").rdd.getNumPartitions() >= 20
    busy_cluster.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert warehouse.read("loan_snapshots").rdd.getNumPartitions() >= 60


def test_archive_load_shuffles_once_and_writes_few_files(
    spark, bulky_dir, workspace, work_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan(writer, path):
        plans[Path(path).parent.name] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    name = "snapshot_archive_load"
    assert (
        assert_matches_sql(
            JOBS[name](spark, bulky_dir, work_dir=work_dir), name, bulky_dir
        )
        == 60
    )
    assert plans["snapshot_archive"].count("Exchange") == 1
    assert (
        len(workspace.table("snapshot_archive").read().inputFiles())
        <= spark.sparkContext.defaultParallelism + 1
    )


def test_clean_snapshots_task_count_scales_with_row_count(
    spark, bulky_dir, monkeypatch
):
    monkeypatch.setattr(loading, "SNAPSHOTS_PER_TASK", 8)
    cleaned = loading.clean_snapshots(
        Warehouse(spark, bulky_dir).read("loan_snapshots")
    )
    sizes = [
        size
        for _, size in cleaned.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 720 and max(sizes) <= 9


@pytest.mark.parametrize(
    "name", ["daily_portfolio_balance", "delinquency_spells", "charge_off_exposure"]
)
def test_latest_correction_selection_uses_small_splits(busy_cluster, bulky_dir, name):
    assert max(count_tasks_by_stage(busy_cluster, name, bulky_dir)) >= 5


@pytest.mark.parametrize(
    "name", ["loan_status_upsert", "outcome_reconciliation", "loan_tape"]
)
def test_latest_snapshot_selection_uses_small_splits(busy_cluster, bulky_dir, name):
    assert max(count_tasks_by_stage(busy_cluster, name, bulky_dir)) >= 5


def test_status_history_scan_and_sort_tasks_scale_with_snapshot_count(
    busy_cluster, bulky_dir, monkeypatch
):
    monkeypatch.setattr(loading, "SNAPSHOTS_PER_TASK", 60)
    busy_cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert {5, 12} <= set(
        count_tasks_by_stage(busy_cluster, "loan_status_history", bulky_dir)
    )
    assert busy_cluster.conf.get("spark.sql.shuffle.partitions") == "1"
