"""Tests that streaming results are independent of arrival order, micro-batch boundaries, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.catalog import JOBS
from loanloom.storage.files import HadoopDirectory
from loanloom.streaming import leads, loans
from tests.support.messy import generate_messy_tables
from tests.support.results import assert_matches_sql, rows
from tests.support.tables import (
    append_rows,
    make_draw,
    lead,
    loan,
    make_lead_record,
    make_snapshot,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ("applications", "loan_snapshots", "draws", "leads", "lead_records")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_batch_result_with_out_of_order_data_and_replayed_batch(
    spark, warehouse, work_dir, monkeypatch, name
):
    tables = generate_messy_tables(seed=1)
    input_dir = warehouse(**tables | dict.fromkeys(STREAMED_TABLES, []))
    original_create_text = HadoopDirectory.create_text

    def append_batch(row_slice: slice) -> None:
        for table in STREAMED_TABLES:
            append_rows(input_dir, table, tables[table][row_slice])

    def fail_after_first_commit(*args):
        original_create_text(*args)
        raise InterruptedError

    append_batch(slice(0, 150))
    JOBS[name](spark, input_dir, work_dir=work_dir)
    append_batch(slice(150, -8))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(HadoopDirectory, "create_text", fail_after_first_commit)
        JOBS[name](spark, input_dir, work_dir=work_dir)
    append_batch(slice(-8, None))
    assert (
        assert_matches_sql(
            JOBS[name](spark, input_dir, work_dir=work_dir), name, input_dir
        )
        > 0
    )


def test_lead_volume_skips_duplicate_input_and_rewrites_only_changed_partitions(
    spark, warehouse, work_dir
):
    def list_written_days() -> list[str]:
        return sorted(
            path.name[-2:]
            for path in Path(work_dir, "lead_volume_slots").glob("write=*/window_day=*")
        )

    batch = [lead(day, lead_created_at=f"2020-01-{day} 20:00") for day in (10, 15, 20)]
    input_dir = warehouse(leads=batch)
    leads.stream_lead_volume(spark, input_dir, work_dir=work_dir)
    append_rows(input_dir, "leads", batch)
    leads.stream_lead_volume(spark, input_dir, work_dir=work_dir)
    assert list_written_days() == ["10", "15", "20"]
    append_rows(
        input_dir, "leads", [*batch, lead(99, lead_created_at="2020-01-15 21:00")]
    )
    assert max(
        rows(
            leads.stream_lead_volume(spark, input_dir, work_dir=work_dir), "lead_count"
        )
    ) == (2,)
    assert list_written_days() == ["10", "15", "15", "20"]


def test_applies_duplicate_flags_arriving_with_their_application(
    spark, warehouse, work_dir
):
    input_dir = warehouse(applications=[loan(1)])
    loans.stream_origination_cohorts(spark, input_dir, work_dir=work_dir)
    append_rows(
        input_dir,
        "duplicate_flags",
        [{"application_number": 2, "duplicate_application_flg": True}],
    )
    append_rows(input_dir, "applications", [loan(2), loan(3)])
    assert rows(
        loans.stream_origination_cohorts(spark, input_dir, work_dir=work_dir),
        "total_loans",
    ) == [(2,)]


def test_id_range_filter_matches_only_ranges_in_batch(spark):
    batch_df = spark.range(1).selectExpr(
        "explode(array(3L, 50000L, 99990L, 99992L, 99999L, NULL)) AS id"
    )
    matched_ids = {
        row_id
        for (row_id,) in rows(
            spark.range(100_000).filter(loans.build_id_range_filter(batch_df, "id"))
        )
    }
    assert {3, 50_000, 99_990, 99_992, 99_999} <= matched_ids and len(matched_ids) <= 6


def test_corrected_snapshot_removes_loan_from_aging_bucket(spark, warehouse, work_dir):
    input_dir = warehouse(
        loan_snapshots=[
            make_snapshot(1, "2019-12-31"),
            make_snapshot(1, "2020-01-31", days_past_due=40),
        ]
    )
    assert rows(
        loans.stream_month_end_aging(spark, input_dir, work_dir=work_dir),
        "aging_bucket",
    ) == [(0,), (60,)]
    append_rows(
        input_dir,
        "loan_snapshots",
        [make_snapshot(1, "2020-01-31", loan_sub_status_id=39)],
    )
    assert rows(
        loans.stream_month_end_aging(spark, input_dir, work_dir=work_dir),
        "aging_bucket",
    ) == [(0,)]


def test_newer_version_retracts_draw_from_totals(spark, warehouse, work_dir):
    completed_draw = make_draw(1, "2020-01-20", asserted=("2020-01-20", None))
    input_dir = warehouse(
        draws=[completed_draw],
        loan_transactions=[{"transaction_id": 1, "transaction_type": "advance"}],
    )
    assert rows(
        loans.stream_draw_totals(spark, input_dir, work_dir=work_dir),
        "subsequent_draws",
    ) == [(50,)]
    append_rows(
        input_dir,
        "draws",
        [completed_draw | {"draw_status_id": 3, "asserted": ("2020-01-21", None)}],
    )
    assert loans.stream_draw_totals(spark, input_dir, work_dir=work_dir).isEmpty()


def test_late_calls_merge_and_extend_visits_across_month_boundary(
    spark, warehouse, work_dir
):
    calls = [
        make_lead_record(1, "url", recorded_at=ts)
        for ts in ("2020-01-31 23:15", "2020-02-01 00:15", "2020-01-31 23:45")
    ]
    input_dir = warehouse(lead_records=calls[:2])
    assert leads.stream_lead_visits(spark, input_dir, work_dir=work_dir).count() == 2
    append_rows(input_dir, "lead_records", calls)
    visits_df = leads.stream_lead_visits(spark, input_dir, work_dir=work_dir)
    assert rows(visits_df) == [
        (1, datetime(2020, 1, 31, 23, 15), datetime(2020, 2, 1, 0, 15), 3, 0)
    ]

    calls_during_and_after_visit = [
        make_lead_record(1, "url", recorded_at=ts)
        for ts in ("2020-01-31 23:20", "2020-02-01 00:45")
    ]
    append_rows(input_dir, "lead_records", calls_during_and_after_visit)
    visits_df = leads.stream_lead_visits(spark, input_dir, work_dir=work_dir)
    assert rows(visits_df, "visit_end", "call_count") == [
        (datetime(2020, 2, 1, 0, 45), 5)
    ]


def test_visits_are_not_double_counted_when_job_fails_after_commit(
    spark, warehouse, work_dir, monkeypatch
):
    input_dir = warehouse(
        lead_records=[make_lead_record(1, "url", recorded_at="2020-01-10 09:00")]
    )
    original_create_text = HadoopDirectory.create_text

    def fail_after_visits_commit(table_dir, *args):
        original_create_text(table_dir, *args)
        if table_dir.root.endswith("lead_visits"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(HadoopDirectory, "create_text", fail_after_visits_commit)
        leads.stream_lead_visits(spark, input_dir, work_dir=work_dir)
    assert rows(
        leads.stream_lead_visits(spark, input_dir, work_dir=work_dir), "call_count"
    ) == [(1,)]


def test_matches_application_arriving_before_its_lead(spark, warehouse, work_dir):
    timestamps = {1: "2020-01-17 09:00", 2: "2020-01-17 09:00:00.000001"}
    applications = [
        make_lead_record(n, "application", application_number=n, recorded_at=ts)
        for n, ts in timestamps.items()
    ]
    input_dir = warehouse(lead_records=applications)
    assert leads.stream_lead_application_match(
        spark, input_dir, work_dir=work_dir
    ).isEmpty()
    append_rows(input_dir, "leads", [lead(1), lead(2)])
    matches_df = leads.stream_lead_application_match(
        spark, input_dir, work_dir=work_dir
    )
    assert rows(matches_df, "lead_id", "seconds_to_apply") == [
        (1, 7 * 86400),
        (2, None),
    ]


@pytest.mark.parametrize(
    "job", [loans.stream_month_end_aging, leads.stream_lead_visits]
)
def test_empty_source_directory_returns_empty_table(spark, tmp_path, work_dir, job):
    for table in STREAMED_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    for _ in range(2):
        assert job(spark, str(tmp_path), work_dir=work_dir).isEmpty()


def test_polling_job_ingests_new_files_until_stopped(
    spark, warehouse, workspace, work_dir
):
    def wait_for_alerts(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not (table := workspace.table("delinquency_alerts")).exists
            or table.read().count() != expected_count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    input_dir = warehouse(
        loan_snapshots=[make_snapshot(1, "2020-01-05", days_past_due=5)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            loans.stream_delinquency_alerts,
            spark,
            input_dir,
            work_dir=work_dir,
            poll_seconds=1,
        )
        try:
            wait_for_alerts(1)
            append_rows(
                input_dir,
                "loan_snapshots",
                [make_snapshot(1, "2020-02-05", days_past_due=36)],
            )
            wait_for_alerts(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result(), "threshold_days", "days_past_due") == [
        (1, 5),
        (31, 36),
    ]
