"""Load jobs: what they store, and what a stop, a resume or a repeat does to it."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.operators.loading import get_lead_states_as_of
from loanloom.plans.audits.jobs import application_validation
from loanloom.plans.loads import jobs
from loanloom.plans.reports.close import month_end_close
from loanloom.policy import AS_OF_TIMESTAMP
from loanloom.sources import arrivals
from loanloom.sources.extract import EXTRACT_SCHEMA
from loanloom.sources.warehouse import SchemaError, Warehouse
from loanloom.storage.table import Table
from tests.support.results import assert_matches_sql, rows, values
from tests.support.tables import append_rows, lead, loan, make_snapshot


@pytest.mark.parametrize(
    "job", [jobs.receivables_incremental_refresh, jobs.loan_status_upsert]
)
def test_a_refresh_resumes_after_a_stop_and_repeats_without_effect(
    spark, messy_dir, work_dir, monkeypatch, job
):
    merge, merged = Table.merge, []

    def stop_once_after_two_batches(table, new_rows, combine, batch):
        merge(table, new_rows, combine, batch)
        merged.append(batch)
        if len(merged) == 2:
            raise InterruptedError

    monkeypatch.setattr(Table, "merge", stop_once_after_two_batches)
    with pytest.raises(InterruptedError):
        job(spark, messy_dir, work_dir=work_dir)
    for _ in range(2):
        assert_matches_sql(
            job(spark, messy_dir, work_dir=work_dir), job.__name__, messy_dir
        )
    assert len(merged) == len(set(merged)) > 2


def test_receivables_take_in_the_rest_of_an_open_month_and_a_later_report_date(
    spark, warehouse, work_dir
):
    folder = warehouse(
        applications=[loan()],
        loan_snapshots=[make_snapshot(1, "2020-01-31", archived_at="2020-02-01")],
    )
    refresh = jobs.receivables_incremental_refresh
    january = refresh(spark, folder, report_date=date(2020, 1, 31), work_dir=work_dir)
    assert values(january, "principal", by="snapshot_date") == [1000]

    late = make_snapshot(1, "2020-01-31", principal_balance=5, archived_at="2020-02-20")
    append_rows(
        folder,
        "loan_snapshots",
        [late, late, make_snapshot(1, "2020-02-29", principal_balance=900)],
    )
    assert values(
        refresh(spark, folder, work_dir=work_dir), "principal", by="snapshot_date"
    ) == [1010, 900]


@pytest.mark.parametrize(
    "job", [jobs.receivables_incremental_refresh, jobs.loan_status_upsert]
)
def test_deliveries_in_any_order_equal_a_recomputation(spark, warehouse, work_dir, job):
    march = {"archived_at": "2020-03-01"}
    february = {"archived_at": "2020-02-01"}
    before_its_application = make_snapshot(3, "2020-02-29", **march)
    first_delivery = [make_snapshot(1, "2020-02-29", **march), before_its_application]
    folder = warehouse(applications=[loan(1), loan(2)], loan_snapshots=first_delivery)
    job(spark, folder, work_dir=work_dir)
    append_rows(
        folder,
        "loan_snapshots",
        [
            make_snapshot(2, "2020-02-29", **march),
            make_snapshot(2, "2020-01-31", **february),
        ],
    )
    append_rows(folder, "applications", [loan(3)])
    assert (
        assert_matches_sql(job(spark, folder, work_dir=work_dir), job.__name__, folder)
        >= 2
    )

    for file in Path(folder, "loan_snapshots.parquet").iterdir():
        # Ruined on purpose: a run without new files must not open the old ones.
        file.write_bytes(bytes(file.stat().st_size))
    again = job(spark, folder, work_dir=work_dir)
    assert sum(amount for (amount,) in rows(again, again.columns[-1])) == (
        3000 if "loan_id" in again.columns else 4000
    )


def test_a_backlog_is_taken_in_as_bounded_deliveries_and_survives_a_stop(
    spark, warehouse, workspace, monkeypatch
):
    monkeypatch.setattr(arrivals, "FILES_PER_DELIVERY", 2)
    folder = warehouse(loan_snapshots=[make_snapshot(1, "2020-01-31")])
    table = workspace.table("taken")
    loaded = []
    for number in range(2, 6):
        append_rows(folder, "loan_snapshots", [make_snapshot(number, "2020-01-31")])

    def load(stop_at: int | None = None) -> None:
        for name, batch in arrivals.iter_pending_batches(
            Warehouse(spark, folder), table, datetime(2020, 1, 1)
        ):
            if len(loaded) == stop_at:
                return
            table.overwrite(batch, batch=name)
            loaded.append(values(batch, "loan_id", by="snapshot_id"))

    load(stop_at=1)
    append_rows(folder, "loan_snapshots", [make_snapshot(6, "2020-01-31")])
    load()
    load()
    assert list(map(len, loaded)) == [2, 2, 2] and sorted(sum(loaded, [])) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_a_file_that_changed_after_it_was_loaded_is_refused(spark, warehouse, work_dir):
    folder = warehouse(loan_snapshots=[make_snapshot(1, "2020-01-31")])
    jobs.loan_status_upsert(spark, folder, work_dir=work_dir)
    (file,) = Path(folder, "loan_snapshots.parquet").iterdir()
    pq.write_table(pq.read_table(file)[:0], file)
    with pytest.raises(ValueError, match="has changed"):
        jobs.loan_status_upsert(spark, folder, work_dir=work_dir)


def test_reloading_a_month_replaces_only_that_month_and_its_quarantine(
    spark, warehouse, workspace, work_dir
):
    repeated = make_snapshot(1, "2020-01-31", principal_balance=1)
    first_delivery = [
        repeated,
        repeated,
        make_snapshot(1, "2020-01-31", principal_balance=2),
        make_snapshot(1, "2020-01-31", loan_status_text="active"),
        make_snapshot(1, "2020-02-10", days_past_due=None),
        make_snapshot(2, "2020-02-10"),
    ]
    counts = jobs.snapshot_archive_load(
        spark, warehouse(loan_snapshots=first_delivery), work_dir=work_dir
    )
    assert [row[2:] for row in rows(counts)] == [
        (4, 1, 1, 1, 1, 2),
        (2, 0, 1, 0, 1, 1000),
    ]

    redelivery = warehouse(
        loan_snapshots=[
            make_snapshot(9, "2020-01-31"),
            make_snapshot(1, "2020-02-10", principal_balance=3),
        ]
    )
    jobs.snapshot_archive_load(
        spark, redelivery, months=[date(2020, 2, 1)], work_dir=work_dir
    )
    assert rows(
        workspace.table("snapshot_archive").read(), "loan_id", "principal_balance"
    ) == [(1, 2), (1, 3)]
    assert rows(workspace.table("snapshot_quarantine").read(), "quarantine_reason") == [
        ("unknown_status",)
    ]


def test_merged_leads_equal_the_new_pictures_and_merging_again_changes_nothing(
    spark, messy_dir, workspace, work_dir
):
    changes = jobs.current_leads_merge(spark, messy_dir, work_dir=work_dir)
    assert rows(changes.select("change_type").distinct()) == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert jobs.current_leads_merge(spark, messy_dir, work_dir=work_dir).isEmpty()
    pictures = get_lead_states_as_of(
        Warehouse(spark, messy_dir).read("leads"), AS_OF_TIMESTAMP
    )
    assert rows(workspace.table("current_leads").read(), *pictures.columns) == rows(
        pictures
    )


def test_every_application_is_either_valid_or_quarantined(
    spark, messy_dir, workspace, work_dir
):
    offenders = set(
        rows(
            application_validation(spark, messy_dir, work_dir=work_dir),
            "application_number",
        )
    )
    table = workspace.table("checked_applications")
    everyone = rows(
        Warehouse(spark, messy_dir).read("applications"), "application_number"
    )
    assert rows(table.read(["quarantined"]), "application_number") == sorted(offenders)
    assert rows(table.read(["valid"]), "application_number") == [
        row for row in everyone if row not in offenders
    ]


def test_any_text_and_time_survives_the_extract(spark, warehouse):
    # Made-up texts: every short combination of characters that CSV readers tend to mangle.
    marks = ["", " ", "\t", '"', ",", "\\", "\n", "\r", "\0", "#", "é📱", "N"]
    marks += ["\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}"]
    texts = [
        None,
        "null",
        "x" * 70000,
        *{"".join(parts) for parts in product(marks, repeat=3)},
    ]
    leads = [
        lead(n, reject_reason=text, lead_uuid=text, price_point="-0.01")
        for n, text in enumerate(texts)
    ]
    moments = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(2018, 11, 4, 0, 30, 0, 120),
        datetime.max,
    ]
    leads += [
        lead(-1, lead_created_at=at, purchase_date=at.date(), effective=(at, None))
        for at in moments
    ]
    folder = warehouse(leads=leads)
    assert assert_matches_sql(
        jobs.lead_extract_load(spark, folder), "lead_extract_load", folder
    ) == len(leads)


def test_a_delivered_extract_quarantines_bad_rows_with_their_reason(
    spark, tmp_path, workspace, work_dir
):
    # A made-up extract, corrupted on purpose.
    span = '"[""2020-01-01 00:00:00"",{})"'
    lines = [
        ",".join(EXTRACT_SCHEMA.names[:-1]),
        f'1,,2020-01-01 08:00:00.5,,,,,,,,,{span.format("")},"[,)"',
        '2,,,,,,,,,,,,"[,)"',
        '3,,,,,,,,,,,"[,)",{}'.format(span.format('""2020-01-01 00:00:00""')),
        '4,,,,,,,,,,,"[,)",{}'.format(span.format('""soon""')),
        '5,,,one,,,,,,,,"[,)","[,)"',
    ]
    Path(tmp_path, "leads.csv").write_text("\n".join(lines) + "\n")
    stored = jobs.lead_extract_load(
        spark, "unused", extract_dir=str(tmp_path / "leads.csv"), work_dir=work_dir
    )
    assert rows(stored, "lead_created_at", "effective_from", "effective_to") == [
        (datetime(2020, 1, 1, 8, 0, 0, 500000), datetime(2020, 1, 1), None)
    ]
    reasons = values(
        workspace.table("lead_quarantine").read(), "quarantine_reason", by="lead_id"
    )
    assert reasons == [
        "null_effective",
        "empty_asserted",
        "malformed_asserted",
        "unreadable_line",
    ]


def test_validation_fails_if_any_file_has_a_wrong_type(spark, warehouse, work_dir):
    folder = warehouse(applications=[loan()])
    pq.write_table(
        pa.table({"loan_num": ["1"]}),
        Path(folder, "applications.parquet", "zz.parquet"),
    )
    with pytest.raises(SchemaError, match="files of applications disagree"):
        application_validation(spark, folder, work_dir=work_dir)
    assert not Path(work_dir).exists()


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("applications", "loan_funded"),
        ("applications", "effective_apr"),
        ("applications", "applicant_transaction_datetime"),
        ("duplicate_flags", "duplicate_application_flg"),
        ("leads", "reject_reason"),
        ("leads", "asserted"),
    ],
)
def test_one_file_that_lacks_a_column_fails_the_check(spark, warehouse, table, column):
    flag = {"application_number": 1, "duplicate_application_flg": True}
    tables = {"applications": [loan()], "leads": [lead()], "duplicate_flags": [flag]}
    folder = warehouse(**tables)
    (file,) = Path(folder, f"{table}.parquet").iterdir()
    append_rows(folder, table, tables[table])
    Warehouse(spark, folder).check(table)
    pq.write_table(
        pq.read_table(file).drop_columns(column), file.with_name("lacks one.parquet")
    )
    with pytest.raises(
        SchemaError, match=f"{table}.{column} is missing in .*lacks one"
    ):
        Warehouse(spark, folder).check(table)


@pytest.mark.parametrize(
    ("job", "output"),
    [(application_validation, "work_dir"), (month_end_close, "output_dir")],
)
def test_nothing_is_written_if_one_file_lacks_a_column(
    spark, warehouse, work_dir, job, output
):
    folder = warehouse(applications=[loan()])
    (file,) = Path(folder, "applications.parquet").iterdir()
    pq.write_table(
        pq.read_table(file).drop_columns("loan_funded"), file.with_name("zz.parquet")
    )
    with pytest.raises(SchemaError, match="loan_funded is missing"):
        job(spark, folder, **{output: work_dir})
    assert not Path(work_dir).exists()
