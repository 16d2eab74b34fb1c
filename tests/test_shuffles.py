"""Tests that jobs minimize shuffle volume and still handle edge-case rows correctly."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession

from loanloom.catalog import JOBS
from tests.support.results import assert_matches_sql, rows
from tests.support.tables import loan, make_transaction, make_snapshot


@pytest.fixture
def unbroadcast(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def collect_shuffle_stats(df: DataFrame) -> list[tuple[int, list[str]]]:
    """Execute the plan and return (row count, column names) for each shuffle read, including reused exchanges."""

    def collect_from_subtree(node) -> list[tuple[int, list[str]]]:
        node_type = node.getClass().getSimpleName()
        if node_type.endswith("QueryStageExec"):
            return collect_from_subtree(node.plan())
        if node_type == "ReusedExchangeExec":
            return collect_from_subtree(node.child())[:1]
        stats = []
        if node_type == "ShuffleExchangeExec":
            stats.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    list(node.schema().fieldNames()),
                )
            )
        return stats + [
            shuffle
            for n in range(node.children().size())
            for shuffle in collect_from_subtree(node.children().apply(n))
        ]

    df.collect()
    return collect_from_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_worklist_reads_snapshot_shuffle_once_with_single_aggregate(
    unbroadcast, warehouse
):
    snapshots = [
        make_snapshot(loan_id, "2020-01-31", days_past_due=int(loan_id < 50))
        for loan_id in range(500)
    ]
    shuffle_stats = collect_shuffle_stats(
        JOBS["largest_delinquent_loans"](
            unbroadcast, warehouse(loan_snapshots=snapshots)
        )
    )
    (columns,) = (columns for count, columns in shuffle_stats if count > 100)
    assert columns[:3] == ["loan_id", "book", "snapshot_date"] and len(columns) == 5


def test_worklist_drops_loans_whose_latest_snapshot_does_not_qualify(spark, warehouse):
    day = "2020-01-31"
    delinquent = {"days_past_due": 10, "principal_balance": 100}
    corrections = [
        {name: value}
        for name in ("loan_status_id", *delinquent)
        for value in (None, 0, -1)
    ]
    snapshots = [
        make_snapshot(loan_id, day, **delinquent) for loan_id in range(len(corrections))
    ]
    snapshots += [
        make_snapshot(loan_id, day, **delinquent | correction)
        for loan_id, correction in enumerate(corrections)
    ]
    snapshots += [
        make_snapshot(20, day),
        make_snapshot(20, day, **delinquent),
        make_snapshot(21, day, **delinquent),
    ]
    snapshots += [
        make_snapshot(21, day, days_past_due=30, principal_balance=200),
        make_snapshot(None, day, **delinquent),
    ]
    snapshots += [
        make_snapshot(20, day, **delinquent, book=None),
        make_snapshot(20, day, **delinquent, snapshot_date=None),
    ]
    name = "largest_delinquent_loans"
    input_dir = warehouse(loan_snapshots=snapshots[::-1] + snapshots)
    month_end = date(2020, 1, 31)
    balance = Decimal(100)
    assert rows(JOBS[name](spark, input_dir)) == [
        ("main", month_end, 30, 1, 21, 30, 2 * balance, 0.5),
        ("main", month_end, 30, 2, None, 10, balance, 0.25),
        ("main", month_end, 30, 3, 20, 10, balance, 0.25),
        ("main", None, 30, 1, 20, 10, balance, 1.0),
        (None, month_end, 30, 1, 20, 10, balance, 1.0),
    ]
    top_ranked_rows = rows(
        JOBS[name](spark, input_dir, list_size=1), "loan_id", "bucket_share"
    )
    assert top_ranked_rows == [(20, 1.0), (20, 1.0), (21, 0.5)]
    empty_dir = warehouse()
    assert assert_matches_sql(JOBS[name](spark, empty_dir), name, empty_dir) == 0


def test_daily_balance_shuffles_one_value_per_loan_and_day(unbroadcast, warehouse):
    snapshots = [make_snapshot(loan_id, "2020-01-31") for loan_id in range(500)]
    shuffle_stats = collect_shuffle_stats(
        JOBS["daily_portfolio_balance"](
            unbroadcast, warehouse(loan_snapshots=snapshots)
        )
    )
    non_key_columns = [columns[3:] for count, columns in shuffle_stats if count > 100]
    assert sorted(map(len, non_key_columns)) == [1, 2]


def test_daily_balance_uses_latest_snapshot_per_loan(spark, warehouse):
    jan_1, jan_2, jan_3 = (date(2020, 1, day) for day in (1, 2, 3))
    delinquent = {"days_past_due": 10, "principal_balance": 100}
    changes = [
        {name: value}
        for name in ("loan_status_id", *delinquent)
        for value in (None, -1)
    ]
    changes.append({"days_past_due": None, "principal_balance": None})
    snapshots = [
        make_snapshot(loan_id, day, **delinquent)
        for loan_id in range(len(changes))
        for day in (jan_1, jan_2)
    ]
    snapshots += [
        make_snapshot(loan_id, jan_2, **delinquent | change)
        for loan_id, change in enumerate(changes)
    ]
    snapshots += [
        make_snapshot(None, jan_2, book=None),
        make_snapshot(None, jan_3, book=None, loan_status_id=5),
    ]
    snapshots += [make_snapshot(3, jan_1, snapshot_date=None)]
    name = "daily_portfolio_balance"
    input_dir = warehouse(loan_snapshots=snapshots[::-1] + snapshots)
    assert rows(JOBS[name](spark, input_dir)) == [
        ("main", jan_1, 7, 700, 700),
        ("main", jan_2, 5, 199, -1),
        ("main", jan_3, 5, 199, -1),
        (None, jan_2, 1, 1000, 0),
    ]
    empty_dir = warehouse()
    assert assert_matches_sql(JOBS[name](spark, empty_dir), name, empty_dir) == 0


def test_allocation_reads_transaction_shuffle_twice_and_aggregates_days_in_one_shuffle(
    unbroadcast, warehouse
):
    transactions = [
        make_transaction(1, f"2020-01-{day:02}", txn_type, 5)
        for day in range(1, 32)
        for txn_type in ("advance", "payment")
    ]
    allocated_df = JOBS["payment_allocation"](
        unbroadcast, warehouse(applications=[loan(1)], loan_transactions=transactions)
    )
    assert (
        sum(
            "transaction_id" in columns
            for _, columns in collect_shuffle_stats(allocated_df)
        )
        == 2
    )
    final_plan = (
        allocated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    daily_exchanges = re.findall(
        r"- Exchange hashpartitioning\(loan_id#\w+, transaction_date#\w+, \d+\)",
        final_plan,
    )
    # One exchange feeds the aggregated sums to the balance replay; the other joins the opening balances back.
    assert len(daily_exchanges) == 2


def test_allocation_carries_intraday_balances_across_sparse_and_duplicate_ids(
    spark, warehouse
):
    id_gap, day = 2**40, "2020-01-11"
    transaction_rows = [
        (5 * id_gap, "2020-01-01", "origination", 1000),
        (4 * id_gap, day, "fee", 5),
        (-id_gap, day, "payment", 3),
        (id_gap, day, "payment", -20),
        *[(id_gap + 1, day, "payment", 4)] * 2,
        (2 * id_gap, day, "payment", 100),
        *[(txn_id, day, "write_off", 0) for txn_id in (0, 3 * id_gap)],
        (6 * id_gap, "2020-01-21", "payment", 7),
        (None, day, "fee", 9),
        (1, None, "fee", 9),
        (2, day, None, 9),
        (3, day, "fee", None),
    ]
    transactions = [
        make_transaction(1, *row) | {"transaction_id": txn_id}
        for txn_id, *row in transaction_rows
    ]
    transactions += [
        make_transaction(None, day, "fee", 9),
        make_transaction(2, day, "fee", 9),
    ]
    applications = [loan(1, effective_apr="0.365"), loan(3, loan_num=None)]
    allocated_df = JOBS["payment_allocation"](
        spark, warehouse(applications=applications, loan_transactions=transactions)
    )
    assert rows(allocated_df, "transaction_id", *allocated_df.columns[5:]) == [
        (-id_gap, 3, 0, 0, 2, 10, 1000),
        (0, 0, 0, 0, 0, 0, 0),
        (id_gap, 0, 0, -20, 2, 10, 1020),
        (id_gap + 1, 0, 4, 0, 0, 4, 1020),
        (id_gap + 1, 2, 2, 0, 0, 8, 1020),
        (2 * id_gap, 0, 4, 96, 0, 0, 924),
        (3 * id_gap, 0, 0, 0, 0, 0, 0),
        (4 * id_gap, 0, 0, 0, 5, 10, 1000),
        (5 * id_gap, 0, 0, 0, 0, 0, 1000),
        (6 * id_gap, 0, 0, 7, 0, 0, -7),
    ]
    assert JOBS["payment_allocation"](
        spark, warehouse(applications=applications)
    ).isEmpty()
