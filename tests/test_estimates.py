"""Test that approximate and sampled results stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from loanloom.plans.audits.jobs import loan_audit_sample
from loanloom.plans.delinquency.jobs import (
    approx_balance_quantiles,
    approx_delinquent_loans,
)
from loanloom.plans.marketing.jobs import approx_frequent_reject_reasons
from tests.support.results import connect_duckdb, rows
from tests.support.tables import append_rows, lead, loan, make_snapshot


@pytest.fixture(params=["sample", "messy"])
def source_dir(request, data_dir, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def test_approx_distinct_loan_counts_are_within_five_percent(spark, source_dir):
    exact_cursor = connect_duckdb(source_dir).execute("""
        SELECT book, period_type, period_start, max(snapshot_date),
            count(DISTINCT loan_id), count(DISTINCT loan_id) FILTER (days_past_due > 0)
        FROM loan_snapshots, LATERAL (VALUES
            ('month', date_trunc('month', snapshot_date)::DATE), ('year', date_trunc('year', snapshot_date)::DATE),
            ('all', NULL)
        ) AS _ (period_type, period_start)
        WHERE loan_status_id = 4 GROUP BY ALL ORDER BY ALL
        """)
    for approx_row, exact_row in zip(
        rows(approx_delinquent_loans(spark, source_dir)),
        exact_cursor.fetchall(),
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.05)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, source_dir):
    exact_cursor = connect_duckdb(source_dir).execute("""
        SELECT book, snapshot_date, days_past_due > 0, list(principal_balance ORDER BY principal_balance)
        FROM loan_snapshots WHERE loan_status_id = 4 AND principal_balance IS NOT NULL AND days_past_due IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """)
    for row, (*key, balances) in zip(
        rows(approx_balance_quantiles(spark, source_dir)),
        exact_cursor.fetchall(),
        strict=True,
    ):
        size = len(balances)
        tolerance = 0.01 * len(balances) + 1
        assert list(row[:4]) == [*key, size]
        for probability, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect_left(balances, value) + 1
            max_rank = bisect_right(balances, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_finds_frequent_reasons_when_cardinality_exceeds_sketch_capacity(
    spark, warehouse
):
    # Pad the recurring reasons with synthetic error messages that each occur once.
    reason_counts = {"Cool Off": 6000, "": 800, "zu spät 📱": 820, "rare": 596}
    reasons = [
        *Counter(reason_counts).elements(),
        *(f"error {n}" for n in range(40000 - sum(reason_counts.values()))),
    ]
    warehouse_dir = warehouse(
        leads=[lead(1), lead(2, reject_reason="stale", asserted=None)]
    )
    for file_index in range(4):
        append_rows(
            warehouse_dir,
            "leads",
            [
                lead(3, lead_provider=None, reject_reason=text)
                for text in reasons[file_index::4]
            ],
        )
    frequent_reasons = rows(approx_frequent_reject_reasons(spark, warehouse_dir))
    assert [reason for _, reason, _, _ in frequent_reasons] == [
        "",
        "Cool Off",
        "zu spät 📱",
    ]
    for provider, reason, estimate, total in frequent_reasons:
        assert (provider, total) == (None, 40000)
        assert abs(estimate - reason_counts[reason]) <= 0.005 * total


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, data_dir):
    strata = defaultdict(list)
    for book, month, application_number in (
        connect_duckdb(data_dir / "sf0.1")
        .execute(
            "SELECT book, last_day(loan_funded_date) AS month, application_number FROM applications "
            "WHERE loan_funded = 1 AND month IS NOT NULL"
        )
        .fetchall()
    ):
        strata[book, month].append(application_number)
    sample = rows(loan_audit_sample(spark, str(data_dir / "sf0.1")))
    sample_sizes = {
        stratum: min(25, len(members)) for stratum, members in strata.items()
    }
    assert [row[:5] for row in sample] == [
        (*stratum, position + 1, len(members), len(members) / sample_sizes[stratum])
        for stratum, members in sorted(strata.items())
        for position in range(sample_sizes[stratum])
    ]
    assert len({row[5] for row in sample if row[5] in strata[row[:2]]}) == len(sample)
    below_median = [row[5] < median(strata[row[:2]]) for row in sample if row[3] >= 100]
    assert 0.45 < sum(below_median) / len(below_median) < 0.55


def test_audit_sample_depends_on_seed_but_not_row_order(spark, warehouse):
    loans = [
        *map(loan, range(100)),
        loan(100, loan_funded_date=None),
        loan(101, loan_funded=None),
    ]
    ordered_dir = warehouse(applications=loans)
    reversed_dir = warehouse(applications=loans[::-1])
    sample = rows(loan_audit_sample(spark, ordered_dir))
    assert len(sample) == 25
    assert (
        sample
        == rows(loan_audit_sample(spark, reversed_dir))
        != rows(loan_audit_sample(spark, ordered_dir, seed=1))
    )


def test_approx_quantiles_preserve_eighteen_digit_precision(spark, warehouse):
    amounts = list(
        map(
            Decimal,
            ["1234567890123456.78", "-9999999999999999.99", "9999999999999.99", "0.07"],
        )
    )
    snapshots = [
        make_snapshot(1, f"2020-01-0{day}", principal_balance=amount)
        for day, amount in enumerate(amounts, 1)
    ]
    quantiles = rows(
        approx_balance_quantiles(spark, warehouse(loan_snapshots=snapshots))
    )
    assert [row[-3:] for row in quantiles] == [(amount,) * 3 for amount in amounts]
