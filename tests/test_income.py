"""Tests for amortization schedules, payment allocation, portfolio yield and input drift.

Expected values come from manual calculations and row-by-row reference implementations.
"""

from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import ceil, log
from random import Random
from time import monotonic

import pytest
from pyspark.sql import functions as F

from loanloom.models import drift
from loanloom.models.jobs import model_input_drift
from loanloom.operators.allocation import POSTING_ORDER
from loanloom.plans.income import jobs
from loanloom.sources.warehouse import Warehouse
from tests.support.results import rows
from tests.support.tables import loan, make_transaction, make_snapshot


def money(*amounts: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, amounts))


def test_amortization_schedule_matches_manual_calculation(spark, warehouse):
    terms = {
        "first_payment_date": "2020-01-25",
        "loan_term_in_days": 31,
        "loan_number_of_payments": 3,
    }
    applications = [
        loan(1, **terms, effective_apr="0.365", payment_amount=400),
        loan(2, **terms, effective_apr=None, lms="EPIC", payment_amount=5),
        loan(3, **terms | {"loan_number_of_payments": 1}, effective_apr=0),
        loan(4, **terms, effective_apr=None),
        loan(5, **terms | {"first_payment_date": "2020-01-15"}),
        loan(6, **terms | {"first_payment_date": "2020-02-16"}),
    ]
    warehouse_dir = warehouse(
        applications=applications,
        fallback_rates=[{"loan_num": 2, "annualpercentrate": "0.365"}],
    )
    assert rows(jobs.amortization_schedule(spark, warehouse_dir)) == [
        (1, 1, date(2020, 1, 25), *money("400", "10", "390", "610")),
        (1, 2, date(2020, 2, 4), *money("400", "6.10", "393.90", "216.10")),
        (1, 3, date(2020, 2, 15), *money("218.48", "2.38", "216.10", "0")),
        (2, 1, date(2020, 1, 25), *money("10", "10", "0", "1000")),
        (2, 2, date(2020, 2, 4), *money("10", "10", "0", "1000")),
        (2, 3, date(2020, 2, 15), *money("1011", "11", "1000", "0")),
        (3, 1, date(2020, 1, 25), *money("1000", "0", "1000", "0")),
    ]


def test_scheduled_principal_sums_to_loan_amount(spark, data_dir):
    warehouse_dir = str(data_dir / "sf0.01")
    repaid_df = (
        jobs.amortization_schedule(spark, warehouse_dir)
        .groupBy("application_number")
        .agg(F.sum("principal"))
    )
    loan_amounts = dict(
        rows(
            Warehouse(spark, warehouse_dir).read("applications"),
            "application_number",
            "loan_actual_amount",
        )
    )
    assert len(totals := rows(repaid_df)) > 1000 and all(
        loan_amounts[app_number] == total for app_number, total in totals
    )


def replay_transactions(transactions: list[dict], rate: Decimal) -> list[tuple]:
    valid_rows = [
        row
        for row in transactions
        if None not in row.values() and row["transaction_type"] in POSTING_ORDER
    ]
    valid_rows.sort(
        key=lambda row: (
            row["transaction_date"],
            POSTING_ORDER.index(row["transaction_type"]),
            *row.values(),
        )
    )
    fees = interest = principal = Decimal(0)
    results = []
    prev_date = valid_rows[0]["transaction_date"]
    for txn_id, _, txn_date, txn_type, amount in map(dict.values, valid_rows):
        accrued = max(principal, 0) * rate * (txn_date - prev_date).days / 365
        interest += accrued.quantize(Decimal("0.01"), ROUND_HALF_UP)
        paid, prev_date = [0, 0, 0], txn_date
        if txn_type == "payment":
            paid[0] = max(min(amount, fees), 0)
            paid[1] = max(min(amount - paid[0], interest), 0)
            paid[2] = amount - paid[0] - paid[1]
        fees += (amount if txn_type == "fee" else 0) - paid[0]
        interest -= paid[1]
        principal += (amount if txn_type in ("origination", "advance") else 0) - paid[2]
        if txn_type == "write_off":
            fees = interest = principal = Decimal(0)
        results.append((txn_id, *paid, fees, interest, principal))
    return results


def test_payment_allocation_matches_row_by_row_replay(spark, warehouse):
    rng = Random(4)
    txn_types = [
        *POSTING_ORDER[:4] * 8,
        *["payment"] * 9,
        "write_off",
        "adjustment",
        None,
    ]
    rates = {1: Decimal("2.5"), 2: Decimal("0.0365"), 3: None, 4: Decimal("-0.5")}

    def make_random_transaction(loan_num: int) -> dict:
        txn_date = rng.choice(
            [
                None,
                *[date(2020, 1, 1) + timedelta(rng.randrange(15 * loan_num**2))] * 30,
            ]
        )
        row = make_transaction(
            loan_num,
            txn_date,
            rng.choice(txn_types),
            Decimal(rng.randrange(-2000, 20_000)) / 100,
        )
        return row | {
            "transaction_id": row["transaction_id"] + rng.randrange(3) * 2**20
        }

    txns_by_loan = {
        loan_num: [make_random_transaction(loan_num) for _ in range(300)]
        for loan_num in (*rates, 5)
    }
    applications = [
        loan(loan_num, effective_apr=rate) for loan_num, rate in rates.items()
    ]
    applications += [loan(5, loan_funded=0), loan(9, loan_num=1, effective_apr=9)]
    warehouse_dir = warehouse(
        applications=applications, loan_transactions=sum(txns_by_loan.values(), [])
    )
    expected = sorted(
        row
        for loan_num, rate in rates.items()
        for row in replay_transactions(txns_by_loan[loan_num], rate or Decimal(0))
    )
    allocated_df = jobs.payment_allocation(spark, warehouse_dir)
    assert rows(allocated_df, "transaction_id", *allocated_df.columns[5:]) == expected
    assert {dtype for _, dtype in allocated_df.dtypes[5:]} == {"decimal(38,2)"}


def test_portfolio_yield_matches_manual_calculation(spark, warehouse):
    transactions = [
        make_transaction(1, "2019-12-22", "origination", 1000),
        make_transaction(1, "2020-01-01", "fee", 5),
        make_transaction(1, "2020-01-01", "payment", 215),
        make_transaction(1, "2020-02-10", "write_off", 800),
        make_transaction(1, "2020-02-20", "payment", 30),
        make_transaction(1, "2020-03-01", "payment", 99),
    ]
    snapshots = [
        make_snapshot(1, "2019-12-31"),
        make_snapshot(1, "2020-01-31", principal_balance=800),
    ]
    application = loan(
        1, effective_apr="0.365", applicant_transaction_datetime="2019-12-20"
    )
    warehouse_dir = warehouse(
        applications=[application],
        loan_transactions=transactions,
        loan_snapshots=snapshots,
    )
    assert [row[1:] for row in rows(jobs.portfolio_yield(spark, warehouse_dir))] == [
        (date(2019, 12, 31), 0, 0, 0, 0, 0, 500.0, 0.0, 0.0),
        (date(2020, 1, 31), 10, 5, 0, 0, 15, 900.0, 0.2, 0.2),
        (date(2020, 2, 29), 0, 0, 800, 30, -770, 400.0, 0.0, -23.1),
    ]


def compute_expected_psi(baseline: list, current: list, is_numeric: bool) -> tuple:
    non_null_values = sorted(value for value in baseline if value is not None)
    bin_edges = (
        [non_null_values[ceil(k * len(non_null_values) / 10) - 1] for k in range(1, 10)]
        if non_null_values and is_numeric
        else []
    )
    histograms = [
        Counter(
            (
                sum(edge < value for edge in bin_edges)
                if is_numeric and value is not None
                else value
            )
            for value in sample
        )
        for sample in (baseline, current)
    ]
    bins = set(histograms[0]) | set(histograms[1])
    proportions = [
        [(counts[bin_key] + 0.5) / (counts.total() + len(bins) / 2) for bin_key in bins]
        for counts in histograms
    ]
    psi = sum(
        (actual - expected) * log(actual / expected)
        for expected, actual in zip(*proportions)
    )
    return len(baseline), len(current), len(bins), pytest.approx(psi, abs=1e-12)


def test_input_drift_matches_reference_psi(spark, warehouse):
    rng = Random(5)
    funded_dates = (
        [date(2019, 6, 30)] * 137 + [date(2019, 7, 31)] * 40 + [date(2019, 9, 30)] * 3
    )
    applications = [
        loan(
            app_number,
            loan_funded_date=day,
            latest_campaign=rng.choice(
                [None, "missing", "", *(f"C{day.month + n}" for n in range(4))]
            ),
            loan_actual_amount=rng.choice([None, *range(100, 100 * day.month, 100)]),
            payment_amount=rng.randrange(-500, 5000),
            loan_expected_npv_initial=None if day.month == 6 else 7,
        )
        for app_number, day in enumerate(funded_dates)
    ]

    def get_values(feature: str, day: date) -> list:
        return [row[feature] for row in applications if row["loan_funded_date"] == day]

    assert rows(model_input_drift(spark, warehouse(applications=applications))) == [
        (
            day,
            feature,
            *compute_expected_psi(
                get_values(feature, funded_dates[0]),
                get_values(feature, day),
                feature in drift.NUMERIC_FEATURES,
            ),
        )
        for day in sorted(set(funded_dates))[1:]
        for feature in sorted(drift.CATEGORICAL_FEATURES + drift.NUMERIC_FEATURES)
    ]
    assert model_input_drift(spark, warehouse(applications=applications[-3:])).isEmpty()


@pytest.mark.parametrize(
    "job", [jobs.amortization_schedule, jobs.payment_allocation, jobs.portfolio_yield]
)
def test_output_keys_are_unique_on_dirty_input(spark, messy_dir, job):
    keys = [row[:2] for row in rows(job(spark, messy_dir))]
    assert len(keys) == len(set(keys)) > 0


def test_large_schedule_runs_within_time_limit_and_carries_balance_across_blocks(
    spark, warehouse
):
    num_payments = 100_000
    terms = {
        "first_payment_date": "2020-01-16",
        "loan_term_in_days": num_payments,
        "loan_number_of_payments": num_payments,
    }
    warehouse_dir = warehouse(
        applications=[loan(**terms, effective_apr=0, payment_amount="0.01")]
    )
    start = monotonic()
    schedule = rows(
        jobs.amortization_schedule(spark, warehouse_dir), "payment_number", "balance"
    )
    assert schedule == [
        (n, Decimal(num_payments - n) / 100) for n in range(1, num_payments + 1)
    ]
    assert monotonic() - start < 60
