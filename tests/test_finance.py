"""Test the credit loss allowance, prepayment speeds and loan tape against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from loanloom.plans.finance import jobs
from tests.support.results import rows
from tests.support.tables import loan, make_transaction, make_snapshot

OCTOBER = date(2019, 10, 31)
NOVEMBER = date(2019, 11, 30)
DECEMBER = date(2019, 12, 31)
JANUARY = date(2020, 1, 31)
FEBRUARY = date(2020, 2, 29)
CHARGED_OFF = {"loan_status_id": 5, "loan_sub_status_id": 31}
PAID_OFF = {"loan_status_id": 5, "loan_sub_status_id": 26}


def test_allowance_matches_expected_values(spark, warehouse):
    # In November, of 2000 in current principal, 1000 stays current and 500 rolls to delinquent.
    # Of 400 in delinquent principal, 200 is charged off.
    snapshots = [
        *(
            make_snapshot(1, OCTOBER),
            make_snapshot(1, NOVEMBER, principal_balance=1200),
        ),
        *(
            make_snapshot(2, OCTOBER),
            make_snapshot(2, NOVEMBER),
            make_snapshot(2, NOVEMBER, days_past_due=9, principal_balance=500),
        ),
        make_snapshot(3, OCTOBER, days_past_due=30, principal_balance=400),
        make_snapshot(3, NOVEMBER, principal_balance=200, **CHARGED_OFF),
        *(
            make_snapshot(4, NOVEMBER, principal_balance=-5),
            make_snapshot(5, JANUARY, principal_balance=800),
        ),
    ]
    source_dir = warehouse(loan_snapshots=snapshots)
    assert rows(jobs.credit_loss_allowance(spark, source_dir, horizon_months=3)) == [
        ("main", OCTOBER, 2400, 0, 0, 0),
        ("main", NOVEMBER, 1700, 1200 * 0.1875 + 500 * 0.5, 200, 675),
        ("main", DECEMBER, 0, 0, 0, -475),
        ("main", JANUARY, 800, 800 * 0.1875, 0, 150),
        ("main", FEBRUARY, 0, 0, 0, -150),
    ]
    assert rows(jobs.credit_loss_allowance(spark, source_dir, history_months=2))[3] == (
        "main",
        JANUARY,
        800,
        0,
        0,
        0,
    )


def test_later_snapshots_do_not_change_earlier_allowance(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    cutoff_date = date(2019, 6, 30)
    rows_as_of_cutoff = rows(
        jobs.credit_loss_allowance(spark, source_dir, report_date=cutoff_date)
    )
    assert (
        rows_as_of_cutoff
        == [
            row
            for row in rows(jobs.credit_loss_allowance(spark, source_dir))
            if row[1] <= cutoff_date
        ]
        != []
    )


def test_prepayment_speeds_match_expected_values(spark, warehouse):
    # At zero interest, the scheduled balance falls from 800 at the end of January to 600 at the end of February.
    terms = {
        "first_payment_date": JANUARY,
        "loan_term_in_days": 132,
        "loan_number_of_payments": 5,
    }
    terms |= {"effective_apr": 0, "payment_amount": 200}
    applications = [
        *(loan(n, **terms) for n in range(1, 5)),
        loan(5, **terms, state_code="KS"),
    ]
    applications += [
        loan(6, **terms, state_code=None),
        loan(7, **terms | {"payment_amount": 1}, loan_num=1),
    ]
    snapshots = [
        make_snapshot(n, JANUARY, principal_balance="800.02" if n == 6 else 800)
        for n in range(1, 7)
    ] + [
        make_snapshot(1, FEBRUARY, principal_balance=500),
        make_snapshot(2, FEBRUARY, principal_balance=-3, **PAID_OFF),
        make_snapshot(3, FEBRUARY, principal_balance=800, days_past_due=1),
        make_snapshot(4, FEBRUARY, principal_balance=0, **CHARGED_OFF),
        *(make_snapshot(n, FEBRUARY, principal_balance=600) for n in (5, 6)),
    ]
    (speeds,) = rows(
        jobs.prepayment_speeds(
            spark, warehouse(applications=applications, loan_snapshots=snapshots)
        )
    )
    assert speeds[:6] == (
        "main",
        JANUARY,
        FEBRUARY,
        4,
        Decimal("2400.02"),
        Decimal("700.02"),
    )
    assert speeds[6:] == pytest.approx((700.02 / 2400.02, 1 - (1700 / 2400.02) ** 12))


def test_loan_tape_matches_expected_values_and_rerun_overwrites_only_its_report_date(
    spark, warehouse, workspace, work_dir
):
    applications = [
        loan(1),
        loan(2, loan_num=1, state_code="TX"),
        loan(3, loan_num=1, lms="EPIC"),
    ]
    snapshots = [
        make_snapshot(1, "2018-02-28"),
        *(
            make_snapshot(1, day, days_past_due=dpd)
            for day, dpd in ((OCTOBER, 400), (NOVEMBER, -1), (DECEMBER, 5))
        ),
        *(
            make_snapshot(1, DECEMBER, days_past_due=None),
            make_snapshot(1, JANUARY, days_past_due=31),
        ),
        *(
            make_snapshot(1, "2020-02-10", days_past_due=None, principal_balance=700),
            make_snapshot(1, "2020-03-01"),
        ),
    ]
    payments = [
        make_transaction(1, day, "payment", amount)
        for day, amount in ((JANUARY, 90), (FEBRUARY, -20), ("2020-03-01", 5))
    ]
    source_dir = warehouse(
        applications=applications, loan_snapshots=snapshots, loan_transactions=payments
    )
    jobs.loan_tape(spark, source_dir, report_date=JANUARY, output_dir=work_dir)
    columns = (
        "application_number",
        "days_past_due",
        "delinquency_history",
        "total_paid",
        "last_payment_date",
    )
    assert rows(jobs.loan_tape(spark, source_dir, output_dir=work_dir), *columns) == [
        (1, None, "-2-09" + "-" * 19, 70, JANUARY),
        (3, None, "-" * 24, None, None),
    ]
    assert rows(workspace.table("loan_tape_totals").read()) == [
        ("main", 2, 700, FEBRUARY),
        ("main", 2, 1000, JANUARY),
    ]
    jobs.loan_tape(spark, warehouse(applications=[loan(9)]), output_dir=work_dir)
    assert rows(workspace.table("loan_tape").read(), "application_number") == [
        (1,),
        (3,),
        (9,),
    ]
    assert rows(workspace.table("loan_tape_totals").read()) == [
        ("main", 1, 0, FEBRUARY),
        ("main", 2, 1000, JANUARY),
    ]
    with pytest.raises(ValueError, match="last day"):
        jobs.loan_tape(spark, source_dir, report_date=date(2020, 2, 10))
