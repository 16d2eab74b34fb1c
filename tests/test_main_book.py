"""Tests for the main book's business rules, using manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from loanloom.plans.main_book import jobs
from loanloom.plans.marketing.jobs import mailing_volume
from tests.support.results import rows, values
from tests.support.tables import make_draw, loan, make_snapshot

ADVANCE_TRANSACTION = {"transaction_id": 1, "transaction_type": "advance"}


def test_application_counts_once_per_false_duplicate_flag_or_once_if_unmatched(
    spark, warehouse
):
    flags_by_app = {2: [False], 3: [True], 4: [None], 5: [False, True, False]}
    flag_rows = [
        {"application_number": n, "duplicate_application_flg": flag}
        for n in flags_by_app
        for flag in flags_by_app[n]
    ]
    warehouse_dir = warehouse(
        applications=[loan(n) for n in range(1, 6)], duplicate_flags=flag_rows
    )
    assert rows(
        jobs.application_cohorts(spark, warehouse_dir), "application_number"
    ) == [(1,), (2,), (5,), (5,)]


def test_report_date_filter_includes_entire_day(spark, warehouse):
    timestamps = ["2020-02-29 23:59:59.999999", "2020-03-01 00:00", None]
    warehouse_dir = warehouse(
        applications=[
            loan(n, applicant_transaction_datetime=ts)
            for n, ts in enumerate(timestamps)
        ]
    )
    assert rows(
        jobs.application_cohorts(spark, warehouse_dir), "application_number"
    ) == [(0,)]
    assert (
        jobs.application_cohorts(
            spark, warehouse_dir, report_date=date(2020, 3, 1)
        ).count()
        == 2
    )


def test_state_code_determines_product_state_group_and_customer_type(spark, warehouse):
    states = ["VA", "MO", "CA", "KS", "ca", None]
    warehouse_dir = warehouse(
        applications=[
            loan(n, state_code=s, previous_customer="1") for n, s in enumerate(states)
        ]
    )
    assert rows(
        jobs.application_cohorts(spark, warehouse_dir),
        "application_number",
        "product",
        "state_adj",
        "cust_type",
    ) == [
        (0, "Core", "VA", "Previous"),
        (1, "Core", "Non-CSO", "Previous"),
        (2, "Plus", "Non-CSO", "VIP"),
        (3, "LOC", "Non-CSO", "Previous"),
        (4, "Core", "Non-CSO", "Previous"),
    ]


def test_marketing_sources(spark, warehouse):
    applications = [
        loan(n, customer_type=text)
        for n, text in enumerate(["New - Lead", "Previous", "Other", "New", None])
    ]
    warehouse_dir = warehouse(
        applications=[*applications, loan(9, customer_type=None, state_code="CA")]
    )
    assert values(jobs.application_cohorts(spark, warehouse_dir), "source") == [
        "Lead",
        "Other",
        "ther",
        "",
        "Other",
        None,
    ]


def test_null_apr_uses_fallback_rate_only_for_epic_loans(spark, warehouse):
    applications = [
        loan(n, lms=lms, effective_apr=None)
        for n, lms in enumerate(["EPIC", "LP", None])
    ]
    rates = [{"loan_num": n, "annualpercentrate": 2.5} for n in range(4)]
    warehouse_dir = warehouse(
        applications=[*applications, loan(3, lms="EPIC")], fallback_rates=rates
    )
    assert values(jobs.loan_base(spark, warehouse_dir), "loan_apr") == [
        2.5,
        None,
        0,
        1.5,
    ]


def test_job_fails_if_loan_with_null_apr_has_multiple_fallback_rates(spark, warehouse):
    rates = [{"loan_num": 7, "annualpercentrate": rate} for rate in (2.5, 3)]
    warehouse_dir = warehouse(
        applications=[loan(7, lms="EPIC", effective_apr=None)], fallback_rates=rates
    )
    with pytest.raises(Exception, match="loan 7 has several fallback rates"):
        jobs.origination_events(spark, warehouse_dir).collect()


def test_monthly_payments(spark, warehouse):
    installment_loans = [
        loan(n, loan_term_in_days=days) for n, days in enumerate([180, 7, 0, None])
    ]
    credit_lines = [
        loan(4, state_code="TN"),
        loan(5, state_code="TN", payment_amount=None),
    ]
    payments = values(
        jobs.loan_base(spark, warehouse(applications=installment_loans + credit_lines)),
        "monthly_pmt",
    )
    assert payments == [200, Decimal("5142.85714286"), 0, 0, 100, None]


def test_terms_are_rounded_to_months_but_truncated_in_california(spark, warehouse):
    cases = [(state, days) for state in ("MO", "CA") for days in (44, 45, 75)]
    warehouse_dir = warehouse(
        applications=[
            loan(n, state_code=s, loan_term_in_days=d) for n, (s, d) in enumerate(cases)
        ]
    )
    assert values(jobs.origination_events(spark, warehouse_dir), "total_loan_term") == [
        1,
        2,
        3,
        1,
        1,
        2,
    ]


def test_apr_and_first_payment_default_are_weighted_by_amount(spark, warehouse):
    warehouse_dir = warehouse(
        applications=[loan(1, first_payment_default=1), loan(2, loan_funded=0)]
    )
    events_df = jobs.origination_events(spark, warehouse_dir)
    assert rows(events_df, "trans_month", "total_apr", "total_fpd_count") == [
        (1, 1500, 1000),
        (None, 0, None),
    ]


def test_month_on_book_is_computed_per_outcome_type(spark, warehouse):
    funded_jan_31 = {"loan_funded_date": "2020-01-31"}
    applications = [
        loan(1, **funded_jan_31, loan_paid_off_date="2020-02-29"),
        loan(2, **funded_jan_31, loan_paid_off_date="2020-03-01"),
        loan(3, loan_charge_off_date="2020-01-20", loan_paid_off_date="2020-02-01"),
        loan(
            4, **funded_jan_31, loan_paid_off_date="2020-02-01", refinance_payoff_flag=1
        ),
        loan(
            5,
            loan_charge_off_date="2020-05-15",
            loan_paid_off_date="2020-01-31",
            refinance_payoff_flag=1,
        ),
        loan(6, loan_paid_off_date="2020-02-01", refinance_payoff_flag=None),
        loan(
            7, loan_paid_off_date="2020-02-01", refinance_payoff_flag=1, state_code="CA"
        ),
    ]
    events_df = jobs.outcome_events(spark, warehouse(applications=applications))
    assert rows(events_df, "application_number", "event_type", "trans_month") == [
        (1, "payoff", 1),
        (2, "payoff", 2),
        (3, "charge_off", -1),
        (4, "refi", 1),
        (5, "charge_off", 3),
        (5, "refi", 0),
        (7, "payoff", 1),
    ]


def test_mailing_volume_cutoff_has_nine_day_lag_except_in_california(spark, warehouse):
    offers = [
        ("MO", "2020-02-20", "EXP-7", 1),
        ("MO", "2020-02-21", "EXP-7", 2),
        ("CA", "2020-02-21", "EXP-7", 4),
        ("MO", "2019-06-01", "TU-90", 8),
        ("MO", "2020-01-05", "DarwillTest1", 16),
        ("MO", "2020-01-05", None, 32),
        ("MO", "1970-01-01", "EXP-7", 64),
    ]
    columns = ("state_code", "offer_date", "campaign", "mailed")
    warehouse_dir = warehouse(
        mailings=[
            dict(zip(columns, offer, strict=True), book="main") for offer in offers
        ]
    )
    assert rows(
        mailing_volume(spark, warehouse_dir), "app_month", "product", "total_letters"
    ) == [
        (date(2019, 1, 31), "Core", 8),
        (date(2020, 2, 29), "Core", 1),
        (date(2020, 3, 31), "Plus", 4),
    ]


def test_two_month_end_snapshots_can_map_to_same_month_on_book(spark, warehouse):
    snapshots = [
        make_snapshot(1, "2020-01-31"),
        make_snapshot(1, "2020-02-15"),
        make_snapshot(1, "2020-02-29", principal_balance=900, days_past_due=31),
        make_snapshot(1, "2020-02-29", days_past_due=61),
        make_snapshot(1, "2020-02-29", days_past_due=-1),
        make_snapshot(1, "2020-02-29", loan_sub_status_id=39),
    ]
    warehouse_dir = warehouse(
        applications=[loan(1, loan_funded_date="2020-01-31")], loan_snapshots=snapshots
    )
    assert [row[-5:] for row in rows(jobs.receivable_events(spark, warehouse_dir))] == [
        (1, 1000, 0, 900, 1900)
    ]


def test_draw_month_on_book_is_measured_between_month_ends(spark, warehouse):
    draws = [make_draw(1, f"2020-0{month}-20") for month in range(1, 5)]
    warehouse_dir = warehouse(
        applications=[loan(1, state_code="KS")],
        draws=draws,
        loan_transactions=[ADVANCE_TRANSACTION],
    )
    assert values(
        jobs.draw_events(spark, warehouse_dir), "trans_month", by="draw_month"
    ) == [1, 1, 3, 3]


def test_draw_counts_once_per_matching_credit_line_or_once_if_unmatched(
    spark, warehouse
):
    credit_lines = [
        loan(1, state_code="KS"),
        loan(2, state_code="KS", lms="EPIC", loan_num=1),
    ]
    draws = [make_draw(1, "2020-01-20"), make_draw(9, "2020-01-20")]
    events_df = jobs.draw_events(
        spark,
        warehouse(
            applications=credit_lines,
            draws=draws,
            loan_transactions=[ADVANCE_TRANSACTION],
        ),
    )
    assert rows(events_df, "loan_num", "funding_month", "subsequent_draws") == [
        (1, date(2020, 1, 31), 100),
        (9, None, 50),
    ]


def test_point_in_time_draws_use_versions_asserted_as_of_midnight_after_close(
    spark, warehouse
):
    versions = [
        make_draw(
            1, "2020-01-20", draw_amount=1, asserted=("2020-01-20", "2020-02-01")
        ),
        make_draw(1, "2020-01-20", draw_amount=10, asserted=("2020-02-01", None)),
        make_draw(
            1,
            "2020-01-20",
            draw_amount=100,
            asserted=("2020-02-01 00:00:00.000001", None),
        ),
    ]
    point_in_time_df = jobs.draws_as_known(spark, warehouse(draws=versions))
    assert rows(point_in_time_df, "close_date", "draw_amount", "restated_by") == [
        (date(2020, 1, 31), 10, 0),
        (date(2020, 2, 29), 110, 100),
    ]
