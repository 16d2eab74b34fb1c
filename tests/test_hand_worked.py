"""Tests for the analytics jobs, using a small portfolio with manually calculated results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

import pytest

from loanloom.catalog import JOBS
from tests.support import small_portfolio
from tests.support.results import rows
from tests.support.small_portfolio import DEC, FEB, JAN, NOV, OCT
from tests.support.tables import write_warehouse


@dataclass(frozen=True)
class ExpectedResult:
    """Expected job output after filtering by `where` and selecting `columns` (all columns if empty)."""

    expected: list[tuple]
    columns: str = ""
    where: str = "true"
    options: dict = field(default_factory=dict)


MAIN_BOOK_CASES = {
    "aged_balances": ExpectedResult(
        [(NOV, 0, 1000, 0, 1000), (DEC, 0, 0, 900, 900)],
        "snapshot_date current_principal t30dpd_principal t60dpd_principal principal",
        "application_number = 2",
    ),
    "application_waterfall": ExpectedResult(
        [(NOV, 5, 1, 4), (DEC, 1, 0, 1)], "app_month received duplicates reported"
    ),
    "borrower_lifetime_value": ExpectedResult(
        [(NOV, "New - DM", 3, 1, 1, 4, 4500, 90, 30.0)]
    ),
    "campaign_performance": ExpectedResult(
        [
            (
                "main",
                "C1",
                200,
                date(2019, 11, 1),
                4,
                3,
                4000,
                1,
                0.02,
                date(2019, 11, 12),
            )
        ]
    ),
    "charge_off_exposure": ExpectedResult(
        [(2, 2, date(2020, 1, 14), DEC, 900, 50, 850)]
    ),
    "cohort_cash_flows": ExpectedResult(
        [
            (NOV, 0, 4000, 0, 0, -4000, -4000),
            (NOV, 1, 0, 1400, 0, 1400, -2600),
            (NOV, 2, 0, 0, 900, 0, -2600),
            (NOV, 3, 0, 50, 0, 50, -2550),
            (DEC, 0, 500, 0, 0, -500, -500),
            (DEC, 2, 0, 605, 0, 605, 105),
        ]
    ),
    "cohort_irr": ExpectedResult(
        [(NOV, 4000, 1450, None, None), (DEC, 500, 605, 2, 0.1)]
    ),
    "cohort_unit_economics": ExpectedResult(
        [
            (NOV, 4, 3, 4000, 0.75, 4000 / 3, 1.5, 0.25),
            (DEC, 1, 1, 500, 1.0, 500.0, 1.5, 0.0),
        ],
        "app_month apps loans amount_funded funding_rate average_amount weighted_apr fpd_rate",
        "subtotal_level = 7",
    ),
    "daily_portfolio_balance": ExpectedResult(
        [
            ("main", date(2019, 12, 30), 3, 3600, 1000),
            ("main", JAN, 2, 1570, 0),
            ("main", FEB, 3, 1670, 1200),
        ],
        where="balance_date IN ('2019-07-11', '2019-12-30', '2020-01-31', '2020-02-29', '2020-03-01')",
    ),
    "delinquency_aging": ExpectedResult(
        [("main", JAN, 0, 2, 1570, 1570 / 2470), ("main", JAN, 90, 1, 900, 900 / 2470)],
        where="snapshot_date = '2020-01-31'",
    ),
    "delinquency_spells": ExpectedResult(
        [
            ("main", 2, 1, NOV, JAN, 3, 72, 1000, None),
            ("main", 3, 1, DEC, DEC, 1, 5, 1800, JAN),
            ("main", 3, 2, FEB, FEB, 1, 3, 1200, None),
        ],
        where="loan_id < 9",
    ),
    "early_delinquency_vintages": ExpectedResult(
        [("main", NOV, 90, 3, 1, 1, 1 / 3, 1 / 3)]
    ),
    "eligible_leads": ExpectedResult(
        [(1, 1, 1), (2, 1, 1), (3, 0, 0)], "lead_id credit_report_pulled purchased"
    ),
    "funding_turnaround": ExpectedResult(
        [(NOV, "Core", 3, 0, 1, 2, 0, 3.0), (DEC, "Core", 1, 0, 0, 1, 0, 3.0)]
    ),
    "join_integrity_audit": ExpectedResult(
        [
            ("lead_underwriting", 4, 0, 3, 0, 1, 2, 2),
            ("snapshot_loan", 14, 0, 3, 11, 0, 11, 1),
        ],
        where="join_name IN ('lead_underwriting', 'snapshot_loan')",
    ),
    "largest_delinquent_loans": ExpectedResult(
        [(30, 1, 98, 0.75), (30, 2, 97, 0.25)],
        "aging_bucket list_rank loan_id bucket_share",
        "snapshot_date = '2019-06-10'",
    ),
    "lead_acquisition_cost": ExpectedResult(
        [(JAN, 20, 2, 1, 50, 90, 50.0, 40)],
        "lead_created_month price_point leads_bought loans spend expected_npv cost_per_loan npv_after_spend",
    ),
    "lead_master": ExpectedResult(
        [(1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (2, 0, 0, None, None)],
        "lead_id redirected website_landed application_number loan_funded",
    ),
    "lead_provider_funnel": ExpectedResult(
        [(date(2020, 1, 6), "MO", 2, 2, 1, 1, 0, 1, 1)],
        "lead_created_week state lead_count purchased redirected landed dm_offers applied funded",
    ),
    "loan_count_rollforward": ExpectedResult(
        [
            ("Core", NOV, 0, 3, 0, 0, 0, 3),
            ("Core", DEC, 3, 1, 1, 0, 0, 3),
            ("Core", JAN, 3, 0, 0, 0, 1, 2),
            ("Core", FEB, 2, 0, 0, 0, 0, 2),
        ]
    ),
    "loan_status_history": ExpectedResult(
        [("main", 2, NOV, JAN, 4, 9, 2, 41), ("main", 2, JAN, None, 5, 31, 1, 72)],
        where="loan_id = 2",
    ),
    "loan_survival_curve": ExpectedResult(
        [
            ("Core", "New", 30, 3, 0, 1, 2 / 3, 0.0),
            ("Core", "New", 60, 2, 1, 0, 1 / 3, 1 / 3),
        ]
    ),
    "mail_response_rates": ExpectedResult(
        [(NOV, "Core", "Non-CSO", 200, 4, 3, 4000, 0.02, 0.75, 20.0)]
    ),
    "outcome_reconciliation": ExpectedResult(
        [(2, 2, "charged_off", "open", DEC, 900)],
        options={"report_date": date(2020, 1, 20)},
    ),
    "principal_runoff_curves": ExpectedResult(
        [
            ("Core", NOV, 1, 4000, 3600, 1000, 0.9, 1000 / 3600, None),
            ("Core", NOV, 2, 4000, 2700, 2700, 0.675, 1.0, -900),
            ("Core", NOV, 3, 4000, 1500, 0, 0.375, 0.0, -1200),
            ("Core", NOV, 4, 4000, 1200, 1200, 0.3, 1.0, -300),
            ("Core", DEC, 1, 500, 500, 0, 1.0, 0.0, None),
            ("Core", DEC, 3, 500, 400, 0, 0.8, 0.0, None),
        ]
    ),
    "principal_waterfall": ExpectedResult(
        [(JAN, 2470, 0, 0, 900, 70, 0, 1500)], where="snapshot_date = '2020-01-31'"
    ),
    "retention_curve": ExpectedResult(
        [("New", 1, 1, 1, 1, 1.0), ("New", 2, 1, 0, 1, 1.0)],
        "cust_type months_since_payoff cohort_size returned cum_returned retention_rate",
        "months_since_payoff <= 2",
    ),
    "retention_pairs": ExpectedResult(
        [(1, date(2019, 12, 15), "New", 1, date(2019, 12, 25), 30, 10, "Previous")]
    ),
    "roll_rate_matrix": ExpectedResult(
        [
            ("main", NOV, "current", "dpd30", 1, 2000, 0.5),
            ("main", NOV, "current", "paid_off", 1, 600, 0.5),
            ("main", NOV, "dpd30", "dpd60", 1, 1000, 1.0),
            ("main", DEC, "dpd30", "current", 1, 1800, 1.0),
            ("main", DEC, "dpd60", "charged_off", 1, 900, 1.0),
            ("main", JAN, "current", "dpd30", 1, 1500, 1.0),
        ]
    ),
    "roll_rate_projection": ExpectedResult(
        [
            ("charged_off", 0.5),
            ("current", 1 / 3),
            ("dpd30", 1 / 3),
            ("dpd60", 1 / 3),
            ("dpd90", 0),
            ("paid_off", 0.5),
        ],
        "loan_state expected_loans",
        "months_ahead = 2",
    ),
    "snapshot_gap_audit": ExpectedResult([("main", 4, JAN, DEC, FEB, 500)]),
    "stream_lead_volume": ExpectedResult(
        [
            (datetime(2020, 1, day, hour), 4, 3, 0.75)
            for day, hour in [(9, 12), (9, 18), (10, 0), (10, 6)]
        ],
        "window_start lead_count purchased purchase_rate",
    ),
    "stream_origination_cohorts": ExpectedResult(
        [
            ("main", NOV, NOV, 3, 3, 4000, 1000),
            ("main", NOV, None, 1, 0, 0, 0),
            ("main", DEC, DEC, 1, 1, 500, 0),
        ]
    ),
    "vintage_loss_forecast": ExpectedResult(
        [("Core", NOV, 2, 4000, 1000, 1000.0), ("Core", DEC, 1, 500, 0, 125.0)],
        options={"report_date": JAN},
    ),
    "vintage_outcome_curves": ExpectedResult(
        [
            (1, 3, 0, 1, 1 / 3),
            (2, 3, 1, 1, 1 / 3),
            (3, 3, 1, 1, 1 / 3),
            (4, 3, 1, 1, 1 / 3),
        ],
        "month_on_book loans cum_paid_off cum_charge_off charge_off_rate",
        "funding_month = '2019-11-30'",
    ),
}

SECOND_BOOK_CASES = {
    "business_day_deadlines": ExpectedResult(
        [(1, date(2019, 10, 1), date(2019, 9, 24), date(2019, 10, 8), True)],
        where="application_number = 1",
    ),
    "first_payment_cure_rates": ExpectedResult([(OCT, "Web", 3, 1, 1, 1, 1000, 0.5)]),
    "installment_collection_curve": ExpectedResult(
        [(OCT, 1, 2, 200, 0, 2, 0.0), (OCT, 4, 2, 400, 200, 2, 0.5)]
    ),
    "line_utilization": ExpectedResult(
        [
            (9, JAN, 9, 1500, 2, 100, 1100, 11 / 15),
            (9, FEB, 9, 1500, 1, 50, 1150, 23 / 30),
        ]
    ),
    "roll_rate_matrix": ExpectedResult(
        [(date(2005, 1, 31), 1), (date(2014, 10, 31), 1)], "month_end loans"
    ),
    "second_book_loan_base": ExpectedResult(
        [
            (1, 1, 0, 1, None, 1000),
            (2, 1, 1, None, 1, 1000),
            (3, 0, None, None, None, 0),
        ],
        "loan_num loan_funded fpd paid_off charge_off loan_amount",
    ),
    "snapshot_outcomes": ExpectedResult([(1, 1, 0, 0), (2, 0, 1, 0), (3, 0, 0, 1)]),
}

CASES = {"main_book": MAIN_BOOK_CASES, "second_book_and_a_line": SECOND_BOOK_CASES}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently and yield futures for their rows, keyed by (book, job name)."""
    warehouse_dirs = {
        book: write_warehouse(
            tmp_path_factory.mktemp(book), **vars(small_portfolio)[book]()
        )
        for book in CASES
    }

    def run_case(book: str, name: str) -> list[tuple]:
        case = CASES[book][name]
        return rows(
            JOBS[name](spark, warehouse_dirs[book], **case.options).filter(case.where),
            *case.columns.split()
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["book"], case["name"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("book", "name"), [(book, name) for book, cases in CASES.items() for name in cases]
)
def test_job_output_matches_expected_rows(results, book, name):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert results[book, name].result() == [
        tuple(map(approx_if_float, row)) for row in CASES[book][name].expected
    ]


def test_waterfalls_balance_and_reconcile_with_loan_base_and_aged_balances(
    spark, messy_dir
):
    application_rows = rows(
        JOBS["application_waterfall"](spark, messy_dir)
        .filter("book = 'main'")
        .drop("book")
    )
    principal_rows = rows(JOBS["principal_waterfall"](spark, messy_dir))
    for _, received, *exclusions, double_counted, reported in (
        application_rows + principal_rows
    ):
        assert received - sum(exclusions) + double_counted == reported
    assert (
        sum(row[-1] for row in application_rows)
        == JOBS["loan_base"](spark, messy_dir).count()
    )
    aged_balances = rows(JOBS["aged_balances"](spark, messy_dir), "principal")
    assert sum(row[-1] for row in principal_rows) == sum(
        amount or 0 for (amount,) in aged_balances
    )
