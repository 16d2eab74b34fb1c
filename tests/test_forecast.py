"""Test the forecast model on a deterministic synthetic portfolio and on holdout months."""

from datetime import date
from functools import reduce
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import last_day_of
from loanloom.operators import forecast
from loanloom.plans.vintages.planning import forecast_backtest, portfolio_forecast
from loanloom.policy import REPORT_DATE
from tests.support.results import rows, values
from tests.support.tables import make_retention_link, loan, make_snapshot


def make_growing_portfolio() -> dict[str, list[dict]]:
    """Build a portfolio where month n mails 100n letters and originates 2n loans of 1,000, paid off two months later.

    Every second new borrower takes another loan a month after payoff, which is charged off one month later.
    """
    tables = {
        "applications": [],
        "mailings": [],
        "retention_links": [],
        "loan_snapshots": [],
    }
    loan_ids = count(1)

    def add_funded_loan(day: date, **changes) -> int:
        loan_id = next(loan_ids)
        tables["applications"].append(
            loan(
                loan_id,
                applicant_transaction_datetime=day,
                loan_funded_date=day,
                **changes
            )
        )
        tables["loan_snapshots"].append(
            make_snapshot(loan_id, day, principal_balance=600)
        )
        return loan_id

    for month in range(1, 25):
        month_end = last_day_of(REPORT_DATE, month - 24)
        mailing = {
            "book": "main",
            "campaign": "EXP-7",
            "state_code": "MO",
            "offer_date": month_end.replace(day=1),
        }
        tables["mailings"].append(mailing | {"mailed": 100 * month})
        for borrower in range(2 * month):
            first_loan_id = add_funded_loan(
                month_end,
                customer_type="New - DM",
                loan_paid_off_date=last_day_of(month_end, 2),
            )
            if borrower % 2:
                second_loan_id = add_funded_loan(
                    last_day_of(month_end, 3),
                    previous_customer="2",
                    loan_charge_off_date=last_day_of(month_end, 4),
                )
                tables["retention_links"].append(
                    make_retention_link(first_loan_id, second_loan_id)
                )
    return tables


def test_forecast_extrapolates_linear_growth(spark, warehouse):
    forecast_df = portfolio_forecast(
        spark, warehouse(**make_growing_portfolio()), months=6, lookback=6
    ).persist()
    months = range(25, 31)

    def get_metric(name: str) -> list[float]:
        return values(forecast_df, name, by="months_ahead")

    assert get_metric("letters") == pytest.approx([100 * n for n in months])
    assert get_metric("new_loans") == pytest.approx([2 * n for n in months])
    assert get_metric("returning_loans") == pytest.approx(
        [n - 3 for n in months], rel=0.03
    )
    assert get_metric("loans_funded") == pytest.approx(
        [3 * n - 3 for n in months], rel=0.01
    )
    assert get_metric("paid_off") == pytest.approx(
        [2 * (n - 2) for n in months], rel=0.03
    )
    assert get_metric("charged_off") == pytest.approx([n - 4 for n in months], rel=0.03)
    assert get_metric("principal") == pytest.approx(
        [600 * loans for loans in get_metric("loans_funded")]
    )

    no_mail_df = forecast.forecast_portfolio(
        spark.table("portfolio_history"), REPORT_DATE, 6, 6, mail_factor=0.0
    )
    assert values(no_mail_df, "new_loans", by="months_ahead") == [0] * 6
    returning_loans = values(no_mail_df, "returning_loans", by="months_ahead")
    assert (
        returning_loans[:3] == get_metric("returning_loans")[:3]
        and returning_loans[3] < returning_loans[2] / 2
    )
    forecast_df.unpersist()


@pytest.fixture(scope="module")
def backtest(spark, data_dir):
    """Return the backtest of the last six months of the sample data, and the history it was built from."""
    return forecast_backtest(spark, str(data_dir / "sf0.1")), spark.table(
        "portfolio_history"
    )


def compute_forecast_ratios(comparison_df, *keys: str) -> list[tuple]:
    return rows(
        comparison_df.groupBy(*keys).agg(
            F.try_divide(F.sum("forecast"), F.sum("actual")), F.sum("forecast")
        )
    )


def test_holdout_forecast_is_within_fifteen_percent(backtest):
    ratios = compute_forecast_ratios(backtest[0], "figure")
    assert [ratio for _, ratio, _ in ratios] == pytest.approx(
        [1] * len(forecast.FORECAST_METRICS), abs=0.16
    )
    for metric in (
        "loans_funded",
        "amount_funded",
        "returning_loans",
        "paid_off",
        "charged_off_amount",
        "principal",
    ):
        assert (metric, pytest.approx(1, abs=0.15)) in [row[:2] for row in ratios]


def test_forecast_error_is_bounded_for_each_metric_and_product(backtest):
    # Small products have only about 70 refinances or charge-offs in six months, so sampling noise alone is 12%.
    tolerances = {
        "refinance_loans": 0.3,
        "refinanced": 0.3,
        "charged_off": 0.2,
        "letters": 0.2,
        "leads_bought": 0.2,
    }
    ratios = compute_forecast_ratios(backtest[0], "figure", "product")
    assert len(ratios) == 3 * len(forecast.FORECAST_METRICS)
    for metric, product, ratio, forecast_total in ratios:
        assert (
            forecast_total == 0
            if ratio is None
            else abs(ratio - 1) <= tolerances.get(metric, 0.15)
        ), (metric, product)


def test_refinance_forecast_is_unbiased_across_rolling_origins(backtest):
    history_df = backtest[1]
    forecast_dfs = (
        forecast.forecast_portfolio(
            history_df, last_day_of(REPORT_DATE, -months_back), 6, 12
        )
        for months_back in range(6, 37, 6)
    )
    comparison_df = forecast.compare_with_actuals(
        reduce(DataFrame.unionByName, forecast_dfs), history_df
    )
    ratios = compute_forecast_ratios(
        comparison_df.where("figure = 'refinance_loans'"), "product"
    )
    assert [ratio for _, ratio, _ in ratios] == pytest.approx([1, 1, 1], abs=0.1)


def test_forecast_is_complete_and_consistent_on_messy_data(spark, messy_dir):
    forecast_pdf = portfolio_forecast(spark, messy_dir).toArrow().to_pandas()
    assert len(forecast_pdf) == 3 * 12 and not forecast_pdf.isna().any(axis=None)
    assert list(
        forecast_pdf.new_loans
        + forecast_pdf.returning_loans
        + forecast_pdf.refinance_loans
    ) == pytest.approx(list(forecast_pdf.loans_funded))
