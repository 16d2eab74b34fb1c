"""Portfolio forecast built on the cohort reports, and its backtest."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.dates import last_day_of, require_month_ends
from loanloom.operators import draws, forecast, receivables
from loanloom.plans.main_book.book import MainBook
from loanloom.policy import AS_OF_TIMESTAMP, REPORT_DATE
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.workspace import Materialize, Workspace


def _build_portfolio_history(book: MainBook, materialize: Materialize) -> DataFrame:
    loans = materialize(book.loans())
    return forecast.portfolio_history(
        loans,
        book.warehouse.read("retention_links"),
        receivables.build_receivable_entries(book.balances(), loans),
        draws.build_draw_events(book.monthly_draws(), loans),
        book.mailings(),
        book.lead_master(),
    )


def _stage_history(book: MainBook, workspace: Workspace) -> DataFrame:
    require_month_ends(book.report_date)
    return workspace.iterate(
        partial(_build_portfolio_history, book), "portfolio_history"
    )


def portfolio_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    clock: datetime = AS_OF_TIMESTAMP,
    months: int = 12,
    lookback: int = 12,
    mail_factor: float = 1.0,
    lead_factor: float = 1.0,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast monthly marketing, fundings, returning borrowers, payoffs, losses and principal for each product.

    Trends and curves are estimated from the last `lookback` months. `mail_factor` and `lead_factor` scale the planned
    mail and lead volumes. `charged_off_amount` is the amount originally funded on charged-off loans. `principal` uses
    the same definition as the reports: balances up to 60 days past due.
    """
    history = _stage_history(
        MainBook(Warehouse(spark, source_dir), report_date, clock),
        Workspace(spark, work_dir),
    )
    return forecast.forecast_portfolio(
        history, report_date, months, lookback, mail_factor, lead_factor
    )


def forecast_backtest(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    clock: datetime = AS_OF_TIMESTAMP,
    months: int = 6,
    lookback: int = 12,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast the last `months` months from earlier history and compare each metric with actuals."""
    history = _stage_history(
        MainBook(Warehouse(spark, source_dir), report_date, clock),
        Workspace(spark, work_dir),
    )
    forecast_df = forecast.forecast_portfolio(
        history, last_day_of(report_date, -months), months, lookback
    )
    return forecast.compare_with_actuals(forecast_df, history)
