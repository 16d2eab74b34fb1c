"""Jobs that track the lifetime performance of each vintage (loans funded in the same month)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import cash, events, receivables, vintages
from loanloom.plans.main_book.book import MainBook
from loanloom.policy import REPORT_DATE
from loanloom.sources.warehouse import Warehouse


def _load_main_book(
    spark: SparkSession, source_dir: str, report_date: date
) -> MainBook:
    return MainBook(Warehouse(spark, source_dir), report_date)


def vintage_outcome_curves(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute cumulative payoff, charge-off and refinance curves for each vintage by month on book."""
    return vintages.compute_outcome_curves(
        _load_main_book(spark, source_dir, report_date).loans(), report_date
    )


def principal_runoff_curves(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute principal runoff and delinquency for each vintage by month on book."""
    book = _load_main_book(spark, source_dir, report_date)
    loans = book.loans()
    return vintages.compute_runoff_curves(
        loans, receivables.build_receivable_entries(book.balances(), loans)
    )


def cohort_unit_economics(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute funding rate, average loan size, weighted APR and first-payment default rate, with subtotals.

    `subtotal_level` is a bitmask of the rolled-up dimensions: 4 for product, 2 for customer type and 1 for source.
    """
    loans = _load_main_book(spark, source_dir, report_date).loans(fallback_apr=True)
    return vintages.compute_unit_economics(events.build_origination_events(loans))


def loan_count_rollforward(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Roll forward monthly open loan counts per product: opening count, fundings, exits by cause and closing count."""
    return vintages.compute_count_rollforward(
        _load_main_book(spark, source_dir, report_date).loans(), report_date
    )


def loan_survival_curve(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate loan survival and cumulative charge-off probability, treating open loans as right-censored."""
    return vintages.compute_survival_curve(
        _load_main_book(spark, source_dir, report_date).loans(), report_date
    )


def vintage_loss_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    months: int = 24
) -> DataFrame:
    """Forecast each vintage's charged-off amount at `months` months on book, based on older vintages."""
    return vintages.forecast_losses(
        _load_main_book(spark, source_dir, report_date).loans(), report_date, months
    )


def cohort_cash_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly disbursements, collections and write-offs per vintage, with the cumulative net position."""
    read = Warehouse(spark, source_dir).read
    return cash.compute_cash_flows(read("applications"), read("loan_transactions"))


def cohort_irr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each vintage's payback month and realized monthly internal rate of return (IRR)."""
    return cash.compute_payback_and_irr(cohort_cash_flows(spark, source_dir))
