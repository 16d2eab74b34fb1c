"""Marketing analytics jobs for direct mail and purchased leads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import events, leads, mail, marketing, sketches
from loanloom.operators.copies import expand_copies
from loanloom.plans.main_book.book import MainBook
from loanloom.policy import (
    AS_OF_TIMESTAMP,
    MAIN_BOOK,
    REPORT_DATE,
    SECOND_BOOK,
    SECOND_BOOK_REPORT_DATE,
)
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.workspace import Workspace


def _build_lead_master(
    spark: SparkSession, source_dir: str, clock: datetime
) -> DataFrame:
    return MainBook(Warehouse(spark, source_dir), clock=clock).lead_master()


def mailing_volume(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = REPORT_DATE,
    second_book_report_date: date = SECOND_BOOK_REPORT_DATE,
) -> DataFrame:
    """Aggregate direct-mail volume for both books by expected response month, product and state group."""
    read = Warehouse(spark, source_dir).read
    report_dates = {MAIN_BOOK: report_date, SECOND_BOOK: second_book_report_date}
    return mail.mailing_volume(
        mail.filter_reported_mailings(
            read("mailings"), read("business_calendar"), report_dates
        )
    )


def mail_response_rates(
    spark: SparkSession, source_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare mail volume with the resulting applications and loans, which the cohort reports list separately."""
    book = MainBook(Warehouse(spark, source_dir), report_date)
    return marketing.mail_response_rates(
        book.mailings(), events.build_origination_events(book.loans())
    )


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mail volume, applications, loans, defaults and response time for each direct-mail campaign."""
    read = Warehouse(spark, source_dir).read
    return marketing.campaign_performance(read("mailings"), read("applications"))


def eligible_leads(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Return current leads that passed initial screening, flagged for credit pull, purchase and acceptance."""
    return leads.eligible_leads(Warehouse(spark, source_dir).read("leads"), clock)


def lead_master(
    spark: SparkSession,
    source_dir: str,
    *,
    clock: datetime = AS_OF_TIMESTAMP,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage `lead_master`, which tracks each lead through purchase, redirect, visit, application and funding."""
    return Workspace(spark, work_dir).stage(
        expand_copies(_build_lead_master(spark, source_dir, clock)), "lead_master"
    )


def lead_funnel(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Build the monthly lead funnel: credit pulls, purchases, funded loans and loans with a first payment due."""
    return leads.lead_funnel(_build_lead_master(spark, source_dir, clock))


def lead_provider_funnel(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Build the weekly funnel of distinct leads by provider and state, covering every stage up to funding."""
    return marketing.build_provider_funnel(_build_lead_master(spark, source_dir, clock))


def lead_acquisition_cost(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Compute lead acquisition cost and expected return per funded loan, by month, provider and price point."""
    return marketing.compute_acquisition_cost(
        _build_lead_master(spark, source_dir, clock)
    )


def approx_frequent_reject_reasons(
    spark: SparkSession, source_dir: str, *, clock: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Find reject reasons covering roughly 2% or more of each provider's rejected leads, with approximate counts."""
    return sketches.find_frequent_reject_reasons(
        Warehouse(spark, source_dir).read("leads"), clock
    )
