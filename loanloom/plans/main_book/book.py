"""Shared DataFrame builders for main-book jobs."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from loanloom import policy
from loanloom.operators import applications, draws, events, leads, mail, receivables
from loanloom.operators.business_calendar import filter_to_month_ends
from loanloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MainBook:
    """Builds the main book's DataFrames for a report date, reading versioned rows as of `clock`."""

    warehouse: Warehouse
    report_date: date = policy.REPORT_DATE
    clock: datetime = policy.AS_OF_TIMESTAMP

    def loans(self, *, fallback_apr: bool = False) -> DataFrame:
        """Build the loan base, with row multiplicity in `copies`.

        The fallback APR lookup adds a join, so only jobs that use rates enable `fallback_apr`.
        """
        applications_df = self.warehouse.read("applications")
        if fallback_apr:
            applications_df = applications.fill_missing_apr(
                applications_df, self.warehouse.read("fallback_rates")
            )
        return applications.loan_base(
            applications_df, self.warehouse.read("duplicate_flags"), self.report_date
        )

    def mailings(self) -> DataFrame:
        """Return the mailings in scope for the report date."""
        read = self.warehouse.read
        report_dates = {policy.MAIN_BOOK: self.report_date}
        return mail.filter_reported_mailings(
            read("mailings"), read("business_calendar"), report_dates
        )

    def month_end_snapshots(self) -> DataFrame:
        """Return the month-end snapshots up to the report date."""
        read = self.warehouse.read
        return filter_to_month_ends(
            read("loan_snapshots"),
            "snapshot_date",
            read("business_calendar"),
            self.report_date,
        )

    def balances(self) -> DataFrame:
        """Return the month-end balances that are reported as principal."""
        return receivables.get_reported_balances(self.month_end_snapshots())

    def monthly_draws(self) -> DataFrame:
        """Aggregate subsequent draws by loan number and month."""
        read = self.warehouse.read
        return draws.aggregate_monthly_subsequent_draws(
            read("draws"), read("loan_transactions"), self.clock
        )

    def lead_master(self) -> DataFrame:
        """Build the lead master, with row multiplicity in `copies`."""
        read = self.warehouse.read
        return leads.lead_master(
            read("leads"), read("lead_records"), read("applications"), self.clock
        )

    def ledger_branches(self, loans: DataFrame) -> list[DataFrame]:
        """Build the ledger branches common to all products (everything except draws), ready for aggregation."""
        return [
            events.build_origination_events(loans),
            events.build_outcome_entries(loans),
            receivables.build_receivable_entries(self.balances(), loans),
            mail.build_mail_entries(self.mailings()),
        ]
