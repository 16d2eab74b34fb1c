"""Shared DataFrame builders for second-book jobs."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from loanloom import policy
from loanloom.operators import mail, second_book
from loanloom.operators.applications import filter_eligible_applications
from loanloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SecondBook:
    """Builds the second book's DataFrames for a report date. `clock` determines which payments are seasoned."""

    warehouse: Warehouse
    report_date: date = policy.SECOND_BOOK_REPORT_DATE
    clock: datetime = policy.AS_OF_TIMESTAMP

    def default_verdicts(self) -> DataFrame:
        """Compute the 90-day first-payment default flags, with row multiplicity in `copies`."""
        source_tables = (
            "applications",
            "loan_snapshots",
            "installments",
            "business_calendar",
        )
        return second_book.compute_first_payment_default_90(
            *map(self.warehouse.read, source_tables), self.clock.date()
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome flags from the report date's snapshots."""
        return second_book.snapshot_outcomes(
            self.warehouse.read("loan_snapshots"), self.report_date
        )

    def loans(self) -> DataFrame:
        """Build the loan base, with row multiplicity in `copies`."""
        applications = self.warehouse.read("applications")
        duplicate_flags = self.warehouse.read("duplicate_flags")
        eligible = filter_eligible_applications(
            applications, duplicate_flags, policy.SECOND_BOOK, self.report_date
        )
        return second_book.loan_base(eligible, self.default_verdicts(), self.outcomes())

    def ledger_branches(self, loans: DataFrame) -> list[DataFrame]:
        """Build the loan and mail ledger branches, ready for aggregation, without expanding `copies`."""
        read = self.warehouse.read
        report_dates = {policy.SECOND_BOOK: self.report_date}
        mailings = mail.filter_reported_mailings(
            read("mailings"), read("business_calendar"), report_dates
        )
        return [*second_book.ledger_branches(loans), mail.build_mail_entries(mailings)]
