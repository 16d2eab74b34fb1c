"""The grouping keys and measures of each cohort report, in output column order."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom import policy


@dataclass(frozen=True)
class ReportLayout:
    """Defines how a cohort report aggregates the ledger. `renamed` maps measures to their output column names."""

    name: str
    product: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    renamed: dict[str, str] = field(default_factory=dict)
    has_lead_funnel: bool = False

    @property
    def has_draws(self) -> bool:
        """Whether the report includes subsequent draws."""
        return "subsequent_draws" in self.measures


_MONTH_KEYS = ("app_month", "funding_month")
_DIMENSIONS = ("cust_type", "product", "loan_type", "state_adj", "source")
_DIMENSIONS_WITHOUT_LOAN_TYPE = ("cust_type", "product", "state_adj", "source")

_VOLUME_MEASURES = ("total_letters", "total_apps", "total_loans", "total_amount_funded")
_TERM_MEASURES = (
    "total_apr",
    "total_loan_term",
    "total_pmt",
    "total_npv",
    "total_fpd_count",
)
_OUTCOME_MEASURES = ("total_paid_off", "total_charge_off")
_EARLY_PRINCIPAL_MEASURES = ("total_current_principal", "total_30dpd_principal")
_PRINCIPAL_MEASURES = (
    *_EARLY_PRINCIPAL_MEASURES,
    "total_60dpd_principal",
    "total_principal",
)

CORE = ReportLayout(
    name="core",
    product=policy.CORE,
    keys=(*_MONTH_KEYS, *_DIMENSIONS, "trans_month"),
    measures=(
        *_VOLUME_MEASURES,
        *_TERM_MEASURES,
        *_OUTCOME_MEASURES,
        "total_refi",
        *_PRINCIPAL_MEASURES,
    ),
    has_lead_funnel=True,
)
LOC = ReportLayout(
    name="loc",
    product=policy.LOC,
    keys=(*_MONTH_KEYS, "draw_month", *_DIMENSIONS, "trans_month"),
    measures=(
        *_VOLUME_MEASURES,
        "subsequent_draws",
        "total_line_approved",
        *_TERM_MEASURES,
        *_OUTCOME_MEASURES,
        "total_refi",
        *_PRINCIPAL_MEASURES,
    ),
    renamed={"total_amount_funded": "total_initial_draws_funded"},
    has_lead_funnel=True,
)
PLUS = ReportLayout(
    name="plus",
    product=policy.PLUS,
    keys=(*_MONTH_KEYS, *_DIMENSIONS_WITHOUT_LOAN_TYPE, "trans_month"),
    measures=(
        *_VOLUME_MEASURES,
        *_TERM_MEASURES,
        *_OUTCOME_MEASURES,
        *_EARLY_PRINCIPAL_MEASURES,
    ),
)
SECOND_BOOK = ReportLayout(
    name="second_book",
    product=policy.CORE,
    keys=PLUS.keys,
    measures=(
        *_VOLUME_MEASURES,
        "total_apr",
        "total_loan_term",
        "total_fpd_count",
        *_OUTCOME_MEASURES,
    ),
)

RETENTION_KEYS = ("paid_month", "cust_type", "retention_month")


def sort_report(report: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sort the report by its keys in ascending order, nulls last."""
    return report.orderBy(*map(F.asc_nulls_last, keys))
