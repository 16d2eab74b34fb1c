"""The additive ledger (fact table) behind every cohort report.

A branch is a DataFrame of one entry type, containing only the dimensions and measures that apply to it.
Missing dimensions default to null and missing measures to 0. A measure that is present may still be null, so
a report total is null only when every entry has the measure and all of its values are null.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import MONEY_TOTAL_TYPE
from loanloom.operators.copies import COPIES, weight_by_copies

DIMENSIONS = {
    "event_type": "string",
    "application_number": "bigint",
    "lms": "string",
    "loan_num": "bigint",
    "app_month": "date",
    "funding_month": "date",
    "draw_month": "date",
    "cust_type": "string",
    "product": "string",
    "loan_type": "string",
    "state_adj": "string",
    "source": "string",
    "trans_month": "int",
}
MEASURES = {
    "total_letters": "bigint",
    "total_apps": "bigint",
    "total_loans": "bigint",
    "total_amount_funded": MONEY_TOTAL_TYPE,
    "subsequent_draws": MONEY_TOTAL_TYPE,
    "total_line_approved": MONEY_TOTAL_TYPE,
    "total_apr": "decimal(38,6)",
    "total_loan_term": "bigint",
    "total_pmt": "decimal(38,8)",
    "total_npv": MONEY_TOTAL_TYPE,
    "total_fpd_count": MONEY_TOTAL_TYPE,
    "total_paid_off": "bigint",
    "total_charge_off": "bigint",
    "total_refi": "bigint",
    "total_current_principal": MONEY_TOTAL_TYPE,
    "total_30dpd_principal": MONEY_TOTAL_TYPE,
    "total_60dpd_principal": MONEY_TOTAL_TYPE,
    "total_principal": MONEY_TOTAL_TYPE,
}

# The range of report dates for which an entry is valid, used by jobs that compute several runs at once.
VALIDITY_COLUMNS = {"counts_from": "date", "counts_until": "date"}

_COLUMN_TYPES = DIMENSIONS | MEASURES | VALIDITY_COLUMNS


def _align_schema(branch: DataFrame, columns: Iterable[str]) -> DataFrame:
    branch_columns = set(branch.columns)
    exprs = {
        name: name if name in branch_columns else "0" if name in MEASURES else "NULL"
        for name in columns
    }
    return branch.selectExpr(
        *(
            f"CAST({expr} AS {_COLUMN_TYPES[name]}) AS {name}"
            for name, expr in exprs.items()
        )
    )


def union_branches(
    branches: Iterable[DataFrame], columns: Sequence[str] = (*DIMENSIONS, *MEASURES)
) -> DataFrame:
    """Align all branches to a common schema and union them."""
    return reduce(
        DataFrame.unionByName, (_align_schema(branch, columns) for branch in branches)
    )


def _weighted_measure(measure: str) -> Column:
    if measure != "total_pmt":
        return weight_by_copies(measure)
    # Spark reduces a decimal product's scale to six unless the operands' combined precision fits in 38 digits.
    weighted = F.col(measure).cast("decimal(25,8)") * F.col(COPIES).cast(
        "decimal(12,0)"
    )
    return F.when(F.col(COPIES) == 1, F.col(measure)).otherwise(weighted)


def _aggregate_branch(
    branch: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    branch_columns = set(branch.columns)
    branch_keys = [key for key in keys if key in branch_columns]
    sums = [
        F.sum(_weighted_measure(name) if COPIES in branch_columns else name).alias(name)
        for name in measures
        if name in branch_columns
    ]
    return (
        branch.groupBy(*branch_keys).agg(*sums)
        if sums
        else branch.select(*branch_keys).distinct()
    )


def rollup(
    branches: Iterable[DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the ledger by `keys`, weighting entries by `copies` in branches that have that column.

    Each branch is pre-aggregated on its own measures, so missing ones are zero-filled per cohort, not per loan.
    """
    subtotals = union_branches(
        (_aggregate_branch(branch, keys, measures) for branch in branches),
        (*keys, *measures),
    )
    return subtotals.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
