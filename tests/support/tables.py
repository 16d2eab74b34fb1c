"""Write warehouse tables from plain dictionaries. Columns omitted from a row are written as null."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.sources import schemas

UNBOUNDED_RANGE = (None, None)

_id_counter = count(1)


def _coerce_value(value, data_type):
    if value is None:
        return None
    if data_type == schemas.RANGE:
        return {
            "lower": _coerce_value(value[0], schemas.TIMESTAMP),
            "upper": _coerce_value(value[1], schemas.TIMESTAMP),
        }
    if data_type in (schemas.MONEY, schemas.RATE):
        return Decimal(str(value))
    if data_type == schemas.DATE:
        return date.fromisoformat(str(value))
    if data_type == schemas.TIMESTAMP:
        return datetime.fromisoformat(str(value))
    return value


def append_rows(source_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append the rows to the table as one Parquet file.

    Dates and timestamps may be given as strings, amounts as numbers, and ranges as (lower, upper) pairs.
    """
    schema = schemas.SCHEMAS[table]
    assert all(name in schema.names for row in rows for name in row)
    typed_rows = [
        {
            field.name: _coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    path = Path(source_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a temporary path and rename, so that a running stream never sees a partial file.
    temp_path = path / "_draft"
    pq.write_table(pa.Table.from_pylist(typed_rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path / f"{uuid4().hex}.parquet")


def make_calendar(
    start_date: date = date(2018, 1, 1),
    end_date: date = date(2020, 12, 31),
    holidays=(),
) -> list[dict]:
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [{"calendar_date": day, "is_holiday": day in holidays} for day in days]


def write_warehouse(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all twelve tables. Omitted tables are empty, except the calendar, which gets default rows."""
    tables.setdefault("business_calendar", make_calendar())
    for table in schemas.SCHEMAS:
        append_rows(source_dir, table, tables.get(table, []))
    return str(source_dir)


def loan(number: int = 1, **changes) -> dict:
    """Build an application row for a funded installment loan in the main book."""
    return {
        "application_number": number,
        "book": "main",
        "lms": "LP",
        "loan_num": number,
        "applicant_transaction_datetime": "2020-01-10 12:00",
        "state_code": "MO",
        "previous_customer": "0",
        "customer_type": "New - Web",
        "applied": 1,
        "loan_funded": 1,
        "loan_contract_date": "2020-01-14",
        "loan_funded_date": "2020-01-15",
        "first_payment_default": 0,
        "refinance_loan_flag": 0,
        "refinance_payoff_flag": 0,
        "loan_term_in_days": 180,
        "loan_number_of_payments": 12,
        "loan_actual_amount": 1000,
        "loan_approved_amount": 1500,
        "payment_amount": 100,
        "effective_apr": 1.5,
    } | changes


def make_snapshot(loan_id: int, day: date | str, **changes) -> dict:
    """Build a snapshot row for a current, active loan in the main book.

    IDs increase with each call, so a later snapshot supersedes an earlier one for the same loan and date.
    """
    return {
        "snapshot_id": next(_id_counter),
        "book": "main",
        "loan_id": loan_id,
        "snapshot_date": day,
        "loan_status_text": "Active",
        "loan_status_id": 4,
        "loan_sub_status_id": 9,
        "days_past_due": 0,
        "principal_balance": 1000,
        "archived_at": f"{day} 23:00",
    } | changes


def make_transaction(
    loan_id: int, day: date | str | None, transaction_type: str | None, amount
) -> dict:
    """Build a transaction row. IDs increase with each call."""
    columns = (
        "transaction_id",
        "loan_id",
        "transaction_date",
        "transaction_type",
        "amount",
    )
    return dict(
        zip(columns, (next(_id_counter), loan_id, day, transaction_type, amount))
    )


def make_draw(loan_id: int, day: str, **changes) -> dict:
    """Build the current version of a completed draw, posted as transaction 1."""
    return {
        "draw_id": next(_id_counter),
        "loan_transaction_id": 1,
        "loan_id": loan_id,
        "draw_status_id": 2,
        "draw_effective_date": day,
        "draw_amount": 50,
        "effective": UNBOUNDED_RANGE,
        "asserted": UNBOUNDED_RANGE,
    } | changes


def lead(lead_id: int = 1, **changes) -> dict:
    """Build the current version of a purchased lead."""
    return {
        "lead_id": lead_id,
        "lead_created_at": "2020-01-10 09:00",
        "lead_provider": 1,
        "purchase_decision": "Purchased",
        "purchase_date": "2020-01-10",
        "effective": UNBOUNDED_RANGE,
        "asserted": UNBOUNDED_RANGE,
    } | changes


def make_lead_record(lead_id: int, record_type: str, **changes) -> dict:
    return {"lead_id": lead_id, "record_type": record_type} | changes


def make_retention_link(loan_num: int, retention_loan_num: int | None = None) -> dict:
    retention_lms = None if retention_loan_num is None else "LP"
    return {
        "lms": "LP",
        "loan_num": loan_num,
        "retention_lms": retention_lms,
        "retention_loan_num": retention_loan_num,
    }
