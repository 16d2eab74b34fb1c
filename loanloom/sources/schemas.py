"""Declared schemas of the warehouse tables.

Only four keys are unique: `applications.application_number`, `fallback_rates.loan_num`,
`business_calendar.calendar_date` and `loan_transactions.transaction_id`. Snapshots that share a
`snapshot_id` are exact duplicates. Any other key or row may be duplicated.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ID = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 4)
RANGE = _struct(lower=TIMESTAMP, upper=TIMESTAMP)

SCHEMAS = {
    "applications": _struct(
        application_number=ID,
        book=TEXT,
        lms=TEXT,
        loan_num=ID,
        applicant_transaction_datetime=TIMESTAMP,
        state_code=TEXT,
        previous_customer=TEXT,
        customer_type=TEXT,
        channel=TEXT,
        latest_campaign=TEXT,
        applied=INT,
        loan_funded=INT,
        loan_contract_date=DATE,
        loan_funded_date=DATE,
        first_payment_date=DATE,
        loan_paid_off_date=DATE,
        loan_charge_off_date=DATE,
        first_payment_due=INT,
        first_payment_default=INT,
        refinance_loan_flag=INT,
        refinance_payoff_flag=INT,
        loan_term_in_days=INT,
        loan_number_of_payments=INT,
        loan_actual_amount=MONEY,
        loan_approved_amount=MONEY,
        payment_amount=MONEY,
        effective_apr=RATE,
        loan_expected_roi_adjusted=MONEY,
        loan_expected_npv_initial=MONEY,
        loan_expected_npv_adjusted=MONEY,
    ),
    "duplicate_flags": _struct(
        application_number=ID, duplicate_application_flg=BOOLEAN
    ),
    "fallback_rates": _struct(loan_num=ID, annualpercentrate=RATE),
    "retention_links": _struct(
        loan_num=ID, lms=TEXT, retention_loan_num=ID, retention_lms=TEXT
    ),
    "mailings": _struct(
        campaign=TEXT, book=TEXT, state_code=TEXT, offer_date=DATE, mailed=INT
    ),
    "business_calendar": _struct(calendar_date=DATE, is_holiday=BOOLEAN),
    "loan_snapshots": _struct(
        snapshot_id=ID,
        book=TEXT,
        loan_id=ID,
        snapshot_date=DATE,
        loan_status_text=TEXT,
        loan_status_id=INT,
        loan_sub_status_id=INT,
        days_past_due=INT,
        principal_balance=MONEY,
        archived_at=TIMESTAMP,
    ),
    "installments": _struct(
        loan_id=ID,
        installment_number=INT,
        due_date=DATE,
        amount_due=MONEY,
        amount_paid_to_period=MONEY,
    ),
    "loan_transactions": _struct(
        transaction_id=ID,
        loan_id=ID,
        transaction_type=TEXT,
        transaction_date=DATE,
        amount=MONEY,
    ),
    "draws": _struct(
        draw_id=ID,
        loan_transaction_id=ID,
        loan_id=ID,
        draw_status_id=INT,
        draw_effective_date=DATE,
        draw_amount=MONEY,
        product=TEXT,
        effective=RANGE,
        asserted=RANGE,
    ),
    "leads": _struct(
        lead_id=ID,
        lead_uuid=TEXT,
        lead_created_at=TIMESTAMP,
        lead_provider=INT,
        price_point=MONEY,
        reject_reason=TEXT,
        purchase_decision=TEXT,
        purchase_date=DATE,
        purchase_price=MONEY,
        offer_amount=MONEY,
        lead_status=TEXT,
        effective=RANGE,
        asserted=RANGE,
    ),
    "lead_records": _struct(
        lead_id=ID,
        record_type=TEXT,
        recorded_at=TIMESTAMP,
        state_code=TEXT,
        application_number=ID,
        campaign=TEXT,
        effective=RANGE,
        asserted=RANGE,
        count_clicked_marketing_url=INT,
        count_clicked_redirect_url=INT,
        offer_accepted=INT,
        url_type=TEXT,
        url=TEXT,
    ),
}
