"""Two test warehouses that are small enough to calculate every expected value by hand."""

from datetime import date

from tests.support.tables import (
    UNBOUNDED_RANGE,
    make_draw,
    lead,
    make_retention_link,
    loan,
    make_transaction,
    make_lead_record,
    make_snapshot,
)

OCT = date(2019, 10, 31)
NOV = date(2019, 11, 30)
DEC = date(2019, 12, 31)
JAN, FEB = date(2020, 1, 31), date(2020, 2, 29)


def _make_closed_status(sub_status_id: int, **changes) -> dict:
    return {
        "loan_status_text": "Closed",
        "loan_status_id": 5,
        "loan_sub_status_id": sub_status_id,
    } | changes


def _make_direct_mail_loan(number: int, day: int, **changes) -> dict:
    defaults = {
        "customer_type": "New - DM",
        "latest_campaign": "C1",
        "loan_funded_date": "2019-11-15",
    }
    return loan(
        number, applicant_transaction_datetime=f"2019-11-{day}", **defaults | changes
    )


def main_book() -> dict[str, list[dict]]:
    """Build a main book in which a direct mail campaign originates three loans in November.

    One is paid off and its borrower takes another loan, one is charged off, and one stays active.
    """
    returning_customer = {
        "previous_customer": "2",
        "customer_type": "Previous",
        "applicant_transaction_datetime": "2019-12-20",
    }
    active_balances = [
        *[
            (1, NOV, 0, 600),
            (2, NOV, 10, 1000),
            (2, DEC, 41, 900),
            (4, DEC, 0, 500),
            (4, FEB, 0, 400),
        ],
        *[(3, NOV, 0, 2000), (3, DEC, 5, 1800), (3, JAN, 0, 1500), (3, FEB, 3, 1200)],
        *[(97, "2019-06-10", 20, 100), (98, "2019-06-10", 25, 300), (99, JAN, 0, 70)],
    ]
    originations = [
        (1, "2019-11-15", 1000),
        (2, "2019-11-15", 1000),
        (3, "2019-11-15", 2000),
        (4, "2019-12-25", 500),
    ]
    payments = [
        (1, "2019-12-15", 1200),
        (2, "2019-12-15", 100),
        (3, "2019-12-15", 100),
        (2, FEB, 50),
        (4, FEB, 605),
    ]
    return {
        "applications": [
            _make_direct_mail_loan(
                1, 10, loan_paid_off_date="2019-12-15", loan_expected_npv_adjusted=90
            ),
            _make_direct_mail_loan(
                2, 12, loan_charge_off_date="2020-01-14", first_payment_default=1
            ),
            _make_direct_mail_loan(
                3, 14, loan_actual_amount=2000, loan_expected_roi_adjusted=70
            ),
            loan(
                4,
                **returning_customer,
                loan_funded_date="2019-12-25",
                loan_actual_amount=500,
                loan_expected_roi_adjusted=20,
            ),
            _make_direct_mail_loan(5, 20, loan_funded=0, loan_num=None),
            _make_direct_mail_loan(
                6, 21, loan_funded=0, loan_num=None, latest_campaign=None
            ),
        ],
        "duplicate_flags": [
            {"application_number": 6, "duplicate_application_flg": True}
        ],
        "retention_links": [make_retention_link(1, 4)],
        "mailings": [
            {
                "campaign": campaign,
                "book": "main",
                "state_code": "MO",
                "offer_date": "2019-11-01",
                "mailed": 200,
            }
            for campaign in ("C1", None)
        ],
        "loan_snapshots": [
            *(
                make_snapshot(
                    loan_id, day, days_past_due=dpd, principal_balance=balance
                )
                for loan_id, day, dpd, balance in active_balances
            ),
            make_snapshot(1, DEC, **_make_closed_status(26, principal_balance=0)),
            make_snapshot(
                2,
                JAN,
                **_make_closed_status(31, principal_balance=900, days_past_due=72),
            ),
        ],
        "loan_transactions": [
            *(
                make_transaction(loan_id, day, "origination", amount)
                for loan_id, day, amount in originations
            ),
            *(
                make_transaction(loan_id, day, "payment", amount)
                for loan_id, day, amount in payments
            ),
            make_transaction(2, "2020-01-14", "write_off", 900),
        ],
        "leads": [
            lead(1, price_point=20, purchase_price=20),
            lead(2, price_point=20, purchase_price=30),
            lead(3, purchase_decision="Declined", purchase_date=None),
            lead(4, asserted=(None, "2020-01-11")),
        ],
        "lead_records": [
            *(
                make_lead_record(lead_id, "parsed", state_code="MO")
                for lead_id in (1, 2, 4)
            ),
            *[
                make_lead_record(1, "underwriting"),
                make_lead_record(1, "url", url_type="REDIRECT"),
            ]
            * 2,
            make_lead_record(
                1, "activity", count_clicked_marketing_url=1, offer_accepted=1
            ),
            make_lead_record(
                1,
                "application",
                application_number=1,
                effective=UNBOUNDED_RANGE,
                asserted=UNBOUNDED_RANGE,
            ),
        ],
    }


def second_book_and_a_line() -> dict[str, list[dict]]:
    """Build three second-book loans with a first payment default, plus a line of credit.

    One default is cured, one is never cured, and the third loan is rescinded.
    """
    defaulted_fields = {
        "book": "second",
        "channel": "Web",
        "first_payment_date": "2019-10-01",
        "first_payment_default": 1,
    }
    schedule = [
        (1, 1, "2019-10-01", 0),
        (1, 4, "2019-11-12", 150),
        (2, 1, "2019-10-01", 0),
        (2, 4, "2019-11-12", 50),
    ]
    columns = ("loan_id", "installment_number", "due_date", "amount_paid_to_period")
    return {
        "applications": [
            *(loan(number, **defaulted_fields) for number in (1, 2, 3)),
            loan(9, state_code="KS"),
        ],
        "installments": [dict(zip(columns, row), amount_due=100) for row in schedule],
        "loan_snapshots": [
            *(
                make_snapshot(loan_id, "2019-12-30", book="second")
                for loan_id in (1, 2)
            ),
            make_snapshot(
                1, JAN, **_make_closed_status(26, book="second", principal_balance=0)
            ),
            make_snapshot(2, JAN, book="second", days_past_due=150),
            make_snapshot(3, JAN, **_make_closed_status(36, book="second")),
            *(
                make_snapshot(9, day)
                for day in (
                    "2005-01-31",
                    "2005-02-27",
                    "2005-02-28",
                    "2014-10-31",
                    "2014-11-30",
                )
            ),
        ],
        "loan_transactions": [{"transaction_id": 1, "transaction_type": "advance"}],
        "draws": [
            make_draw(9, day) for day in ("2020-01-20", "2020-01-25", "2020-02-03")
        ],
    }
