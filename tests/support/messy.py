"""Generate a synthetic warehouse with data that is as dirty as the schemas allow.

Values are drawn from short lists of edge cases and keys from small ranges, so that keys collide in every join.
Nullable columns often contain nulls, and tables that allow duplicate rows contain some.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from loanloom import policy
from loanloom.functions.dates import month_ends_between
from tests.support.tables import make_calendar, loan, make_snapshot

# Two loan numbers fall in different ID ranges from the rest, so that sharded tables get several partitions.
LOAN_IDS = [*range(-1, 25), 3 << 20, 5 << 20]
LEAD_IDS = [*range(40), 3 << 20, 5 << 20]
STATES = [
    "CA",
    "CA",
    "KS",
    "TN",
    "OH",
    "TX",
    "VA",
    "MO",
    "MO",
    "MO",
    "tx",
    "CA ",
    "",
    "MO\n",
]
CUSTOMER_TYPES = [
    "New - DM",
    "New - Lead",
    "New - Lead",
    "Previous",
    "Other",
    "New",
    "",
    "N",
    "📱App: Mobile",
]
CAMPAIGNS = [
    "EXP-41",
    "TU-42",
    "EXP-90",
    "FT-90",
    "EXP-7",
    "EXP-7",
    "exp-90",
    "DarwillTest2",
    "darwilltest",
    "",
]
REJECT_REASONS = [None] * 6 + [
    "Cool Off",
    "cool off",
    "Leads WaterfallRules",
    "",
    ' said "no",\r\n\\ ',
]
DAYS_PAST_DUE = [-3, 0, 0, 0, 0, 1, 30, 31, 60, 61, 149, 150, 300, 301, 2**31 - 1]
MONTH_ENDS = month_ends_between(date(2019, 1, 1), date(2020, 3, 31))
EDGE_CASE_DATES = [
    date(2014, 11, 30),
    date(2014, 12, 31),
    date(2018, 11, 4),
    date(2018, 12, 1),
    date(2020, 3, 1),
]
FIRST_PAYMENT_DATES = [
    date(2019, 11, 2),
    date(2019, 12, 1),
    date(2020, 3, 6),
    date(2020, 3, 12),
    date(1970, 1, 1),
]
MISSING_CALENDAR_DATES = [date(2019, 6, 30), date(2019, 11, 5)]
ONE_MICROSECOND = timedelta(microseconds=1)


class _RandomDataGenerator(Random):
    def pick(self, *values):
        return self.choice(values)

    def day(self) -> date:
        return self.choice(MONTH_ENDS + EDGE_CASE_DATES) - timedelta(
            self.pick(0, 0, 0, 1, 8, 9, 15, 29)
        )

    def moment(self) -> datetime:
        return datetime.fromisoformat(str(self.day())) + self.pick(
            -ONE_MICROSECOND, timedelta(), timedelta(hours=6)
        )

    def lead_moment(self) -> datetime:
        """Return a timestamp from one of a few clusters, whose values are often exactly 30 minutes or a week apart."""
        start = self.pick(
            datetime(2018, 9, 30), datetime(2018, 11, 3, 23, 30), datetime(2020, 2, 1)
        )
        minutes = self.pick(0, 0, 1, 30, 60, 90, 360, 7 * 24 * 60, 7 * 24 * 60 + 30)
        return (
            start
            + timedelta(minutes=minutes)
            + self.pick(-1, 0, 0, 0, 1) * ONE_MICROSECOND
        )

    def money(self) -> Decimal:
        return (
            Decimal(
                self.pick(
                    0, -1501, 10000, self.randrange(500000), self.randrange(10**12)
                )
            )
            / 100
        )

    def span(self) -> tuple:
        boundaries = (
            policy.AS_OF_TIMESTAMP,
            policy.AS_OF_TIMESTAMP + ONE_MICROSECOND,
            policy.INCREMENTAL_SINCE,
            self.moment() + timedelta(1),
        )
        return self.pick(
            None, self.moment(), self.moment(), self.choice(boundaries)
        ), self.pick(*[None] * 9, *boundaries)

    def loan_key(self, prefix: str = "") -> dict:
        return {
            f"{prefix}lms": self.pick("LP", "LP", "LP", "EPIC", "lp"),
            f"{prefix}loan_num": self.choice(LOAN_IDS),
        }

    def book(self) -> str:
        return self.pick(*["main"] * 6, *["second"] * 3, "third")

    def table(
        self,
        rows: list[dict],
        required_columns: tuple[str, ...],
        add_duplicates: bool = True,
    ) -> list[dict]:
        rows = [
            {
                name: value
                for name, value in row.items()
                if name in required_columns or self.random() > 0.07
            }
            for row in rows
        ]
        if add_duplicates:
            rows += self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def _generate_application(rng: _RandomDataGenerator, application_number: int) -> dict:
    applied_at = rng.pick(rng.moment(), rng.moment(), datetime(2020, 2, 2))
    return rng.loan_key() | {
        "application_number": application_number,
        "book": rng.book(),
        "applicant_transaction_datetime": applied_at,
        "state_code": rng.choice(STATES),
        "previous_customer": rng.pick("0", "0", "1", "2", " 1"),
        "customer_type": rng.choice(CUSTOMER_TYPES),
        "channel": rng.pick("DM", "dm", "Web"),
        "latest_campaign": rng.choice(CAMPAIGNS + ["TU-1"]),
        "applied": rng.pick(0, 1, 1, 3),
        "loan_funded": rng.pick(0, 1, 1, 1, 1, 2),
        "loan_contract_date": rng.pick(applied_at.date(), rng.day()),
        "loan_funded_date": rng.pick(applied_at.date(), rng.day()),
        "first_payment_date": rng.choice(FIRST_PAYMENT_DATES),
        "loan_paid_off_date": rng.pick(None, rng.day(), rng.day(), date(2019, 12, 31)),
        "loan_charge_off_date": rng.pick(None, None, rng.day(), date(2019, 12, 31)),
        "first_payment_due": rng.pick(0, 1),
        "first_payment_default": rng.pick(0, 1),
        "refinance_loan_flag": rng.pick(*[0] * 5, 1),
        "refinance_payoff_flag": rng.pick(0, 0, 1, 2),
        "loan_term_in_days": rng.pick(-45, 0, 7, 44, 45, 75, 181),
        "loan_number_of_payments": rng.pick(0, 7, 13),
        "effective_apr": rng.pick(None, Decimal(rng.randrange(50000)) / 10000),
        "loan_actual_amount": rng.money(),
        "loan_approved_amount": rng.money(),
        "payment_amount": rng.money(),
        "loan_expected_roi_adjusted": rng.money(),
        "loan_expected_npv_initial": rng.money(),
        "loan_expected_npv_adjusted": rng.money(),
    }


def _generate_snapshot(rng: _RandomDataGenerator, snapshot_id: int) -> dict:
    day_90 = rng.choice(FIRST_PAYMENT_DATES) + timedelta(90)
    snapshot_date = rng.pick(rng.day(), rng.day(), rng.choice(MONTH_ENDS[-5:]), day_90)
    return {
        "snapshot_id": snapshot_id,
        "book": rng.book(),
        "loan_id": rng.choice(LOAN_IDS + [1] * 10),
        "snapshot_date": snapshot_date,
        "loan_status_text": rng.pick(
            "Active", "Active", "Active", "Closed", "Pending", "active"
        ),
        "loan_status_id": rng.pick(4, 4, 4, 5, 5, 1),
        "loan_sub_status_id": rng.pick(9, 9, 9, 12, 26, 27, 31, 36, 39),
        "days_past_due": rng.choice(DAYS_PAST_DUE),
        "principal_balance": rng.money(),
        "archived_at": datetime.fromisoformat(str(snapshot_date))
        + timedelta(rng.pick(1, 1, 1, 40)),
    }


def _generate_mailing(rng: _RandomDataGenerator) -> dict:
    return {
        "campaign": rng.choice(CAMPAIGNS),
        "book": rng.book(),
        "state_code": rng.choice(STATES),
        "offer_date": rng.day(),
        "mailed": rng.pick(-1, 0, 250, 2**31 - 1),
    }


def _generate_installment(rng: _RandomDataGenerator) -> dict:
    return {
        "loan_id": rng.choice(LOAN_IDS),
        "installment_number": rng.pick(1, 1, 2, 4, 4, 5),
        "due_date": rng.day(),
        "amount_due": rng.money(),
        "amount_paid_to_period": rng.money(),
    }


def _generate_transaction(rng: _RandomDataGenerator, transaction_id: int) -> dict:
    return {
        "transaction_id": transaction_id,
        "loan_id": rng.choice(LOAN_IDS + [99]),
        "transaction_type": rng.pick(
            "origination", "Origination", "advance", "payment", "payment", "write_off"
        ),
        "transaction_date": rng.day(),
        "amount": rng.money(),
    }


def _generate_draw(rng: _RandomDataGenerator) -> dict:
    return {
        "draw_id": rng.choice(LEAD_IDS),
        "loan_transaction_id": rng.randrange(330),
        "loan_id": rng.choice(LOAN_IDS + [99]),
        "draw_status_id": rng.pick(1, 2, 2, 2, 2, 3),
        "draw_effective_date": rng.day(),
        "draw_amount": rng.money(),
        "effective": rng.span(),
        "asserted": rng.span(),
    }


def _generate_lead(rng: _RandomDataGenerator) -> dict:
    return {
        "lead_id": rng.choice(LEAD_IDS),
        "lead_uuid": rng.pick("a", "", "ü"),
        "lead_created_at": rng.lead_moment(),
        "lead_provider": rng.pick(1, 2, 3),
        "price_point": rng.pick(2, 20),
        "reject_reason": rng.choice(REJECT_REASONS),
        "purchase_decision": rng.pick(
            "Purchased", "Purchased", "purchased", "Declined"
        ),
        "purchase_date": rng.pick(None, rng.day()),
        "purchase_price": rng.pick(2, 15.5),
        "offer_amount": rng.money(),
        "lead_status": rng.pick("Accepted", "ACCEPTED", "Pending"),
        "effective": rng.span(),
        "asserted": rng.span(),
    }


def _generate_lead_record(rng: _RandomDataGenerator) -> dict:
    return {
        "lead_id": rng.choice(LEAD_IDS),
        "record_type": rng.pick(
            "parsed",
            "underwriting",
            "activity",
            "application",
            "application",
            "url",
            "url",
        ),
        "recorded_at": rng.lead_moment(),
        "state_code": rng.pick("TX", "Texas"),
        "application_number": rng.randrange(420),
        "campaign": rng.pick(None, "", "EXP-7"),
        "effective": rng.span(),
        "asserted": rng.span(),
        "count_clicked_marketing_url": rng.pick(None, 0, 2),
        "count_clicked_redirect_url": rng.pick(None, 0, 1),
        "offer_accepted": rng.pick(0, 1),
        "url_type": rng.pick("REDIRECT", "redirect", "MARKETING"),
        "url": rng.pick("", "https://lender.example/a", "https://lender.example/b"),
    }


def _make_amortizing_loans() -> dict[str, list[dict]]:
    """Build loans with a payment schedule and consecutive month-end snapshots, which random data rarely produces."""
    terms = {"loan_funded_date": "2019-11-15", "first_payment_date": "2019-11-30"}
    applications = [
        loan(900 + n, **terms, loan_term_in_days=days)
        for n, days in enumerate((46, 77, 400))
    ]
    balances = {
        "2019-10-31": 1000,
        "2019-11-30": "333.33",
        "2019-12-31": 900,
        "2020-01-31": -1,
        "2020-02-29": None,
    }
    snapshots = [
        make_snapshot(900 + n, day, principal_balance=balance)
        for n in range(3)
        for day, balance in balances.items()
    ]
    snapshots_with_ids = [
        row | {"snapshot_id": snapshot_id}
        for snapshot_id, row in enumerate(snapshots, 9000)
    ]
    return {"applications": applications, "loan_snapshots": snapshots_with_ids}


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables. The calendar omits one month end and one ordinary day."""
    rng = _RandomDataGenerator(seed)
    calendar_rows = make_calendar(
        date(2014, 11, 1),
        date(2020, 3, 17),
        holidays={date(2019, 11, 28), date(2020, 3, 10)},
    )
    flags = [
        {
            "application_number": rng.randrange(420),
            "duplicate_application_flg": n % 4 == 0,
        }
        for n in range(250)
    ]
    rates = [
        {"loan_num": loan_num, "annualpercentrate": 2.5} for loan_num in LOAN_IDS[::2]
    ]
    links = [rng.loan_key() | rng.loan_key("retention_") for _ in range(55)]
    required_snapshot_columns = (
        "snapshot_id",
        "book",
        "loan_id",
        "snapshot_date",
        "archived_at",
    )
    tables = {
        "applications": rng.table(
            [_generate_application(rng, n) for n in range(400)],
            ("application_number", "book"),
            False,
        ),
        "duplicate_flags": rng.table(flags, ("application_number",)),
        "fallback_rates": rng.table(rates, ("loan_num",), False),
        "retention_links": rng.table(links, ()),
        "mailings": rng.table([_generate_mailing(rng) for _ in range(250)], ("book",)),
        "business_calendar": [
            row
            for row in calendar_rows
            if row["calendar_date"] not in MISSING_CALENDAR_DATES
        ],
        "loan_snapshots": rng.table(
            [_generate_snapshot(rng, n) for n in range(1500)], required_snapshot_columns
        ),
        "installments": rng.table(
            [_generate_installment(rng) for _ in range(120)],
            ("loan_id", "installment_number"),
        ),
        "loan_transactions": rng.table(
            [_generate_transaction(rng, n) for n in range(300)],
            ("transaction_id",),
            False,
        ),
        "draws": rng.table([_generate_draw(rng) for _ in range(200)], ("draw_id",)),
        "leads": rng.table([_generate_lead(rng) for _ in range(200)], ("lead_id",)),
        "lead_records": rng.table(
            [_generate_lead_record(rng) for _ in range(500)], ("lead_id", "record_type")
        ),
    }
    return tables | {
        name: tables[name] + rows for name, rows in _make_amortizing_loans().items()
    }
