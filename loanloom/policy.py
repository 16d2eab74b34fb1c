"""The lender's business rules: dates, codes, state lists and campaign names.

All jobs import these values from here, so each rule is defined in one place.
"""

from datetime import date, datetime

# Default run dates. Jobs that depend on one accept it as an argument.
REPORT_DATE = date(2020, 2, 29)
SECOND_BOOK_REPORT_DATE = date(2020, 1, 31)
AS_OF_TIMESTAMP = datetime(2020, 3, 15)
PAYOFF_WINDOW_START = date(2018, 12, 1)
PAYOFF_WINDOW_END = date(2019, 12, 31)
INCREMENTAL_SINCE = datetime(2020, 1, 1)

# Start of the reporting history.
FIRST_MONTH_END = date(2014, 12, 31)
FIRST_LEAD_TIMESTAMP = datetime(2018, 9, 30)

# The two loan books.
MAIN_BOOK = "main"
SECOND_BOOK = "second"

# Loan management systems (LMS): one provides snapshots and transactions, the other has its own rate table.
SNAPSHOT_LMS = "LP"
FALLBACK_RATE_LMS = "EPIC"

# Main-book products, determined by state. Unlisted states default to installment loans.
CORE = "Core"
LOC = "LOC"
PLUS = "Plus"
PLUS_STATES = ("CA",)
LOC_STATES = ("KS", "TN")

# States reported individually, and the label that groups all other states.
MAIN_BOOK_ITEMIZED_STATES = ("OH", "TX", "VA")
SECOND_BOOK_ITEMIZED_STATES = ("OH", "TX")
OTHER_STATES = "Non-CSO"

# States whose payoffs are excluded from the retention report.
RETENTION_EXCLUDED_STATES = ("CA", "KS", "OH", "TN")

# Values of the `previous_customer` column.
VIP_CODE = "1"
RETURNING_CODE = "2"

# Cohort labels. The mail loan type is capitalized, which keeps mailings on separate report rows.
NEW_CUSTOMER = "New"
PREVIOUS_CUSTOMER = "Previous"
VIP_CUSTOMER = "VIP"
RETURNING_CUSTOMER = "Returning"
BASE_LOAN_TYPE = "base loan"
REFINANCE_LOAN_TYPE = "refi"
DRAW_LOAN_TYPE = "draw"
MAIL_LOAN_TYPE = "Base Loan"
MAIL_SOURCE = "DM"
LEAD_SOURCE = "Lead"
OTHER_SOURCE = "Other"

# `customer_type` is a prefix of this length followed by the marketing source, as in "New - DM".
SOURCE_PREFIX_LENGTH = 6

# Month length used to calculate terms, payments and retention gaps.
DAYS_PER_MONTH = 30

# Direct mail: response lag in days, test campaign prefix, and campaigns attributed to a fixed month.
MAIL_RESPONSE_DAYS = 9
TEST_CAMPAIGN_PREFIX = "DarwillTest"
PINNED_CAMPAIGNS = {
    MAIN_BOOK: {
        date(2016, 12, 31): ("EXP-41", "TU-42"),
        date(2019, 1, 31): ("EXP-90", "TU-90", "FT-90"),
    },
    SECOND_BOOK: {
        date(2016, 12, 31): ("EXP-41", "TU-42"),
    },
}

# Loan statuses and sub-statuses in the snapshot archive.
STATUS_TEXTS = ("Pending", "Active", "Closed")
FUNDED_STATUS_TEXTS = ("Active", "Closed")
ACTIVE_STATUS = 4
CLOSED_STATUS = 5
PAID_OFF_SUB_STATUSES = (26, 27)
CHARGED_OFF_SUB_STATUS = 31
RESCINDED_SUB_STATUS = 36
VOIDED_SUB_STATUS = 39
CANCELLED_SUB_STATUSES = (RESCINDED_SUB_STATUS, VOIDED_SUB_STATUS)

# Delinquency thresholds, in days past due.
AGING_BUCKET_DAYS = 30
LAST_AGING_BUCKET = 330
CHARGE_OFF_DAYS = 150
ALERT_THRESHOLDS = (1, 31, 61, CHARGE_OFF_DAYS)

# First-payment default: business days until the flag is reliable, and the cure period.
SEASONING_BUSINESS_DAYS = 5
CURE_DAYS = 90
CURE_INSTALLMENT = 4

# Draw status and transaction types.
COMPLETED_DRAW_STATUS = 2
ORIGINATION = "origination"
ADVANCE = "advance"
FEE = "fee"
PAYMENT = "payment"
WRITE_OFF = "write_off"

# Reject reasons from initial screening. These leads are excluded from the funnel.
SCREENED_OUT_REASONS = (
    "Cool Off",
    "Existing Python Identity",
    "Existing Identity Check in BSF",
    "Bank Account Number Length",
    "Monthly Pay Amount",
    "State Check",
    "Blacklisted Routing Number",
    "Clarity/GDS error",
    "Price Point Reject",
    "Over Time Limit",
)

# Reject reasons that only occur after a credit pull.
CREDIT_PULL_REASONS = ("Failed Lead Purchase Model", "Leads WaterfallRules")

# Lead decisions, URL types and provider names.
PURCHASED_DECISION = "Purchased"
ACCEPTED_STATUS = "Accepted"
REDIRECT_URL = "REDIRECT"
MAIN_PROVIDER_ID = 1
MAIN_PROVIDER_NAME = "lead_economy"
OTHER_PROVIDER_NAME = "it_media"
