"""Transform raw applications into the main book's loan base.

Results have one row per application, with its multiplicity in the `copies` column.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.numbers import safe_divide
from loanloom.operators.business_calendar import count_business_days
from loanloom.operators.copies import COPIES, count_copies, weight_by_copies

COHORT_LABELS = ("cust_type", "product", "loan_type", "state_adj", "source")


def find_duplicate_exceptions(duplicate_flags: DataFrame) -> DataFrame:
    """Return the few checked applications whose count of non-duplicate flags is not 1, with that count as `copies`."""
    non_duplicate_count = F.count_if(~F.col("duplicate_application_flg")).alias(COPIES)
    return (
        duplicate_flags.groupBy("application_number")
        .agg(non_duplicate_count)
        .filter(F.col(COPIES) != 1)
    )


def apply_duplicate_exceptions(
    applications: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Add `copies` from the `find_duplicate_exceptions` output, defaulting to 1, and drop rows where it is 0."""
    return (
        applications.join(exceptions, "application_number", "left")
        .withColumn(COPIES, F.coalesce(COPIES, F.lit(1)))
        .filter(F.col(COPIES) > 0)
    )


def deduplicate_applications(
    applications: DataFrame, duplicate_flags: DataFrame
) -> DataFrame:
    """Apply the duplicate check: an application counts once per non-duplicate flag, or once if unchecked."""
    return apply_duplicate_exceptions(
        applications, find_duplicate_exceptions(duplicate_flags)
    )


def filter_eligible_applications(
    applications: DataFrame, duplicate_flags: DataFrame, book: str, report_date: date
) -> DataFrame:
    """Return the book's non-duplicate applications submitted on or before the report date."""
    dated = applications.withColumn(
        "application_date", F.col("applicant_transaction_datetime").cast("date")
    )
    in_scope = dated.filter(
        labels.in_book(book) & (F.col("application_date") <= report_date)
    )
    return deduplicate_applications(in_scope, duplicate_flags)


def label_cohorts(
    applications: DataFrame, duplicate_flags: DataFrame, report_date: date
) -> DataFrame:
    """Return eligible main-book applications with a non-null state code, with cohort labels added."""
    eligible = filter_eligible_applications(
        applications, duplicate_flags, policy.MAIN_BOOK, report_date
    )
    is_plus = labels.is_product(policy.PLUS)
    return (
        eligible.filter(F.isnotnull("state_code"))
        .withColumn("product", labels.product())
        .withColumns(
            {
                "cust_type": F.when(is_plus, labels.customer_tier()).otherwise(
                    labels.customer_type()
                ),
                "loan_type": labels.loan_type(),
                "state_adj": labels.state_group(policy.MAIN_BOOK_ITEMIZED_STATES),
                "source": F.coalesce(
                    labels.marketing_source(), F.when(~is_plus, policy.OTHER_SOURCE)
                ),
            }
        )
    )


def fill_missing_apr(applications: DataFrame, fallback_rates: DataFrame) -> DataFrame:
    """Fill a funded loan's missing `effective_apr` from its servicing system's rate table.

    Only the few loans that need a rate are shuffled by loan number. Rates are joined back on application number,
    which the duplicate check already shuffles on. The job fails if such a loan matches more than one rate.
    """
    needs_fallback = (
        labels.is_funded()
        & (F.col("lms") == policy.FALLBACK_RATE_LMS)
        & F.isnull("effective_apr")
    )
    multiple_rates_error = F.raise_error(
        F.format_string("loan %d has several fallback rates", F.max("loan_num"))
    )
    rate = F.when(F.count("*") > 1, multiple_rates_error).otherwise(
        F.max("annualpercentrate")
    )
    matched_rates = (
        applications.filter(needs_fallback)
        .join(fallback_rates, "loan_num")
        .groupBy("application_number")
        .agg(rate.alias("fallback_apr"))
    )
    return (
        applications.join(matched_rates, "application_number", "left")
        .withColumn("effective_apr", F.coalesce("effective_apr", "fallback_apr"))
        .drop("fallback_apr")
    )


def monthly_payment() -> Column:
    """Return total payments divided by the term in 30-day months, to eight decimal places, or 0 if undefined.

    A line of credit has no fixed schedule, so its `payment_amount` is used unchanged.
    """
    total_payments = F.col("payment_amount") * F.col("loan_number_of_payments")
    per_month = F.try_divide(
        total_payments * policy.DAYS_PER_MONTH, "loan_term_in_days"
    ).cast("decimal(38,8)")
    installment_payment = F.coalesce(per_month, F.lit(0))
    return F.when(labels.is_product(policy.LOC), F.col("payment_amount")).otherwise(
        installment_payment
    )


def funded_milestone_columns() -> list[Column]:
    """Return the milestone date and first-payment default columns, which are null for unfunded applications."""
    is_plus = labels.is_product(policy.PLUS)
    is_credit_line = labels.is_product(policy.LOC)
    paid_off_date = F.col("loan_paid_off_date")
    refinance_flag = F.col("refinance_payoff_flag")
    milestones = {
        "funding_date": F.when(is_credit_line, F.col("loan_contract_date")).otherwise(
            F.col("loan_funded_date")
        ),
        "paid_off_date": F.when(is_plus | (refinance_flag == 0), paid_off_date),
        "charge_off_date": F.col("loan_charge_off_date"),
        "refi_date": F.when(~is_plus & (refinance_flag == 1), paid_off_date),
        "fpd": F.col("first_payment_default"),
    }
    is_funded = labels.is_funded()
    return [F.when(is_funded, value).alias(name) for name, value in milestones.items()]


def funded_term_columns() -> list[Column]:
    """Return the amount, term, NPV, APR and monthly payment columns, which are 0 for unfunded applications."""
    terms = {
        "loan_amount": F.col("loan_actual_amount"),
        "line_amount": F.col("loan_approved_amount"),
        "loan_term": F.col("loan_term_in_days"),
        "loan_npv": F.col("loan_expected_roi_adjusted"),
        "loan_apr": F.when(F.isnull("lms"), 0).otherwise(F.col("effective_apr")),
        "monthly_pmt": monthly_payment(),
    }
    is_funded = labels.is_funded()
    return [
        F.when(is_funded, value).otherwise(0).alias(name)
        for name, value in terms.items()
    ]


def loan_base(
    applications: DataFrame, duplicate_flags: DataFrame, report_date: date
) -> DataFrame:
    """Return the cohort labels, milestones and terms of every eligible main-book application, funded or not.

    If `loan_apr` is needed, pass the applications through `fill_missing_apr` first.
    """
    loan_base = label_cohorts(applications, duplicate_flags, report_date).select(
        "application_number",
        "application_date",
        *COHORT_LABELS,
        "lms",
        "loan_num",
        "applied",
        "loan_funded",
        *funded_milestone_columns(),
        *funded_term_columns(),
        COPIES,
    )
    return loan_base.withColumn("loan_apr", F.col("loan_apr").cast("decimal(9,4)"))


def funding_turnaround(loans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize business days from application to funding, by application month and product.

    A loan is `unmeasured` if it was funded before its application date or either date is missing from the calendar.
    """
    grouped = loans.filter(F.isnotnull("funding_date")).groupBy(
        "product", "application_date", "funding_date"
    )
    spans = count_business_days(
        grouped.agg(F.sum(COPIES).alias(COPIES)),
        "application_date",
        "funding_date",
        calendar,
    )
    delay = F.when(
        F.col("application_date") <= F.col("funding_date"), F.col("business_days")
    )
    buckets = {
        "same_day": delay == 0,
        "next_day": delay == 1,
        "later": delay > 1,
        "unmeasured": delay.isNull(),
    }
    return spans.groupBy(
        F.last_day("application_date").alias("app_month"), "product"
    ).agg(
        F.sum(COPIES).alias("loans"),
        *(count_copies(condition).alias(name) for name, condition in buckets.items()),
        safe_divide(
            F.sum(weight_by_copies(delay)), count_copies(delay.isNotNull())
        ).alias("average_business_days"),
    )
