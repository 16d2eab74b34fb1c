"""Tests for column expressions, compared with plain Python reference implementations."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.functions import dates, labels, numbers, ranges, status
from loanloom.operators.business_calendar import add_business_days
from loanloom.sources.warehouse import Warehouse
from tests.support.results import rows, values
from tests.support.tables import UNBOUNDED_RANGE, make_calendar, lead, loan


def test_months_between_for_all_date_pairs_around_leap_day(spark):
    base_date = date(2019, 12, 25)
    date_pairs_df = spark.range(100 * 100).select(
        F.date_add(F.lit(base_date), (F.col("id") % 100).cast("int")).alias("start"),
        F.date_add(F.lit(base_date), (F.col("id") / 100).cast("int")).alias("end"),
    )
    result_df = date_pairs_df.select(
        "*",
        dates.calendar_months_between("start", "end"),
        dates.completed_months_between("start", "end"),
    )
    for start, end, calendar_months, completed_months in rows(result_df):
        earlier, later, sign = (start, end, 1) if start <= end else (end, start, -1)
        month_diff = 12 * (later.year - earlier.year) + later.month - earlier.month
        assert (calendar_months, completed_months) == (
            sign * month_diff,
            sign * (month_diff - (later.day < earlier.day)),
        )


def test_month_end_helpers_for_job_arguments():
    assert dates.last_day_of(date(2020, 3, 31), -1) == date(2020, 2, 29)
    assert dates.month_ends_between(date(2019, 12, 31), date(2020, 2, 28)) == [
        date(2019, 12, 31),
        date(2020, 1, 31),
    ]
    assert dates.month_ends_between(date(2020, 1, 1), date(2019, 1, 1)) == []
    with pytest.raises(ValueError, match="2020-02-28"):
        dates.require_month_ends(date(2020, 2, 28))


def test_integer_divide_truncates_toward_zero(spark):
    quotients_df = spark.range(-65, 66).select("id", numbers.integer_divide("id", 30))
    assert rows(quotients_df) == [(n, int(n / 30)) for n in range(-65, 66)]


def test_aging_buckets(spark):
    expected = {
        -1: None,
        0: 0,
        1: 30,
        30: 30,
        31: 60,
        300: 300,
        301: 330,
        2**31 - 1: 330,
        None: None,
    }
    df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("days_past_due"))
    assert dict(rows(df.select("*", status.aging_bucket()))) == expected


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(max_size=9), min_size=50, max_size=50))
def test_marketing_source_counts_code_points(spark, texts):
    df = spark.range(1).select(F.explode(F.lit(texts)).alias("customer_type"))
    for text, source in rows(df.select("*", labels.marketing_source())):
        assert source == (
            "Other"
            if text == "Previous"
            else text[6:] if len(text) >= 6 else text[6 - len(text) :]
        )


def test_epoch_micros_ignores_daylight_saving_time(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2018, 11, 4, 0, 30),
        datetime.max,
    ]
    (actual,) = rows(
        spark.range(1).select(
            *(dates.epoch_micros(dates.timestamp_ntz_literal(ts)) for ts in timestamps)
        )
    )
    assert list(actual) == [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]


def test_range_includes_lower_bound_and_excludes_upper_bound(spark, warehouse):
    intervals = [
        ("2020-03-15", None),
        (None, "2020-03-15"),
        None,
        UNBOUNDED_RANGE,
        ("2020-03-15", "2020-03-15"),
    ]
    leads_df = Warehouse(
        spark,
        warehouse(
            leads=[lead(n, effective=interval) for n, interval in enumerate(intervals)]
        ),
    ).read("leads")
    assert rows(
        leads_df.filter(ranges.is_current(datetime(2020, 3, 15))), "lead_id"
    ) == [(0,), (3,)]


def test_add_business_days_matches_reference_implementation(spark, warehouse):
    calendar_rows = make_calendar(
        date(2019, 12, 10),
        date(2020, 1, 25),
        holidays={date(2019, 12, 25), date(2020, 1, 1)},
    )
    missing_date = calendar_rows.pop(30)["calendar_date"]
    calendar_dates = [row["calendar_date"] for row in calendar_rows]
    business_days = [
        row["calendar_date"]
        for row in calendar_rows
        if row["calendar_date"].weekday() < 5 and not row["is_holiday"]
    ]
    applications = [
        loan(n, first_payment_date=day)
        for n, day in enumerate([*calendar_dates, missing_date])
    ]
    read = Warehouse(
        spark, warehouse(applications=applications, business_calendar=calendar_rows)
    ).read
    offsets = {"back_5": -5, "back_1": -1, "on_1": 1, "on_5": 5}
    shifted_df = add_business_days(
        read("applications"), "first_payment_date", read("business_calendar"), **offsets
    )

    def get_expected_date(day: date, offset: int) -> date | None:
        candidates = (
            [d for d in business_days if d > day]
            if offset > 0
            else [d for d in reversed(business_days) if d < day]
        )
        return candidates[abs(offset) - 1] if len(candidates) >= abs(offset) else None

    for name, offset in offsets.items():
        assert values(shifted_df, name) == [
            *(get_expected_date(day, offset) for day in calendar_dates),
            None,
        ]
