"""Event-time lead analytics: sliding-window volumes, purchase-to-application matching and sessionization.

A single lead can account for a large share of all records, so its rows are never sorted in one partition. They are
split into short time buckets, and only one row per bucket is sorted per lead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import epoch_micros
from loanloom.functions.numbers import flag, safe_divide, integer_divide
from loanloom.operators.leads import is_purchased, is_record, is_redirect
from loanloom.operators.running import BLOCK_COLUMN, with_running_aggregates

VOLUME_WINDOW = "24 hours"
VOLUME_SLIDE = "6 hours"
MATCH_WINDOW = timedelta(days=7)
SESSION_GAP = timedelta(minutes=30)

# Time buckets of 2^n microseconds: about 1 minute and about 18 minutes. The latter must not exceed SESSION_GAP.
_MATCH_SPAN_BITS = 26
_SESSION_SPAN_BITS = 30


def _explode_date_range(start: Column, end: Column) -> Column:
    start_date = start.cast("date")
    end_date = end.cast("date")
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.datediff(end_date, start_date)),
            lambda days: F.date_add(start_date, days),
        )
    )


def assign_volume_slots(leads: DataFrame) -> DataFrame:
    """Assign each lead row to a six-hour slot, with one row per start date of the windows containing that slot."""
    slot = F.window("lead_created_at", VOLUME_SLIDE)
    first_window_start = F.col("slot.end") - F.expr(f"INTERVAL {VOLUME_WINDOW}")
    return leads.withColumn("slot", slot).select(
        "lead_id",
        F.col("slot.start").alias("slot_start"),
        "lead_provider",
        _explode_date_range(first_window_start, F.col("slot.start")).alias(
            "window_day"
        ),
        is_purchased().alias("is_purchased"),
    )


def distinct_slots(slots: DataFrame) -> DataFrame:
    """Deduplicate to one row per lead, slot, provider and day. Safe to reapply to its own output."""
    grouped = slots.groupBy("lead_id", "slot_start", "lead_provider", "window_day")
    return grouped.agg(F.bool_or("is_purchased").alias("is_purchased"))


def sliding_volume(slots: DataFrame) -> DataFrame:
    """Count distinct leads and purchases per provider for each 24-hour sliding window starting on `window_day`."""
    keys = ("window_day", "window_start", "window_end", "lead_provider")
    return (
        slots.withColumn("window", F.window("slot_start", VOLUME_WINDOW, VOLUME_SLIDE))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .filter(F.col("window_start").cast("date") == F.col("window_day"))
        .groupBy(*keys, "lead_id")
        .agg(F.bool_or("is_purchased").alias("is_purchased"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if("is_purchased").alias("purchased"),
        )
        .withColumn("purchase_rate", safe_divide("purchased", "lead_count"))
    )


def union_purchases_and_applications(leads: DataFrame, records: DataFrame) -> DataFrame:
    """Union purchases and applications into one event table. Purchases have a null application number.

    Each application is replicated for every purchase day it could match, so days can be processed independently.
    """
    created_at = F.col("lead_created_at")
    applied_at = F.col("recorded_at")
    purchases = leads.filter(is_purchased()).select(
        "lead_id",
        created_at.alias("happened_at"),
        created_at.cast("date").alias("purchase_day"),
    )
    applications = records.filter(
        is_record("application") & F.isnotnull("application_number")
    ).select(
        "lead_id",
        applied_at.alias("happened_at"),
        _explode_date_range(applied_at - F.lit(MATCH_WINDOW), applied_at).alias(
            "purchase_day"
        ),
        "application_number",
    )
    return purchases.unionByName(applications, allowMissingColumns=True).filter(
        F.isnotnull("happened_at")
    )


def match_applications(events: DataFrame) -> DataFrame:
    """Match each purchase to the lead's first application within a week, if any. Expects deduplicated events.

    This is a forward as-of join: in reverse time order, the running minimum of the applications is the next one
    after a purchase. Each purchase is therefore paired with at most one application.
    """
    is_purchase = F.isnull("application_number")
    bucketed_events = events.withColumns(
        {
            "time_ago": -epoch_micros("happened_at"),
            "is_purchase": is_purchase,
            "application": F.when(
                ~is_purchase, F.struct("happened_at", "application_number")
            ),
        }
    ).withColumn(BLOCK_COLUMN, F.shiftright("time_ago", _MATCH_SPAN_BITS))
    with_running_min = with_running_aggregates(
        bucketed_events,
        ["lead_id", "purchase_day"],
        ["time_ago", "is_purchase"],
        "application",
        F.min,
    )
    next_application = F.col("running_application")
    delay_micros = epoch_micros(next_application["happened_at"]) + F.col("time_ago")
    purchases = with_running_min.filter("is_purchase").withColumn("wait", delay_micros)
    is_within_window = F.col("wait") <= MATCH_WINDOW // timedelta(microseconds=1)
    return purchases.select(
        "lead_id",
        F.col("happened_at").alias("lead_created_at"),
        F.when(is_within_window, next_application["application_number"]).alias(
            "application_number"
        ),
        F.when(is_within_window, next_application["happened_at"]).alias("applied_at"),
        F.when(is_within_window, integer_divide("wait", 1_000_000)).alias(
            "seconds_to_apply"
        ),
        "purchase_day",
    )


def extract_link_calls(records: DataFrame) -> DataFrame:
    """Extract tracked link calls. URLs can be thousands of characters long, so only their SHA-256 digest is kept."""
    return records.filter(is_record("url") & F.isnotnull("recorded_at")).select(
        "lead_id",
        "recorded_at",
        "url_type",
        F.unhex(F.sha2("url", 256)).alias("url_digest"),
        F.col("recorded_at").cast("date").alias("call_day"),
    )


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("call_count").alias("call_count"),
        F.sum("redirect_count").alias("redirect_count"),
    )


def build_partial_sessions(calls: DataFrame) -> DataFrame:
    """Aggregate deduplicated calls into one partial session per lead and time bucket.

    Buckets are too short to contain a session gap, so all of a lead's calls in one belong to the same session.
    """
    single_call_sessions = calls.select(
        "lead_id",
        F.shiftright(epoch_micros("recorded_at"), _SESSION_SPAN_BITS).alias("span"),
        F.col("recorded_at").alias("visit_start"),
        F.col("recorded_at").alias("visit_end"),
        F.lit(1).alias("call_count"),
        flag(is_redirect()).alias("redirect_count"),
    )
    return _aggregate_sessions(single_call_sessions.groupBy("lead_id", "span")).drop(
        "span"
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge a lead's partial sessions that are at most 30 minutes apart. Also accepts already merged sessions."""
    lead_window = Window.partitionBy("lead_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        lead_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = flag(F.col("visit_start") > previous_end + F.lit(SESSION_GAP))
    with_session_ids = partial_sessions.withColumn(
        "starts_visit", is_new_session
    ).withColumn("visit", F.sum("starts_visit").over(lead_window))
    return _aggregate_sessions(with_session_ids.groupBy("lead_id", "visit")).drop(
        "visit"
    )
