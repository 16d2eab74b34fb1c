"""Tests that the skew-handling operators return exact results and distribute hot keys across tasks."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators import copies, leads, overlaps, snapshots
from loanloom.operators.joins import salted_join
from loanloom.operators.running import with_running_aggregates
from loanloom.plans.audits.jobs import version_overlap_audit
from loanloom.plans.marketing.jobs import lead_funnel
from loanloom.policy import AS_OF_TIMESTAMP
from loanloom.sources.warehouse import Warehouse
from tests.support.results import assert_matches_sql, rows
from tests.support.tables import UNBOUNDED_RANGE, lead, make_lead_record


@pytest.fixture
def cluster_like(spark):
    """Return a session that plans small tables like large ones: no automatic broadcasts or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def compute_largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_null_and_placeholder_keys(
    cluster_like, how
):
    facts_df = cluster_like.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = cluster_like.range(8000).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS detail"
    )
    salted_df = salted_join(
        facts_df,
        lookup_df,
        ["key"],
        how,
        spread_by=["id"],
        placeholder=F.col("key") == 0,
    )
    unsalted_df = facts_df.join(lookup_df, "key", how)
    assert rows(salted_df) == rows(unsalted_df)
    assert (
        compute_largest_task_share(salted_df)
        < 0.12
        < 0.4
        < compute_largest_task_share(unsalted_df)
    )


def test_salted_join_allows_aqe_to_split_unexpected_hot_key(cluster_like):
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    facts_df = cluster_like.range(0, 60000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 42, id) AS key"
    )
    joined_df = salted_join(facts_df, facts_df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 60000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_expand_copies_round_trips_with_collapse_and_distributes_hot_row(cluster_like):
    counts = [1, 2, copies.COPIES_PER_CHUNK, copies.COPIES_PER_CHUNK + 1, 1_000_000]
    counts_df = cluster_like.range(1).select(
        F.posexplode(F.lit(counts)).alias("key", copies.COPIES)
    )
    expanded_df = copies.expand_copies(counts_df)
    assert rows(copies.collapse_duplicates(expanded_df)) == list(enumerate(counts))
    assert compute_largest_task_share(expanded_df) < 0.15


def test_expand_copies_adds_sequence_numbers(spark):
    counts = [1, 2 * copies.COPIES_PER_CHUNK + 1]
    counts_df = spark.range(1).select(
        F.posexplode(F.lit(counts)).alias("key", copies.COPIES)
    )
    expected = [
        (key, index) for key, count in enumerate(counts) for index in range(count)
    ]
    assert rows(copies.expand_copies(counts_df, number_as="number")) == expected


def test_lead_funnel_counts_join_fanout_without_materializing_it(spark, warehouse):
    record_types = ("parsed", "underwriting", "activity", "application")
    records = [
        make_lead_record(
            1, record_type, effective=UNBOUNDED_RANGE, asserted=UNBOUNDED_RANGE
        )
        for record_type in record_types
    ] * 1000
    funnel_df = lead_funnel(
        spark, warehouse(leads=[lead(1)] * 1000, lead_records=records)
    )
    assert rows(funnel_df, "valid_looks") == [(1000**5,)]


def test_running_total_carries_across_blocks(spark):
    numbers_df = spark.range(200).selectExpr(
        "id % 2 AS parity", "id div 7 AS block", "id", "id AS amount"
    )
    totals_df = with_running_aggregates(numbers_df, ["parity"], ["id"], "amount", F.sum)
    expected = [
        (parity, total)
        for parity in (0, 1)
        for total in accumulate(range(parity, 200, 2))
    ]
    assert rows(totals_df, "parity", "running_amount") == expected


def test_overlap_audit_matches_pairwise_counts_for_records_with_many_versions(
    spark, warehouse
):
    rng = Random(3)

    def make_random_range(days: int) -> tuple:
        return tuple(
            rng.choice(
                [None, *[AS_OF_TIMESTAMP + timedelta(rng.randint(-days, days))] * 4]
            )
            for _ in range(2)
        )

    threshold = overlaps.SMALL_RECORD_MAX_VERSIONS
    version_specs = {
        1: (900, 500),
        2: (400, 2),
        3: (threshold, 9),
        4: (threshold + 1, 9),
    }
    versions = [
        lead(
            lead_id, effective=make_random_range(days), asserted=make_random_range(days)
        )
        for lead_id, (version_count, days) in version_specs.items()
        for _ in range(version_count)
    ]
    duplicate_versions = [lead(5)] * 2 * threshold
    empty_range_versions = (
        [lead(6, effective=(AS_OF_TIMESTAMP, AS_OF_TIMESTAMP))] * 2 * threshold
    )
    input_dir = warehouse(leads=versions + duplicate_versions + empty_range_versions)
    assert (
        assert_matches_sql(
            version_overlap_audit(spark, input_dir), "version_overlap_audit", input_dir
        )
        == 4
    )


def test_lead_master_distributes_hot_lead_across_tasks(cluster_like, warehouse):
    unbounded_ranges = {"effective": UNBOUNDED_RANGE, "asserted": UNBOUNDED_RANGE}
    records = [
        make_lead_record(
            n % 2 * n, "application", application_number=n, **unbounded_ranges
        )
        for n in range(4000)
    ]
    records += [make_lead_record(n, "parsed") for n in range(4000)]
    read = Warehouse(
        cluster_like,
        warehouse(leads=list(map(lead, range(4000))), lead_records=records),
    ).read
    master_df = leads.lead_master(
        read("leads"), read("lead_records"), read("applications"), AS_OF_TIMESTAMP
    )
    task_assignments = rows(
        master_df.withColumn("task", F.spark_partition_id()),
        "task",
        "application_number",
    )
    assert len(task_assignments) == 4000 + 1999
    assert (
        max(
            Counter(
                task for task, app_number in task_assignments if app_number is not None
            ).values()
        )
        < 0.15 * 4000
    )


def test_hot_loan_is_deduplicated_per_day_before_timeline_sort(cluster_like):
    snapshots_df = cluster_like.range(300_000).selectExpr(
        "id div 2 AS snapshot_id",
        "'main' AS book",
        "if(snapshot_id % 3 = 0, 0, snapshot_id % 500) AS loan_id",
        "date_add(DATE '2020-01-01', int(snapshot_id % 31)) AS snapshot_date",
        "nullif(snapshot_id % 7, 0) AS days_past_due",
    )
    latest_ids = {(0 if n % 3 == 0 else n % 500, n % 31): n for n in range(150_000)}
    timelines_df = snapshots.build_deduplicated_timelines(
        snapshots_df, ["days_past_due"]
    )
    actual = rows(timelines_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (*loan_day, latest_ids[loan_day] % 7 or None) for loan_day in sorted(latest_ids)
    ]
    assert [(row[0], row[2].day - 1, row[3]) for row in actual] == expected
    assert all(
        row[4] == (row[2] + timedelta(1) if row[2].day < 31 else None) for row in actual
    )
    assert max(Counter(row[-1] for row in actual).values()) < 0.15 * len(actual)
