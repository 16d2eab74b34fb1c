"""Count the conflicting versions of a bitemporal record without enumerating the pairs.

Each version is modelled as a rectangle, with its effective range on x and its asserted range on y. Two versions
conflict if their rectangles overlap. Records with few versions are compared pairwise within a single row. Records
with many use a distributed, sort-based count that takes O(n log n) work.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import ranges
from loanloom.functions.dates import epoch_micros, timestamp_ntz_literal
from loanloom.functions.numbers import array_sum, integer_divide
from loanloom.operators.running import BLOCK_COLUMN, with_running_aggregates
from loanloom.storage.workspace import Materialize

# Records with at most this many rows are collected into a single array. Both methods are exact.
SMALL_RECORD_MAX_VERSIONS = 64

# Sentinel values for unbounded range ends, outside the range of any timestamp.
_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_BOUND_COLUMNS = ("x_from", "x_to", "y_from", "y_to")


def _to_rectangles(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    def bound_micros(name: str, default: int) -> Column:
        return F.coalesce(epoch_micros(name), F.lit(default))

    return rows.filter(ranges.is_versioned()).select(
        *keys,
        bound_micros("effective.lower", _EARLIEST).alias("x_from"),
        bound_micros("effective.upper", _LATEST).alias("x_to"),
        bound_micros("asserted.lower", _EARLIEST).alias("y_from"),
        bound_micros("asserted.upper", _LATEST).alias("y_to"),
    )


def _rectangles_overlap(a: Column, b: Column) -> Column:
    overlaps_x, overlaps_y = (
        F.greatest(a[f"{axis}_from"], b[f"{axis}_from"])
        < F.least(a[f"{axis}_to"], b[f"{axis}_to"])
        for axis in "xy"
    )
    return overlaps_x & overlaps_y


def _contains_timestamp(rectangle: Column, timestamp: Column) -> Column:
    has_started = F.greatest(rectangle["x_from"], rectangle["y_from"]) <= timestamp
    return has_started & (timestamp < F.least(rectangle["x_to"], rectangle["y_to"]))


def _audit_small_records(
    rectangles: DataFrame, keys: Sequence[str], as_of: Column
) -> DataFrame:
    def count_preceding_conflicts(version: Column, index: Column) -> Column:
        return F.size(
            F.filter(
                F.slice("versions", 1, index),
                lambda other: _rectangles_overlap(version, other),
            )
        )

    conflict_counts = F.transform("versions", count_preceding_conflicts)
    records = rectangles.groupBy(*keys).agg(
        F.collect_set(F.struct(*_BOUND_COLUMNS)).alias("versions")
    )
    return records.filter(F.size("versions") > 1).select(
        *keys,
        F.size("versions").cast("long").alias("version_count"),
        array_sum(conflict_counts).cast("long").alias("conflict_pairs"),
        F.size(
            F.filter("versions", lambda version: _contains_timestamp(version, as_of))
        )
        .cast("long")
        .alias("current_versions"),
    )


def _range_partition(
    rows: DataFrame, order_by: Sequence[str], materialize: Materialize
) -> DataFrame:
    """Range-partition rows into even blocks. Boundaries are sampled, so the result is materialized to pin them."""
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def _count_dominance_pairs(
    points: DataFrame, keys: Sequence[str], materialize: Materialize
) -> DataFrame:
    """Count, per group, the (end, start) point pairs where end <= start in both x and y.

    Points are ranked by x. At the most significant bit where two ranks differ, the smaller has 0 and the larger
    has 1. So for each bit and each prefix above it, the ends with a 0 precede the starts with a 1 in x, and a
    running count along y finds the pairs among them.
    """
    x_order = ["x", "is_start", "y"]
    weighted_points = points.groupBy(*keys, *x_order, "rank_bits").agg(
        F.count("*").alias("weight"), F.lit(1).alias("place")
    )
    ranked = with_running_aggregates(
        _range_partition(weighted_points, [*keys, *x_order], materialize),
        keys,
        x_order,
        "place",
        F.sum,
    )
    node_counts = (
        ranked.withColumn("bit", F.explode(F.sequence(F.lit(0), "rank_bits")))
        .filter((F.getbit("running_place", "bit") == 1) == F.col("is_start"))
        .select(
            *keys,
            "bit",
            F.call_function(
                "shiftright", F.col("running_place"), F.col("bit") + 1
            ).alias("prefix"),
            "y",
            "is_start",
            "weight",
        )
        .groupBy(*keys, "bit", "prefix", "y")
        .agg(
            F.sum(F.when(~F.col("is_start"), F.col("weight"))).alias("ends"),
            F.sum(F.when(F.col("is_start"), F.col("weight"))).alias("starts"),
        )
    )
    node_keys = [*keys, "bit", "prefix"]
    running_counts = with_running_aggregates(
        _range_partition(node_counts, [*node_keys, "y"], materialize),
        node_keys,
        ["y"],
        "ends",
        F.sum,
    )
    return running_counts.groupBy(*keys).agg(
        F.sum(F.col("starts") * F.col("running_ends")).alias("pairs")
    )


def _count_disjoint_pairs(
    rectangles: DataFrame, keys: Sequence[str], materialize: Materialize
) -> DataFrame:
    """Count the non-overlapping pairs of rectangles by inclusion-exclusion. All rectangles must be non-empty.

    The count is the pairs disjoint in x, plus those disjoint in y, minus those disjoint in both, where the later
    rectangle in x is either the later or the earlier one in y. Bitwise NOT reverses the sort order of y.
    """
    x_from, x_to, y_from, y_to = map(F.col, _BOUND_COLUMNS)
    zero = F.lit(0).cast("long")
    terms = [
        (1, (zero, x_to), (zero, x_from)),
        (1, (zero, y_to), (zero, y_from)),
        (-1, (x_to, y_to), (x_from, y_from)),
        (-1, (x_to, F.bitwise_not(y_from)), (x_from, F.bitwise_not(y_to))),
    ]
    corners = [
        F.struct(
            F.lit(term_index).alias("way"),
            F.lit(sign).alias("sign"),
            F.lit(is_start).alias("is_start"),
            x.alias("x"),
            y.alias("y"),
        )
        for term_index, (sign, end, start) in enumerate(terms)
        for is_start, (x, y) in ((False, end), (True, start))
    ]
    rank_bits = F.length(F.bin(F.col("row_count") * 2)).alias("rank_bits")
    points = rectangles.select(*keys, rank_bits, F.inline(F.array(*corners)))
    counts = _count_dominance_pairs(points, [*keys, "way", "sign"], materialize)
    return counts.groupBy(*keys).agg(
        F.sum(F.col("sign") * F.col("pairs")).alias("separated_pairs")
    )


def _audit_large_records(
    rectangles: DataFrame, keys: Sequence[str], as_of: Column, materialize: Materialize
) -> DataFrame:
    versions = materialize(rectangles.distinct())
    rectangle = F.struct(*_BOUND_COLUMNS)
    is_non_empty = _rectangles_overlap(rectangle, rectangle)
    version_counts = versions.groupBy(*keys).agg(
        F.count("*").alias("version_count"),
        integer_divide(
            F.count_if(is_non_empty) * (F.count_if(is_non_empty) - 1), 2
        ).alias("all_pairs"),
        F.count_if(_contains_timestamp(rectangle, as_of)).alias("current_versions"),
    )
    conflict_pairs = (F.col("all_pairs") - F.zeroifnull("separated_pairs")).alias(
        "conflict_pairs"
    )
    disjoint_counts = _count_disjoint_pairs(
        versions.filter(is_non_empty), keys, materialize
    )
    return version_counts.join(disjoint_counts, list(keys), "left").select(
        *keys, "version_count", conflict_pairs, "current_versions"
    )


def conflicting_versions(
    rows: DataFrame, keys: Sequence[str], clock: datetime, materialize: Materialize
) -> DataFrame:
    """Return the records with conflicts, with counts of their versions, conflicting pairs and current versions.

    Rows with identical ranges count as one version.
    """
    rectangles = _to_rectangles(rows, keys)
    as_of = epoch_micros(timestamp_ntz_literal(clock))
    row_counts = rectangles.groupBy(*keys).agg(F.count("*").alias("row_count"))
    large_records = materialize(
        row_counts.filter(F.col("row_count") > SMALL_RECORD_MAX_VERSIONS)
    )
    audit = _audit_small_records(
        rectangles.join(large_records, list(keys), "left_anti"), keys, as_of
    )
    if not large_records.isEmpty():
        audit = audit.unionByName(
            _audit_large_records(
                rectangles.join(large_records, list(keys)), keys, as_of, materialize
            )
        )
    return audit.filter(F.col("conflict_pairs") > 0)
