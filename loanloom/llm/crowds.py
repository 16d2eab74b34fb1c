"""Connect similar members of large groups, such as pages sharing a template, without an all-pairs comparison.

Each member has weighted `features` and an overlap threshold, `need`. Two members are similar if and only if twice
their shared weight is at least the sum of their thresholds. The features start out as the member's shingles. Each pass
preserves this invariant while shrinking the problem:

1. Majority features are cancelled by symmetric difference, leaving only each member's deviations from its group.
   Features with the same set of members (identified by the XOR of their id hashes) are merged; singletons are dropped.
2. Members close enough to the group's center are merged with it, and members that cannot match any other are pruned.
3. Similar members must share one of their rarest features (prefix filtering), so each of those defines a subgroup.

If a group fits in one chunk, or splitting would not halve its pair count, it is compared in tiles using only features.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import let
from loanloom.llm.lookups import broadcast_if_small
from loanloom.llm.tiles import MEMBER_WEIGHT, plan_across_chunks
from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Materialize

_MEMBER_COLUMNS = ("group", "id", "component", "need")


def _total_weight(features: str) -> Column:
    return F.aggregate(
        features, F.lit(0).cast("long"), lambda acc, feature: acc + feature["weight"]
    )


def _drop_paired_features(ordered: Column) -> Column:
    def is_unique(value: Column, index: Column) -> Column:
        return ~value.eqNullSafe(F.get(ordered, index - 1)) & ~value.eqNullSafe(
            F.get(ordered, index + 1)
        )

    return F.filter(ordered, is_unique)


def _compute_deviations(
    member_features: DataFrame, materialize: Materialize
) -> DataFrame:
    """Return each member's `features` after cancelling majority features, sorted rarest first.

    `member_features` has one row per member and feature (`key`, `weight`).
    """
    frequency = F.col("holders")
    weight = F.col("weight")
    feature = F.struct("rarity", "key", "weight")
    merged_features = materialize(
        member_features.groupBy("group", "members", "key", "weight")
        .agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("id")).alias("parity"))
        .filter(frequency > 1)
        .groupBy("group", "members", "holders", "parity")
        .agg(F.min("key").alias("key"), F.sum(weight).alias("weight"))
        .withColumn("rarity", F.least(frequency, F.col("members") - frequency))
        .select(
            "group",
            "key",
            "weight",
            "rarity",
            (F.col("rarity") < frequency).alias("is_common"),
        )
    )
    per_member = (
        member_features.select(*_MEMBER_COLUMNS, "key")
        .join(broadcast_if_small(merged_features), ["group", "key"])
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            F.collect_list(feature).alias("own"),
            F.sum(weight * F.col("is_common").cast("int")).alias("in_common"),
        )
    )
    consensus = merged_features.groupBy("group").agg(
        F.collect_list(F.when(F.col("is_common"), feature)).alias("common")
    )
    # A majority feature lowers the threshold by its weight if present. Its absence raises it and becomes a feature.
    threshold = F.col("need") - 2 * F.col("in_common") + _total_weight("common")
    features = let(F.sort_array(F.concat("own", "common")), _drop_paired_features)
    deviations = salted_join(per_member, consensus, ["group"], "inner").withColumns(
        {"need": threshold, "features": features}
    )
    return materialize(deviations.select(*_MEMBER_COLUMNS, "features"))


def _merge_with_centers(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge members with their group's center (its lowest-threshold member) where no shared feature is required.

    Returns the merges and the members that can still match another.
    """
    threshold = F.col("need")
    component = F.col("component")
    center = F.col("centre")
    # The highest threshold a matching member can have.
    match_bound = 2 * _total_weight("features") - threshold
    bounds = members.groupBy("group").agg(
        F.min(F.struct(threshold, component)).alias("centre"),
        F.max(match_bound).alias("far"),
    )
    target = F.when(threshold + center["need"] <= 0, center["component"]).otherwise(
        component
    )
    joined = salted_join(members, bounds, ["group"], "inner")
    candidates = joined.filter(
        (threshold <= F.col("far")) & (match_bound >= center["need"])
    ).withColumn("component", target)
    return joined.filter(component != target).select(
        component, target
    ), candidates.select(*members.columns)


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep members of groups with multiple components, adding the group's largest component (`core`) and statistics."""
    count = F.col("count")
    load = F.sum(F.size("features") + MEMBER_WEIGHT)
    group_stats = (
        members.groupBy("group", "component")
        .agg(
            F.count("*").alias("count"),
            load.alias("load"),
            F.min("need").alias("least_need"),
        )
        .groupBy("group")
        .agg(
            F.max(F.struct(count, "component"))["component"].alias("core"),
            F.sum(count).alias("members"),
            (F.sum(count) - F.max(count)).alias("outsiders"),
            F.sum("load").alias("load"),
            F.min("least_need").alias("least_need"),
        )
    )
    return salted_join(
        members, group_stats.filter(F.col("outsiders") > 0), ["group"], "inner"
    )


def _split_into_subgroups(members: DataFrame) -> DataFrame:
    """Assign each member to a subgroup for every feature that could be its first shared one, dropping earlier ones."""

    def extend_prefix(acc: Column, feature: Column) -> Column:
        can_match = 2 * acc[0] >= F.col("need") + F.col("least_need")
        return F.array(acc[0] - feature["weight"], acc[1] + can_match.cast("int"))

    # The accumulator holds the remaining weight and the number of features at which a match was still possible.
    prefix_length = F.aggregate(
        "features", F.array(_total_weight("features"), F.lit(0)), extend_prefix
    )[1].cast("int")
    pivots = members.select(
        "*", F.posexplode(F.slice("features", 1, prefix_length)).alias("at", "pivot")
    )
    return pivots.select(
        F.col("group").alias("parent"),
        F.xxhash64("group", "pivot.key").alias("group"),
        *_MEMBER_COLUMNS[1:],
        F.slice("features", F.col("at") + 1, F.size("features")).alias("features"),
    )


def _find_tile_merges(tile: pa.Table) -> pa.Table:
    components, thresholds, chunks = (
        tile[name].to_numpy() for name in ("component", "need", "chunk")
    )
    is_left, is_right = (chunks == tile[side].to_numpy() for side in ("left", "right"))
    features = tile["features"].combine_chunks()
    row_indices = features.value_parent_indices().to_numpy()
    entries = features.flatten()
    keys, weights = (entries.field(name).to_numpy() for name in ("key", "weight"))
    keys = np.unique_inverse(keys).inverse_indices
    merged = components.copy()
    for row in np.flatnonzero(is_left):
        if (is_candidate := is_right & (merged != merged[row])).any():
            overlap = np.bincount(
                row_indices,
                weights * np.bincount(keys[row_indices == row], None, len(keys))[keys],
                len(thresholds),
            )
            linked = np.append(
                merged[is_candidate & (2 * overlap >= thresholds + thresholds[row])],
                merged[row],
            )
            merged[np.isin(merged, linked)] = linked.min()
    return pa.table(
        list(np.stack([components, merged])[:, components != merged]),
        ["source", "target"],
    )


def compare_features(plan: DataFrame) -> DataFrame:
    """Execute a tile plan, returning merges from a `source` component to a `target` component with a lower id."""
    tiled = plan.select(*_MEMBER_COLUMNS, "features", F.inline("tiles"))
    return tiled.groupBy("group", "left", "right").applyInArrow(
        _find_tile_merges, "source long, target long"
    )


def find_component_merges(
    member_features: DataFrame, chunk_shingles: int, materialize: Materialize
) -> DataFrame:
    """Return (`source`, `target`) component pairs that connect all similar members of each group.

    `member_features` has one row per member and feature (`key`, `weight`), with the member's `group`, `id`, current
    `component` and threshold (`need`), and the group size (`members`).
    """

    def count_pairs(members: DataFrame, group_col: str, factor: int) -> DataFrame:
        return members.select(
            F.col(group_col).alias("parent"),
            (factor * F.col("outsiders").cast("double")).alias("pairs"),
        )

    def compare_in_tiles(members: DataFrame) -> DataFrame:
        sized = members.withColumn("size", F.size("features"))
        return compare_features(
            plan_across_chunks(
                sized, F.col("component") != F.col("core"), chunk_shingles
            )
        )

    merges = []
    while True:
        center_merges, candidates = _merge_with_centers(
            _compute_deviations(member_features, materialize)
        )
        members = materialize(_filter_unresolved_groups(candidates))
        oversized = members.filter(F.col("load") > chunk_shingles)
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, [compare_in_tiles(members), center_merges, *merges]
            )
        subgroups = materialize(
            _filter_unresolved_groups(_split_into_subgroups(oversized))
        )
        savings = (
            count_pairs(oversized, "group", 1)
            .union(count_pairs(subgroups, "parent", -2))
            .groupBy("parent")
            .sum("pairs")
        )
        split_groups = materialize(savings.filter(savings[1] >= 0).select("parent"))
        merges += [
            center_merges,
            compare_in_tiles(
                members.join(split_groups.toDF("group"), "group", "left_anti")
            ),
        ]
        member_features = subgroups.join(split_groups, "parent", "left_semi").select(
            *_MEMBER_COLUMNS, "members", F.inline("features")
        )
