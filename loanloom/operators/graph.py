"""Connected components and shortest paths over edge tables with columns `source` and `target`.

On a chain, both algorithms roughly halve the remaining work in each iteration, so a chain of a million loans takes
about 20 iterations. Each iteration is checkpointed with `materialize`, which must write to storage that survives
executor loss. Neighbors are aggregated but never collected into a list, so node degree is not limited.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Materialize

# Pointer jumping skips over a node with at most this many incomplete paths, and stops at any node with more.
MAX_JUMP_WIDTH = 8


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("source").alias("node"), F.col("target").alias("neighbor"))
    backward = F.struct(
        F.col("target").alias("node"), F.col("source").alias("neighbor")
    )
    return edges.select(F.inline(F.array(forward, backward)))


def _select_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Select each node's leader: the minimum of itself and its neighbors, in hash order if a seed is given."""

    def sort_key(column: str) -> Column:
        position = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), column)
        return F.struct(position.alias("position"), F.col(column).alias("node"))

    min_key = F.min(F.least(sort_key("node"), sort_key("neighbor")))
    return (
        _symmetrize_edges(edges).groupBy("node").agg(min_key["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        edges = (
            edges.join(leaders.toDF(endpoint, "leader"), endpoint)
            .withColumn(endpoint, F.col("leader"))
            .drop("leader")
        )
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def connected_components(
    edges: DataFrame, materialize: Materialize, ordered_passes: int = 0
) -> DataFrame:
    """Return each `node` that has an edge with its `component`, identified by one of the member nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    nodes merge into their leaders until no edges remain. Fully contracted components drop out of later iterations.
    The first `ordered_passes` iterations use the natural node order, which contracts a star centered on its
    smallest node in one iteration.
    """
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(
            materialize(
                _select_leaders(
                    edges, None if iteration < ordered_passes else iteration
                )
            )
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _path_struct(steps: Column, origin: Column, is_complete: Column | bool) -> Column:
    """Build a struct for a path of length `steps` from `origin`. A path is complete if its origin is a root."""
    return F.struct(
        steps.alias("steps"),
        origin.alias("origin"),
        F.lit(True).alias("is_new"),
        F.lit(is_complete).alias("is_complete"),
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep each node's shortest complete path and its shortest incomplete path from each origin.

    Ties go to the smallest origin, then to existing paths over new ones.
    """
    return (
        paths.groupBy("node", F.when(~F.col("is_complete"), F.col("origin")))
        .agg(F.min(F.struct("steps", "origin", "is_new", "is_complete")).alias("route"))
        .select("node", "route.*")
    )


def _extend_paths(paths: DataFrame, max_steps: int) -> DataFrame:
    """Run one pointer-jumping iteration, prefixing each incomplete path with the paths that reach its origin.

    A complete prefix completes the path, and an incomplete prefix doubles the distance covered. If the origin has
    more than `MAX_JUMP_WIDTH` incomplete paths, those are not used as prefixes, which avoids a row explosion.
    """
    is_complete = F.col("is_complete")
    hub_nodes = (
        paths.filter(~is_complete)
        .groupBy("node")
        .count()
        .filter(F.col("count") > MAX_JUMP_WIDTH)
        .select("node")
    )
    identity_paths = hub_nodes.select(
        "node",
        F.inline(F.array(_path_struct(F.lit(0).cast("long"), F.col("node"), False))),
    )
    eligible_paths = (
        paths.filter(~is_complete)
        .join(hub_nodes, "node", "left_anti")
        .unionByName(paths.filter(is_complete))
    )
    prefixes = eligible_paths.unionByName(identity_paths).select(
        F.col("node").alias("origin"),
        F.struct("steps", "origin", "is_complete").alias("way"),
    )
    combined_path = _path_struct(
        F.col("steps") + F.col("way.steps"),
        F.col("way.origin"),
        F.col("way.is_complete"),
    )
    extended_paths = (
        salted_join(paths.filter(~is_complete), prefixes, ["origin"], "inner")
        .select("node", F.inline(F.array(combined_path)))
        .filter((F.col("origin") != F.col("node")) & (F.col("steps") <= max_steps))
    )
    # A node at neither end of any incomplete path has converged, so it is not carried into the next iteration.
    active_nodes = (
        paths.filter(~is_complete)
        .select(F.explode(F.array("node", "origin")).alias("node"))
        .distinct()
    )
    existing_paths = paths.filter(is_complete).join(active_nodes, "node", "left_semi")
    return _keep_shortest_paths(
        existing_paths.withColumn("is_new", F.lit(False)).unionByName(extended_paths)
    )


def find_nearest_roots(edges: DataFrame, materialize: Materialize) -> DataFrame:
    """Return each `node` reachable from a root with its nearest `root` and the distance in `steps`.

    Ties go to the smallest root. `edges` must also have a `from_root` column, true where the source is a root, and
    no edge may target a root. The search stops once an iteration improves no complete path, since no later one
    can. Each high fan-in node on a path can cost an extra iteration, but an iteration writes only the nodes that
    have not yet converged.
    """
    initial_path = _path_struct(
        F.lit(1).cast("long"), F.col("source"), is_complete=F.col("from_root")
    )
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    paths = materialize(
        _keep_shortest_paths(
            non_loop_edges.select(
                F.col("target").alias("node"), F.inline(F.array(initial_path))
            )
        )
    )
    # A shortest path never repeats an edge, so any longer path must contain a cycle.
    max_steps = paths.count()
    improved_paths = [paths.filter("is_complete")]
    while not improved_paths[-1].isEmpty():
        paths = materialize(_extend_paths(paths, max_steps))
        improved_paths.append(paths.filter(F.col("is_complete") & F.col("is_new")))
    shortest_paths = _keep_shortest_paths(reduce(DataFrame.unionByName, improved_paths))
    return shortest_paths.select("node", "steps", F.col("origin").alias("root"))
