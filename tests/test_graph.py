"""Tests for borrower chains and rollover depths, using brute-force references and worst-case graphs."""

from random import Random

import pytest

from loanloom.operators import graph
from loanloom.plans.borrowers import jobs
from tests.support.results import rows
from tests.support.tables import make_retention_link, loan


@pytest.fixture
def counting(workspace):
    """Return a `materialize` spy that records its call count and the materialized DataFrames."""

    def materialize(df):
        materialize.calls += 1
        materialize.stored.append(workspace.materialize(df))
        return materialize.stored[-1]

    materialize.calls, materialize.stored = 0, []
    return materialize


def test_borrower_chains_match_brute_force(spark, warehouse):
    rng = Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [
        (7, 7),
        (400, None),
    ]
    component_by_node = {
        node: {node} for edge in edges for node in edge if node is not None
    }
    for source, target in edges[:-1]:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    chains_df = jobs.borrower_chains(
        spark, warehouse(retention_links=[make_retention_link(*edge) for edge in edges])
    )
    expected = sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
    assert rows(chains_df, "loan_num", "chain_loan_num", "chain_size") == expected


def test_refinance_depth_matches_breadth_first_search(spark, warehouse):
    rng = Random(2)
    base_loans = range(12)
    refinance_loans = range(12, 150)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(240)] + [
        (200, 20),
        (20, 20),
    ]
    frontier = visited = {root: (0, root) for root in base_loans}
    while frontier:
        candidates = [
            (frontier[src][0] + 1, frontier[src][1], dst)
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier = {
            node: (depth, root)
            for depth, root, node in sorted(candidates, reverse=True)
        }
        visited = visited | frontier
    warehouse_dir = warehouse(
        applications=[
            loan(n, refinance_loan_flag=1 if n in refinance_loans else None)
            for n in range(150)
        ],
        retention_links=[make_retention_link(*edge) for edge in edges],
    )
    depths = rows(
        jobs.refinance_depth(spark, warehouse_dir),
        "loan_num",
        "rollovers",
        "base_loan_num",
    )
    assert depths == [
        (node, *visited.get(node, (None, None))) for node in refinance_loans
    ]


def test_connected_components_converges_quickly_on_long_chain_and_star(spark, counting):
    chain_edges = spark.range(2000).selectExpr("id AS source", "id + 1 AS target")
    star_edges = spark.range(5001, 7000).selectExpr("5000L AS source", "id AS target")
    components_df = graph.connected_components(chain_edges.union(star_edges), counting)
    assert rows(components_df.groupBy("component").count(), "count") == [
        (2000,),
        (2001,),
    ]
    assert counting.calls <= 30


def test_nearest_roots_converges_quickly_on_long_chain_and_omits_rootless_cycle(
    spark, counting
):
    chain_edges = spark.range(2000).selectExpr(
        "id AS source", "id + 1 AS target", "id = 0 AS from_root"
    )
    cycle_edges = spark.range(7).selectExpr(
        "5000 + id AS source", "5000 + (id + 1) % 7 AS target", "false AS from_root"
    )
    assert rows(graph.find_nearest_roots(chain_edges.union(cycle_edges), counting)) == [
        (n, n, 0) for n in range(1, 2001)
    ]
    assert counting.calls <= 14


def test_nearest_roots_converges_quickly_on_ladder_without_rewriting_resolved_nodes(
    spark, counting
):
    ladder_edges = spark.range(80).selectExpr(
        "id div 2 AS source", "source + 1 + id % 2 AS target", "id < 2 AS from_root"
    )
    resolved_edges = spark.range(1000, 11_000).selectExpr(
        "-id AS source", "id AS target", "true AS from_root"
    )
    roots_df = graph.find_nearest_roots(ladder_edges.union(resolved_edges), counting)
    assert rows(roots_df.filter("node < 1000")) == [
        (n, (n + 1) // 2, 0) for n in range(1, 42)
    ]
    assert counting.calls <= 8 and sum(df.count() for df in counting.stored[1:]) < 2000
