"""Test hierarchies and connected components against pure-Python reference implementations."""

from __future__ import annotations

from itertools import batched, pairwise
from random import Random

import pytest
from pyspark.sql.functions import array, lit

from starloom.operators.components import connected_components
from starloom.operators.hierarchy import (
    CYCLE,
    DANGLING,
    ROOT,
    AncestryEndpoints,
    Forest,
)
from starloom.sources.tables import create_literal_df
from tests.comparing import assert_same_rows


def traverse_ancestors(parents: dict, node: int) -> tuple[str, list[int], list[int]]:
    """Return the node's endpoint type, its ancestor path and any cycle on that path."""
    path = [node]
    while (parent := parents[path[-1]]) in parents:
        if parent in path:
            return CYCLE, path, path[path.index(parent) :]
        path.append(parent)
    return ROOT if parent is None else DANGLING, path, []


@pytest.fixture(params=range(3))
def parents(request) -> dict:
    """Build a parent map of ten random subgraphs with trees, cycles and dangling references."""
    rng, parent_by_node = Random(request.param), {}
    node_ids = rng.sample(range(-500, 500), 400)
    for block in batched(node_ids, 40):
        parent_by_node |= {node: rng.choice([*block, None, 9999]) for node in block}
    return parent_by_node


def test_ancestry_endpoints_match_reference_traversal(spark, many_partitions, parents):
    endpoints = AncestryEndpoints(
        create_literal_df(spark, parents.items(), "id long, parent long"),
        "id",
        "parent",
    )
    traversals = {node: traverse_ancestors(parents, node) for node in parents}
    expected = [
        (node, end_type, min(cycle, default=path[-1]))
        for node, (end_type, path, cycle) in traversals.items()
    ]
    assert {end_type for _, end_type, _ in expected} == {ROOT, DANGLING, CYCLE}
    assert_same_rows(endpoints.lines(), expected)
    cycle_members = [
        (node, min(cycle))
        for node, (_, _, cycle) in traversals.items()
        if node in cycle
    ]
    assert_same_rows(endpoints.cycle_members(), cycle_members)


def test_forest_matches_reference_traversal(spark, many_partitions, parents):
    nodes_df = create_literal_df(spark, parents.items(), "id long, parent long")
    forest = Forest(nodes_df, "id", "parent", trail=array("id"))
    paths = [
        path
        for end_type, path, _ in (traverse_ancestors(parents, node) for node in parents)
        if end_type == ROOT
    ]
    expected = []
    for node_path in paths:
        subtree_depths = {
            path[0]: path.index(node_path[0]) for path in paths if node_path[0] in path
        }
        expected.append(
            (
                node_path[0],
                node_path[-1],
                len(node_path) - 1,
                node_path[::-1],
                sum(subtree_depths),
                max(subtree_depths.values()),
            )
        )
    totals_df = forest.with_subtree_totals(
        nodes_df.selectExpr("id AS node", "id"), ["id"]
    )
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 8, 9])
def test_forest_traverses_full_chain_and_excludes_large_cycle(spark, length):
    chain_df = spark.range(length).selectExpr("id", "nullif(id - 1, -1) AS parent")
    cycle_df = spark.range(100_000).selectExpr("id + 100", "(id + 1) % 100000 + 100")
    paths_df = Forest(chain_df.union(cycle_df), "id", "parent", trail=lit("x")).lines()
    assert_same_rows(
        paths_df, [(node, 0, node, "x" * (node + 1)) for node in range(length)]
    )


def test_ancestry_endpoints_handle_deep_chain_and_long_cycle(spark):
    size = 20_000
    chain_df = spark.range(size).selectExpr("id", "nullif(id - 1, -1) AS parent")
    cycle_df = spark.range(size).selectExpr(
        f"id + {size}", f"(id + 1) % {size} + {size}"
    )
    endpoints = AncestryEndpoints(chain_df.union(cycle_df), "id", "parent")
    counts_df = endpoints.lines().groupBy("ending", "anchor").count()
    assert_same_rows(counts_df, [(ROOT, 0, size), (CYCLE, size, size)])
    assert endpoints.cycle_members().count() == size


def test_connected_components_match_reference_set_merging(spark, many_partitions):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((599, leaf) for leaf in range(300, 599)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)),
    ]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    edges_df = create_literal_df(
        spark, [*edges, *edges[:9], (950, 950), (951, None)], "a long, b long"
    )
    expected = [(node, min(component)) for node, component in components.items()]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)
    assert connected_components(edges_df.limit(0), "a", "b").isEmpty()
