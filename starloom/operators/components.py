"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from starloom.operators.hierarchy import Forest
from starloom.operators.joins import join_parent_columns, union_all
from starloom.sources.scratch import materialize


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` connected to another with the minimum node of its ``component``.

    Each iteration points every node at its smallest lower-valued neighbour, contracts the resulting
    trees into their roots, and keeps the edges between trees. The node count at least halves every
    two iterations for any graph, and no adjacency list is ever collected in one place.
    """
    edges = _normalize_edges(edges, src, dst)
    labels = edges.selectExpr("high AS node", "low AS component").limit(0)
    contractions = []
    while not edges.isEmpty():
        endpoints = union_all([edges, edges.selectExpr("low AS high")])
        parents = materialize(endpoints.groupBy("high").agg(F.min("low").alias("low")))
        roots = Forest(parents, "high", "low").lines().select("node", "root")
        contractions.append(roots)
        edges = join_parent_columns(edges, "high", roots, "node", high_root="root")
        edges = join_parent_columns(edges, "low", roots, "node", low_root="root")
        edges = _normalize_edges(edges, "high_root", "low_root")

    for roots in reversed(contractions):
        labelled_roots = join_parent_columns(
            roots, "root", labels, "node", component="component"
        )
        labels = labelled_roots.select(
            "node", coalesce("component", "root").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    without_self_loops = edges.filter(col(src) != col(dst))
    ordered_endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return materialize(without_self_loops.select(ordered_endpoints).distinct())
