"""Traverse parent-child hierarchies of any depth, handling cycles and dangling parents.

A node's *ancestor path* is the node, its parent, its grandparent and so on; a null parent marks a
root. Paths are traversed by pointer jumping: each iteration extends a node's path segment with the
segment of its next ancestor, so the length doubles and a depth of a million takes twenty joins.
Completed paths are not extended in later iterations. Both sides of each join are materialized, so
adaptive query execution (AQE) can split skewed parent keys. Node keys must be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, isnull, least, lit, when

from starloom.operators.joins import alias_columns, union_all
from starloom.sources.scratch import materialize

ROOT = "root"
DANGLING = "dangling"
CYCLE = "cycle"


class Forest:
    """The nodes whose ancestor path reaches a root, including the roots themselves.

    ``trail`` is a string or array expression per node. It is concatenated from the root down to
    the node, and a null anywhere on the path makes the result null.
    """

    def __init__(
        self, nodes_df: DataFrame, key: str, parent: str, trail: Column | None = None
    ) -> None:
        # Depths are contiguous: if no rooted path has the current maximum length, none is longer.
        # Stopping there keeps the unused ``trail`` values in a long cycle from growing.
        self._stretches, self._jumps = _traverse_by_doubling(
            _initial_path_segment(nodes_df, key, parent, trail),
            while_any=lambda max_length: (col("ending") == ROOT)
            & (col("length") == max_length),
        )

    def lines(self) -> DataFrame:
        """Return each ``node`` with its ``root``, its ``depth`` below the root and its ``trail``."""
        rooted_df = self._stretches.filter(col("ending") == ROOT)
        return rooted_df.selectExpr(
            "node", "top AS root", "int(length - 1) AS depth", "trail"
        )

    def with_subtree_totals(
        self, values_df: DataFrame, sum_cols: Sequence[str]
    ) -> DataFrame:
        """Return :meth:`lines` with ``sum_cols`` summed over each ``node`` and its descendants.

        ``height`` is the distance to the deepest descendant. Iteration ``k`` propagates each node's
        totals to its ancestor ``2**k`` levels up, which avoids building the transitive closure.
        """
        totals_df = values_df.select("node", *sum_cols, lit(0).alias("height"))
        agg_exprs = alias_columns(
            {name: F.sum(name) for name in sum_cols} | {"height": F.max("height")}
        )
        for iteration, jumps_df in enumerate(self._jumps):
            propagated_df = totals_df.join(jumps_df, "node").select(
                col("next").alias("node"),
                *sum_cols,
                (col("height") + 2**iteration).alias("height"),
            )
            totals_df = materialize(
                totals_df.unionByName(propagated_df).groupBy("node").agg(*agg_exprs)
            )
        return self.lines().join(totals_df, "node")


class AncestryEndpoints:
    """The endpoint of every node's ancestor path, whether or not it is a root."""

    def __init__(self, nodes_df: DataFrame, key: str, parent: str) -> None:
        self._stretches, _ = _traverse_by_doubling(
            _initial_path_segment(nodes_df, key, parent),
            while_any=lambda max_length: isnull("ending"),
        )

    def lines(self) -> DataFrame:
        """Return each ``node`` with its ``ending`` and ``anchor``.

        ``ending`` is :data:`ROOT`, :data:`DANGLING` or :data:`CYCLE`. ``anchor`` is, respectively,
        the root, the node whose parent is missing, or the smallest node key in the cycle.
        """
        anchor = when(col("ending") == CYCLE, col("lowest")).otherwise(col("top"))
        return self._stretches.select("node", "ending", anchor.alias("anchor"))

    def cycle_members(self) -> DataFrame:
        """Return the ``node`` and ``anchor`` of every node that is part of a cycle.

        All cyclic paths have advanced the same number of steps and point into their cycle. A fixed
        offset only rotates a cycle, so the distinct ``next`` values are exactly its members.
        """
        cyclic_df = self._stretches.filter(col("ending") == CYCLE)
        return cyclic_df.selectExpr("next AS node", "lowest AS anchor").distinct()


def _traverse_by_doubling(
    segments_df: DataFrame, while_any: Callable[[int], Column]
) -> tuple[DataFrame, list[DataFrame]]:
    """Double the path segments while any from the latest iteration satisfies ``while_any``.

    ``while_any`` receives the current maximum segment length. Returns each node's final segment
    and, for each iteration, the ``node`` and ``next`` pairs that were joined.
    """
    doubled_cols = _double_path_segment()
    completed_dfs: list[DataFrame] = []
    jump_dfs: list[DataFrame] = []
    while not segments_df.filter(while_any(2 ** len(jump_dfs))).isEmpty():
        active_df = segments_df.filter("next IS NOT NULL")
        all_segments_df = union_all([*completed_dfs, segments_df])
        completed_dfs.append(segments_df.filter("next IS NULL"))
        jump_dfs.append(active_df.select("node", "next"))
        joined_df = active_df.alias("own").join(
            all_segments_df.alias("upper"), expr("own.next = upper.node"), "left"
        )
        segments_df = materialize(joined_df.select(doubled_cols))
    return union_all([*completed_dfs, segments_df]), jump_dfs


def _initial_path_segment(
    nodes_df: DataFrame, key: str, parent: str, trail: Column | None = None
) -> DataFrame:
    """Create a path segment of length 1 for each node.

    A segment has ``length`` nodes, from ``node`` up to ``top``, whose parent is ``next``.
    """
    return nodes_df.select(
        col(key).alias("node"),
        col(parent).alias("next"),
        col(key).alias("top"),
        col(key).alias("lowest"),
        lit(1).cast("bigint").alias("length"),
        when(isnull(parent), ROOT).alias("ending"),
        (lit(None).cast("string") if trail is None else trail).alias("trail"),
    )


def _double_path_segment() -> list[Column]:
    """Build the columns that extend a node's segment (``own``) with the next one (``upper``).

    If both have the same ``lowest`` node, the path visits that node twice. It has therefore
    traversed a full cycle, and that node has the cycle's smallest key.
    """
    is_cyclic = (
        (col("own.ending") == CYCLE)
        | (col("upper.ending") == CYCLE)
        | (col("own.lowest") == col("upper.lowest"))
    )
    min_node = least("own.lowest", "upper.lowest")
    ending = when(isnull("upper.node"), DANGLING).when(is_cyclic, CYCLE)
    return [
        col("own.node"),
        col("upper.next"),
        coalesce("upper.top", "own.top").alias("top"),
        when(is_cyclic, col("upper.lowest")).otherwise(min_node).alias("lowest"),
        (col("own.length") + coalesce("upper.length", lit(0))).alias("length"),
        ending.otherwise(col("upper.ending")).alias("ending"),
        concat("upper.trail", "own.trail").alias("trail"),
    ]
