"""Row numbers, ranks, running totals and lag/lead for groups too large for one task.

A standard window sends each group to a single task. Here the rows are globally sorted and
materialized, which splits large groups across range partitions (*slices*). The window runs within
each partition, and per-partition aggregates carry over the contribution of the other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.joins import alias_columns, lookup
from starloom.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_INDEX_COLUMN = "_index"
_GLOBAL_GROUP_COLUMN = "_whole_table"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed from per-partition results.

    ``over`` is applied to the values within a range partition, and to the partition aggregates
    within a group; ``combine`` merges those two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(column: str) -> WindowMeasure:
    """Build a measure that sums the group's preceding rows; null if none has a value."""
    return WindowMeasure(
        col(column), lambda c, w: F.sum(c).over(_earlier(w)), F.sum, add_known
    )


def max_before(column: str) -> WindowMeasure:
    """Build a measure for the maximum over the group's preceding rows."""
    return WindowMeasure(
        col(column), lambda c, w: F.max(c).over(_earlier(w)), F.max, greatest
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Build a lag measure over a struct of the given columns; null for a group's first row."""
    return WindowMeasure(
        struct(*columns),
        lambda c, w: lag(c).over(w),
        lambda c: max_by(c, _INDEX_COLUMN),
        coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Build a lead measure over a struct of the given columns; null for a group's last row."""
    return WindowMeasure(
        struct(*columns),
        lambda c, w: lead(c).over(w),
        lambda c: min_by(c, _INDEX_COLUMN),
        coalesce,
    )


def add_known(first: Column, second: Column) -> Column:
    """Add two columns, ignoring nulls like SQL ``SUM``; null only if both are null."""
    return coalesce(first + second, first, second)


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group in the given order.

    ``order`` must be unique within a group. Null keys form their own group, and an empty
    ``group_cols`` treats the whole table as one group.
    """
    if not group_cols:
        global_df = df.withColumn(_GLOBAL_GROUP_COLUMN, lit(True))
        return with_window_measures(
            global_df, [_GLOBAL_GROUP_COLUMN], order, **measures
        ).drop(_GLOBAL_GROUP_COLUMN)

    sorted_df = _materialize_range_partitions(df, [*group_cols, *order])
    local_window = Window.partitionBy(_SLICE_COLUMN, *group_cols).orderBy(_INDEX_COLUMN)
    group_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)

    carryover_measures = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    carryover_df = (
        sorted_df.groupBy(_SLICE_COLUMN, *group_cols)
        .agg(
            *alias_columns(
                {name: m.summarize(m.value) for name, m in carryover_measures.items()}
            )
        )
        .withColumns(
            {
                name: m.over(col(name), group_window)
                for name, m in carryover_measures.items()
            }
        )
        .dropna(how="all", subset=list(carryover_measures))
    )
    partitioned_df = _read_one_partition_per_file(sorted_df)
    # Safe to broadcast: only a partition's first and last groups can span other partitions, so
    # there are at most two rows per partition.
    joined_df = lookup(
        partitioned_df,
        broadcast(carryover_df),
        [_SLICE_COLUMN, *group_cols],
        nulls_match=True,
    )
    results = {
        name: m.combine(m.over(m.value, local_window), col(f"_carried_{name}"))
        for name, m in measures.items()
    }
    return joined_df.select(*df.columns, *alias_columns(results))


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, above: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``above + 1``. ``order`` must be unique per row.

    The result is independent of input partitioning. Only one count per partition is collected.
    """
    sorted_df = _materialize_range_partitions(df, order)
    if len(sorted_df.inputFiles()) == 1:
        # Partition 0 always writes a file, so it is the only one here and its index starts at 0.
        return sorted_df.select(
            *df.columns, (col(_INDEX_COLUMN) + above + 1).alias(output_col)
        )
    partition_stats = (
        sorted_df.groupBy(_SLICE_COLUMN).agg(F.min(_INDEX_COLUMN), count("*")).collect()
    )
    offsets = [0] * (
        max((row[_SLICE_COLUMN] for row in partition_stats), default=0) + 1
    )
    for partition_id, first_index, row_count in sorted(partition_stats):
        offsets[partition_id] = above + 1 - first_index
        above += row_count
    offset = expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{_SLICE_COLUMN}]"
    )
    return sorted_df.select(
        *df.columns, (col(_INDEX_COLUMN) + offset).alias(output_col)
    )


def rank_distinct_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Return the SQL ``RANK`` of each distinct value of ``order_cols`` within each group.

    Ties are pre-aggregated into counts, so frequent values do not cause skew. Nulls sort as the
    lowest value.
    """
    counts_df = df.groupBy(*group_cols, *order_cols).agg(count("*").alias("_tied"))
    cumulative_df = with_window_measures(
        counts_df,
        group_cols,
        _sort_columns(order_cols, descending),
        _earlier=sum_before("_tied"),
    )
    return cumulative_df.select(
        *group_cols, *order_cols, add_known(col("_earlier"), lit(1)).alias(output_col)
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add a SQL ``RANK`` column. Reads ``df`` twice. See :func:`rank_distinct_values`."""
    return lookup(
        df,
        rank_distinct_values(df, group_cols, order_cols, output_col, descending),
        [*group_cols, *order_cols],
        nulls_match=True,
    )


def materialize_and_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    spread: str,
) -> tuple[DataFrame, DataFrame]:
    """Return a materialized copy of ``df``, and that copy with an ascending SQL ``RANK``.

    Unlike :func:`with_rank` this needs no shuffle join, which suits input that is expensive to
    compute and has few ties. Ties are sorted by ``spread``, so a frequent value is still split
    across partitions.
    """
    sorted_df = _materialize_range_partitions(df, [*group_cols, *order_cols, spread])
    sort_key = struct(*order_cols)
    group_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)
    last_tie = F.max(
        struct(sort_key.alias("value"), (-col(_INDEX_COLUMN)).alias("minus_start"))
    )
    partition_stats_df = sorted_df.groupBy(_SLICE_COLUMN, *group_cols).agg(
        count("*").alias("_rows"),
        last_tie["value"].alias("_last"),
        (1 - last_tie["minus_start"] - F.min(_INDEX_COLUMN)).alias("_rank"),
    )
    preceding_count = F.sum("_rows").over(group_window) - col("_rows")
    last_rank = F.min(col("_before") + col("_rank")).over(
        Window.partitionBy(*group_cols, "_last")
    )
    carryover_df = (
        partition_stats_df.withColumn("_before", preceding_count)
        .withColumn("_rank", last_rank)
        .withColumn("_previous", lag(struct("_last", "_rank")).over(group_window))
        .filter("_before > 0")
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast holds at
    # most one row per partition.
    partitioned_df = _read_one_partition_per_file(sorted_df)
    joined_df = lookup(
        partitioned_df,
        broadcast(carryover_df),
        [_SLICE_COLUMN, *group_cols],
        nulls_match=True,
    )
    local_rank = F.rank().over(
        Window.partitionBy(_SLICE_COLUMN, *group_cols).orderBy(*order_cols)
    )
    carryover_rank = when(sort_key == col("_previous._last"), col("_previous._rank"))
    rank = coalesce(carryover_rank, coalesce("_before", lit(0)) + local_rank)
    return sorted_df.select(df.columns), joined_df.select(
        *df.columns, rank.alias(output_col)
    )


def filter_top_ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
    max_rank: int,
) -> DataFrame:
    """Add a rank by descending ``order_col`` and keep rows up to ``max_rank``, including ties.

    Only distinct values are ranked, and Spark applies the limit in each task before the shuffle,
    so no global sort is needed. Reads ``df`` twice.
    """
    desc_window = Window.partitionBy(*group_cols).orderBy(desc(order_col))
    counts_df = df.groupBy(*group_cols, order_col).agg(count("*").alias("_tied"))
    top_values_df = counts_df.withColumn(
        "_place", row_number().over(desc_window)
    ).filter(col("_place") <= max_rank)
    rank = F.sum("_tied").over(desc_window) - col("_tied") + 1
    ranked_df = top_values_df.select(
        *group_cols, order_col, rank.alias(output_col)
    ).filter(col(output_col) <= max_rank)
    return lookup(df, ranked_df, [*group_cols, order_col], "inner", nulls_match=True)


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    value: Column,
    descending: bool = False,
) -> DataFrame:
    """Return the cumulative sum, including ties, per group and distinct ``order_cols`` value."""
    subtotals_df = df.groupBy(*group_cols, *order_cols).agg(F.sum(value).alias("_tied"))
    cumulative_df = with_window_measures(
        subtotals_df,
        group_cols,
        _sort_columns(order_cols, descending),
        _earlier=sum_before("_tied"),
    )
    return cumulative_df.select(
        *group_cols,
        *order_cols,
        add_known(col("_earlier"), col("_tied")).alias(output_col),
    )


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling each group to a single task."""
    return lookup(
        df,
        df.groupBy(*group_cols).agg(*alias_columns(aggregates)),
        group_cols,
        nulls_match=True,
    )


def _materialize_range_partitions(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize ``df``, since sampled range bounds could otherwise vary between reads."""
    position_cols = {
        _SLICE_COLUMN: spark_partition_id(),
        _INDEX_COLUMN: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def _read_one_partition_per_file(sorted_df: DataFrame) -> DataFrame:
    """Repartition by range partition id, one per file. Hashing the ids would load tasks unevenly."""
    num_partitions = len(sorted_df.inputFiles())
    return (
        sorted_df.repartitionById(num_partitions, _SLICE_COLUMN)
        if num_partitions > 1
        else sorted_df
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_columns(columns: Sequence[str], descending: bool) -> list[Column]:
    return [desc(name) if descending else asc(name) for name in columns]
