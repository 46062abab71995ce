"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.functions.dates import month_start
from starloom.functions.money import AMOUNT_TYPE, sum_or_zero
from starloom.operators.joins import union_all
from starloom.plans.sales.live import facts_with_customer
from starloom.plans.sales.orders import OrderFeed
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import TableProvider, Warehouse

BUYER_SKETCHES = "buyer_summaries"

_SKETCH_CUTOFF_MARKER = f"{BUYER_SKETCHES}.entered_before"

# 2**13 HyperLogLog buckets give a standard error of about 1.1%.
_HLL_BUCKET_BITS = 13
# A KLL sketch of this size has a rank error below 0.05%.
_QUANTILE_SKETCH_SIZE = 8192
# With this many counters a frequent value's count is off by less than 0.1% of all rows.
_MAX_TRACKED_VALUES = 4000
# Table-wide sketches are pre-aggregated in this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def refresh_buyer_sketches(
    warehouse: Warehouse, feed: OrderFeed, until: datetime | None = None
) -> None:
    """Refresh the buyer HLL sketches per item and month from rows entered before ``until``.

    Only months with an order or a line entered since the last refresh are recomputed.
    """
    watermark = warehouse.mark(_SKETCH_CUTOFF_MARKER)
    since = datetime.fromisoformat(watermark) if watermark else None
    until = max(until or feed.end(), since or datetime.min)
    feed = feed.entered_before(until)
    if since:
        months = {day.replace(day=1) for day in feed.days_touched_since(since)}
        days = feed.days_between(min(months, default=date.max), None)
        feed = feed.on_days([day for day in days if day.replace(day=1) in months])

    lines = feed.lines_with_orders(["item_id"], ["order_date", "customer_id"]).dropna()
    sketches = lines.groupBy("item_id", month_start("order_date").alias("month")).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", _HLL_BUCKET_BITS).alias("buyers"),
    )
    with warehouse.load() as txn:
        txn.replace_partitions(BUYER_SKETCHES, sketches, "month")
        txn.marks[_SKETCH_CUTOFF_MARKER] = until.isoformat()


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Count lines and estimate distinct buyers per item, by month and overall (period ``all``)."""
    period_labels = array(date_format("month", "yyyy-MM"), lit("all"))
    exploded = sketches.withColumn("period", explode(period_labels))
    return exploded.groupBy("item_id", "period").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
    )


def estimate_category_quantiles(
    star: TableProvider, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the after-tax total for each customer category.

    The sketch stores integer cents, so every estimate is a total that occurs in the data.
    """
    facts = facts_with_customer(star, "category_name")
    cents = (col("total_after_tax") * 100).cast("bigint")
    partial_sketches = facts.groupBy("category_name", _merge_group()).agg(
        count("*").alias("facts"),
        kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    sketches = partial_sketches.groupBy("category_name").agg(
        F.sum("facts").alias("fact_count"),
        kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantile_map = map_from_arrays(
        lit(list(percentiles)), kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    exploded = sketches.select("*", explode(quantile_map).alias("percentile", "cents"))
    estimate = (col("cents") * lit(Decimal("0.01"))).cast(AMOUNT_TYPE)
    return exploded.select(
        "category_name", "percentile", "fact_count", estimate.alias("estimate")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one scan.

    The threshold is lowered by 25% to allow for sketch error, so values slightly below
    ``min_share`` may also be returned.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value").dropna()
    partial_sketches = unpivoted.groupBy("column_name", _merge_group()).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias("sketch"),
    )
    sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    candidates = sketches.select(
        "column_name", inline(top_k).alias("key_value", "estimated_rows"), "total_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= col("total_rows") * (0.75 * min_share)
    )


def profile_keys(
    source: SourceTables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, in one scan per table."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        partial_aggs = [count("*").alias("rows")]
        stats = []
        for name in columns[table]:
            # Hash first so that empty strings are counted; the sketch would otherwise skip them.
            hashed = when(isnotnull(name), xxhash64(name))
            partial_aggs += [
                count_if(isnull(name)).alias(f"{name}_nulls"),
                hll_sketch_agg(hashed, _HLL_BUCKET_BITS + 1).alias(name),
            ]
            stats.append(
                struct(
                    lit(table).alias("table_name"),
                    lit(name).alias("column_name"),
                    sum_or_zero("rows", "bigint").alias("row_count"),
                    sum_or_zero(f"{name}_nulls", "bigint").alias("null_count"),
                    hll_sketch_estimate(hll_union_agg(name)).alias("distinct_estimate"),
                )
            )
        merged = (
            df.groupBy(_merge_group())
            .agg(*partial_aggs)
            .agg(array(stats).alias("figures"))
        )
        return merged.select(inline("figures"))

    return union_all(list(map(profile_table, columns, source.read_all(*columns))))


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
