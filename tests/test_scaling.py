"""Test the query plans that determine whether a job scales to large, skewed data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank, spark_partition_id

from starloom.operators import pruning, windows
from starloom.operators.hierarchy import Forest
from starloom.operators.joins import lookup
from starloom.plans.sales.orders import (
    CITY_NAMES,
    OrderFeed,
    OrderLookups,
    extract_orders,
)
from starloom.plans.staff.lookups import register_lookups
from starloom.queries.mart import create_loaded_mart
from starloom.sources.scratch import materialize
from starloom.sources.tables import SourceTables
from tests.comparing import assert_same_rows
from tests.plans import assert_scalable, checking_every_write, get_physical_plan

ROWS = 120_000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Disable automatic broadcasts and return a DataFrame where half the rows share one key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, ROWS, numPartitions=16)
    return df.selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS filler"
    )


@pytest.fixture
def whole_plans(configure) -> None:
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    return df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash(*df.columns)))


def largest_task_share(df: DataFrame) -> float:
    """Return the row count of the final stage's largest task as a fraction of ROWS."""
    return (
        max((row[1] for row in count_rows_per_partition(df).collect()), default=0)
        / ROWS
    )


def test_lookup_on_aggregated_table_splits_skewed_key(skewed):
    counts = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts, "key", "left")) >= 0.5
    assert largest_task_share(lookup(skewed, counts, ["key"])) < 0.1


def test_window_measures_split_skewed_partition(skewed):
    result = windows.with_window_measures(
        skewed, ["key"], ["id"], total=windows.sum_before("id")
    )
    assert largest_task_share(result) < 0.06


def test_rank_splits_skewed_value(skewed):
    assert largest_task_share(windows.with_rank(skewed, [], ["key"], "rank")) < 0.1


def test_top_n_filter_applies_before_shuffle(skewed):
    plan = get_physical_plan(
        windows.filter_top_ranked(skewed, ["key"], "id", "rank", 10)
    )
    assert [
        line
        for line in plan.splitlines()
        if "WindowGroupLimit" in line and "Partial" in line
    ]


def test_sql_lookup_splits_skewed_name(spark, sample_dir, skewed):
    register_lookups(
        *SourceTables.from_folder(spark, sample_dir).read_all(
            "departments", "employees"
        )
    )
    result = skewed.selectExpr("*", "find_department_id(string(key)) AS department_id")
    assert largest_task_share(result) < 0.1


def test_daily_extract_pushes_filters_down_to_both_scans(
    spark, sample_dir, whole_plans
):
    day = date(2013, 1, 2)
    feed = OrderFeed.of(SourceTables.from_folder(spark, sample_dir)).between(day, day)
    assert "GreaterThanOrEqual(order_date,2013-01-02)" in get_physical_plan(
        feed.distinct_orders()
    )
    lines_plan = get_physical_plan(feed.distinct_lines("quantity"))
    assert (
        "GreaterThanOrEqual(order_id," in lines_plan and "unit_price" not in lines_plan
    )


@pytest.mark.parametrize("limit", [3, 1000])
def test_batch_id_filter_works_with_and_without_broadcast(
    spark, no_broadcasts, monkeypatch, limit
):
    monkeypatch.setattr(pruning, "_MAX_BROADCAST_IDS", limit)
    batch = spark.range(10, 20, 3)
    filtered = pruning.BatchIds(batch.union(batch), "id").narrow(spark.range(100))
    assert ("Broadcast" in get_physical_plan(filtered)) == (limit == 1000)
    assert_same_rows(filtered, batch)


def test_outlier_id_does_not_widen_scan_range(spark, warehouse, whole_plans):
    batch = spark.range(9000, 9010).union(spark.range(5, 6))
    filtered = pruning.BatchIds(batch, "id").narrow(
        warehouse.store("ids", spark.range(10_000))
    )
    assert all(
        f in get_physical_plan(filtered)
        for f in ("LessThanOrEqual(id,5)", "ThanOrEqual(id,9000)")
    )
    assert_same_rows(filtered, batch)


def test_order_extract_splits_skewed_order_and_item_keys(spark, skewed):
    lines = skewed.selectExpr(
        "id AS order_line_id",
        "key AS order_id",
        "key AS item_id",
        "hash(id) AS quantity",
        "hash(filler) AS unit_price",
        "0 AS tax_rate",
    )
    headers = skewed.selectExpr(
        "id AS order_id",
        "DATE '2013-01-01' AS order_date",
        "id AS customer_id",
        "id AS salesperson_id",
    )

    def make_lookup(key: str, *columns: str) -> DataFrame:
        return skewed.selectExpr(
            f"id AS {key}", *(f"filler AS {name}" for name in columns)
        )

    lookups = OrderLookups(
        make_lookup("customer_id", "customer_name", *CITY_NAMES),
        make_lookup("item_id", "item_name", "supplier_name"),
        make_lookup("salesperson_id", "logon_name"),
    )
    staged = extract_orders(OrderFeed(headers, lines), lookups)
    partition_counts = count_rows_per_partition(staged)
    assert max(row[1] for row in partition_counts.collect()) < 0.1 * ROWS
    assert get_physical_plan(partition_counts).count("skew=true") == 2


def test_hierarchy_traversal_splits_skewed_parent_key(skewed):
    nodes = skewed.selectExpr(
        "id", "if(id = 0, NULL, if(key = 0, 0, id - 1)) AS parent", "filler"
    )
    task_shares = []
    with checking_every_write(lambda df: task_shares.append(largest_task_share(df))):
        Forest(nodes, "id", "parent", trail=col("filler"))
    assert len(task_shares) > 1 and max(task_shares) < 0.2


def test_plan_check_rejects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(10)
    for unscalable in (df.crossJoin(df), df.select(rank().over(Window.orderBy("id")))):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable)
        with pytest.raises(AssertionError), checking_every_write():
            materialize(unscalable)
