"""Test how often the sales jobs shuffle order lines and facts, and which columns they shuffle."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, explode, expr, isnull, lit, sequence

from starloom.errors import IntegrityError
from starloom.operators import broadcasts, dimensions, joins, pruning
from starloom.plans.sales import facts, live, orders, star, summary
from starloom.plans.sales.mart import Mart
from starloom.plans.sales.member_lookups import MemberLookups
from starloom.queries import estimates, extracts, sales_lists
from starloom.queries import mart as mart_queries
from starloom.sources.tables import SourceTables
from tests.building import FEB, JAN, line, order, shop, write_source_tables
from tests.comparing import assert_same_rows
from tests.plans import checking_every_write, get_physical_plan, get_shuffle_columns


@pytest.fixture(autouse=True)
def above_sparks_limit(configure) -> None:
    """Lower the broadcast threshold so that Spark does not broadcast any table automatically."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    """Write a feed with duplicates, an order without lines, an undated order and orphan lines."""
    return write_source_tables(
        tmp_path_factory.mktemp("shop"),
        **shop(),
        order_headers=[
            order(1, 1),
            order(1, 1),
            order(2, 3),
            order(3, 1),
            order(4, None),
        ],
        order_lines=[
            *(line(line_id, 1) for line_id in (1, 1, 2, 3)),
            *(line(4, 2, item_id=9), line(5, 4), line(6, 9), line(7, None)),
        ],
    )


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Write orders skewed toward one customer and salesperson, with some null or unknown IDs."""
    overrides = [{"customer_id": 2}, {"customer_id": 9}, {"salesperson_id": 9}]
    overrides += [{"customer_id": None}, {"salesperson_id": None}] * 4
    headers = [order(i, 1, **fields) for i, fields in enumerate([{}] * 12 + overrides)]
    return write_source_tables(
        tmp_path_factory.mktemp("busy"),
        **shop(),
        order_headers=[*headers, headers[0]],
        order_lines=[line(i, i) for i in range(len(headers))],
    )


@pytest.fixture(scope="module")
def mart(spark, shop_dir) -> Mart:
    return mart_queries.create_loaded_mart(spark, shop_dir)


def find_shuffles_with_column(column: str, job: Callable[[], object]) -> list[set[str]]:
    """Return the columns of each shuffle that includes the column in a job's writes or result."""
    shuffles = []
    with checking_every_write(lambda df: shuffles.extend(get_shuffle_columns(df))):
        result = job()
    shuffles += get_shuffle_columns(result) if isinstance(result, DataFrame) else []
    return [columns for columns in shuffles if column in columns]


def get_shuffled_line_keys(job: Callable[[], object]) -> set[str]:
    """Return the business names and dimension keys a job shuffles with line-level measures."""
    shuffles = find_shuffles_with_column("unit_price", job)
    assert shuffles
    return set().union(*shuffles) & {*orders.BUSINESS_NAMES, *star.MEMBER_KEYS}


def shuffles_sales_by_customer(job: Callable[[], object]) -> bool:
    """Return whether a job shuffles sales amounts together with the customer key."""
    amounts = {"unit_price", "total_before_tax", "total_after_tax"}
    return any(
        columns & amounts
        for columns in find_shuffles_with_column(star.CUSTOMER.key, job)
    )


def test_attribute_lookup_and_key_recovery_do_not_shuffle(mart):
    facts_df = mart.read(star.FACTS)
    assert not get_shuffle_columns(
        star.with_dimension_attributes(facts_df, mart, star.ORDER_LOOKUP_COLUMNS)
    )
    assert not get_shuffle_columns(
        facts.with_recovered_keys(mart.read(orders.ORDER_STAGE), facts_df)
    )


def test_smallest_tables_share_broadcast_budget(spark, configure, monkeypatch):
    monkeypatch.setattr(broadcasts, "_MAX_BYTES", 10_000)
    tables = [spark.range(size) for size in (150, 10, 100)]
    assert broadcasts.select_broadcast_tables(*tables) == [False, True, True]
    assert broadcasts.select_broadcast_tables(
        tables[1].selectExpr("repeat('x', 1000) AS text")
    ) == [False]
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not any(broadcasts.select_broadcast_tables(*tables))


def test_ids_without_large_gaps_use_single_range_filter(spark):
    batch = spark.range(0, 10_000, 7)
    filtered = pruning.BatchIds(batch, "id").narrow(spark.range(20_000))
    assert get_physical_plan(filtered).count(">=") == 1
    assert_same_rows(filtered, batch)


@pytest.mark.parametrize("largest_order", [1, 100])
def test_skewed_item_join_is_salted_without_broadcast(
    mart, no_broadcasts, monkeypatch, largest_order
):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 1)
    monkeypatch.setattr(orders, "_MAX_GATHERED_LINES", largest_order)
    feed = orders.OrderFeed.of(mart.source).between(JAN, JAN)
    staged = orders.extract_orders(feed, mart.key_maps())
    assert any(
        {"order_line_id", joins.SALT_COLUMN} <= columns
        for columns in get_shuffle_columns(staged)
    )
    expected = [(1, 1, "Lamp"), (1, 2, "Lamp"), (1, 3, "Lamp"), (3, None, None)]
    assert_same_rows(staged.select("order_id", "order_line_id", "item_name"), expected)


def test_multi_run_extract_shuffles_lines_once_and_resolves_keys_per_run(
    mart, monkeypatch
):
    monkeypatch.setattr(broadcasts, "_MAX_BYTES", 1000)
    key_maps = mart.key_maps()
    runs = explode(sequence(lit(1), lit(31)))
    lookups = orders.OrderLookups(
        key_maps.customers.withColumn(orders.RUN, runs),
        key_maps.items.withColumn(orders.RUN, runs).withColumn(
            "product_key", expr("run DIV 20")
        ),
        key_maps.people.withColumn(orders.RUN, runs),
        run_of_order=dayofmonth("order_date") + 19,
    )
    staged = orders.extract_lines(orders.OrderFeed.of(mart.source), lookups)
    assert len(find_shuffles_with_column("order_line_id", lambda: staged)) == 1
    expected = [(1, 1), (2, 1), (3, 1), (4, None)]
    assert_same_rows(staged.select("order_line_id", "product_key"), expected)


def test_denormalizing_live_facts_shuffles_lines_once(spark, shop_dir):
    (columns,) = find_shuffles_with_column(
        "order_line_id", lambda: sales_lists.described_sales(spark, shop_dir)
    )
    assert columns.isdisjoint(orders.BUSINESS_NAMES)


def test_dimension_refresh_shuffles_staged_and_existing_members_once_each(
    mart, warehouse
):
    staged = mart.read(star.get_stage(star.PRODUCT).table)
    dimensions.refresh_dimension(warehouse, star.PRODUCT, staged, JAN)
    shuffles = find_shuffles_with_column(
        "_member",
        lambda: dimensions.refresh_dimension(warehouse, star.PRODUCT, staged, FEB),
    )
    assert len(shuffles) == 2


def test_lookup_copies_are_sorted_without_shuffle(mart):
    lookups = MemberLookups(mart.warehouse)
    assert not find_shuffles_with_column("order_line_id", lookups.refresh)
    assert_same_rows(lookups.sorted_by(star.PRODUCT), mart.read(star.FACTS))


def test_case_insensitive_load_shuffles_facts_once(spark, shop_dir):
    run_load = mart_queries.mart_load_ignoring_case
    assert (
        len(
            find_shuffles_with_column(
                "total_after_tax", lambda: run_load(spark, shop_dir)
            )
        )
        == 1
    )


def test_summary_counts_customers_without_shuffling_names(mart):
    shuffles = find_shuffles_with_column(
        "month_start", lambda: summary.refresh_monthly_sales(mart.warehouse)
    )
    assert shuffles and not [
        columns for columns in shuffles if "customer_name" in columns
    ]
    assert_same_rows(
        mart.read(summary.MONTHLY_SALES), [(JAN, "Lamp", "Kiosk", 3, 1, 3, 30)]
    )


def test_order_staging_shuffles_lines_once(spark, shop_dir):
    (columns,) = find_shuffles_with_column(
        "order_line_id", lambda: extracts.extract_orders(spark, shop_dir)
    )
    assert columns.isdisjoint(orders.BUSINESS_NAMES)


def test_large_batch_load_shuffles_lines_and_facts_once_each(mart, monkeypatch):
    monkeypatch.setattr(pruning, "_MAX_BROADCAST_IDS", 0)
    before = mart.read(star.FACTS)
    assert (
        len(find_shuffles_with_column("quantity", lambda: mart.load_days(JAN, JAN)))
        == 2
    )
    assert_same_rows(mart.read(star.FACTS), before)


def test_large_batch_is_counted_without_prejoining_lines(mart, no_broadcasts):
    full_feed = orders.OrderFeed.of(mart.source)
    feed = full_feed.between(None, JAN)
    assert not get_shuffle_columns(feed.for_joining().lines)
    assert feed.tallies() == {JAN: full_feed.tallies()[JAN]}


def test_reconciliation_shuffles_lines_without_names(spark, shop_dir, no_broadcasts):
    assert not get_shuffled_line_keys(
        lambda: mart_queries.mart_reconciliation(spark, shop_dir)
    )


def test_partition_count_scales_with_line_count(
    mart, configure, no_broadcasts, monkeypatch
):
    feed = orders.OrderFeed.of(mart.source)
    expected = orders.extract_orders(feed, mart.key_maps())
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 2)
    staged = orders.extract_orders(feed, mart.key_maps())
    assert len(find_shuffles_with_column("order_line_id", lambda: staged)) == 2
    assert staged.rdd.getNumPartitions() == 4
    assert_same_rows(staged, expected)


def test_skewed_null_key_is_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 10)
    df = spark.range(30).selectExpr("if(id < 25, NULL, id) AS key")
    salt_buckets = joins.salt_buckets_per_key(df, "key")
    assert_same_rows(
        df.select(isnull("key"), salt_buckets).distinct(), [(True, 3), (False, 1)]
    )


def test_quantiles_do_not_shuffle_sales_by_customer(spark, shop_dir, no_broadcasts):
    report = estimates.approx_category_quantiles
    assert not shuffles_sales_by_customer(lambda: report(spark, shop_dir))


def test_joining_customer_attributes_first_returns_same_facts(
    spark, awkward_dir, configure
):
    tables = live.LiveStar(SourceTables.from_folder(spark, awkward_dir))
    attributes = ["customer_name", "category_name AS category"]
    expected = star.with_dimension_attributes(
        tables.read(star.FACTS), tables, {star.CUSTOMER: attributes}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = expected.drop(star.CITY.key).columns
    actual = live.facts_with_customer(tables, *attributes)
    assert_same_rows(actual.select(columns), expected.select(columns))


def test_category_ranks_do_not_shuffle_sales_by_customer(
    spark, shop_dir, no_broadcasts
):
    report = sales_lists.sales_ranked_in_category
    assert not shuffles_sales_by_customer(lambda: report(spark, shop_dir))


def test_running_means_do_not_shuffle_sales_by_customer(spark, shop_dir, no_broadcasts):
    report = sales_lists.sales_with_running_mean
    assert not shuffles_sales_by_customer(lambda: report(spark, shop_dir))


def test_order_staging_shuffles_lines_without_order_level_names(
    spark, shop_dir, no_broadcasts
):
    shuffled_keys = get_shuffled_line_keys(
        lambda: extracts.extract_orders(spark, shop_dir)
    )
    assert shuffled_keys == {"item_name", "supplier_name"}


def test_broadcast_budget_prioritizes_items_over_people(mart, monkeypatch):
    key_maps = mart.key_maps()
    monkeypatch.setattr(broadcasts, "_MAX_BYTES", 150)
    assert broadcasts.select_broadcast_tables(key_maps.items, key_maps.people) == [
        False,
        True,
    ]
    staged = orders.extract_orders(orders.OrderFeed.of(mart.source), key_maps)
    assert len(find_shuffles_with_column("order_line_id", lambda: staged)) == 1


def test_daily_load_shuffles_lines_without_order_level_names(mart, no_broadcasts):
    before = mart.read(star.FACTS)
    shuffled_keys = get_shuffled_line_keys(lambda: mart.load_days(JAN, JAN))
    assert shuffled_keys == {"item_name", "supplier_name", *star.MEMBER_KEYS}
    assert_same_rows(mart.read(star.FACTS), before)


def test_skewed_range_load_shuffles_lines_without_order_level_names(
    mart, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(orders, "_MAX_GATHERED_LINES", 1)
    before = mart.read(star.REJECTS)
    shuffled_keys = get_shuffled_line_keys(lambda: mart.load_days(JAN, None))
    assert shuffled_keys == {"item_name", "supplier_name", *star.MEMBER_KEYS}
    assert_same_rows(mart.read(star.REJECTS), before)


def test_skewed_customer_join_is_salted(spark, busy_dir, no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 3)
    shuffles = []
    with checking_every_write(lambda df: shuffles.extend(get_shuffle_columns(df))):
        means = sales_lists.sales_with_running_mean(spark, busy_dir)
    assert {"order_id", "order_date", "customer_id", joins.SALT_COLUMN} in shuffles
    expected = [*((line_id, "Ada", 10) for line_id in range(12)), (12, "Bo", 10)]
    assert_same_rows(
        means.select("order_line_id", "customer_name", "avg_by_date"), expected
    )


def test_foreign_key_check_does_not_shuffle_individual_keys(
    mart, no_broadcasts, monkeypatch
):
    facts_df, shuffles = mart.read(star.FACTS), []
    original_first = type(facts_df).first

    def spy_on_first(df: DataFrame) -> object:
        shuffles.extend(get_shuffle_columns(df))
        return original_first(df)

    monkeypatch.setattr(type(facts_df), "first", spy_on_first)
    facts.require_known_keys(facts_df, mart)
    assert shuffles and not [columns for columns in shuffles if "key" in columns]


@pytest.mark.parametrize("key", [0, 2, 63, 65, -1, 2**63 - 1, None])
def test_foreign_key_check_reports_unknown_key_among_valid_keys(mart, key):
    facts_df = mart.read(star.FACTS)
    orphans_df = facts_df.withColumn(star.PRODUCT.key, lit(key).cast("long"))
    with pytest.raises(IntegrityError, match=f"unknown product_key {key}$"):
        facts.require_known_keys(facts_df.union(orphans_df), mart)


def test_large_date_range_prunes_out_of_range_lines(mart, no_broadcasts):
    lines = orders.OrderFeed.of(mart.source).between(None, JAN).for_joining().lines
    assert not get_shuffle_columns(lines)
    assert_same_rows(lines.select("order_line_id"), [(1,), (1,), (2,), (3,)])


def test_bitmap_collisions_cause_no_false_negatives(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(pruning, "_BITMAP_BITS", 131)
    batch = range(-1000, 1000, 37)
    batch_ids = pruning.BatchIds(spark.range(batch.start, batch.stop, batch.step), "id")
    retained_ids = [
        row.id for row in batch_ids.prune(spark.range(-2000, 2000)).collect()
    ]
    assert len(retained_ids) == len(set(retained_ids)) and set(batch) < set(
        retained_ids
    )
    assert {value % 131 for value in retained_ids} == {value % 131 for value in batch}
