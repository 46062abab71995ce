"""Tests comparing sliced windows with native Spark windows, plus surrogate key assignment."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, rank, row_number, struct

from starloom.operators import keys, windows
from starloom.sources.tables import create_literal_df
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=[0, 1, 600], ids=["empty", "one row", "hot group"])
def rows(spark, request):
    """Return skewed rows: half have a null team, a third tie on score, and many scores are null."""
    return spark.range(request.param).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 14) AS team",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 1 THEN hash(id) % 40 END AS score",
    )


@pytest.mark.parametrize("group", [["team"], []], ids=["grouped", "whole table"])
def test_window_measures_match_native_windows(rows, group):
    order_by = [desc("score"), "id"]
    native_window = Window.partitionBy(*group).orderBy(*order_by)
    preceding_window = native_window.rowsBetween(Window.unboundedPreceding, -1)
    actual_df = windows.with_window_measures(
        rows,
        group,
        order_by,
        total=windows.sum_before("score"),
        best=windows.max_before("id"),
        before=windows.previous_row("score"),
        after=windows.next_row("score"),
    )
    expected_df = rows.select(
        "*",
        F.sum("score").over(preceding_window),
        F.max("id").over(preceding_window),
        lag(struct("score")).over(native_window),
        lead(struct("score")).over(native_window),
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("descending", [False, True])
def test_ties_share_rank_and_running_sum(rows, descending):
    window = Window.partitionBy("team").orderBy(
        desc("score") if descending else "score"
    )
    ranked_df = windows.with_rank(rows, ["team"], ["score"], "rank", descending)
    assert_same_rows(ranked_df, rows.select("*", rank().over(window)))
    sums_df = windows.running_sums(
        rows, ["team"], ["score"], "sum", col("id"), descending
    )
    assert_same_rows(
        sums_df, rows.select("team", "score", F.sum("id").over(window)).distinct()
    )


@pytest.mark.parametrize("group", ["team", "id < 0"], ids=["grouped", "one group"])
def test_ties_spanning_multiple_slices_share_rank(rows, group):
    rows = rows.withColumn("team", expr(group))
    stored_df, ranked_df = windows.materialize_and_rank(
        rows, ["team"], ["score"], "rank", spread="id"
    )
    assert_same_rows(stored_df, rows)
    window = Window.partitionBy("team").orderBy("score")
    assert_same_rows(ranked_df, rows.select("*", rank().over(window)))


@pytest.mark.parametrize("top", [1, 30])
def test_filter_top_ranked_includes_ties(rows, top):
    native_rank = rank().over(Window.partitionBy("team").orderBy(desc("score")))
    expected_df = rows.withColumn("rank", native_rank).filter(col("rank") <= top)
    assert_same_rows(
        windows.filter_top_ranked(rows, ["team"], "score", "rank", top), expected_df
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_do_not_depend_on_partitioning(rows, configure, partitions):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    numbered_df = windows.with_row_number(
        rows.repartition(5), ["score", "id"], "number", above=100
    )
    native_row_number = row_number().over(Window.orderBy("score", "id")) + 100
    assert_same_rows(numbered_df, rows.select("*", native_row_number))


def test_generated_surrogate_keys_start_above_max_existing_key(spark):
    records = [(None, "c"), (40, "b"), (None, "a"), (3, "z")]
    df = create_literal_df(spark, records, "key bigint, name string")
    keyed_df = keys.assign_surrogate_keys(
        df, "key", ["name"], keys.highest_key(df, "key")
    )
    assert_same_rows(keyed_df, [(41, "a"), (40, "b"), (42, "c"), (3, "z")])


def test_register_names_keeps_keys_stable_across_loads(spark, warehouse):
    days = [date(2013, 1, day) for day in (1, 2, 3)]
    for day, names in zip(days, (["b", "b", None], ["a", ""], ["b", "B"])):
        names_df = create_literal_df(spark, [(name,) for name in names], "name string")
        keys.register_names(warehouse, "keys", names_df, "key", day)
    expected = [
        ("b", 1, days[0]),
        ("", 2, days[1]),
        ("a", 3, days[1]),
        ("B", 4, days[2]),
    ]
    assert_same_rows(warehouse.read("keys"), expected)
