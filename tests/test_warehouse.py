"""Tests for atomic warehouse commits and table storage layouts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit

from starloom.errors import ConcurrentLoad, LoadStopped, SchemaMismatch, StarloomError
from starloom.operators import layout
from starloom.queries import storage
from starloom.sources.tables import create_literal_df
from starloom.sources.warehouse import Warehouse
from tests.building import line, write_source_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "day int, note string")


def read_rows_per_file(warehouse: Warehouse, table: str) -> list[list[dict]]:
    (folder,) = warehouse.folders(table)
    paths = sorted(Path(folder).glob("*.parquet"))
    return [pq.ParquetFile(path).read().to_pylist() for path in paths]


def test_load_commits_tables_and_marks_atomically(spark, warehouse, rows):
    reader = Warehouse(spark, warehouse.root)
    with warehouse.load() as load:
        load.replace_all({"a": rows((1, "x")), "b": rows((2, "y"))})
        load.marks["run"] = "7"
        assert not reader.has("a") and reader.mark("run") is None
    assert_same_rows(reader.read("a").union(reader.read("b")), [(1, "x"), (2, "y")])
    assert reader.mark("run") == "7"


def test_failed_load_leaves_warehouse_unchanged(warehouse, rows):
    warehouse.store("a", rows((1, "old")))
    with pytest.raises(RuntimeError), warehouse.load() as load:
        load.replace("a", rows((1, "new")))
        load.marks["run"] = "1"
        raise RuntimeError("the check failed")
    assert_same_rows(warehouse.read("a"), [(1, "old")])
    assert warehouse.mark("run") is None


def test_stopped_load_is_not_committed(spark, warehouse, rows):
    stoppable_warehouse = Warehouse(
        spark, warehouse.root, should_stop=lambda tables: "b" in tables
    )
    stoppable_warehouse.store("a", rows((1, "x")))
    with pytest.raises(LoadStopped):
        stoppable_warehouse.store("b", rows((1, "x")))
    assert warehouse.has("a") and not warehouse.has("b")


def test_reads_have_snapshot_isolation(warehouse, rows):
    snapshot_df = warehouse.store("a", rows((1, "old")))
    warehouse.store("a", snapshot_df.withColumn("note", lit("new")))
    assert_same_rows(snapshot_df, [(1, "old")])
    assert_same_rows(warehouse.read("a"), [(1, "new")])


def test_superseded_folders_are_listed_as_unused_but_not_deleted(warehouse, rows):
    warehouse.store("a", rows((1, "old")))
    superseded_folders = warehouse.folders("a")
    warehouse.store("a", rows((1, "new"), (2, "new")), partition_by="day")
    assert warehouse.unused_folders("a") == superseded_folders
    assert Path(superseded_folders[0]).exists()


def test_read_missing_table_raises_unless_fallback_schema_given(warehouse):
    with pytest.raises(StarloomError, match="no table"):
        warehouse.read("a")
    assert warehouse.read("a", if_absent="day int").dtypes == [("day", "int")]


def test_append_matches_columns_by_name(warehouse, rows):
    warehouse.store("a", rows((1, "x")))
    with warehouse.load() as load:
        assert (
            load.append("a", rows((2, "y"), (2, "y")).select("note", "day")).row_count
            == 2
        )
    assert_same_rows(warehouse.read("a"), [(1, "x"), (2, "y"), (2, "y")])


@pytest.mark.parametrize(
    "columns", [["day"], ["*", "1 AS more"], ["string(day) AS day", "note"]]
)
def test_append_rejects_schema_mismatch(warehouse, rows, columns):
    warehouse.store("a", rows((1, "x")))
    with pytest.raises(SchemaMismatch), warehouse.load() as load:
        load.append("a", rows((2, "y")).selectExpr(*columns))


def test_replace_partitions_rejects_partitioning_change(warehouse, rows):
    warehouse.store("a", rows((1, "x")))
    with pytest.raises(
        SchemaMismatch, match="partitioned by"
    ), warehouse.load() as load:
        load.replace_partitions("a", rows((1, "y")), "day")


def test_first_commit_wins_for_concurrent_loads_of_same_table(spark, warehouse, rows):
    concurrent_writer = Warehouse(spark, warehouse.root)
    with pytest.raises(ConcurrentLoad), warehouse.load() as load:
        load.replace("a", rows((1, "slow")))
        concurrent_writer.store("a", rows((1, "quick")))
    with warehouse.load() as load:
        load.append("a", rows((2, "later")))
        concurrent_writer.store("b", rows((1, "unrelated")))
    assert_same_rows(concurrent_writer.read("a"), [(1, "quick"), (2, "later")])
    assert warehouse.has("b")


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    warehouse, rows
):
    warehouse.store("a", rows((1, "old"), (2, "old"), (12, "old")), partition_by="day")
    unchanged_folders = [
        folder for folder in warehouse.folders("a") if folder.endswith("day=12")
    ]
    with warehouse.load() as load:
        load.replace_partitions(
            "a", rows((1, "new"), (4, "new")), "day", also_empty=[2]
        )
    assert_same_rows(warehouse.read("a"), [(1, "new"), (4, "new"), (12, "old")])
    assert set(unchanged_folders) < set(warehouse.folders("a"))


def test_compaction_writes_one_file_per_small_partition(warehouse, rows):
    for note in "xyz":
        with warehouse.load() as load:
            load.append("a", rows((1, note), (2, note)), "day")
    uncompacted_df = warehouse.read("a")
    layout.compact(warehouse, "a")
    assert (
        len(uncompacted_df.inputFiles()),
        len(warehouse.read("a").inputFiles()),
    ) == (6, 2)
    assert_same_rows(warehouse.read("a"), uncompacted_df)


def test_merge_upserts_idempotently(warehouse, rows):
    layout.merge_into(warehouse, "a", rows((1, "x"), (2, "y")), ["day"])
    for _ in range(2):
        layout.merge_into(warehouse, "a", rows((2, None), (3, "z")), ["day"])
        assert_same_rows(warehouse.read("a"), [(1, "x"), (2, None), (3, "z")])


def test_merge_task_failure_leaves_table_readable(spark, warehouse, rows):
    layout.merge_into(warehouse, "a", rows((1, "x")), ["day"])
    bad_df = spark.range(9).selectExpr(
        "int(id) AS day", "if(id = 8, raise_error('no'), 'y') note"
    )
    with pytest.raises(PySparkException):
        layout.merge_into(warehouse, "a", bad_df, ["day"])
    assert_same_rows(warehouse.read("a"), [(1, "x")])


def test_clustered_files_are_balanced_and_prunable_despite_skew(
    spark, warehouse, many_partitions
):
    lines_df = spark.range(8000).selectExpr(
        "id", "if(id % 2 = 0, 500, id % 1000) AS item"
    )
    stored_df = layout.write_clustered(
        warehouse, "lines", lines_df, ["item"], spread=col("id")
    )
    assert_same_rows(stored_df, lines_df)
    file_items = [
        [row["item"] for row in file] for file in read_rows_per_file(warehouse, "lines")
    ]
    assert len(file_items) == 8 and max(map(len, file_items)) < 1500
    assert sum(min(items) <= 77 <= max(items) for items in file_items) == 1


def test_clustering_distributes_duplicate_rows_across_files(
    spark, tmp_path, many_partitions
):
    lines = [line(number, number) for number in range(100)] + [line(0, 0)] * 3900
    files = storage.write_clustered(
        spark, write_source_tables(tmp_path, order_lines=lines)
    ).inputFiles()
    row_counts = [spark.read.parquet(path).count() for path in files]
    assert sum(row_counts) == len(lines) and max(row_counts) < 800


def test_write_sorted_orders_rows_across_files(spark, warehouse, many_partitions):
    layout.write_sorted(warehouse, "sorted", spark.range(500), [desc("id")], "place")
    rows_per_file = read_rows_per_file(warehouse, "sorted")
    assert len(rows_per_file) > 1
    assert sum(rows_per_file, []) == [
        {"id": 500 - pos, "place": pos} for pos in range(1, 501)
    ]
