"""Test schema enforcement on read and the shared scratch directory."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from starloom.concurrency import run_concurrently
from starloom.errors import SchemaMismatch, StarloomError
from starloom.sources.files import HadoopFolder
from starloom.sources.namespaces import register_parquet_views, temporary_namespace
from starloom.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from starloom.sources.tables import SourceTables, create_literal_df
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["id AS code_id", "'a' AS list_name"], "code_name is missing"),
        (
            ["int(id) AS code_id", "'a' AS list_name", "'b' AS code_name"],
            "code_id is int",
        ),
    ],
)
def test_missing_column_or_wrong_type_raises_schema_mismatch(
    spark, tmp_path, columns, complaint
):
    spark.range(1).selectExpr(*columns).write.parquet(
        str(tmp_path / "code_lists.parquet")
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        SourceTables.from_folder(spark, str(tmp_path)).read("code_lists")
    with temporary_namespace(spark) as namespace, pytest.raises(
        SchemaMismatch, match=complaint
    ):
        register_parquet_views(spark, str(tmp_path), ["code_lists"], namespace)
        SourceTables.from_namespace(spark, namespace).read("code_lists")


def test_temporary_namespace_is_dropped_without_deleting_source(spark, awkward_dir):
    with temporary_namespace(spark) as namespace:
        register_parquet_views(spark, awkward_dir, ["order_lines"], namespace)
        view_df = SourceTables.from_namespace(spark, namespace).read("order_lines")
    assert not spark.catalog.databaseExists(namespace)
    assert_same_rows(
        view_df, SourceTables.from_folder(spark, awkward_dir).read("order_lines")
    )


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_reads_non_parquet_formats(spark, sample_dir, tmp_path, file_format):
    lines = SourceTables.from_folder(spark, sample_dir).read("order_lines")
    lines.write.save(
        str(tmp_path / f"order_lines.{file_format}"), file_format, header="true"
    )
    source = SourceTables.from_folder(spark, str(tmp_path), file_format, header="true")
    assert_same_rows(source.read("order_lines"), lines)


def test_literal_df_uses_declared_schema(spark):
    rows = [(1, Decimal("1.5"), date(2013, 1, 1)), (None, None, None)]
    df = create_literal_df(spark, rows, "a tinyint, b decimal(19,4), c date")
    assert df.dtypes == [("a", "tinyint"), ("b", "decimal(19,4)"), ("c", "date")]
    assert_same_rows(df, rows)
    with pytest.raises(ValueError):
        create_literal_df(spark, [(1, 2)], "a int")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(5).selectExpr("rand() AS drawn"))
    assert all(get_checkpoint_dir(spark) in path for path in materialized.inputFiles())
    assert_same_rows(materialized, materialized.select("*"))


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        folder = HadoopFolder(spark, scoped_df.inputFiles()[0].rpartition("/")[0])
        assert folder.names()
    assert not folder.names() and unscoped_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StarloomError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///work"
    context.master = "local[2]"
    assert (
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
        == tempfile.gettempdir()
    )


def test_concurrent_steps_all_finish_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
