"""Expose a directory of source tables as views in a catalog namespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from starloom.sources.files import HadoopFolder
from starloom.sources.scratch import new_scratch_path


def register_parquet_views(
    spark: SparkSession, source_dir: str, tables: Iterable[str], namespace: str
) -> None:
    """Create a read-only view in the namespace for each Parquet table."""
    location = HadoopFolder(spark, source_dir).qualified().replace("`", "``")
    for table in tables:
        table_ref = f"parquet.`{location}/{table}.parquet`"
        spark.sql(f"CREATE VIEW {namespace}.{table} AS SELECT * FROM {table_ref}")


@contextmanager
def temporary_namespace(spark: SparkSession) -> Iterator[str]:
    """Create an empty namespace that is dropped when the ``with`` block exits."""
    namespace = f"source_{uuid4().hex}"
    location = new_scratch_path(spark, "namespace")
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION :location", {"location": location}
    )
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
