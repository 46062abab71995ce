"""Scratch storage under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StarloomError
from starloom.sources.files import HadoopFolder

_application_folders: dict[tuple[str, str], str] = {}
_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise StarloomError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the active :func:`scratch_scope` or the application."""
    return (
        f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the ``with`` block when it exits.

    DataFrames materialised inside the block must not be used afterwards.
    """
    with HadoopFolder(
        spark, get_application_folder(spark)
    ).subfolder_for_block() as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows
    downstream column pruning and gives the optimiser accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = HadoopFolder(
                spark, checkpoint_dir
            ).subfolder_until_exit()
        return _application_folders[cache_key]
