"""Helpers for running this package's NumPy code in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starloom.llm.arrays import iter_batch_slices
from starloom.sources.files import HadoopFolder
from starloom.sources.scratch import get_application_folder

_ARCHIVE_NAME = "starloom-for-workers.zip"
_shipped_application_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it need not be installed there."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_application_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, source in _iter_source_files(
                resources.files("starloom"), "starloom"
            ):
                archive.writestr(path, source)
        folder = get_application_folder(spark)
        HadoopFolder(spark, folder).create(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
        _shipped_application_ids.add(spark.sparkContext.applicationId)


def apply_in_batches(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``kernel`` to a text or array column as an Arrow UDF, a few megabytes at a time.

    Spark sizes batches by row count, which is a poor predictor of memory usage for text.
    """

    def apply(batch: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [kernel(batch[row_slice]) for row_slice in iter_batch_slices(batch)]
        )

    ship_library(spark)
    return arrow_udf(apply, return_type)(column)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
