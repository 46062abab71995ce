"""A directory of Parquet tables with atomic commits, following the write-audit-publish pattern.

Overwriting a Parquet table in place loses data if the job fails midway. Instead, a load writes
plain Parquet to new directories, ``<table>/load_id=<id>[/<column>=<value>]``, and commits by adding
a small versioned manifest that lists each table's current directories. Readers only see the
directories in the latest manifest. A manifest also stores *marks*: progress markers, such as a run
date or a streaming batch ID, that are committed atomically with the data they describe.

Files are never deleted, and only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from threading import RLock
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starloom.concurrency import map_concurrently
from starloom.errors import ConcurrentLoad, LoadStopped, SchemaMismatch, StarloomError
from starloom.sources.files import HadoopFolder
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import create_literal_df, require_columns

_LOAD_ID_COLUMN = "load_id"
_ARCHIVED_PREFIX = f"{_LOAD_ID_COLUMN}=archived-"


class TableProvider(Protocol):
    """Interface for reading tables by name, whether or not they are persisted."""

    def read(self, table: str) -> DataFrame:
        """Return all rows of the table."""


class Warehouse:
    """The published tables under one root directory.

    ``should_stop`` is called before each load is published, with the names of the tables about to
    change. Returning ``True`` aborts the job with :class:`LoadStopped`, for example when a
    maintenance window closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        should_stop: Callable[[Collection[str]], bool] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._should_stop = should_stop
        self._manifests = HadoopFolder(spark, f"{root}/_manifests")
        self._lock = RLock()
        self._version = 0
        self._manifest: dict = {"tables": {}, "marks": {}}
        self._listeners: list[Callable[[Collection[str]], None]] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in this application's scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def has(self, table: str) -> bool:
        """Return whether the table has been published."""
        return table in self._latest()["tables"]

    def schema(self, table: str) -> StructType:
        """Return the schema of a published table."""
        if not self.has(table):
            raise StarloomError(f"{self.root} has no table {table}")
        return StructType.fromJson(self._entry(table)["schema"])

    def read(self, table: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read the current version of a table; later loads don't affect the returned DataFrame.

        A missing table raises, or yields an empty DataFrame with the ``if_absent`` schema if given.
        """
        return self._read(table, if_absent, lambda folder: True)

    def read_partitions(
        self,
        table: str,
        values: Iterable[object],
        if_absent: StructType | str | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but list and read only the given partitions."""
        partition_values = set(map(str, values))
        return self._read(
            table, if_absent, lambda folder: partition_value(folder) in partition_values
        )

    def read_active(self, table: str) -> DataFrame:
        """Like :meth:`read`, but exclude rows written by :meth:`LoadTransaction.archive`."""
        return self._read(table, None, lambda folder: not is_archived(folder))

    def folders(self, table: str) -> list[str]:
        """Return the table's current Parquet directories, for external readers."""
        return [
            f"{self.root}/{table}/{folder}" for folder in self._entry(table)["folders"]
        ]

    def unused_folders(self, table: str) -> list[str]:
        """List superseded or failed load directories for a retention job to delete between runs."""
        table_path = f"{self.root}/{table}"
        in_use = {folder.split("/")[0] for folder in self._entry(table)["folders"]}
        unused = [
            name
            for name in HadoopFolder(self.spark, table_path).names()
            if name not in in_use
        ]
        return [
            f"{table_path}/{name}"
            for name in unused
            if name.startswith(f"{_LOAD_ID_COLUMN}=")
        ]

    def partition_column(self, table: str) -> str | None:
        """Return the partition column of a published table, if any."""
        return self._entry(table).get("partition_by")

    def partitions(self, table: str) -> list[str]:
        """Return the partition values of a partitioned table as sorted strings."""
        return sorted({partition_value(folder) for folder in self.folders(table)})

    def mark(self, name: str) -> str | None:
        """Return the latest published value of a progress marker."""
        return self._latest()["marks"].get(name)

    def after_publishing(self, listener: Callable[[Collection[str]], None]) -> None:
        """Call ``listener`` with the changed table names after each load this instance publishes."""
        self._listeners.append(listener)

    @contextmanager
    def load(self) -> Iterator[LoadTransaction]:
        """Open a transaction and publish its writes atomically if the ``with`` block succeeds.

        Nothing is published if another load has changed a target table since the transaction began.
        """
        txn = LoadTransaction(self)
        base_tables = self._latest()["tables"]
        yield txn
        tables = sorted({staged.table for staged in txn.writes})
        if self._should_stop and self._should_stop(tables):
            raise LoadStopped(f"stopped before publishing {', '.join(tables)}")
        self._publish(txn, base_tables)
        for listener in self._listeners:
            listener(tables)

    def store(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table in its own transaction and read it back."""
        with self.load() as txn:
            staged = txn.replace(table, df, partition_by)
        return staged.rows

    def _read(
        self,
        table: str,
        if_absent: StructType | str | None,
        folder_filter: Callable[[str], bool],
    ) -> DataFrame:
        if if_absent is not None and not self.has(table):
            return create_literal_df(self.spark, [], if_absent)
        folders = list(filter(folder_filter, self._entry(table)["folders"]))
        return _read_folders(
            self.spark, f"{self.root}/{table}", folders, self.schema(table)
        )

    def _entry(self, table: str) -> dict:
        return self._latest()["tables"].get(table, {"folders": []})

    def _latest(self) -> dict:
        with self._lock:
            if self._version == 0 or self._manifests.holds(
                _manifest_name(self._version + 1)
            ):
                manifest_names = [
                    name for name in self._manifests.names() if name.endswith(".json")
                ]
                if manifest_names:
                    self._manifest = json.loads(
                        self._manifests.read_text(manifest_names[-1])
                    )
                    self._version = int(manifest_names[-1].removesuffix(".json"))
            return self._manifest

    def _publish(self, txn: LoadTransaction, base_tables: dict) -> None:
        with self._lock:
            latest = self._latest()
            tables = dict(latest["tables"])
            for staged in txn.writes:
                if latest["tables"].get(staged.table) != base_tables.get(staged.table):
                    raise ConcurrentLoad(f"{staged.table} was changed by another load")
                existing_folders = tables.get(staged.table, {"folders": []})["folders"]
                tables[staged.table] = {
                    "schema": staged.schema.jsonValue(),
                    "partition_by": staged.partition_by,
                    "folders": [
                        *filter(staged.keeps, existing_folders),
                        *staged.folders,
                    ],
                }
            manifest = {"tables": tables, "marks": latest["marks"] | txn.marks}
            version = self._version + 1
            if not self._manifests.create(
                _manifest_name(version), json.dumps(manifest).encode()
            ):
                raise ConcurrentLoad(f"{self.root} was changed by another application")
            self._manifest, self._version = manifest, version


@dataclass
class StagedWrite:
    """Data written by a transaction, which can be validated before it is published."""

    warehouse: Warehouse
    table: str
    schema: StructType
    partition_by: str | None
    folders: list[str]
    # Predicate selecting which of the table's existing directories to retain.
    keeps: Callable[[str], bool] = lambda folder: False

    @cached_property
    def rows(self) -> DataFrame:
        """The newly written rows, read back from the staged files."""
        table_path = f"{self.warehouse.root}/{self.table}"
        return _read_folders(
            self.warehouse.spark, table_path, self.folders, self.schema
        )

    @property
    def partitions(self) -> list[str]:
        """The partition values of the newly written rows, as sorted strings."""
        return sorted(map(partition_value, self.folders))

    @cached_property
    def row_count(self) -> int:
        """The number of rows written, taken from the Parquet footers."""
        return self.rows.count()


class LoadTransaction:
    """Writes and progress markers that are published atomically. May be shared across threads.

    Partition columns must have a date or integer type.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.writes: list[StagedWrite] = []
        self.marks: dict[str, str] = {}

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> StagedWrite:
        """Overwrite the entire table with ``df``."""
        return self._write(table, df, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.warehouse.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> StagedWrite:
        """Append rows to the table, matching columns by name."""
        staged = self._write(
            table, self._like_stored(table, df, partition_by), partition_by
        )
        staged.keeps = lambda folder: True
        return staged

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        also_empty: Iterable[object] = (),
    ) -> StagedWrite:
        """Overwrite only the partitions present in ``df`` or listed in ``also_empty``."""
        staged = self.append(table, df, partition_by)
        replaced_partitions = {*staged.partitions, *map(str, also_empty)}
        staged.keeps = lambda folder: partition_value(folder) not in replaced_partitions
        return staged

    def archive(self, table: str, df: DataFrame) -> StagedWrite:
        """Append immutable, archived rows to an unpartitioned table."""
        staged = self._write(
            table, self._like_stored(table, df, None), None, _ARCHIVED_PREFIX
        )
        staged.keeps = lambda folder: True
        return staged

    def replace_active(self, table: str, df: DataFrame) -> StagedWrite:
        """Overwrite the table's active rows, preserving the archived ones."""
        staged = self.append(table, df)
        staged.keeps = is_archived
        return staged

    def _like_stored(
        self, table: str, df: DataFrame, partition_by: str | None
    ) -> DataFrame:
        if not self.warehouse.has(table):
            return df
        if (
            target_partition_by := self.warehouse.partition_column(table)
        ) != partition_by:
            raise SchemaMismatch(
                f"{table} is partitioned by {target_partition_by}, not {partition_by}"
            )
        target_schema = self.warehouse.schema(table)
        require_columns(df.schema, target_schema, f"rows for {table}")
        require_columns(target_schema, df.schema, table)
        return df.select(target_schema.names)

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        prefix: str = f"{_LOAD_ID_COLUMN}=",
    ) -> StagedWrite:
        folder = f"{prefix}{uuid4().hex}"
        path = f"{self.warehouse.root}/{table}/{folder}"
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        folders = [folder]
        if partition_by:
            names = HadoopFolder(self.warehouse.spark, path).names()
            folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(f"{partition_by}=")
            ]
        staged = StagedWrite(self.warehouse, table, df.schema, partition_by, folders)
        self.writes.append(staged)
        return staged


def partition_value(folder: str) -> str:
    """Extract the partition value from a partition directory path, as a string."""
    return folder.rpartition("=")[2]


def is_archived(folder: str) -> bool:
    """Return whether the directory was written by :meth:`LoadTransaction.archive`."""
    return folder.rpartition("/")[2].startswith(_ARCHIVED_PREFIX)


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _read_folders(
    spark: SparkSession, table_path: str, folders: list[str], schema: StructType
) -> DataFrame:
    if not folders:
        return create_literal_df(spark, [], schema)
    read_schema = StructType([*schema, StructField(_LOAD_ID_COLUMN, StringType())])
    paths = [f"{table_path}/{folder}" for folder in folders]
    reader = spark.read.schema(read_schema).option("basePath", table_path)
    return reader.parquet(*paths).select(schema.names)
