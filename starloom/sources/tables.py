"""Read tables from files, a catalog namespace or literal values, enforcing a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.concurrency import map_concurrently
from starloom.errors import SchemaMismatch
from starloom.functions.dates import date_literal
from starloom.sources.schemas import SCHEMAS

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(
    actual_schema: StructType, expected_schema: StructType, table: str
) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        # Ignore the _ntz suffix: a session setting controls which timestamp type is inferred.
        if expected.removesuffix("_ntz") != actual.removesuffix("_ntz"):
            mismatches.append(f"{field.name} is {actual}, declared {expected}")
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema, failing on mismatches that Spark would read as nulls."""
    expected_schema = to_struct_type(schema)
    reader = (
        spark.read.format(file_format).option("mode", "FAILFAST").options(**options)
    )
    if file_format in _SELF_DESCRIBING_FORMATS:
        require_columns(reader.load(path).schema, expected_schema, path)
    return reader.schema(expected_schema).load(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a schema.

    Uses Arrow so that the optimiser knows its size and no Python worker is started.
    """
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class SourceTables:
    """Per-run reader for the source tables. Each table is opened and validated once."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)
        self._snapshot_dates: dict[str, list[date]] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        source_dir: str,
        file_format: str = "parquet",
        **options: str,
    ) -> SourceTables:
        """Read tables from ``<source_dir>/<table>.<format>``, each a file or a directory."""

        def open_table(table: str) -> DataFrame:
            path = f"{source_dir}/{table}.{file_format}"
            return scan_table(spark, path, SCHEMAS[table], file_format, **options)

        return cls(spark, open_table)

    @classmethod
    def from_namespace(cls, spark: SparkSession, namespace: str) -> SourceTables:
        """Read tables or views named ``<namespace>.<table>`` from any of the session's catalogs."""

        def open_table(table: str) -> DataFrame:
            qualified_name = f"{namespace}.{table}"
            expected_schema = to_struct_type(SCHEMAS[table])
            df = spark.table(qualified_name)
            require_columns(df.schema, expected_schema, qualified_name)
            return df.to(expected_schema)

        return cls(spark, open_table)

    def with_table(self, table: str, df: DataFrame) -> SourceTables:
        """Return a copy of this source with one table overridden by ``df``, e.g. a micro-batch."""
        return SourceTables(
            self.spark, lambda name: df if name == table else self.read(name)
        )

    def read(self, table: str) -> DataFrame:
        """Return all raw rows of a source table."""
        return self._open_table(table)

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Open several tables concurrently."""
        return map_concurrently(self.spark, self.read, tables)

    def snapshot_dates(self, table: str) -> list[date]:
        """Collect a table's distinct snapshot dates in ascending order (at most one per day)."""
        if table not in self._snapshot_dates:
            date_rows = self.read(table).select("snapshot_date").distinct().collect()
            self._snapshot_dates[table] = sorted(row.snapshot_date for row in date_rows)
        return self._snapshot_dates[table]

    def latest_date(self, table: str) -> date | None:
        """Return the latest snapshot date, or ``None`` if the table is empty."""
        return max(self.snapshot_dates(table), default=None)

    def snapshot(self, table: str, snapshot_date: date | None = None) -> DataFrame:
        """Return a table's snapshot for the given date, defaulting to the latest."""
        return filter_by_snapshot_date(
            self.read(table), snapshot_date or self.latest_date(table)
        )


def filter_by_snapshot_date(df: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Filter to one snapshot, using a date literal to allow predicate pushdown."""
    return df.where(col("snapshot_date") == date_literal(snapshot_date))
