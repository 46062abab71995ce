"""Jobs that validate the raw fleet feed and load the valid records."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from starloom.concurrency import map_concurrently, run_concurrently
from starloom.errors import IntegrityError, StarloomError
from starloom.operators.constraints import checks
from starloom.operators.constraints.admission import (
    DUPLICATE,
    FOREIGN_KEY,
    LOADED,
    RecordValidation,
)
from starloom.operators.constraints.declaration import Table
from starloom.operators.constraints.identity import extract_id, with_generated_ids
from starloom.operators.constraints.records import explode_to_cells, read_feed
from starloom.operators.constraints.typed import find_first_violation
from starloom.operators.joins import union_all
from starloom.plans.fleet.schema import FLEET
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import LoadTransaction, Warehouse, StagedWrite

QUARANTINE = "fleet_quarantine"
RECORD_IDS = "fleet_record_ids"
AUDIT_REPORT = "fleet_audit"
VALID_BATCHES = "sound_batches"
REJECTED_BATCHES = "refused_batches"

_LAST_RECORD_MARKER = "fleet.last_record"
_GENERATED_IDS_MARKER = "fleet.draws_ids"

_Writer = Callable[[str, DataFrame], StagedWrite]


def validate_feed(feed_df: DataFrame, *tables: str) -> RecordValidation:
    """Validate the named tables without loading them. Only they and their ancestors are parsed."""
    schema = FLEET.needed_for(tables)
    records_df = read_feed(feed_df.filter(col("entity").isin(schema.names)))
    return RecordValidation(records_df.drop("payload"), schema)


def load_fleet_from_path(
    spark: SparkSession, source_path: str, target_path: str, draw_ids: bool = False
) -> Warehouse:
    """Run :func:`load_fleet` from the feed at ``source_path`` into a warehouse at ``target_path``."""
    warehouse = Warehouse(spark, target_path)
    load_fleet(
        SourceTables.from_folder(spark, source_path).read("fleet_records"),
        warehouse,
        draw_ids,
    )
    return warehouse


def load_fleet(
    feed_df: DataFrame, warehouse: Warehouse, draw_ids: bool = False
) -> None:
    """Run a full load of the feed, overwriting the sixteen typed tables and the quarantine.

    The tables are written in dependency order, read back and validated against every constraint,
    then published atomically. The load is therefore idempotent and safe to restart.

    A record with no id is rejected, unless ``draw_ids`` is set to assign it the next available one.
    In that case every record's id is also stored, with a flag for whether it was generated.
    """
    with scratch_scope(warehouse.spark), warehouse.load() as transaction:
        records_df = read_feed(feed_df)
        validation = RecordValidation(
            with_generated_ids(records_df, FLEET) if draw_ids else records_df, FLEET
        )
        _write(transaction, validation, transaction.replace, transaction.replace)
        if draw_ids:
            row_id = when(col("entity").isin(FLEET.names), extract_id()).alias("row_id")
            transaction.replace(
                RECORD_IDS, validation.verdicts.select("record_id", row_id, "id_drawn")
            )
        transaction.marks[_GENERATED_IDS_MARKER] = "yes" if draw_ids else ""
        transaction.marks[_LAST_RECORD_MARKER] = _max_record_id(feed_df)


def load_new_records(feed_df: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally load records past the high-water mark, with the same result as a full load.

    Only the keys of existing rows are read, and only those relevant to the new records are used.
    Records quarantined for duplicate or foreign key violations are retried, since a missing parent
    may have arrived.
    """
    high_water_mark = warehouse.mark(_LAST_RECORD_MARKER)
    if not high_water_mark:
        load_fleet(feed_df, warehouse)
        return
    if warehouse.mark(_GENERATED_IDS_MARKER):
        raise StarloomError("drawn ids depend on the whole feed; load all of it again")

    new_df = feed_df.filter(col("record_id") > int(high_water_mark))
    with scratch_scope(warehouse.spark), warehouse.load() as transaction:
        candidates_df = new_df.unionByName(
            warehouse.read_active(QUARANTINE).drop("status")
        )
        tables = dict(
            zip(
                FLEET.names,
                map_concurrently(warehouse.spark, warehouse.read, FLEET.names),
            )
        )
        _write(
            transaction,
            RecordValidation(read_feed(candidates_df), FLEET, tables),
            transaction.append,
            transaction.replace_active,
        )
        transaction.marks[_LAST_RECORD_MARKER] = (
            _max_record_id(new_df) or high_water_mark
        )


def require_no_violations(
    tables: Mapping[str, DataFrame], existing_keys_df: DataFrame | None = None
) -> None:
    """Raise if typed fleet rows violate a constraint, on their own or against existing keys."""
    if violation := find_first_violation(tables, FLEET, existing_keys_df):
        raise IntegrityError(
            f"{violation.entity}.{violation.field} breaks its {violation.rule} rule"
            f" in record {violation.record_id}"
        )


def record_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each record's load status, read from the fleet tables and the quarantine."""
    loaded_dfs = [
        warehouse.read(name).selectExpr(
            "record_id", f"'{name}' AS entity", f"'{LOADED}' AS status"
        )
        for name in FLEET.names
    ]
    return union_all(
        [
            *loaded_dfs,
            warehouse.read(QUARANTINE).select("record_id", "entity", "status"),
        ]
    )


def audit_feed(feed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the violations of every declared constraint, then store and return the report."""
    cells_df = checks.materialize_cells(explode_to_cells(read_feed(feed_df), FLEET))
    return warehouse.store(AUDIT_REPORT, checks.audit(cells_df, FLEET))


def write_valid_batches(feed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each insert batch to the target if all its records are valid; otherwise quarantine it.

    Records are validated against the whole feed, so rejecting one batch does not affect the others.
    Returns one row per batch, with the number of its records found in the target after the write.
    """
    cells_df = checks.materialize_cells(
        explode_to_cells(read_feed(feed_df), FLEET, "batch_id")
    )
    invalid_records_df = (
        checks.violations(cells_df).select("batch_id", "record_id").distinct()
    )
    rejected_batches_df = materialize(_count_per_batch(invalid_records_df, "bad_count"))
    with warehouse.load() as transaction:
        transaction.replace_all(
            {
                VALID_BATCHES: feed_df.join(
                    rejected_batches_df, "batch_id", "left_anti"
                ),
                REJECTED_BATCHES: feed_df.join(
                    rejected_batches_df, "batch_id", "left_semi"
                ),
            }
        )
    return (
        _count_per_batch(feed_df, "record_count")
        .join(rejected_batches_df, "batch_id", "left")
        .withColumn("status", when(isnull("bad_count"), "written").otherwise("refused"))
        .join(
            _count_per_batch(warehouse.read(VALID_BATCHES), "stored_count"),
            "batch_id",
            "left",
        )
        .fillna(0)
    )


def _write(
    transaction: LoadTransaction,
    validation: RecordValidation,
    write_valid: _Writer,
    write_retryable: _Writer,
) -> None:
    """Write and verify the valid rows in dependency order, writing the quarantine concurrently."""
    spark = transaction.warehouse.spark

    def write_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, write_valid(table.name, validation.read(table.name)).rows

    def write_tables() -> None:
        written_tables = {}
        for dependency_level in FLEET.generations():
            written_tables.update(
                map_concurrently(spark, write_table, dependency_level)
            )
        require_no_violations(written_tables, validation.stored_keys)

    def write_quarantine() -> None:
        rejected_df = validation.refused().drop("id_drawn")
        is_retryable = col("status").isin(DUPLICATE, FOREIGN_KEY)
        write_retryable(QUARANTINE, rejected_df.filter(is_retryable))
        transaction.archive(QUARANTINE, rejected_df.filter(~is_retryable))

    run_concurrently(spark, write_tables, write_quarantine)


def _max_record_id(feed_df: DataFrame) -> str:
    """Return the maximum record id as a string, or an empty string if there are no records."""
    return feed_df.agg(F.max("record_id").cast("string")).first()[0] or ""


def _count_per_batch(records_df: DataFrame, output_col: str) -> DataFrame:
    return records_df.groupBy("batch_id").agg(count("*").alias(output_col))
