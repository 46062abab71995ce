"""Validation, load and reporting queries for the fleet feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import checks
from starloom.operators.constraints.records import (
    LINEAGE_COLUMNS,
    explode_to_cells,
    read_feed,
    read_tables,
)
from starloom.plans.fleet import load, lookups, reports
from starloom.plans.fleet.schema import FLEET
from starloom.plans.staff.schema import STAFF
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse
from starloom.streaming.replay import cut


def fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sixteen fleet tables and return each record's status: loaded or a rejection reason."""
    warehouse = load.load_fleet_from_path(
        spark, data_dir, new_scratch_path(spark, "fleet")
    )
    return load.record_statuses(warehouse)


def fleet_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in two batches and return the record statuses, which match a single full load."""
    warehouse = Warehouse.temporary(spark)
    for batch_df in cut(_feed(spark, data_dir), "record_id", 2):
        load.load_new_records(batch_df, warehouse)
    return load.record_statuses(warehouse)


def fleet_draw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, generating ids where omitted, and return each record's id and status."""
    warehouse = load.load_fleet_from_path(
        spark, data_dir, new_scratch_path(spark, "fleet"), draw_ids=True
    )
    statuses_df = load.record_statuses(warehouse).join(
        warehouse.read(load.RECORD_IDS), "record_id"
    )
    return statuses_df.select("record_id", "entity", "row_id", "id_drawn", "status")


def fleet_pilot_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pilot's phones, address, accounts and equipment from tables clustered for lookups."""
    warehouse = load.load_fleet_from_path(
        spark, data_dir, new_scratch_path(spark, "fleet")
    )
    lookups.cluster_for_lookups(warehouse)
    return reports.pilot_directory(warehouse)


def audit_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each declared constraint."""
    return load.audit_feed(_feed(spark, data_dir), Warehouse.temporary(spark))


def validated_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each insert batch atomically and return its status."""
    return load.write_valid_batches(_feed(spark, data_dir), Warehouse.temporary(spark))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each field that has a default. Defaults apply only to omitted fields."""
    return checks.defaulted_fields(_parse_cells(spark, data_dir), FLEET)


def typed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid accounts, with strings cast to numeric, money and date types."""
    return (
        load.validate_feed(_feed(spark, data_dir), "account")
        .read("account")
        .drop(*LINEAGE_COLUMNS)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required fields that are null."""
    return checks.find_not_null_violations(_parse_cells(spark, data_dir, "not_null"))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that don't match their declared type and records that can't be parsed."""
    return checks.find_type_violations(_parse_cells(spark, data_dir), FLEET)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a null or duplicate primary key."""
    keys_df = _parse_cells(spark, data_dir).filter("role = 'primary_key'")
    return checks.find_primary_key_violations(checks.materialize_cells(keys_df))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with duplicate values in a unique field."""
    values_df = _parse_cells(spark, data_dir, "unique").filter("role = 'unique'")
    return checks.find_unique_violations(checks.materialize_cells(values_df))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching record in the parent entity."""
    keys_df = _parse_cells(spark, data_dir).filter(
        "role = 'primary_key' OR parent IS NOT NULL"
    )
    return checks.find_foreign_key_violations(
        checks.materialize_cells(keys_df)
    ).selectExpr(
        "record_id",
        "entity",
        "field",
        "parent AS parent_entity",
        "bigint(key) AS missing_id",
    )


def check_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleet records and employees that violate a check constraint."""
    employees_df = SourceTables.from_folder(spark, data_dir).read("employees")
    candidates_df = employees_df.filter(STAFF["employee"].has_low_number())
    staff_df = read_tables(
        {"employee": candidates_df.selectExpr("*", "employee_id AS record_id")}
    )
    cells_df = _parse_cells(spark, data_dir, "condition").union(
        explode_to_cells(staff_df, STAFF)
    )
    return checks.find_check_violations(cells_df).withColumnRenamed(
        "record_id", "source_id"
    )


def fleet_equipment_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid equipment record with its stations, type, model, manufacturer and pilot."""
    return reports.equipment_register(
        load.validate_feed(_feed(spark, data_dir), "equipment")
    )


def fleet_station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's equipment count with its capacity."""
    return reports.station_occupancy(
        load.validate_feed(_feed(spark, data_dir), "equipment", "technician")
    )


def fleet_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repairs by equipment model and component manufacturer."""
    return reports.repair_summary(load.validate_feed(_feed(spark, data_dir), "repair"))


def fleet_pilot_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective date ranges of each pilot's addresses. The current one has no end date."""
    return reports.pilot_address_history(
        load.validate_feed(_feed(spark, data_dir), "pilot_address")
    )


def fleet_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its group (accounts connected by shared pilots) and group balance."""
    return reports.account_groups(
        load.validate_feed(_feed(spark, data_dir), "pilot_account")
    )


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables.from_folder(spark, data_dir).read("fleet_records")


def _parse_cells(
    spark: SparkSession, data_dir: str, rule: str | None = None
) -> DataFrame:
    """Parse the feed into cells. If a rule is given, parse only the entities that declare it."""
    feed_df = _feed(spark, data_dir)
    if rule:
        feed_df = feed_df.filter(feed_df.entity.isin(FLEET.names_with(rule)))
    return explode_to_cells(read_feed(feed_df), FLEET)
