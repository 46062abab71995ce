"""Test each fleet constraint by injecting a violation. All records are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from starloom.errors import IntegrityError, LoadStopped, StarloomError
from starloom.operators.constraints import checks
from starloom.operators.constraints.admission import RecordValidation
from starloom.operators.constraints.records import (
    LINEAGE_COLUMNS,
    explode_to_cells,
    read_feed,
    read_tables,
    to_typed_table,
)
from starloom.plans.fleet import load
from starloom.plans.fleet.lookups import cluster_for_lookups, lookup_rows
from starloom.plans.fleet.schema import FLEET
from starloom.plans.staff.schema import STAFF
from starloom.sources.tables import create_literal_df
from starloom.sources.warehouse import Warehouse
from tests.building import make_fleet_records, make_source_df
from tests.comparing import assert_same_rows

# One valid record per table, using maximum-length strings and boundary values.
# A field name ending in "?" is optional or has a default.
VALID_PAYLOADS = {
    "station": {"name": "s" * 50, "max_capacity": "0"},
    "organisation": {"name": "o" * 75},
    "equipment_type": {"name": "t" * 50},
    "manufacturer": {"name": "m" * 75},
    "repair_description": {"description": "d" * 100},
    "account": {"number": "n" * 15, "balance?": "-5", "open_date?": "2013-02-01"},
    "address": {
        "street?": "s" * 50,
        "city?": "c" * 50,
        "province?": "p" * 50,
        "postal?": "z" * 6,
    },
    "pilot": {"first_name": "f" * 50, "last_name": "l" * 50, "certificate": "c" * 75}
    | {"sin": "s" * 9, "birth_date": "2013-02-01", "organisation_id?": "1"},
    "model": {"name": "m" * 75, "manufacturer_id?": "1"},
    "technician": {"first_name": "f" * 50, "last_name": "l" * 50, "sin": "s" * 9}
    | {"hourly_rate?": "19", "station_id": "1"},
    "component": {
        "name": "c" * 50,
        "manufacturer_id": "1",
        "serial_number": "2147483647",
    },
    "equipment": {"home_station_id": "1", "current_station_id": "1", "pilot_id?": "1"}
    | {"equipment_type_id?": "1", "marking?": "m" * 75, "model_id?": "1"}
    | {"serial_number": "s" * 50, "manufactured_at?": "2012-02-29 23:59:59"},
    "phone": {"pilot_id": "1", "number": "n" * 10, "type?": "t" * 50},
    "pilot_account": {"pilot_id": "1", "account_id": "1", "start_date": "2030-01-01"},
    "pilot_address": {"pilot_id": "1", "address_id": "1", "start_date": "2030-01-01"},
    "repair": {"technician_id": "1", "equipment_id": "1"}
    | {"repair_description_id": "1", "component_id": "1"},
}
UNIQUE_FIELD_BY_ENTITY = {
    "station": "name",
    "account": "number",
    "phone": "number",
    "pilot": "sin",
}
UNIQUE_FIELD_BY_ENTITY |= {
    "technician": "sin",
    "equipment": "serial_number",
    "component": "serial_number",
}


def make_valid_record(entity: str, **overrides) -> tuple[str, dict]:
    values = {name.rstrip("?"): value for name, value in VALID_PAYLOADS[entity].items()}
    return entity, {"id": "1"} | values | overrides


ALL_ENTITY_RECORDS = [make_valid_record(entity) for entity in VALID_PAYLOADS]


@pytest.fixture
def feed(spark):
    return lambda *records: make_source_df(
        spark, "fleet_records", make_fleet_records(*records)
    )


@pytest.fixture
def violations(feed):
    def find_violations(*records) -> set[tuple]:
        cells = checks.materialize_cells(
            explode_to_cells(read_feed(feed(*records)), FLEET)
        )
        return set(
            map(
                tuple,
                checks.violations(cells).select("entity", "field", "rule").collect(),
            )
        )

    return find_violations


def test_schema_declares_all_constraints():
    rule_counts = Counter(
        rule for table in FLEET for field in table.fields for rule in field.rules
    )
    key_rule_counts = {"primary_key": 16, "unique": 7, "foreign_key": 18}
    assert rule_counts == key_rule_counts | {"type": 66, "not_null": 39, "condition": 4}


def test_boundary_values_are_valid(violations):
    assert violations(*ALL_ENTITY_RECORDS) == set()


def test_extra_character_violates_every_type_constraint(violations):
    invalid_records = [
        (e, {name: f"{value}x" for name, value in row.items()})
        for e, row in ALL_ENTITY_RECORDS
    ]
    assert violations(*invalid_records) == {
        (e, name, "type") for e, row in ALL_ENTITY_RECORDS for name in row
    }


def test_empty_payloads_fail_only_on_required_fields(violations):
    null_violations = {
        (e, name, "not_null")
        for e in VALID_PAYLOADS
        for name in VALID_PAYLOADS[e]
        if "?" not in name
    }
    pk_violations = {(entity, "id", "primary_key") for entity in VALID_PAYLOADS}
    assert (
        violations(*((entity, {}) for entity in VALID_PAYLOADS))
        == null_violations | pk_violations
    )


def test_duplicates_violate_only_primary_and_unique_keys(violations):
    unique_violations = {
        (entity, name, "unique") for entity, name in UNIQUE_FIELD_BY_ENTITY.items()
    }
    pk_violations = {(entity, "id", "primary_key") for entity in VALID_PAYLOADS}
    assert (
        violations(
            *ALL_ENTITY_RECORDS,
            *(make_valid_record(entity, id="001") for entity in VALID_PAYLOADS),
        )
        == unique_violations | pk_violations
    )


def test_changed_parent_ids_violate_only_foreign_keys(violations):
    fk_violations = {
        (e, name, "foreign_key")
        for e, row in ALL_ENTITY_RECORDS
        for name in row
        if "_id" in name
    }
    assert (
        violations(*(make_valid_record(entity, id="2") for entity in VALID_PAYLOADS))
        == fk_violations
    )


def test_out_of_range_values_violate_check_constraints(violations):
    out_of_range = {
        ("station", "max_capacity"): "-1",
        ("technician", "hourly_rate"): "18.9999",
        ("pilot", "birth_date"): "2013-02-02",
        ("account", "open_date"): "2013-02-02",
    }
    records = [
        make_valid_record(entity, **{name: value})
        for (entity, name), value in out_of_range.items()
    ]
    assert violations(make_valid_record("organisation"), *records) == {
        (*entity_field, "condition") for entity_field in out_of_range
    }


def test_defaults_fill_omitted_fields_but_not_nulls(feed):
    records = [("account", {"id": "07", "number": "A  "}), ("address", {"city": None})]
    records_df = read_feed(feed(*records))
    accounts_df, addresses_df = (
        to_typed_table(records_df, FLEET[name]) for name in ("account", "address")
    )
    assert_same_rows(
        accounts_df.drop(*LINEAGE_COLUMNS), [(7, "A", Decimal(0), date(2013, 2, 1))]
    )
    assert_same_rows(addresses_df.select("city", "province"), [(None, "Ontario")])


def test_typed_table_uses_defaults_for_missing_columns(spark):
    employees_df = create_literal_df(
        spark, [(1, None)], "employee_id bigint, file_folder string"
    )
    for input_df, expected_folder in (
        (employees_df, None),
        (employees_df.drop("file_folder"), "ToBeCreated"),
    ):
        typed_df = to_typed_table(
            read_tables({"employee": input_df}), STAFF["employee"]
        )
        assert typed_df.first().file_folder == expected_folder


def test_rejections_cascade_through_self_referencing_table(spark):
    employees = [(1, 1, 99), (2, 2, 1), (3, 3, 2), (4, 4, 3), (5, 5, 6), (6, 6, 5)]
    employees_df = create_literal_df(
        spark, employees, "record_id bigint, employee_id bigint, manager_id bigint"
    )
    valid_df = RecordValidation(read_tables({"employee": employees_df}), STAFF).read(
        "employee"
    )
    assert_same_rows(valid_df.select("employee_id"), [(5,), (6,)])


def test_load_cascades_rejections_and_recovers_from_interruption(
    spark, feed, warehouse
):
    other_records = [
        record for record in reversed(ALL_ENTITY_RECORDS) if record[0] != "organisation"
    ]
    feed_df = feed(
        *other_records,
        make_valid_record("organisation", name=None),
        make_valid_record("station"),
        ("pilot", "{"),
    )
    with pytest.raises(LoadStopped):
        load.load_fleet(feed_df, Warehouse(spark, warehouse.root, lambda tables: True))
    assert not warehouse.has("station")

    load.load_fleet(feed_df, warehouse)
    orphaned_entities = (
        "pilot",
        "equipment",
        "phone",
        "pilot_account",
        "pilot_address",
        "repair",
    )
    direct_rejects = [
        ("organisation", "not_null"),
        ("station", "duplicate"),
        ("pilot", "unreadable"),
    ]
    quarantine_df = warehouse.read(load.QUARANTINE)
    expected = direct_rejects + [
        (entity, "foreign_key") for entity in orphaned_entities
    ]
    assert_same_rows(quarantine_df.select("entity", "status"), expected)
    assert_same_rows(
        quarantine_df.select(feed_df.columns),
        feed_df.join(quarantine_df, "record_id", "semi"),
    )
    assert warehouse.read("technician").first().hourly_rate == Decimal(19)
    assert load.record_statuses(warehouse).count() == feed_df.count()


def test_incremental_load_resolves_orphans_and_is_idempotent(feed, warehouse):
    initial_records = [
        make_valid_record("component"),
        make_valid_record("station"),
        ("pilot", None),
    ]
    load.load_new_records(feed(*initial_records), warehouse)
    station_folders = warehouse.folders("station")
    for _ in range(2):
        load.load_new_records(
            feed(
                *initial_records,
                make_valid_record("manufacturer"),
                make_valid_record("station"),
            ),
            warehouse,
        )
    statuses = dict(
        load.record_statuses(warehouse).select("record_id", "status").collect()
    )
    assert statuses == {
        1: "loaded",
        2: "loaded",
        3: "unreadable",
        4: "loaded",
        5: "duplicate",
    }
    assert load.record_statuses(warehouse).count() == 5
    assert warehouse.folders("station")[:1] == station_folders


def test_no_records_are_skipped_after_empty_first_load(feed, warehouse):
    load.load_new_records(feed(), warehouse)
    feed_df = feed(make_valid_record("station"), make_valid_record("manufacturer"))
    load.load_new_records(
        feed_df.withColumn("record_id", feed_df.record_id - 2), warehouse
    )
    assert_same_rows(load.record_statuses(warehouse).select("record_id"), [(-1,), (0,)])


def test_validation_uses_only_stored_keys_matching_new_records(feed):
    stations = [
        make_valid_record("station", id=str(n), name=f"S{n}") for n in range(1, 50)
    ]
    records_df = read_feed(
        feed(
            *stations,
            make_valid_record("technician"),
            make_valid_record("station", id="70", name="S7"),
        )
    )
    stored_tables = {
        t.name: to_typed_table(records_df.filter("record_id < 50"), t) for t in FLEET
    }
    validation = RecordValidation(
        records_df.filter("record_id >= 50"), FLEET, stored_tables
    )
    assert_same_rows(
        validation.stored_keys.select("field", "key"), [("id", "1"), ("name", "S7")]
    )
    assert_same_rows(
        validation.refused().select("record_id", "status"), [(51, "duplicate")]
    )


def test_generated_ids_start_after_max_supplied_id(feed, warehouse):
    base_payload = {"name": "N"}
    cases = [
        (("manufacturer", base_payload), (8, True, "loaded")),
        (("manufacturer", {"id": "7"}), (7, False, "not_null")),
        (("manufacturer", {}), (9, True, "not_null")),
        (("manufacturer", base_payload | {"id": None}), (None, False, "not_null")),
        (("manufacturer", base_payload | {"id": "99x"}), (None, False, "type")),
        (
            ("model", base_payload | {"id": "-4", "manufacturer_id": "9"}),
            (-4, False, "foreign_key"),
        ),
        (("model", base_payload | {"manufacturer_id": "8"}), (1, True, "loaded")),
        (("address", {"id": str(2**63 - 1)}), (2**63 - 1, False, "loaded")),
        (("address", {}), (None, True, "type")),
        (("hangar", {"id": "1"}), (None, False, "unreadable")),
    ]
    feed_df = feed(*(record for record, _ in cases))
    load.load_fleet(feed_df, warehouse, draw_ids=True)
    actual_df = warehouse.read(load.RECORD_IDS).join(
        load.record_statuses(warehouse), "record_id"
    )
    assert_same_rows(
        actual_df.drop("entity"),
        [(n, *expected) for n, (_, expected) in enumerate(cases, 1)],
    )
    with pytest.raises(StarloomError, match="whole feed"):
        load.load_new_records(feed_df, warehouse)


def test_clustering_colocates_pilot_rows_in_one_file(spark, warehouse, many_partitions):
    warehouse.store(
        "phone", spark.range(4000).selectExpr("id", "id % 1000 AS pilot_id")
    )
    cluster_for_lookups(warehouse, {"phone": "pilot_id"})
    file_names = (
        lookup_rows(warehouse, "phone", "pilot_id", 0)
        .selectExpr("input_file_name()")
        .collect()
    )
    assert (len(file_names), len(set(file_names))) == (4, 1)
    assert len(warehouse.read("phone").inputFiles()) == 8


def test_constraints_are_enforced_on_typed_rows(feed):
    for rule, records in {
        "type": [make_valid_record("station", name="s" * 51)],
        "not_null": [make_valid_record("station", name=None)],
        "condition": [make_valid_record("station", max_capacity="-1")],
        "unique": [make_valid_record("station"), make_valid_record("station", id="2")],
        "primary_key": [
            make_valid_record("station"),
            make_valid_record("station", name="other"),
        ],
    }.items():
        stations_df = to_typed_table(read_feed(feed(*records)), FLEET["station"])
        with pytest.raises(IntegrityError, match=f"breaks its {rule} rule"):
            load.require_no_violations({"station": stations_df})


def test_foreign_key_violation_in_output_table_raises(feed):
    phones_df = to_typed_table(
        read_feed(feed(make_valid_record("phone"))), FLEET["phone"]
    )
    with pytest.raises(IntegrityError, match="phone.pilot_id breaks its foreign_key"):
        load.require_no_violations({"phone": phones_df})


def test_batch_is_accepted_or_rejected_atomically(feed, warehouse):
    feed_df = feed(
        make_valid_record("manufacturer"),
        ("station", None),
        make_valid_record("model"),
        make_valid_record("address"),
    )
    batched_df = feed_df.withColumn(
        "batch_id", ((feed_df.record_id + 1) / 2).cast("bigint")
    )
    batch_results = load.write_valid_batches(batched_df, warehouse)
    assert_same_rows(batch_results, [(1, 2, 1, "refused", 0), (2, 2, 0, "written", 2)])
    assert_same_rows(
        warehouse.read(load.VALID_BATCHES).select("record_id"), [(3,), (4,)]
    )
    assert_same_rows(
        warehouse.read(load.REJECTED_BATCHES).select("record_id"), [(1,), (2,)]
    )
