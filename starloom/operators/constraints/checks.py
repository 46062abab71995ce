"""Constraint checks that find violating records from their cells.

The checks are independent: a record that violates one constraint still counts as a duplicate or a
parent for the others. A value that does not match its type violates only the type constraint.
Cross-record checks read their input twice, so pass them the output of :func:`materialize_cells`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from starloom.functions.conditions import any_of, first_matching_label
from starloom.operators.constraints.declaration import FieldType, Schema
from starloom.operators.joins import lookup, union_all
from starloom.sources.scratch import materialize
from starloom.sources.tables import create_literal_df

# Selects one cell per record: its primary key, or the only cell of an unreadable record.
ONE_PER_RECORD = "role = 'primary_key' OR fault = 'unreadable'"

# Labels that the audit uses to report records that belong to no table.
_READABLE_RULE = {"entity": "all", "rule": "readable", "field": "payload"}


def materialize_cells(cells: DataFrame) -> DataFrame:
    """Materialize only what the cross-record checks need: violations and keys."""
    relevant_cells = cells.filter("coalesce(fault, key) IS NOT NULL")
    return materialize(relevant_cells.drop("kind", "text", "omitted"))


def find_type_violations(cells: DataFrame, schema: Schema) -> DataFrame:
    """Find values that are ``too_long`` or ``invalid``, plus one row per unreadable record."""
    is_unknown_entity = ~col("entity").isin(schema.names)
    problem_conditions = {
        "unknown": is_unknown_entity,
        "unreadable": isnull("field"),
        "too_long": col("kind") == FieldType.TEXT.name,
    }
    return cells.filter("fault IN ('unreadable', 'type')").select(
        "record_id",
        "entity",
        coalesce("field", when(is_unknown_entity, "entity").otherwise("payload")).alias(
            "field"
        ),
        first_matching_label(problem_conditions, otherwise="invalid").alias("problem"),
        col("text").alias("field_value"),
    )


def defaulted_fields(cells: DataFrame, schema: Schema) -> DataFrame:
    """Return the effective value of each field with a default, and whether it was omitted."""
    default_fields = [
        (table.name, f.name) for table in schema for f in table.fields if f.has_default
    ]
    has_default = any_of(
        (col("entity") == table) & (col("field") == name)
        for table, name in default_fields
    )
    # The first filter is pushed down to the scan, so records of other entities are never parsed.
    default_cells = cells.filter(
        col("entity").isin([table for table, _ in default_fields])
    ).filter(has_default)
    return default_cells.selectExpr(
        "record_id", "entity", "field", "text AS field_value", "omitted AS was_omitted"
    )


def find_not_null_violations(cells: DataFrame) -> DataFrame:
    """Find null required fields, with the ``cause``. Primary keys are checked separately."""
    null_cells = cells.filter("fault = 'not_null' AND NOT role <=> 'primary_key'")
    cause = when(col("omitted"), "omitted").otherwise("explicit")
    return null_cells.select("record_id", "entity", "field", cause.alias("cause"))


def find_check_violations(cells: DataFrame) -> DataFrame:
    """Find numbers below their minimum and dates in the future."""
    text = col("text")
    is_date = col("kind") == FieldType.DATE.name
    return cells.filter("fault = 'condition'").select(
        "entity",
        "record_id",
        "field",
        when(~is_date, text.try_cast(FieldType.MONEY.spark_type)).alias("number_value"),
        when(is_date, text.try_cast("date")).alias("date_value"),
    )


def find_record_level_violations(cells: DataFrame) -> DataFrame:
    """Find records that are invalid in isolation, with the most severe violation as ``status``."""
    severity_order = ("unreadable", "type", "not_null", "condition")
    status = first_matching_label(
        {name: bool_or(col("fault") == name) for name in severity_order}
    )
    invalid_cells = cells.filter("fault IS NOT NULL")
    return invalid_cells.groupBy("entity", "record_id").agg(status.alias("status"))


def find_duplicate_values(cells: DataFrame) -> DataFrame:
    """Find cells that violate uniqueness, with their count (``sharers``) and ``first_record``.

    Counts are aggregated and joined back, so a very frequent value does not skew a partition.
    """
    key_columns = ["entity", "field", "key"]
    constrained_cells = cells.filter("role IS NOT NULL AND key IS NOT NULL")
    counts = constrained_cells.groupBy(key_columns).agg(
        count("*").alias("sharers"), F.min("record_id").alias("first_record")
    )
    return lookup(constrained_cells, counts.filter("sharers > 1"), key_columns, "inner")


def find_primary_key_violations(cells: DataFrame) -> DataFrame:
    """Find records with a ``null`` or ``repeated`` primary key, including the first occurrence."""
    primary_keys = cells.filter("role = 'primary_key'")
    duplicates = find_duplicate_values(primary_keys).selectExpr(
        "record_id",
        "entity",
        "bigint(key) AS row_id",
        "'repeated' AS problem",
        "sharers",
    )
    null_keys = primary_keys.filter("fault = 'not_null'")
    return union_all(
        [duplicates, null_keys.selectExpr("record_id", "entity", "'null' AS problem")]
    )


def find_unique_violations(cells: DataFrame) -> DataFrame:
    """Find records with a duplicate value in a unique field, including the first occurrence."""
    duplicates = find_duplicate_values(cells.filter("role = 'unique'"))
    return duplicates.selectExpr(
        "record_id", "entity", "field", "key AS field_value", "sharers"
    )


def find_foreign_key_violations(cells: DataFrame) -> DataFrame:
    """Find foreign key cells with no matching primary key in ``cells``."""
    primary_keys = (
        cells.filter("role = 'primary_key'")
        .selectExpr("entity AS parent", "key")
        .distinct()
    )
    foreign_keys = cells.filter("parent IS NOT NULL AND key IS NOT NULL")
    return lookup(foreign_keys, primary_keys, ["parent", "key"], "left_anti")


def violations(cells: DataFrame) -> DataFrame:
    """Return one row per cell and violated ``rule``. Unreadable records get the entity ``all``."""
    is_null_key = "fault = 'not_null' AND role = 'primary_key'"
    invalid_cells = cells.filter("fault != 'unreadable'")
    unreadable = cells.filter("fault = 'unreadable'")
    return union_all(
        [
            invalid_cells.selectExpr("*", f"if({is_null_key}, role, fault) AS rule"),
            find_duplicate_values(cells).selectExpr(*cells.columns, "role AS rule"),
            find_foreign_key_violations(cells).selectExpr("*", "'foreign_key' AS rule"),
            unreadable.withColumns(
                {name: lit(value) for name, value in _READABLE_RULE.items()}
            ),
        ]
    )


def audit(cells: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per declared rule, with counts of records ``checked`` and ``violations``."""
    declared_rules = [
        (t.name, rule, f.name) for t in schema for f in t.fields for rule in f.rules
    ]
    rules = create_literal_df(
        cells.sparkSession,
        [*declared_rules, tuple(_READABLE_RULE.values())],
        "entity string, rule string, field string",
    )
    audit_entities = array(
        lit(_READABLE_RULE["entity"]), when(isnotnull("field"), col("entity"))
    )
    records = cells.filter(ONE_PER_RECORD).select(
        explode(audit_entities).alias("entity")
    )
    record_counts = records.groupBy("entity").agg(count("*").alias("checked"))
    violation_counts = (
        violations(cells).groupBy(rules.columns).agg(count("*").alias("violations"))
    )
    return (
        rules.join(record_counts, "entity", "left")
        .join(violation_counts, rules.columns, "left")
        .fillna(0)
    )
