"""Normalize rows from many tables to one format, so each check runs as a single job across all.

A *record* has a ``record_id``, a target ``entity`` (table), an ``entered_at`` timestamp and
``members``: a map from field name to string value, or null if the record cannot be parsed. Checks
run on *cells*, one per record and declared field. The schema is embedded in the query plan as a
single literal, so the plan does not grow with the schema.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    from_json,
    isnotnull,
    length,
    lit,
    map_contains_key,
    rtrim,
    when,
)

from starloom.functions.conditions import first_matching_label
from starloom.functions.payloads import parse_json_object
from starloom.operators.constraints.declaration import Field, FieldType, Schema, Table
from starloom.operators.joins import alias_columns, union_all

LINEAGE_COLUMNS = ("record_id", "entered_at")

_DECLARATION_TYPE = """map<string, array<struct<
    name: string, kind: string, max_length: int, primary_key: boolean, required: boolean,
    `unique`: boolean, `default`: string, defaults_to_today: boolean, at_least: bigint,
    at_most_today: boolean, parent: string>>>"""

_ENTRY_DATE_SQL = "string(date(entered_at))"


def read_feed(feed_df: DataFrame) -> DataFrame:
    """Parse a feed into records, expecting each ``payload`` to be a flat JSON object.

    Parsing costs far more than reading, so a feed with few partitions is first repartitioned
    across all cores.
    """
    parallelism = feed_df.sparkSession.sparkContext.defaultParallelism
    if feed_df.rdd.getNumPartitions() < parallelism // 2:
        feed_df = feed_df.repartition(parallelism, "record_id")
    return _with_column_computed_once(
        feed_df, "members", parse_json_object(col("payload"))
    )


def read_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Convert typed tables to records, so they get the same defaults and checks as a feed.

    If the :data:`LINEAGE_COLUMNS` are missing, ``record_id`` defaults to null and ``entered_at``
    to the current time.
    """

    def to_records(entity: str, df: DataFrame) -> DataFrame:
        map_entries = (
            f"'{name}', string(`{name}`)"
            for name in df.columns
            if name not in LINEAGE_COLUMNS
        )
        return df.selectExpr(
            "record_id" if "record_id" in df.columns else "bigint(NULL) AS record_id",
            (
                "entered_at"
                if "entered_at" in df.columns
                else "localtimestamp() AS entered_at"
            ),
            f"'{entity}' AS entity",
            f"map({', '.join(map_entries)}) AS members",
        )

    return union_all([to_records(entity, df) for entity, df in tables.items()])


def explode_to_cells(
    records_df: DataFrame, schema: Schema, *passthrough_cols: str
) -> DataFrame:
    """Explode records into one row per record and declared field.

    The output has ``record_id``, ``entity`` and ``passthrough_cols``, followed by:

    * ``field`` and ``kind``: the declared name and type.
    * ``text``: the value without trailing spaces, or the default if it was ``omitted``.
    * ``fault``: ``type``, ``not_null`` or ``condition`` if the value itself violates a constraint.
    * ``role``: ``primary_key`` or ``unique`` if the value must be unique.
    * ``parent``: the table that a foreign key references.
    * ``key``: the normalized value used for comparison, if the cell has a role or a parent.

    A record with null ``members`` or an undeclared entity produces a single cell with the fault
    ``unreadable`` and a null field.
    """
    fields_by_table = {
        table.name: [
            asdict(field) | {"kind": field.kind.name} for field in table.fields
        ]
        for table in schema
    }
    fields = from_json(lit(json.dumps(fields_by_table)), _DECLARATION_TYPE)[
        col("entity")
    ]
    df = records_df.withColumn(
        "declared", explode_outer(when(isnotnull("members"), fields))
    )

    field = col("declared")
    text = col("text")
    value = col("value")
    default = when(field["defaults_to_today"], F.expr(_ENTRY_DATE_SQL)).otherwise(
        field["default"]
    )
    df = _with_column_computed_once(
        df, "text", _text_or_default(field["name"], default)
    )
    df = _with_column_computed_once(df, "value", _normalize_value(field, text))

    role = first_matching_label(
        {name: field[name] for name in ("primary_key", "unique")}
    )
    cell_cols = {
        "field": field["name"],
        "kind": field["kind"],
        "text": text,
        "omitted": _is_omitted(field["name"]),
        "fault": _classify_violation(field, text, value),
        "role": role,
        "parent": field["parent"],
        "key": when(role.isNotNull() | field["parent"].isNotNull(), value),
    }
    return df.select(
        "record_id", "entity", *passthrough_cols, *alias_columns(cell_cols)
    )


def to_typed_table(records_df: DataFrame, table: Table) -> DataFrame:
    """Apply defaults and declared types to a table's parsed records; failed casts become null."""

    def to_typed_column(field: Field) -> Column:
        default = (
            F.expr(_ENTRY_DATE_SQL) if field.defaults_to_today else lit(field.default)
        )
        return (
            _text_or_default(lit(field.name), default)
            .try_cast(field.kind.spark_type)
            .alias(field.name)
        )

    parsed_df = records_df.filter((col("entity") == table.name) & isnotnull("members"))
    return parsed_df.select(*map(to_typed_column, table.fields), *LINEAGE_COLUMNS)


def _is_omitted(field_name: Column) -> Column:
    return ~map_contains_key("members", field_name)


def _text_or_default(field_name: Column, default: Column) -> Column:
    return when(_is_omitted(field_name), default).otherwise(
        rtrim(col("members")[field_name])
    )


def _normalize_value(field: Column, text: Column) -> Column:
    """Return the canonical string form of ``text``, or null if it is invalid for the field's type."""
    within_max_length = length(text) <= field["max_length"]
    normalized = when(
        field["kind"] == FieldType.TEXT.name, when(within_max_length, text)
    )
    for field_type in FieldType:
        if field_type.pattern:
            canonical = text.try_cast(field_type.spark_type).cast("string")
            well_formed = text.rlike(rf"\A{field_type.pattern}\z")
            normalized = normalized.when(
                field["kind"] == field_type.name, when(well_formed, canonical)
            )
    return normalized


def _classify_violation(field: Column, text: Column, value: Column) -> Column:
    is_below_min = field["at_least"].isNotNull() & (
        value.try_cast("decimal(23,4)") < field["at_least"]
    )
    is_after_entry_date = field["at_most_today"] & (value > F.expr(_ENTRY_DATE_SQL))
    return (
        when(field.isNull(), "unreadable")
        .when(text.isNull(), when(field["required"] | field["primary_key"], "not_null"))
        .when(value.isNull(), "type")
        .when(is_below_min | is_after_entry_date, "condition")
    )


def _with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a generator, so predicate pushdown can't duplicate its costly expression."""
    return df.select("*", explode(array(expr)).alias(name))
