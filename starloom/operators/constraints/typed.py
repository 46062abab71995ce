"""Constraint checks that run directly on the columns of already typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from starloom.operators.constraints.checks import violations
from starloom.operators.constraints.declaration import Field, FieldType, Schema
from starloom.operators.joins import union_all


def find_first_violation(
    tables: Mapping[str, DataFrame],
    schema: Schema,
    extra_keys_df: DataFrame | None = None,
) -> Row | None:
    """Return the ``record_id``, ``entity``, ``field`` and ``rule`` of one violation, or ``None``.

    ``extra_keys_df`` holds key cells from additional rows to include in the uniqueness and foreign
    key checks. Valid tables need only one aggregation: every key value, whether defined or
    referenced, must occur exactly once in its primary key or unique column.
    """
    cell_dfs = [
        _unpivot_to_cells(df, name, schema[name].fields) for name, df in tables.items()
    ]
    cells_df = union_all(
        [*cell_dfs, *([] if extra_keys_df is None else [extra_keys_df])]
    )
    cells_df = cells_df.filter("coalesce(fault, key) IS NOT NULL")
    key_counts_df = cells_df.groupBy(*_key_target_columns(), "key", "fault").agg(
        count("role").alias("holders")
    )
    if key_counts_df.filter("fault IS NOT NULL OR holders != 1").isEmpty():
        return None
    return (
        violations(cells_df)
        .agg(F.min(struct("record_id", "entity", "field", "rule")))
        .first()[0]
    )


def find_matching_key_cells(
    cells_df: DataFrame, tables: Mapping[str, DataFrame], schema: Schema
) -> DataFrame:
    """Return the key cells of stored rows that match a key defined or referenced in ``cells_df``.

    Only key columns are read, and integer keys are filtered to the range of the requested values.
    """
    lookup_keys_df = cells_df.filter("key IS NOT NULL").select(
        *_key_target_columns(), "key"
    )
    numeric_key = col("key").try_cast("bigint")
    key_ranges = (
        lookup_keys_df.groupBy("target", "target_field")
        .agg(F.min(numeric_key), F.max(numeric_key))
        .collect()
    )

    candidate_dfs = [cells_df.limit(0)]
    for entity, field_name, min_key, max_key in key_ranges:
        fields = schema[entity].fields
        field = next(
            f for f in fields if (f.name == field_name if field_name else f.primary_key)
        )
        df = tables[entity]
        if field.kind in (FieldType.ID, FieldType.INT):
            df = df.filter(col(field.name).between(min_key, max_key))
        candidate_dfs.append(_unpivot_to_cells(df, entity, [field]))
    stored_keys_df = union_all(candidate_dfs).select("*", *_key_target_columns())
    return stored_keys_df.join(
        lookup_keys_df.distinct(), lookup_keys_df.columns, "left_semi"
    ).select(cells_df.columns)


def _key_target_columns() -> list[Column]:
    """Return the table and column a cell's key is checked against; "" means the primary key."""
    return [
        coalesce("parent", "entity").alias("target"),
        expr("if(role = 'unique', field, '') AS target_field"),
    ]


def _unpivot_to_cells(df: DataFrame, entity: str, fields: Sequence[Field]) -> DataFrame:
    stack_args = ", ".join(map(_cell_sql, fields))
    stack_expr = (
        f"stack({len(fields)}, {stack_args}) AS (field, fault, role, parent, key)"
    )
    return df.selectExpr("record_id", f"'{entity}' AS entity", stack_expr)


def _cell_sql(field: Field) -> str:
    """Build the SQL expressions for a field's name, fault, role, parent and key."""
    quoted_col = f"`{field.name}`"
    role = "primary_key" if field.primary_key else "unique" if field.unique else None
    checks = [
        (field.max_length, f"length(rtrim({quoted_col})) > {field.max_length}", "type"),
        (field.required or field.primary_key, f"{quoted_col} IS NULL", "not_null"),
        (field.at_least is not None, f"{quoted_col} < {field.at_least}", "condition"),
        (field.at_most_today, f"{quoted_col} > date(entered_at)", "condition"),
    ]
    violation_exprs = [
        f"if({predicate}, '{rule}', NULL)"
        for enabled, predicate, rule in checks
        if enabled
    ]
    violation_sql = (
        f"coalesce({', '.join([*violation_exprs, _sql_string_literal(None)])})"
    )
    key_sql = (
        f"string({quoted_col})" if role or field.parent else _sql_string_literal(None)
    )
    return ", ".join(
        [
            _sql_string_literal(field.name),
            violation_sql,
            _sql_string_literal(role),
            _sql_string_literal(field.parent),
            key_sql,
        ]
    )


def _sql_string_literal(value: str | None) -> str:
    return f"'{value}'" if value else "string(NULL)"
