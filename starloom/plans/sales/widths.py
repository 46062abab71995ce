"""Enforce the mart's declared column widths and report the rows excluded as a result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from starloom.errors import EmptyExtract, IntegrityError
from starloom.functions.conditions import any_of, first_matching_label
from starloom.functions.text import stored_length
from starloom.operators.joins import lookup, union_all
from starloom.plans.sales.extracts import MEMBER_STAGES, SALESPERSON_STAGE, Stage
from starloom.plans.sales.orders import BUSINESS_NAMES, ORDER_STAGE
from starloom.plans.sales.star import CITY, DIMENSIONS, FACTS, SALESPERSON, get_stage
from starloom.sources.warehouse import TableProvider, Warehouse


def write_width_checked_stage(
    warehouse: Warehouse, stage: Stage, df: DataFrame, day: date
) -> None:
    """Stage the snapshot rows that fit their column widths and quarantine the rest untruncated.

    ``column_name`` identifies a quarantined row's first overlong column. Raises
    :class:`EmptyExtract` only if the extract has no rows at all, valid or quarantined.
    """
    sized_columns = [name for name in df.columns if name in stage.widths]
    violation = first_matching_label(
        {c: stored_length(c) > stage.widths[c] for c in sized_columns}
    )
    outputs = {
        stage.table: df.filter(violation.isNull()),
        stage.quarantine: df.withColumn("column_name", violation).dropna(
            subset="column_name"
        ),
    }
    with warehouse.load() as load:
        results = [
            load.replace_partitions(*item, "snapshot_date", [day])
            for item in outputs.items()
        ]
        if not any(result.folders for result in results):
            raise EmptyExtract(stage.table)


def require_dimension_widths(warehouse: Warehouse) -> None:
    """Raise :class:`IntegrityError` if a current dimension row exceeds a declared column width."""
    violations = []
    for dimension in DIMENSIONS:
        widths, prefix = get_stage(dimension).widths, (
            "delivery_" if dimension is CITY else ""
        )
        too_long = any_of(
            stored_length(name) > widths[prefix + name] for name in dimension.columns
        )
        invalid_rows = warehouse.read_active(dimension.table).filter(too_long)
        violations.append(invalid_rows.select(lit(dimension.table).alias("table")))
    if table := union_all(violations).agg(F.min("table")).first()[0]:
        raise IntegrityError(f"{table} holds text beyond its declared width")


def width_outcomes(mart: TableProvider) -> DataFrame:
    """Return the status of each staged row and order line after a width-checked initial load.

    A line with no fact row is ``no_member`` if only quarantined rows prevented it from loading,
    and ``rejected`` if the line itself is invalid.
    """
    outcomes = []
    for stage in MEMBER_STAGES:
        for table, status in (
            (stage.table, "accepted"),
            (stage.quarantine, "too_long"),
        ):
            df = mart.read(table)
            outcomes.append(
                _select_outcome(df, stage.member_kind, df.columns[1], f"'{status}'")
            )

    logons = mart.read(SALESPERSON_STAGE.quarantine).selectExpr(
        "logon_name", "true AS held_back"
    )
    failed = mart.read(ORDER_STAGE).dropna(subset=["order_line_id", "reason"])
    has_nulls = any_of(
        map(isnull, (*BUSINESS_NAMES, "total_before_tax", "total_after_tax"))
    )
    is_invalid = has_nulls | (isnull(SALESPERSON.key) & isnull("held_back"))
    failed = lookup(failed, logons.distinct(), ["logon_name"]).withColumn(
        "faulty", is_invalid
    )
    outcomes.append(
        _select_outcome(
            failed, "line", "order_line_id", "if(faulty, 'rejected', 'no_member')"
        )
    )
    outcomes.append(
        _select_outcome(mart.read(FACTS), "line", "order_line_id", "'loaded'")
    )
    return union_all(outcomes)


def _select_outcome(
    df: DataFrame, kind: str, id_column: str, status_expr: str
) -> DataFrame:
    column_expr = "column_name" if "column_name" in df.columns else "string(NULL)"
    exprs = (
        f"'{kind}' AS row_kind",
        f"{id_column} AS row_id",
        f"{status_expr} AS status",
    )
    return df.selectExpr(*exprs, f"{column_expr} AS column_name")
