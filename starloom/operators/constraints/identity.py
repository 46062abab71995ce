"""Id generation for records that omit their id, like an auto-increment column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    map_concat,
    map_contains_key,
    rtrim,
    when,
)

from starloom.operators.constraints.declaration import FieldType, Schema
from starloom.operators.joins import lookup
from starloom.operators.windows import with_window_measures, sum_before
from starloom.sources.scratch import materialize


def with_generated_ids(
    records: DataFrame, schema: Schema, id_field: str = "id"
) -> DataFrame:
    """Generate ``id_field`` for readable records that omit it, flagging them in ``id_drawn``.

    Ids continue from each entity's maximum supplied id in ``record_id`` order, so they are
    deterministic for a given feed. An explicit null is not replaced, and an id that overflows
    64 bits is left for the type check to reject.
    """
    is_missing_id = col("entity").isin(schema.names) & ~map_contains_key(
        "members", id_field
    )
    records = materialize(
        records.withColumn("id_drawn", is_missing_id.eqNullSafe(True))
    )
    max_ids = records.groupBy("entity").agg(
        F.max(extract_id(id_field)).alias("highest")
    )
    without_ids = records.filter("id_drawn").withColumn("one", lit(1))
    numbered = with_window_measures(
        without_ids, ["entity"], ["record_id"], earlier=sum_before("one")
    )
    generated_id = expr(
        "string(CAST(greatest(highest, 0) AS DECIMAL(20)) + coalesce(earlier, 0) + 1)"
    )
    with_ids = lookup(numbered, max_ids, ["entity"]).withColumn(
        "members", map_concat("members", create_map(lit(id_field), generated_id))
    )
    return records.filter("NOT id_drawn").unionByName(with_ids.select(records.columns))


def extract_id(id_field: str = "id") -> Column:
    """Return a record's id, or null if it is missing, null or not a valid 64-bit integer."""
    raw_id = rtrim(col("members")[id_field])
    return when(
        raw_id.rlike(rf"\A{FieldType.ID.pattern}\z"),
        raw_id.try_cast(FieldType.ID.spark_type),
    )
