"""Selection of lookup tables to broadcast, based on their measured size.

Spark's auto-broadcast threshold of a few megabytes ignores the other side of the join. A dimension
just above it forces a shuffle and sort of the whole fact table, and each additional one reshuffles
the facts with wider rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import DateType, NumericType

from starloom.concurrency import map_concurrently

# Building a broadcast table takes up to three times its final size in memory.
_HEAP_FRACTION = 0.1
_MAX_BYTES = 1 << 30
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 8


def broadcast_budget(spark: SparkSession) -> int:
    """Return the broadcast budget in bytes for one join chain, or 0 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    is_local = spark.sparkContext.master.split("[")[0] == "local"
    roles = ["driver"] if is_local else ["driver", "executor"]
    heap_bytes = min(
        _parse_memory_bytes(spark.conf.get(f"spark.{role}.memory", "1g"))
        for role in roles
    )
    return min(int(heap_bytes * _HEAP_FRACTION), _MAX_BYTES)


def select_broadcast_tables(*tables: DataFrame, in_order: bool = False) -> list[bool]:
    """Return a flag per table indicating whether it fits within the shared broadcast budget.

    The budget is allocated smallest table first, or in argument order if ``in_order`` is set.
    """
    selected = [False] * len(tables)
    indices = range(len(tables))
    if tables and (remaining_bytes := broadcast_budget(tables[0].sparkSession)):
        sizes = map_concurrently(tables[0].sparkSession, _estimate_size_bytes, tables)
        for index in indices if in_order else sorted(indices, key=sizes.__getitem__):
            if sizes[index] <= remaining_bytes:
                selected[index] = True
                remaining_bytes -= sizes[index]
    return selected


def broadcast_within_budget(*tables: DataFrame) -> list[DataFrame]:
    """Return all tables, with a broadcast hint on those :func:`select_broadcast_tables` selects."""
    selections = zip(tables, select_broadcast_tables(*tables))
    return [
        broadcast(table) if is_selected else table for table, is_selected in selections
    ]


def _estimate_size_bytes(table: DataFrame) -> int:
    row_size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns))
    for field in table.schema:
        if not isinstance(field.dataType, NumericType | DateType):
            length = octet_length(table[field.name].cast("string"))
            row_size += coalesce(length + _BYTES_PER_FIELD, lit(0))
    return table.agg(F.sum(row_size)).first()[0] or 0


def _parse_memory_bytes(memory: str) -> int:
    """Parse a memory setting such as ``6g`` into bytes. The default unit is MiB."""
    amount, unit = re.match(r"(\d+)([bkmgtp]?)", memory.strip().lower()).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "m")
