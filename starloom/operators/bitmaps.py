"""Integer sets stored as bitmaps with one 64-bit word per row, suited to dense ids and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

WORD_INDEX_COLUMN = "_word"
BITS_COLUMN = "_bits"


def build_bitmap(df: DataFrame, value: Column, *group_columns: str) -> DataFrame:
    """Build a bitmap of the distinct values in each group.

    Bit ``n`` of :data:`BITS_COLUMN` represents ``64 * WORD_INDEX_COLUMN + n``. A null value
    produces a row in which both columns are null.
    """
    return df.groupBy(*group_columns, _word(value).alias(WORD_INDEX_COLUMN)).agg(
        bit_or(_bit_mask(value)).alias(BITS_COLUMN)
    )


def holds(value: Column) -> Column:
    """Return an equi-join condition that tests whether a bitmap row contains ``value``."""
    return (col(WORD_INDEX_COLUMN) == _word(value)) & (
        col(BITS_COLUMN).bitwiseAND(_bit_mask(value)) != 0
    )


def bitmap_min_value(word_index: int | None, bits: int | None) -> int | None:
    """Return the minimum value in a bitmap row."""
    return (
        None
        if word_index is None
        else 64 * word_index + (bits & -bits).bit_length() - 1
    )


def _word(value: Column) -> Column:
    return shiftright(value, 6)


def _bit_mask(value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
