"""String expressions that follow the padding and null semantics of SQL databases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, length, lit, lower, rtrim


def concat_skip_null(*parts: Column | str) -> Column:
    """Concatenate the parts, treating nulls as empty strings."""
    return concat_ws("", *parts)


def display_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space, which is kept even if a name is null."""
    return concat_skip_null(first_name, lit(" "), last_name)


def stored_length(text: Column | str) -> Column:
    """Return the required column width in code points, excluding trailing spaces."""
    return length(rtrim(text))


def fold_name(text: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def name_match_keys(columns: Iterable[str], ignore_case: bool) -> dict[str, Column]:
    """Build a match key for each name column, with an alias that depends only on its position."""
    to_key = fold_name if ignore_case else col
    return {f"_match_{index}": to_key(column) for index, column in enumerate(columns)}
