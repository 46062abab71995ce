"""Helpers for combining conditions: change detection and first-match labelling."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def differs(pairs: Iterable[tuple[Column, Column]], null_safe: bool = True) -> Column:
    """Return whether the values in any pair differ. The result is never null.

    If ``null_safe`` is false, changes to or from null are not detected, as with SQL's ``<>``.
    """
    if null_safe:
        return any_of(~old.eqNullSafe(new) for old, new in pairs)
    return coalesce(any_of(old != new for old, new in pairs), lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    branches = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*branches, lit(otherwise).cast("string"))
