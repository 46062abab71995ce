"""Mappings from source ids to names and surrogate keys, versioned by dimension refresh (*run*).

An order date is permanently assigned to the run that first loaded it or whose period contained it.
Reloading that date at any later time therefore gives its facts the same keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from starloom.concurrency import map_concurrently
from starloom.errors import StarloomError
from starloom.operators.dimensions import last_run_date
from starloom.plans.sales.orders import RUN, OrderLookups
from starloom.plans.sales.star import DIMENSIONS
from starloom.sources.warehouse import LoadTransaction, Warehouse

TABLES = {
    "customers": "key_maps_customers",
    "items": "key_maps_items",
    "people": "key_maps_people",
}

_DIMENSIONS_MARKER = "key_maps.dimension_dates"
_RUNS_MARKER = "key_maps.runs"
_RUN_RANGES_MARKER = "key_maps.days"

# An inclusive (start, end) date range.
DateRange = tuple[date, date]


class _RunRange(NamedTuple):
    """An inclusive range of date ordinals and the run number it is assigned to."""

    first: int
    last: int
    run: int


class KeyMaps:
    """A mart's persisted key maps, which let daily loads avoid rejoining the dimensions."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def add_run(
        self, txn: LoadTransaction, lookups: OrderLookups, run_date: date
    ) -> None:
        """Write a completed refresh's key maps, dropping the previous run's if no date uses them."""
        runs = self._listed(_RUNS_MARKER)
        unused_runs = {len(runs) - 1} - {run_range.run for run_range in self._claims()}

        def write_key_map(lookup_name: str) -> None:
            df = getattr(lookups, lookup_name).withColumn(RUN, lit(len(runs)))
            txn.replace_partitions(TABLES[lookup_name], df, RUN, also_empty=unused_runs)

        map_concurrently(self._warehouse.spark, write_key_map, TABLES)
        txn.marks[_RUNS_MARKER] = json.dumps([*runs, run_date.isoformat()])
        txn.marks[_DIMENSIONS_MARKER] = self._dimension_dates()

    def latest_date(self) -> date:
        """Return the date of the latest run."""
        return date.fromisoformat(self._listed(_RUNS_MARKER)[self._latest_run()])

    def serving(self, date_ranges: Iterable[DateRange] = ()) -> OrderLookups:
        """Return the key maps for the order date ranges. Unassigned dates use the latest run."""
        latest = self._latest_run()
        requested = _as_ordinals(date_ranges)
        earlier = [
            r
            for r in self._claims()
            if r.run != latest
            and any(r.first <= end and start <= r.last for start, end in requested)
        ]
        runs = {latest, *(r.run for r in earlier)}
        maps = [
            self._warehouse.read_partitions(table, runs) for table in TABLES.values()
        ]
        if not earlier:
            return OrderLookups(*(df.drop(RUN) for df in maps))
        return OrderLookups(
            *maps, run_of_order=_run_for_day(col("order_date"), earlier, latest)
        )

    def claim(self, date_ranges: Iterable[DateRange]) -> dict[str, str]:
        """Return markers that assign any unassigned dates in the ranges to the latest run."""
        run, existing = self._latest_run(), self._claims()
        new = [
            _RunRange(*gap, run)
            for r in _as_ordinals(date_ranges)
            for gap in _uncovered_ranges(r, existing)
        ]
        merged: list[_RunRange] = []
        for run_range in sorted([*existing, *new]):
            if (
                merged
                and merged[-1].run == run_range.run
                and merged[-1].last + 1 >= run_range.first
            ):
                merged[-1] = merged[-1]._replace(
                    last=max(merged[-1].last, run_range.last)
                )
            else:
                merged.append(run_range)
        return {_RUN_RANGES_MARKER: json.dumps(merged)}

    def run_date_of(self, order_date: Column) -> Column:
        """Return the date of the run that an order date is assigned to."""
        run_dates = lit(self._listed(_RUNS_MARKER)).cast("array<date>")
        return run_dates[_run_for_day(order_date, self._claims(), self._latest_run())]

    def _latest_run(self) -> int:
        if self._warehouse.mark(_DIMENSIONS_MARKER) != self._dimension_dates():
            raise StarloomError(
                "the dimensions have not been refreshed to the end; run that first"
            )
        return len(self._listed(_RUNS_MARKER)) - 1

    def _dimension_dates(self) -> str:
        return " ".join(
            str(last_run_date(self._warehouse, dimension)) for dimension in DIMENSIONS
        )

    def _claims(self) -> list[_RunRange]:
        return [_RunRange(*entry) for entry in self._listed(_RUN_RANGES_MARKER)]

    def _listed(self, marker: str) -> list:
        return json.loads(self._warehouse.mark(marker) or "[]")


def to_single_day_ranges(days: Iterable[date]) -> list[DateRange]:
    """Convert each date to a single-day range."""
    return [(day, day) for day in days]


def _as_ordinals(date_ranges: Iterable[DateRange]) -> list[tuple[int, int]]:
    return [(first.toordinal(), last.toordinal()) for first, last in date_ranges]


def _uncovered_ranges(
    bounds: tuple[int, int], ranges: list[_RunRange]
) -> Iterator[tuple[int, int]]:
    """Yield the gaps within ``bounds`` not covered by ``ranges``, which must be sorted."""
    first, last = bounds
    for run_range in ranges:
        if run_range.first <= last and first <= run_range.last:
            if first < run_range.first:
                yield first, run_range.first - 1
            first = run_range.last + 1
    if first <= last:
        yield first, last


def _run_for_day(
    order_date: Column, ranges: list[_RunRange], default_run: int
) -> Column:
    epoch_days = unix_date(order_date)
    epoch = date(1970, 1, 1).toordinal()
    cases = [
        when(epoch_days.between(r.first - epoch, r.last - epoch), r.run) for r in ranges
    ]
    return coalesce(*cases, lit(default_run))
