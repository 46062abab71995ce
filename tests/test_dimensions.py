"""Tests for slowly changing dimensions (SCD) and the calendar table across successive runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest

from starloom.errors import StaleRunDate
from starloom.operators.calendar import CALENDAR_TABLE, build_calendar, extend_calendar
from starloom.operators.dimensions import Dimension, refresh_dimension
from starloom.plans.sales.history import customer_versions
from starloom.queries.dimensions import scd2_customers
from starloom.sources.tables import SourceTables, create_literal_df
from starloom.sources.warehouse import is_archived
from tests.building import FEB, JAN, MAR
from tests.comparing import assert_same_rows
from tests.plans import checking_every_write

END_OF_JAN = date(2013, 1, 31)
END_OF_FEB = date(2013, 2, 28)

SCD1_DIMENSION = Dimension("shops", "key", ("name", "town"), ("name",), precedence="id")
SCD2_DIMENSION = replace(SCD1_DIMENSION, keeps_history=True)


@pytest.fixture
def run(spark, warehouse):
    """Provide a function that applies a (name, town) snapshot and returns the dimension's rows.

    Snapshot rows are assigned increasing IDs in the order given.
    """

    def apply_snapshot(
        dimension: Dimension, run_date: date | None, *members: tuple
    ) -> list:
        rows = [(row_id, *member) for row_id, member in enumerate(members)]
        staging_df = create_literal_df(spark, rows, "id int, name string, town string")
        refresh_dimension(warehouse, dimension, staging_df, run_date)
        return sorted(map(tuple, warehouse.read(dimension.table).collect()))

    return apply_snapshot


def test_scd1_overwrites_attributes_and_preserves_surrogate_key(run):
    run(SCD1_DIMENSION, JAN, ("b", "x"), ("c", "x"))
    stored_rows = run(SCD1_DIMENSION, FEB, ("a", "y"), ("b", None), (None, "z"))
    assert stored_rows == [(1, "b", None), (2, "c", "x"), (3, "a", "y")]


def test_null_natural_key_maps_to_one_member_when_allowed(run):
    nullable_dim = replace(SCD1_DIMENSION, allows_null_names=True)
    run(nullable_dim, JAN, (None, "x"))
    assert run(nullable_dim, FEB, (None, "y")) == [(1, None, "y")]


def test_duplicate_natural_key_keeps_row_with_highest_id(run):
    assert run(SCD1_DIMENSION, JAN, ("a", "x"), ("a", None)) == [(1, "a", None)]


def test_scd2_tracks_updates_deletes_and_reinserts(run):
    run(SCD2_DIMENSION, JAN, ("same", None), ("moves", None), ("leaves", "x"))
    run(SCD2_DIMENSION, FEB, ("same", None), ("moves", "y"), ("comes", "x"))
    march_snapshot = [("same", None), ("moves", None), ("leaves", "x"), ("comes", "x")]
    expected = [
        (1, "leaves", "x", JAN, END_OF_JAN),
        (2, "moves", None, JAN, END_OF_JAN),
        (3, "same", None, JAN, None),
        (4, "comes", "x", FEB, None),
        (5, "moves", "y", FEB, END_OF_FEB),
        (6, "leaves", "x", MAR, None),
        (7, "moves", None, MAR, None),
    ]
    assert run(SCD2_DIMENSION, MAR, *march_snapshot) == expected
    assert run(SCD2_DIMENSION, MAR, *march_snapshot) == expected


def test_same_day_rerun_supersedes_previous_run(run):
    run(SCD2_DIMENSION, JAN, ("older", "x"), ("reverted", "x"))
    run(SCD2_DIMENSION, FEB, ("older", "x"), ("reverted", "y"), ("mistake", "x"))
    assert run(SCD2_DIMENSION, FEB, ("older", "z"), ("reverted", "x")) == [
        (1, "older", "x", JAN, END_OF_JAN),
        (2, "reverted", "x", JAN, END_OF_JAN),
        (3, "mistake", "x", FEB, END_OF_JAN),
        (4, "reverted", "x", FEB, None),
        (5, "older", "z", FEB, None),
    ]


def test_random_snapshots_preserve_keys_and_never_overlap_versions(run):
    rng, run_date, rows_before = Random(0), JAN, []
    for _ in range(10):
        run_date += timedelta(rng.choice([0, 0, 1, 9]))
        members = {
            name: rng.choice(["x", "y", None]) for name in rng.sample("abcdefgh", 5)
        }
        rows_after = run(SCD2_DIMENSION, run_date, *members.items())

        assert [key for key, *_ in rows_after] == list(range(1, len(rows_after) + 1))
        assert_same_rows(
            [row[1:3] for row in rows_after if row[4] is None], members.items()
        )
        for old, new in zip(rows_before, rows_after):
            assert new == old if old[4] else (new[1], new[3]) == (old[1], old[3])
        member_dates = [
            (name, start + timedelta(offset))
            for _, name, _, start, end in rows_after
            for offset in range(((end or run_date) - start).days + 1)
        ]
        assert len(member_dates) == len(set(member_dates))
        rows_before = rows_after


def test_rejects_stale_run_date_even_after_noop_run(run):
    run(SCD2_DIMENSION, JAN, ("a", "x"))
    run(SCD2_DIMENSION, MAR, ("a", "x"))
    with pytest.raises(StaleRunDate):
        run(SCD2_DIMENSION, FEB, ("a", "y"))


def test_run_date_defaults_to_today(run):
    date_before_run = date.today()
    ((*_, start_date, _),) = run(SCD2_DIMENSION, None, ("a", "x"))
    assert date_before_run <= start_date <= date.today()


def test_normalized_names_ignore_case_and_trailing_spaces(run):
    case_insensitive_dim = replace(SCD2_DIMENSION, folds_names=True)
    run(case_insensitive_dim, JAN, ("ann", "x"), ("Ann", "x"), ("Bo", "x"))
    assert run(
        case_insensitive_dim, FEB, ("ANN  ", "x"), (" Ann", "x"), ("bo", "y")
    ) == [
        (1, "Ann", "x", JAN, None),
        (2, "Bo", "x", JAN, END_OF_JAN),
        (3, " Ann", "x", FEB, None),
        (4, "bo", "y", FEB, None),
    ]


def test_case_insensitive_match_keeps_casing_in_scd2_and_updates_it_in_scd1(run):
    scd2_dim = replace(SCD2_DIMENSION, folds_names=True)
    scd1_dim = replace(SCD1_DIMENSION, table="other", folds_names=True)
    for dimension in (scd2_dim, scd1_dim):
        run(dimension, JAN, ("Ann", "Alder"))
    assert run(scd2_dim, FEB, ("ANN", "alder ")) == [(1, "Ann", "Alder", JAN, None)]
    assert run(scd1_dim, FEB, ("ANN", "Alder")) == [(1, "ANN", "Alder")]


def test_refresh_neither_reads_nor_rewrites_closed_versions(run, warehouse):
    run(SCD2_DIMENSION, JAN, ("a", "x"), ("b", "x"))
    run(SCD2_DIMENSION, FEB, ("a", "x"))
    (archived_folder,) = filter(is_archived, warehouse.folders("shops"))
    input_files = []
    with checking_every_write(lambda df: input_files.extend(df.inputFiles())):
        assert run(SCD2_DIMENSION, MAR, ("a", "y"))[-1] == (3, "a", "y", MAR, None)
    assert input_files and not [file for file in input_files if archived_folder in file]
    folders = warehouse.folders("shops")
    run(SCD2_DIMENSION, MAR, ("a", "y"))
    assert archived_folder in folders and warehouse.folders("shops") == folders


def test_backfill_matches_incremental_snapshot_loads(spark, awkward_dir):
    backfilled_df = customer_versions(SourceTables.from_folder(spark, awkward_dir))
    assert_same_rows(
        backfilled_df, scd2_customers(spark, awkward_dir).drop("customer_key")
    )


def test_calendar_row_has_expected_date_attributes(spark):
    leap_day = date(2012, 2, 29)
    month_start = date(2012, 2, 1)
    expected = (
        20120229,
        leap_day,
        2012,
        2,
        29,
        1,
        month_start,
        leap_day,
        "February",
        "Wednesday",
    )
    assert_same_rows(build_calendar(spark, leap_day, leap_day), [expected])


def test_extend_calendar_leaves_no_gaps_or_duplicates(warehouse):
    for day in (5, 5, 2, 3):
        extend_calendar(warehouse, date(2013, 1, day), date(2013, 1, day))
    assert_same_rows(
        warehouse.read(CALENDAR_TABLE).select("day"), [(2,), (3,), (4,), (5,)]
    )
