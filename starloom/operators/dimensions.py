"""Slowly changing dimensions (SCD), maintained from full snapshots.

Type 1 keeps one row per member and overwrites it. Type 2 keeps one row per version, valid from
``start_date`` to ``end_date``, both inclusive; ``end_date`` is null for the current version.
Expired versions are archived separately, so a refresh never reads or rewrites existing history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.errors import StaleRunDate
from starloom.functions.conditions import differs
from starloom.functions.dates import date_literal
from starloom.functions.text import fold_name
from starloom.operators.joins import deduplicate_by_key, upsert
from starloom.operators.keys import assign_surrogate_keys, highest_key
from starloom.operators.windows import with_row_number
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import create_literal_df
from starloom.sources.warehouse import LoadTransaction, Warehouse

_MEMBER_COLUMN = "_member"


@dataclass(frozen=True)
class Dimension:
    """The definition of a dimension table.

    Attributes:
        table: The table name in the warehouse.
        key: The surrogate key column.
        columns: The descriptive columns in stored order, including the business key.
        business_key: The columns that identify a member.
        precedence: The column used to deduplicate staged rows; the highest value per member wins.
        keeps_history: SCD type 2 if true, otherwise type 1.
        allows_null_names: Whether a business key may contain nulls; if not, such rows are dropped.
        folds_names: Whether string comparison ignores case and trailing spaces, as in many
            databases. A type 2 version keeps its original spelling; a type 1 row takes the latest.
    """

    table: str
    key: str
    columns: tuple[str, ...]
    business_key: tuple[str, ...]
    precedence: str
    keeps_history: bool = False
    allows_null_names: bool = False
    folds_names: bool = False

    @property
    def attributes(self) -> list[str]:
        """The columns whose changes are tracked."""
        return [name for name in self.columns if name not in self.business_key]

    def identity(self) -> Column:
        """Return the business key as a struct named ``_member``, for use as a join key."""
        to_column = fold_name if self.folds_names else col
        return struct(
            [to_column(name).alias(name) for name in self.business_key]
        ).alias(_MEMBER_COLUMN)

    def differs(
        self, get_old: Callable[[str], Column], get_new: Callable[[str], Column]
    ) -> Column:
        """Return whether a member changed, given getters for old and new values by column name."""
        if not self.keeps_history:
            return differs((get_old(name), get_new(name)) for name in self.columns)
        pairs = [(get_old(name), get_new(name)) for name in self.attributes]
        return differs(
            tuple(map(fold_name, pair)) if self.folds_names else pair for pair in pairs
        )


def extract_members(
    staging_df: DataFrame, dimension: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate staged rows to one per member, within each ``per`` group if given."""
    return _members_with_join_key(staging_df, dimension, per).drop(_MEMBER_COLUMN)


def _members_with_join_key(
    staging_df: DataFrame, dimension: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`extract_members`, but keep ``_member`` so joining on it needs no extra shuffle."""
    candidates_df = staging_df.select(*per, dimension.precedence, *dimension.columns)
    if not dimension.allows_null_names:
        candidates_df = candidates_df.dropna(subset=list(dimension.business_key))
    keyed_df = candidates_df.select("*", dimension.identity())
    members_df = deduplicate_by_key(
        keyed_df, [*per, _MEMBER_COLUMN], dimension.precedence
    )
    return members_df.select(*per, *dimension.columns, _MEMBER_COLUMN)


def refresh_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staging_df: DataFrame,
    run_date: date | None = None,
) -> None:
    """Atomically apply a full snapshot to the stored dimension.

    ``run_date`` defaults to today. A rerun on the same date corrects the previous run, and an
    earlier date raises :class:`StaleRunDate`. New rows get the next surrogate keys in business-key
    order; existing keys are never changed, dropped or reused.
    """
    run_date = run_date or date.today()
    members_df = _members_with_join_key(staging_df, dimension)
    with scratch_scope(warehouse.spark), warehouse.load() as txn:
        last_run = last_run_date(warehouse, dimension)
        if last_run and run_date < last_run:
            raise StaleRunDate(
                f"{dimension.table} was last run on {last_run}, after {run_date}"
            )

        if warehouse.has(dimension.table):
            _apply_changes(txn, dimension, members_df, run_date)
        else:
            keyed_df = with_row_number(
                members_df.drop(_MEMBER_COLUMN), dimension.business_key, dimension.key
            )
            output_cols = _new_row_columns(
                dimension, struct(*dimension.columns), run_date, col(dimension.key)
            )
            txn.replace(dimension.table, keyed_df.select(output_cols))
        txn.marks[_run_date_marker(dimension)] = run_date.isoformat()


def last_run_date(warehouse: Warehouse, dimension: Dimension) -> date | None:
    """Return the run date of the dimension's latest refresh, even if it changed no rows."""
    iso_date = warehouse.mark(_run_date_marker(dimension))
    return date.fromisoformat(iso_date) if iso_date else None


def current_rows(stored_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the current versions of a type 2 dimension, or all rows of a type 1 dimension."""
    return (
        stored_df.filter(col("end_date").isNull())
        if dimension.keeps_history
        else stored_df
    )


def prepare_changes(
    stored_df: DataFrame, members_df: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Return the rows to upsert: updates keep their surrogate key, and inserts have a null key."""
    join_key = dimension.identity()
    current_df = current_rows(stored_df, dimension).select(
        join_key, struct("*").alias("old")
    )
    incoming_struct = struct(*dimension.columns).alias("new")
    incoming_df = members_df.select(
        _MEMBER_COLUMN if _MEMBER_COLUMN in members_df.columns else join_key,
        incoming_struct,
    )
    old, new = col("old"), col("new")
    has_changed = dimension.differs(old.getField, new.getField)
    joined_df = incoming_df.join(
        current_df, _MEMBER_COLUMN, "full" if dimension.keeps_history else "left"
    )
    joined_df = joined_df.filter(old.isNull() | new.isNull() | has_changed)

    if not dimension.keeps_history:
        return joined_df.select(
            _new_row_columns(dimension, new, run_date, key=old[dimension.key])
        )

    effective_date = date_literal(run_date)
    is_correction = new.isNotNull() & old["start_date"].eqNullSafe(effective_date)
    new_version_cols = _new_row_columns(
        dimension, new, run_date, key=when(is_correction, old[dimension.key])
    )
    versions = array(
        when(
            old.isNotNull() & ~is_correction,
            old.withField("end_date", date_sub(effective_date, 1)),
        ),
        when(new.isNotNull(), struct(new_version_cols)),
    )
    versions_df = joined_df.select(explode(versions).alias("version"))
    return versions_df.filter(col("version").isNotNull()).select("version.*")


def history_from_snapshots(
    snapshots_df: DataFrame, dimension: Dimension, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build type 2 history without surrogate keys, as if refreshing on each date in order.

    All snapshots are processed in a single pass, which suits backfills and reports. Each member's
    window partition holds at most one row per snapshot.
    """
    next_dates_df = create_literal_df(
        snapshots_df.sparkSession,
        zip_longest(snapshot_dates, snapshot_dates[1:]),
        "snapshot_date date, next_date date",
    )
    members_df = extract_members(snapshots_df, dimension, per=["snapshot_date"])
    member_snapshots_df = members_df.join(next_dates_df, "snapshot_date").select(
        "*", dimension.identity()
    )

    member_window = Window.partitionBy(_MEMBER_COLUMN).orderBy("snapshot_date")
    is_new_version = differs(
        [(lag("next_date").over(member_window), col("snapshot_date"))]
    )
    is_new_version |= dimension.differs(lambda name: lag(name).over(member_window), col)
    dated_df = member_snapshots_df.withColumn(
        "start_date", when(is_new_version, col("snapshot_date"))
    )
    dated_df = dated_df.withColumn(
        "start_date", F.max("start_date").over(member_window)
    )
    versions_df = dated_df.groupBy(_MEMBER_COLUMN, "start_date").agg(
        min_by(struct(*dimension.columns), "snapshot_date").alias("first"),
        date_sub(max_by("next_date", "snapshot_date"), 1).alias("end_date"),
    )
    return versions_df.select("first.*", "start_date", "end_date")


def _apply_changes(
    txn: LoadTransaction, dimension: Dimension, members_df: DataFrame, run_date: date
) -> None:
    """Archive newly expired versions and rewrite the current rows if any of them changed."""
    warehouse = txn.warehouse
    table = dimension.table
    key = dimension.key
    stored_df = warehouse.read_active(table)
    changes_df = materialize(
        prepare_changes(stored_df, members_df, dimension, run_date)
    )
    is_expired = isnotnull("end_date") if dimension.keeps_history else lit(False)
    count_exprs = count("*"), count_if(isnull(key)), count_if(is_expired)
    n_changes, n_new, n_expired = changes_df.agg(*count_exprs).first()
    if not n_changes:
        return

    # Nothing is archived until the first change is committed, so until then the current rows
    # contain every key.
    max_key_marker = f"{table}.highest_key"
    max_key = int(warehouse.mark(max_key_marker) or highest_key(stored_df, key))
    txn.marks[max_key_marker] = str(max_key + n_new)

    def rewrite_current_rows() -> None:
        keyed_df = assign_surrogate_keys(
            changes_df, key, dimension.business_key, max_key
        )
        txn.replace_active(
            table, upsert(stored_df, keyed_df, [key]).filter(~is_expired)
        )

    archive_tasks = (
        [lambda: txn.archive(table, changes_df.filter(is_expired))] if n_expired else []
    )
    run_concurrently(warehouse.spark, rewrite_current_rows, *archive_tasks)


def _new_row_columns(
    dimension: Dimension, member: Column, run_date: date, key: Column | None = None
) -> list[Column]:
    """Build the select list for a dimension row that takes effect on ``run_date``."""
    columns = [(lit(None) if key is None else key).cast("bigint").alias(dimension.key)]
    columns += [member[name].alias(name) for name in dimension.columns]
    if dimension.keeps_history:
        columns += [
            date_literal(run_date).alias("start_date"),
            date_literal(None).alias("end_date"),
        ]
    return columns


def _run_date_marker(dimension: Dimension) -> str:
    return f"{dimension.table}.run_date"
