"""Jobs for the initial and incremental loads of the persisted sales mart."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starloom.concurrency import map_concurrently, run_concurrently
from starloom.errors import EmptyExtract, StarloomError
from starloom.functions.dates import date_literal, parse_date_key
from starloom.operators.calendar import distinct_days, extend_calendar
from starloom.operators.dimensions import Dimension, refresh_dimension
from starloom.operators.layout import rebalance_for_write
from starloom.plans.sales import facts, key_maps
from starloom.plans.sales.extracts import (
    MEMBER_STAGES,
    SALESPERSON_STAGE,
    Stage,
    write_stage,
)
from starloom.plans.sales.key_maps import KeyMaps, DateRange, to_single_day_ranges
from starloom.plans.sales.orders import (
    ORDER_STAGE,
    OrderFeed,
    OrderLookups,
    SnapshotDates,
    build_name_lookups,
    extract_lines,
    extract_orders,
)
from starloom.plans.sales.star import (
    DIMENSIONS,
    FACTS,
    LINE_TABLES,
    MEMBER_KEYS,
    RECOVERED,
    REJECTS,
    to_dimension_updates,
    get_stage,
)
from starloom.plans.sales.widths import (
    require_dimension_widths,
    write_width_checked_stage,
)
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.tables import SourceTables, filter_by_snapshot_date
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CUTOFF_MARKER = f"{FACTS}.entered_before"
# Each day's row count and latest entry time at load, used to detect changes until a cutoff exists.
_DAY_COUNTS_MARKER = f"{FACTS}.day_tallies"
# The feed's exclusive end timestamp, set only while the order stage holds the full feed.
_FULL_STAGE_MARKER = f"{ORDER_STAGE}.whole_feed_before"
_IGNORE_CASE_MARKER = "mart.ignores_case"
_ALL_DAYS = [(date.min, date.max)]


class Mart:
    """A sales mart loaded from source tables into a warehouse.

    The object is stateless and every job is idempotent: reprocessing a snapshot leaves dimensions
    unchanged, and reloading a day overwrites its facts using the same surrogate keys.

    With ``ignore_case``, all text matching ignores case and trailing spaces; this cannot be changed
    for an existing mart. With ``enforce_widths``, stage rows with overlong text are quarantined.
    """

    def __init__(
        self,
        source: SourceTables,
        warehouse: Warehouse,
        ignore_case: bool = False,
        enforce_widths: bool = False,
    ) -> None:
        self.source = source
        self.warehouse = warehouse
        self.ignore_case = ignore_case
        self.enforce_widths = enforce_widths
        self.runs = KeyMaps(warehouse)

    @classmethod
    def at(
        cls, spark: SparkSession, source_folder: str, mart_folder: str, **options: bool
    ) -> Mart:
        """Open the mart in ``mart_folder``, sourced from Parquet tables in ``source_folder``."""
        source = SourceTables.from_folder(spark, source_folder)
        return cls(source, Warehouse(spark, mart_folder), **options)

    def read(self, table: str) -> DataFrame:
        """Read a warehouse table. Order line tables are empty until a load publishes rows."""
        return self.warehouse.read(table, if_absent=LINE_TABLES.get(table))

    def key_maps(self) -> OrderLookups:
        """Return lookups from source IDs to names and keys, as of the last dimension refresh."""
        return self.runs.serving()

    def cutoff(self) -> datetime | None:
        """Return the watermark for incremental loads; all rows entered before it are loaded."""
        marker = self.warehouse.mark(_CUTOFF_MARKER)
        return datetime.fromisoformat(marker) if marker else None

    def first_load(self) -> None:
        """Run the initial load of an empty mart from the latest snapshots and all orders.

        Call it again to resume after an interruption: published tables are kept, along with their
        keys and snapshot dates, and only the remaining tables are built.
        """
        self._refresh(None, is_done=self.warehouse.has)
        if self.warehouse.has(FACTS):
            return
        if not self.warehouse.mark(_FULL_STAGE_MARKER):
            feed = OrderFeed.of(self.source)
            self._stage_orders(feed, _ALL_DAYS, whole_before=feed.end().isoformat())
        self._load_stage([], {_CUTOFF_MARKER: self.warehouse.mark(_FULL_STAGE_MARKER)})

    def refresh_dimensions(self, run_date: date | None = None) -> None:
        """Update stages, dimensions and key maps from one day's snapshots, or from the latest."""
        self._refresh(run_date, is_done=lambda table: False)

    def load_days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> None:
        """Overwrite the facts and rejects in a date range, using the stored dimensions.

        Both bounds are inclusive and ``None`` is unbounded. A range with no orders raises
        :class:`EmptyExtract` and changes nothing.
        """
        feed = OrderFeed.of(self.source).between(start_date, end_date)
        start_date, end_date = start_date or date.min, end_date or date.max
        day_stats, _ = run_concurrently(
            self.warehouse.spark,
            lambda: {} if self.cutoff() else feed.tallies(),
            lambda: self._stage_orders(feed, [(start_date, end_date)]),
        )
        day_stats |= {
            day: stats
            for day, stats in self._tallies().items()
            if not start_date <= day <= end_date
        }
        stats_json = json.dumps(
            {day.isoformat(): stats for day, stats in sorted(day_stats.items())}
        )
        self._load_stage([(start_date, end_date)], {_DAY_COUNTS_MARKER: stats_json})

    def run_period(
        self,
        run_date: date,
        start_date: date | None,
        end_date: date | None,
        retry_rejects: bool = False,
    ) -> None:
        """Refresh the dimensions, then load a period's orders against the current versions.

        Late-arriving orders for the period use the same dimension versions.
        """
        self._begin_period(run_date, start_date, end_date)
        if retry_rejects:
            self.retry_rejects()
        try:
            self.load_days(start_date, end_date)
        except EmptyExtract:
            log.warning(
                "the run of %s found no orders from %s to %s",
                run_date,
                start_date,
                end_date,
            )

    def run_period_and_catch_up(
        self,
        run_date: date,
        start_date: date | None,
        end_date: date | None,
        until: datetime | None = None,
    ) -> list[date]:
        """Combine :meth:`run_period` and :meth:`catch_up` in one load, deferring later periods."""
        self._begin_period(run_date, start_date, end_date)
        feed = OrderFeed.of(self.source)
        until = max(until or feed.end(), self.cutoff() or datetime.min)
        feed = feed.entered_before(until)
        backfill_days = [
            day for day in self._days_behind(feed) if day < (start_date or date.min)
        ]
        days = [*backfill_days, *feed.days_between(start_date, end_date)]
        self._reload(feed.on_days(days), days, until)
        return days

    def catch_up(self, until: datetime | None = None) -> list[date]:
        """Reload and return the days affected by rows entered since the stored cutoff.

        Only rows entered before ``until`` are read (all rows by default). The new cutoff is
        published with the facts, so the next run picks up a failed run's rows. A mart loaded only
        by date range has no cutoff yet; its first call loads the new and changed days.
        """
        feed = OrderFeed.of(self.source)
        until = until or feed.end()
        since = self.cutoff()
        if since and until <= since:
            return []

        feed = feed.entered_before(until)
        days = self._days_behind(feed)
        self._reload(
            feed.on_days(days) if since or self._tallies() else feed, days, until
        )
        return days

    def retry_rejects(self, run_date: date | None = None) -> None:
        """Reprocess rejected lines, refreshing the dimensions first if ``run_date`` is given.

        Valid lines become facts on their order date and permanently keep this run's dimension
        versions. They move from the rejects to the recovered table; the others remain rejected,
        with their latest rejection reason.
        """
        if run_date:
            self.refresh_dimensions(run_date)
        warehouse = self.warehouse
        rejects = self.read(REJECTS)
        retryable = rejects.filter(isnotnull("order_line_id"))
        if retryable.isEmpty():
            return
        feed = OrderFeed.of(self.source).of_lines(retryable)
        with scratch_scope(warehouse.spark), warehouse.load() as load:
            validated = materialize(
                facts.price_and_validate(extract_lines(feed, self.key_maps()))
            )
            new_facts = facts.select_facts(validated)
            recovered = (
                new_facts.select("order_line_id", *MEMBER_KEYS)
                .join(retryable.select("order_line_id", "reason"), "order_line_id")
                .withColumn("run_date", date_literal(self.runs.latest_date()))
            )
            not_retried = rejects.join(validated, "order_line_id", "left_anti")
            remaining_rejects = facts.select_rejects(validated).unionByName(not_retried)
            run_concurrently(
                warehouse.spark,
                lambda: load.append(
                    FACTS, facts.repartition_and_sort(new_facts), "date_key"
                ),
                lambda: load.append(RECOVERED, recovered),
                lambda: load.replace(
                    REJECTS,
                    rebalance_for_write(remaining_rejects, "date_key"),
                    "date_key",
                ),
                lambda: facts.require_known_keys(new_facts, self),
            )

    def _days_behind(self, feed: OrderFeed) -> list[date]:
        """Return the days whose feed rows differ from those already loaded."""
        if loaded_stats := self._tallies():
            return sorted(
                day
                for day, stats in feed.tallies().items()
                if stats != loaded_stats.get(day)
            )
        return feed.days_touched_since(self.cutoff())

    def _tallies(self) -> dict[date, str]:
        stats_json = None if self.cutoff() else self.warehouse.mark(_DAY_COUNTS_MARKER)
        return {
            date.fromisoformat(day): stats
            for day, stats in json.loads(stats_json or "{}").items()
        }

    def _begin_period(
        self, run_date: date, start_date: date | None, end_date: date | None
    ) -> None:
        self.refresh_dimensions(run_date)
        if end_date:
            self._publish_marks(self.runs.claim([(start_date or date.min, end_date)]))

    def _refresh(self, run_date: date | None, is_done: Callable[[str], bool]) -> None:
        """Write all stages before refreshing, so an empty extract changes no dimension."""
        spark = self.warehouse.spark
        warehouse = self.warehouse
        self._settle_matching()

        def stage_snapshot(stage: Stage) -> date:
            if is_done(stage.table):
                staged_dates = warehouse.partitions(stage.table) + warehouse.partitions(
                    stage.quarantine
                )
                return date.fromisoformat(max(staged_dates))
            snapshot_date = run_date or self.source.latest_date(stage.source_table)
            snapshot = filter_by_snapshot_date(
                stage.extract(self.source), snapshot_date
            )
            if self.enforce_widths:
                write_width_checked_stage(warehouse, stage, snapshot, snapshot_date)
            else:
                write_stage(warehouse, stage.table, snapshot)
            return snapshot_date

        snapshot_dates = dict(
            zip(MEMBER_STAGES, map_concurrently(spark, stage_snapshot, MEMBER_STAGES))
        )

        def refresh_from_stage(dimension: Dimension) -> None:
            stage = get_stage(dimension)
            updates = to_dimension_updates(
                dimension,
                filter_by_snapshot_date(self.read(stage.table), snapshot_dates[stage]),
            )
            configured_dimension = replace(dimension, folds_names=self.ignore_case)
            refresh_dimension(
                warehouse, configured_dimension, updates, snapshot_dates[stage]
            )

        map_concurrently(
            spark, refresh_from_stage, [d for d in DIMENSIONS if not is_done(d.table)]
        )
        if self.enforce_widths:
            require_dimension_widths(warehouse)
        if not all(map(is_done, key_maps.TABLES.values())):
            self._store_key_maps(snapshot_dates)

    def _settle_matching(self) -> None:
        stored_setting = self.warehouse.mark(_IGNORE_CASE_MARKER)
        if stored_setting is None:
            self._publish_marks({_IGNORE_CASE_MARKER: str(self.ignore_case)})
        elif stored_setting != str(self.ignore_case):
            raise StarloomError(
                f"this mart was begun with ignore_case={stored_setting}"
            )

    def _store_key_maps(self, snapshot_dates: SnapshotDates) -> None:
        salespeople = filter_by_snapshot_date(
            self.read(SALESPERSON_STAGE.table), snapshot_dates[SALESPERSON_STAGE]
        )
        name_lookups = build_name_lookups(self.source, snapshot_dates)
        key_lookups = facts.build_key_lookups(
            name_lookups, self.warehouse, salespeople, self.ignore_case
        )
        with self.warehouse.load() as load:
            self.runs.add_run(load, key_lookups, max(snapshot_dates.values()))
            load.marks[_FULL_STAGE_MARKER] = ""

    def _reload(self, feed: OrderFeed, days: list[date], until: datetime) -> None:
        markers = {_CUTOFF_MARKER: until.isoformat()}
        if days:
            self._stage_orders(feed, to_single_day_ranges(days))
            self._load_stage(to_single_day_ranges(days), markers)
        else:
            self._publish_marks(markers)

    def _stage_orders(
        self, feed: OrderFeed, date_ranges: Sequence[DateRange], whole_before: str = ""
    ) -> None:
        staged = extract_orders(feed, self.runs.serving(date_ranges))
        if self.warehouse.has(RECOVERED):
            staged = facts.with_recovered_keys(staged, self.read(RECOVERED))
        markers = {_FULL_STAGE_MARKER: whole_before}
        write_stage(
            self.warehouse, ORDER_STAGE, facts.price_and_validate(staged), markers
        )

    def _load_stage(
        self, overwrite_ranges: Sequence[DateRange], markers: Mapping[str, str]
    ) -> None:
        """Extend the calendar, then write facts and rejects; publish them if all keys exist."""
        warehouse = self.warehouse
        staged = self.read(ORDER_STAGE)
        days = distinct_days(staged, "order_date")
        extend_calendar(warehouse, min(days), max(days))
        partitions_to_clear = [
            key
            for key in {*warehouse.partitions(FACTS), *warehouse.partitions(REJECTS)}
            if any(
                start <= parse_date_key(int(key)) <= end
                for start, end in overwrite_ranges
            )
        ]
        new_facts = facts.select_facts(staged)
        rejects = rebalance_for_write(facts.select_rejects(staged), "date_key")
        with warehouse.load() as load:
            run_concurrently(
                warehouse.spark,
                lambda: load.replace_partitions(
                    REJECTS, rejects, "date_key", partitions_to_clear
                ),
                lambda: load.replace_partitions(
                    FACTS,
                    facts.repartition_and_sort(new_facts),
                    "date_key",
                    partitions_to_clear,
                ),
                lambda: facts.require_known_keys(new_facts, self),
            )
            load.marks |= {**markers, **self.runs.claim(to_single_day_ranges(days))}

    def _publish_marks(self, markers: Mapping[str, str]) -> None:
        with self.warehouse.load() as load:
            load.marks |= markers
