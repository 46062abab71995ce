"""Test the streaming jobs with duplicates, late data, arbitrary batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.operators.layout import append_compacting
from starloom.plans.sales.mart import Mart
from starloom.plans.sales.star import FACTS, PRODUCT
from starloom.plans.staff.jobs import load_unvalidated
from starloom.plans.staff.schema import EMPLOYEES, REQUEST_OUTCOMES
from starloom.queries import load_steps_sql, streams, streams_sql
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse
from starloom.streaming import fleet, orders, products, staff
from starloom.streaming.batches import into_warehouse, read_stream, run_available_now
from tests.building import FEB, JAN, make_arrow_table, line, order
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.one_by_one import compute_sequential_outcomes
from tests.plans import checking_every_write, get_physical_plan


class Inbox:
    """A landing directory where a test writes one table's streaming input."""

    def __init__(self, spark, base_dir: Path, table: str) -> None:
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = read_stream(spark, table, str(self.folder))

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{uuid4().hex}.parquet"
        )


@pytest.fixture
def inbox(spark, tmp_path) -> Callable[[str], Inbox]:
    return partial(Inbox, spark, tmp_path)


@pytest.fixture
def thirds(awkward_dir) -> Callable[..., list[list[dict]]]:
    """Split an edge-case table into three batches, either sorted or shuffled to spread duplicates."""

    def split_table(table: str, by: str | None = None) -> list[list[dict]]:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
        Random(0).shuffle(rows)
        rows.sort(key=lambda row: row.get(by, 0))
        return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]

    return split_table


@pytest.fixture
def run_with_a_stop(spark, warehouse, no_broadcasts):
    """Run a job on each batch, failing the second just before its commit and then restarting."""

    def run(job: Callable, batches_by_source: dict[Inbox, list[list[dict]]]) -> None:
        for batch_index in range(3):
            for source, batches in batches_by_source.items():
                source.deliver(batches[batch_index])
            input_streams = [source.stream for source in batches_by_source]
            if batch_index == 1:
                failing_warehouse = Warehouse(
                    spark, warehouse.root, lambda tables: tables != ["dim_date"]
                )
                with pytest.raises(StreamingQueryException, match="LoadStopped"):
                    run_available_now(job(*input_streams, failing_warehouse))
            run_available_now(job(*input_streams, Warehouse(spark, warehouse.root)))

    return run


def test_committed_batch_is_not_reapplied_after_restart(inbox, warehouse):
    codes = inbox("code_lists")
    codes.deliver([{"code_id": 1}])
    job = partial(
        into_warehouse,
        codes.stream,
        warehouse,
        "codes",
        lambda load, df: load.append("c", df),
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_available_now(job(afterwards=lambda: 1 / 0))
    codes.deliver([{"code_id": 2}])
    run_available_now(job())
    assert_same_rows(warehouse.read("c").select("code_id"), [(1,), (2,)])


def test_micro_batch_joins_use_aqe_for_skew_handling(inbox, warehouse):
    codes, plans = inbox("code_lists"), []
    codes.deliver([{"code_id": 1}])

    def capture_plan(load, batch) -> None:
        plans.append(get_physical_plan(batch.join(batch, "code_id")))

    run_available_now(into_warehouse(codes.stream, warehouse, "codes", capture_plan))
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_lines_are_stored_exactly_once(
    spark, awkward_dir, warehouse, inbox, thirds, run_with_a_stop
):
    source = SourceTables.from_folder(spark, awkward_dir)
    Mart(source, warehouse).refresh_dimensions()
    run_with_a_stop(
        lambda lines, target_warehouse: orders.load_facts(
            lines, Mart(source, target_warehouse)
        ),
        {inbox("order_lines"): thirds("order_lines")},
    )
    assert_matches_sql(warehouse.read(FACTS), awkward_dir, load_steps_sql.KEYED_FACTS)
    ids = [
        warehouse.read(table).select("order_line_id")
        for table in (FACTS, orders.REJECTED_LINES)
    ]
    source_ids = source.read("order_lines").select("order_line_id")
    assert_same_rows(ids[0].union(ids[1]), source_ids.distinct())


def test_daily_counts_are_independent_of_batching(
    awkward_dir, warehouse, inbox, thirds, run_with_a_stop
):
    run_with_a_stop(
        orders.count_daily_orders, {inbox("order_headers"): thirds("order_headers")}
    )
    assert_matches_sql(
        warehouse.read(orders.DAILY_ORDERS), awkward_dir, streams_sql.DAILY_ORDERS
    )


def test_files_read_per_batch_stay_bounded_as_history_grows(spark, inbox, warehouse):
    headers = inbox("order_headers")
    num_batches = 20
    files_read = []
    for i in range(num_batches):
        # Each batch has a new order, a late-arriving order and a duplicate from the first batch.
        headers.deliver([order((i + 1) << 20, 1), order(i + 1, 1), order(0, 1)])
    stream = read_stream(
        spark, headers.table, str(headers.folder), maxFilesPerTrigger="1"
    )

    def count_files(df) -> None:
        files_read.append(
            sum(orders.COUNTED_ORDERS in file for file in df.inputFiles())
        )

    with checking_every_write(count_files):
        run_available_now(orders.count_daily_orders(stream, warehouse))
    assert warehouse.mark(f"stream.{orders.DAILY_ORDERS}.batch") == str(num_batches - 1)
    assert 0 < max(files_read) <= 8
    assert (
        warehouse.read(orders.DAILY_ORDERS).first().order_count == 2 * num_batches + 1
    )


def test_small_appends_are_compacted_without_data_loss(spark, warehouse):
    for i in range(12):
        with warehouse.load() as load:
            append_compacting(load, "ids", spark.range(i, i + 1, numPartitions=1))
    assert len(warehouse.folders("ids")) == 5
    assert_same_rows(warehouse.read("ids"), spark.range(12))


def test_lines_join_headers_in_any_arrival_order(
    awkward_dir, warehouse, inbox, thirds, run_with_a_stop
):
    batches_by_source = {
        inbox(table): thirds(table) for table in ("order_lines", "order_headers")
    }
    run_with_a_stop(orders.match_lines_to_orders, batches_by_source)
    assert_matches_sql(
        warehouse.read(orders.MATCHED_LINES), awkward_dir, streams_sql.MATCHED_LINES
    )


def test_join_state_keeps_full_rows_only_for_unmatched_lines(spark, warehouse, inbox):
    lines = inbox("order_lines")
    headers = inbox("order_headers")
    for order_id in (1, 2):
        lines.deliver([line(1, 1), line(2, 2)])
        headers.deliver([order(order_id, 1)])
        input_streams = (
            read_stream(spark, src.table, str(src.folder)) for src in (lines, headers)
        )
        run_available_now(orders.match_lines_to_orders(*input_streams, warehouse))
    state_df = warehouse.read(orders.ARRIVED_LINES).selectExpr(
        "order_line_id", "isnotnull(item_id)"
    )
    assert_same_rows(state_df, [(1, False), (2, True)])
    assert_same_rows(
        warehouse.read(orders.MATCHED_LINES).select("order_line_id"), [(1,), (2,)]
    )


def test_no_fleet_record_is_lost(
    spark, awkward_dir, warehouse, inbox, thirds, run_with_a_stop
):
    run_with_a_stop(
        fleet.validate_records, {inbox("fleet_records"): thirds("fleet_records")}
    )
    counts = warehouse.read(fleet.DAILY_OUTCOMES)
    assert_matches_sql(counts, awkward_dir, streams_sql.DAILY_RECORD_OUTCOMES)
    feed = SourceTables.from_folder(spark, awkward_dir).read("fleet_records")
    accepted, quarantined = map(
        warehouse.read, (fleet.ACCEPTED_RECORDS, fleet.QUARANTINED_RECORDS)
    )
    assert_same_rows(
        accepted.select(feed.columns).union(quarantined.select(feed.columns)), feed
    )


def test_late_rows_for_applied_snapshot_raise_stale_run_date(
    spark, awkward_dir, warehouse, inbox
):
    items = inbox("stock_item_snapshots")
    source = SourceTables.from_folder(spark, awkward_dir)
    job = products.maintain_products(items.stream, source, warehouse)
    items.deliver(
        [
            {"item_id": 1, "item_name": "Lamp", "snapshot_date": day}
            for day in (JAN, FEB)
        ]
    )
    run_available_now(job)
    items.deliver([{"item_id": 2, "item_name": "Rope", "snapshot_date": JAN}])
    with pytest.raises(StreamingQueryException, match="StaleRunDate"):
        run_available_now(job)


def test_failed_request_batch_consumes_no_ids(
    spark, awkward_dir, warehouse, inbox, thirds, run_with_a_stop
):
    load_unvalidated(SourceTables.from_folder(spark, awkward_dir), warehouse)
    sorted_batches = thirds("staff_requests", by="request_id")
    run_with_a_stop(staff.onboard, {inbox("staff_requests"): sorted_batches})
    expected = compute_sequential_outcomes(awkward_dir)
    assert_same_rows(warehouse.read(REQUEST_OUTCOMES), expected)
    hired = warehouse.read(EMPLOYEES).filter("added_as = 'hire'").select("employee_id")
    assert_same_rows(hired, [outcome[-1:] for outcome in expected if outcome[-1]])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_streamed_requests_match_sequential_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        streams.stream_onboarding(spark, data_dir),
        compute_sequential_outcomes(data_dir),
    )
