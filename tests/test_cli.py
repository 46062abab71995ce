"""End-to-end CLI tests covering arguments, output tables and exit codes."""

from __future__ import annotations

import pytest

from starloom.cli import ORDER_REPORT, main
from tests.building import line, order, shop, write_source_tables


def test_loads_mart_and_builds_order_report(spark, tmp_path, warehouse, caplog):
    order_tables = {
        "order_headers": [order(1, 1), order(2, 3)],
        "order_lines": [line(1, 1), line(2, 2)],
    }
    path_args = [
        write_source_tables(tmp_path / "source", **shop(), **order_tables),
        warehouse.root,
    ]
    assert main(["refresh", *path_args]) == 0
    assert main(["load-days", *path_args, "--first", "2013-01-02"]) == 0
    assert main(["order-report", *path_args, "--since", "2013-01-01"]) == 0
    assert [row.date_key for row in warehouse.read(ORDER_REPORT).collect()] == [
        20130103
    ]

    assert main(["load-days", *path_args, "--first", "2013-01-04"]) == 1
    assert "50001" in caplog.text


@pytest.mark.parametrize(
    ("jobs", "table"),
    [
        (["first-load", "catch-up"], "fact_orders"),
        (["staff-run", "staff-load"], "employees"),
        (["fleet-audit"], "fleet_audit"),
        (["fleet-load", "fleet-update"], "repair"),
    ],
)
def test_job_populates_table_and_next_job_preserves_row_count(
    spark, sample_dir, warehouse, jobs, table
):
    row_counts = set()
    for job in jobs:
        assert main([job, sample_dir, warehouse.root]) == 0
        row_counts.add(warehouse.read(table).count())
    assert len(row_counts) == 1 and 0 not in row_counts


def test_query_result_is_saved_under_query_name(spark, sample_dir, warehouse, capsys):
    assert main(["query", sample_dir, warehouse.root, "build_calendar"]) == 0
    assert warehouse.has("build_calendar")
    assert "Saturday" in capsys.readouterr().out
