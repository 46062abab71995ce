"""Test the staff jobs on a fictional company with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.errors import LoadStopped
from starloom.plans.staff import jobs, lookups, pay
from starloom.plans.staff.onboarding import apply_requests
from starloom.plans.staff.schema import (
    DEPARTMENTS,
    EMPLOYEES,
    REJECTED_DEPARTMENTS,
    REJECTED_EMPLOYEES,
    REJECTED_REQUESTS,
    REQUEST_OUTCOMES,
)
from starloom.queries import staff
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse
from tests.building import make_source_df, write_source_tables
from tests.comparing import assert_same_rows
from tests.one_by_one import (
    compute_case_insensitive_outcomes,
    compute_sequential_outcomes,
)


def department(dept_id: int, description: str = "Work") -> dict:
    return {
        "department_id": dept_id,
        "department_name": f"D{dept_id}",
        "department_desc": description,
    }


def employee(
    employee_id: int,
    dept_id: int | None,
    manager_id: int | None,
    salary=1,
    commission=None,
) -> dict:
    return {
        "employee_id": employee_id,
        "department_id": dept_id,
        "manager_id": manager_id,
        "first_name": "P",
        "last_name": str(employee_id),
        "salary": Decimal(salary),
        "commission": commission and Decimal(commission),
        "file_folder": f"P{employee_id}",
    }


def hire(
    request_id: int,
    dept_name: str | None,
    last_name: str,
    manager_name: str | None,
    **overrides,
) -> dict:
    return {
        "request_id": request_id,
        "request_kind": "hire",
        "department_name": dept_name,
        "first_name": "P",
        "last_name": last_name,
        "manager_first_name": "P",
        "manager_last_name": manager_name,
        "file_folder": "ignored",
    } | overrides


COMPANY_TABLES = {
    "departments": [department(dept_id) for dept_id in range(1, 7)],
    "employees": [
        employee(1, 4, None, 78000),
        employee(2, 3, 1, 68000),
        employee(3, 1, 1, 76000),
        employee(4, 2, 1, 72000),
        employee(5, 3, 4, 44000, 5000),
        employee(6, 3, None, 65000, 4000),
        employee(7, 3, 4, 66000, 2000),
        employee(8, 4, 3, 54000, 5000),
    ],
    "staff_requests": [
        hire(1, "New", "10", "9", omitted=["salary", "commission"]),
        hire(2, "D4", "9", "1", salary=Decimal(42000), commission=Decimal(1500)),
        hire(3, "Never", "12", "13", salary=Decimal(-1)),
        {
            "request_id": 4,
            "request_kind": "department",
            "department_name": "Undescribed",
        },
        *(
            {"request_id": n, "request_kind": "department"} | department(n)
            for n in range(7, 11)
        ),
    ],
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory) -> Warehouse:
    """Return the company warehouse after two interrupted and two complete runs of the staff job."""
    source_dir = write_source_tables(
        tmp_path_factory.mktemp("company"), **COMPANY_TABLES
    )
    target_dir = str(tmp_path_factory.mktemp("stored"))
    for fail_on_tables in ({EMPLOYEES, REQUEST_OUTCOMES}, {jobs.PATHS_REPORT}):
        failing_warehouse = Warehouse(spark, target_dir, fail_on_tables.issubset)
        with pytest.raises(LoadStopped):
            jobs.run_staff_job(
                SourceTables.from_folder(spark, source_dir), failing_warehouse
            )
    jobs.run_staff_job_from_path(spark, source_dir, target_dir)
    return jobs.run_staff_job_from_path(spark, source_dir, target_dir)


def test_each_request_is_applied_once(company):
    new_employees = company.read(EMPLOYEES).filter("request_id IS NOT NULL")
    assert_same_rows(
        new_employees,
        [
            (9, 11, None, "P", "9", 48000, 4500, "P9", 1, "manager"),
            (10, 11, 9, "P", "10", 48000, 4500, "P10", 1, "hire"),
            (11, 4, 1, "P", "9", 42000, 1500, "P9", 2, "hire"),
        ],
    )
    new_depts = company.read(DEPARTMENTS).filter("department_id > 9").drop("request_id")
    assert_same_rows(
        new_depts, [(10, "D10", "Work", "requested"), (11, "New", "New", "onboarding")]
    )
    rejected = company.read(REJECTED_REQUESTS).select("request_id", "reason")
    assert_same_rows(rejected, [(3, "negative_pay"), (4, "no_description")])


def test_salary_ranking(company):
    columns = (
        "department_rank",
        "next_lowest",
        "next_highest",
        "avg_salary",
        "total_compensation",
    )
    assert_same_rows(
        company.read(jobs.RANKING_REPORT).select("employee_id", *columns),
        [
            (1, 1, 54000, None, 58000, 78000),
            (2, 1, 66000, None, 60750, 294000),
            (3, 1, None, None, 76000, 154000),
            (4, 1, None, None, 72000, 226000),
            (5, 4, None, 65000, 60750, 644000),
            (6, 3, 44000, 66000, 60750, 431000),
            (7, 2, 65000, 68000, 60750, 362000),
            (8, 2, 42000, 78000, 58000, 490000),
            (9, 1, 48000, None, 48000, 595000),
            (10, 1, None, 48000, 48000, 595000),
            (11, 3, None, 54000, 58000, 687500),
        ],
    )


def test_reporting_paths(company):
    paths = dict(
        company.read(jobs.PATHS_REPORT).select("employee_id", "file_path").collect()
    )
    assert sorted(paths) == [2, 3, 4, 5, 7, 8, 10, 11]
    assert (paths[5], paths[10], paths[11]) == (r"P1\ P4\ P5", r"P9\ P10", r"P1\ P9")


@pytest.mark.parametrize(("floor", "earners"), [(4500, 4), (0, 7), (-1, 0), (None, 0)])
def test_commission_report(company, floor, earners):
    report = pay.employees_by_commission(
        company.read(EMPLOYEES), company.read(DEPARTMENTS), floor
    )
    assert report.count() == earners
    assert report.dtypes == company.read(jobs.COMMISSION_REPORT).dtypes


def test_reports_are_sorted(spark, awkward_dir, many_partitions):
    names = [
        row.department_name
        for row in staff.salary_ranking(spark, awkward_dir).collect()
    ]
    assert names == sorted(
        names, key=lambda name: (name is not None, name), reverse=True
    )
    ids = [
        row.employee_id for row in staff.reporting_paths(spark, awkward_dir).collect()
    ]
    assert ids == sorted(ids)


def test_batched_requests_match_sequential_results(
    spark, awkward_dir, warehouse, many_partitions
):
    source = SourceTables.from_folder(spark, awkward_dir)
    jobs.load_unvalidated(source, warehouse)
    with warehouse.load() as load:
        apply_requests(load, source.read("staff_requests"))
    assert_same_rows(
        warehouse.read(REQUEST_OUTCOMES), compute_sequential_outcomes(awkward_dir)
    )


def test_validated_load_cascades_rejections(spark, tmp_path, warehouse):
    source_dir = write_source_tables(
        tmp_path / "source",
        departments=[department(1, "d" * 150 + " "), department(2, "d" * 151)],
        employees=[
            *(employee(1, 1, 2), employee(2, None, 1), employee(3, 1, 3)),
            *(employee(4, 2, None), employee(5, 1, 4), employee(6, 1, 5)),
            *(employee(7, 9, 8, salary=-1), employee(8, 1, 7), employee(9, 1, 99)),
        ],
    )
    jobs.load_validated(SourceTables.from_folder(spark, source_dir), warehouse)
    assert_same_rows(
        warehouse.read(EMPLOYEES).select("employee_id"), [(1,), (2,), (3,)]
    )
    assert_same_rows(
        warehouse.read(REJECTED_DEPARTMENTS).select("department_id"), [(2,)]
    )
    assert dict(
        warehouse.read(REJECTED_EMPLOYEES).select("employee_id", "status").collect()
    ) == {
        4: "unknown_department",
        5: "manager_refused",
        6: "manager_refused",
        7: "negative_pay",
        8: "manager_refused",
        9: "unknown_manager",
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_case_insensitive_requests_match_sequential_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = staff.org_onboard_ignoring_case(spark, data_dir)
    assert_same_rows(actual, compute_case_insensitive_outcomes(data_dir))


def test_case_insensitive_lookup_prefers_highest_id_over_exact_match(spark):
    name_variants = [department(1), department(2) | {"department_name": "d1 "}]
    departments = make_source_df(spark, "departments", name_variants)
    names_df = spark.sql("SELECT 'D1' AS name")
    for ignore_case, expected in ((False, 1), (True, 2)):
        actual = lookups.with_department_id(names_df, departments, "name", ignore_case)
        assert_same_rows(actual, [("D1", expected)])


def test_employee_merge_is_idempotent_and_insert_only(spark, tmp_path, warehouse):
    initial = {"departments": [department(1)], "employees": [employee(1, 1, None)]}
    jobs.load_validated(
        SourceTables.from_folder(spark, write_source_tables(tmp_path / "a", **initial)),
        warehouse,
    )
    incoming = [
        employee(1, 9, 3, salary=5),
        employee(2, 1, 1),
        employee(3, 9, 2),
        employee(4, 1, 3),
    ]
    for _ in range(2):
        jobs.merge_employees(make_source_df(spark, "employees", incoming), warehouse)
        stored = warehouse.read(EMPLOYEES).select("employee_id", "manager_id", "salary")
        assert_same_rows(stored, [(1, None, 1), (2, 1, 1)])
    rejected = (
        warehouse.read(REJECTED_EMPLOYEES)
        .filter("merge = 2")
        .select("employee_id", "status")
    )
    assert dict(rejected.collect()) == {
        1: "id_taken",
        3: "unknown_department",
        4: "manager_refused",
    }
