"""Pure-Python reference implementation of the batch job, applying staff requests sequentially."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import pyarrow.parquet as pq


def compute_sequential_outcomes(data_dir: str) -> list[tuple]:
    """Return (request ID, status, department ID, manager ID, employee ID) for each request."""
    return _apply(data_dir, form=str)[0]


def compute_case_insensitive_outcomes(data_dir: str) -> list[tuple]:
    """Return the outcomes when name matching ignores case and trailing spaces.

    The department ID and manager ID are each followed by the corresponding stored name.
    """
    outcomes, department_names, employee_names = _apply(
        data_dir, form=lambda part: part.rstrip(" ").lower()
    )
    return [
        (
            *request,
            department_id,
            *department_names.get(department_id, [None]),
            manager_id,
            *employee_names.get(manager_id, [None] * 2),
            employee_id,
        )
        for *request, department_id, manager_id, employee_id in outcomes
    ]


def _apply(data_dir: str, form: Callable[[str], str]) -> tuple[list[tuple], dict, dict]:
    departments, employees, requests = (
        pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in ("departments", "employees", "staff_requests")
    )
    department_names = {
        row["department_id"]: (row["department_name"],) for row in departments
    }
    employee_names = {
        row["employee_id"]: (row["first_name"], row["last_name"]) for row in employees
    }

    outcomes = []
    for request in sorted(requests, key=lambda row: row["request_id"]):
        department_name = (request["department_name"],)
        if _is_rejected(request):
            result = ("refused", None, None, None)
        elif request["request_kind"] == "department":
            result = (
                "applied",
                _insert_row(department_names, department_name),
                None,
                None,
            )
        else:
            manager_name = (request["manager_first_name"], request["manager_last_name"])
            department_id = _get_or_create_id(department_names, department_name, form)
            manager_id = (
                None
                if None in manager_name
                else _get_or_create_id(employee_names, manager_name, form)
            )
            employee_id = _insert_row(
                employee_names, (request["first_name"], request["last_name"])
            )
            result = ("applied", department_id, manager_id, employee_id)
        outcomes.append((request["request_id"], *result))
    return outcomes, department_names, employee_names


def _is_rejected(request: dict) -> bool:
    if request["request_kind"] == "department":
        return request["department_desc"] is None
    provided_fields = {"salary", "commission"} - set(request["omitted"] or [])
    has_negative_amount = any(
        (request[field] or Decimal(0)) < 0 for field in provided_fields
    )
    return (
        request["request_kind"] != "hire"
        or request["department_name"] is None
        or has_negative_amount
    )


def _insert_row(table: dict, name: object) -> int:
    new_id = max(table, default=0) + 1
    table[new_id] = name
    return new_id


def _get_or_create_id(table: dict, name: tuple, form: Callable[[str], str]) -> int:
    lookup_key = list(map(form, name))
    matching_ids = [
        row_id
        for row_id, stored_name in table.items()
        if None not in stored_name and [*map(form, stored_name)] == lookup_key
    ]
    return max(matching_ids) if matching_ids else _insert_row(table, name)
