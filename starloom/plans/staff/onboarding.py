"""Apply department and hire requests in bulk, with the same result as sequential processing.

A hire request gets or creates its department, then its manager, and then inserts the employee.
Each request sees the rows created by earlier ones, but no loop is needed:

* A missing parent is created by the first request that references its name, found by aggregation.
* Ids are assigned by numbering all new rows in request order.
* A parent resolves to the highest id for its name so far, computed as a running maximum.

Rejected requests are filtered out first, so they create nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit, struct, when

from starloom.concurrency import run_concurrently
from starloom.functions.conditions import first_matching_label
from starloom.functions.money import PAY_TYPE
from starloom.functions.text import concat_skip_null, name_match_keys
from starloom.operators.joins import alias_columns, lookup, union_all
from starloom.operators.keys import highest_key
from starloom.operators.pruning import BatchIds
from starloom.operators.windows import max_before, with_row_number, with_window_measures
from starloom.plans.staff.lookups import max_id_per_name
from starloom.plans.staff.schema import (
    DEPARTMENTS,
    EMPLOYEES,
    REJECTED_REQUESTS,
    REQUEST_OUTCOMES,
)
from starloom.sources.warehouse import LoadTransaction

# Defaults for pay fields omitted from a hire request.
DEFAULT_PAY = {"salary": Decimal(48000), "commission": Decimal(4500)}

IS_HIRE = "request_kind = 'hire'"
IS_DEPARTMENT = "request_kind = 'department'"

_OUTCOME_SCHEMA = "request_id bigint, status string, department_id bigint, manager_id bigint, employee_id bigint"
_PERSON_NAME_COLUMNS = ("first_name", "last_name")
_MANAGER_NAME_EXPRS = (
    "manager_first_name AS first_name",
    "manager_last_name AS last_name",
)

# Event order within a single request.
_PARENT_ADDED, _PARENT_SOUGHT, _HIRE_ADDED = range(3)

# Join key expressions for matching a name, keyed by column alias.
_Name = Mapping[str, Column]


def as_stored_departments(departments: DataFrame) -> DataFrame:
    """Add the lineage columns that distinguish source departments from request-created ones."""
    return departments.selectExpr(
        "*", "bigint(NULL) AS request_id", "'existing' AS origin"
    )


def as_stored_employees(employees: DataFrame) -> DataFrame:
    """Add the lineage columns that distinguish source employees from request-created ones."""
    return employees.selectExpr(
        "*", "bigint(NULL) AS request_id", "string(NULL) AS added_as"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults for omitted pay and add ``reason``: the rejection reason, or null if valid."""
    pay_columns = {
        name: when(array_contains("omitted", name), value)
        .otherwise(col(name))
        .cast(PAY_TYPE)
        for name, value in DEFAULT_PAY.items()
    }
    rejection_rules = {
        "unknown_kind": f"NOT ({IS_HIRE} OR {IS_DEPARTMENT})",
        "no_description": f"{IS_DEPARTMENT} AND department_desc IS NULL",
        "no_department": f"{IS_HIRE} AND department_name IS NULL",
        "negative_pay": f"{IS_HIRE} AND (salary < 0 OR commission < 0)",
    }
    reason = first_matching_label(
        {name: expr(rule) for name, rule in rejection_rules.items()}
    )
    return requests.withColumns(pay_columns).withColumn("reason", reason)


def add_departments(load: LoadTransaction, requests: DataFrame) -> None:
    """Apply only the department requests. Does not require the employees table."""
    validated = validate_requests(
        _pending_requests(load, requests.filter(IS_DEPARTMENT))
    )
    existing = load.warehouse.read(DEPARTMENTS)
    valid = validated.filter("reason IS NULL")
    department_keys = name_match_keys(["department_name"], False)
    added = load.append(DEPARTMENTS, _new_departments(existing, valid, department_keys))
    _record_outcomes(load, validated, added.rows.select("request_id", "department_id"))


def apply_requests(
    load: LoadTransaction, requests: DataFrame, ignore_case: bool = False
) -> None:
    """Apply department and hire requests to the stored tables in ``request_id`` order.

    All writes share one transaction, so no request is partially applied. Requests that already
    have an outcome are skipped, so reruns are idempotent. With ``ignore_case``, departments and
    managers are matched regardless of case and trailing spaces; stored text is not normalized.
    """
    warehouse = load.warehouse
    departments = warehouse.read(DEPARTMENTS)
    employees = warehouse.read(EMPLOYEES)
    validated = validate_requests(_pending_requests(load, requests))
    valid = validated.filter("reason IS NULL")
    hires = valid.filter(IS_HIRE)
    department_keys, employee_keys = (
        name_match_keys(columns, ignore_case)
        for columns in (["department_name"], _PERSON_NAME_COLUMNS)
    )

    def resolve_departments() -> tuple[DataFrame, DataFrame]:
        added = load.append(
            DEPARTMENTS, _new_departments(departments, valid, department_keys)
        ).rows
        references = hires.select("request_id", "department_name")
        events = added.withColumn("event", lit(_PARENT_ADDED))
        return added, _max_id_as_of_request(
            references, departments, events, department_keys, "department_id"
        )

    def resolve_employees() -> tuple[DataFrame, DataFrame]:
        added = _new_employees(employees, hires, employee_keys)
        references = hires.selectExpr("request_id", *_MANAGER_NAME_EXPRS)
        return added, _max_id_as_of_request(
            references, employees, added, employee_keys, "employee_id"
        )

    (new_departments, department_ids), (employee_events, manager_ids) = (
        run_concurrently(warehouse.spark, resolve_departments, resolve_employees)
    )
    new_employees = load.append(
        EMPLOYEES, _as_employees(employee_events, department_ids, manager_ids)
    )

    hired = new_employees.rows.filter("added_as = 'hire'")
    applied = [
        hired.select("request_id", "department_id", "manager_id", "employee_id"),
        new_departments.filter("origin = 'requested'").select(
            "request_id", "department_id"
        ),
    ]
    _record_outcomes(load, validated, union_all(applied))


def _pending_requests(load: LoadTransaction, requests: DataFrame) -> DataFrame:
    if not load.warehouse.has(REQUEST_OUTCOMES):
        return requests
    processed = BatchIds(requests, "request_id").narrow(
        load.warehouse.read(REQUEST_OUTCOMES)
    )
    return (
        requests
        if processed.isEmpty()
        else requests.join(processed, "request_id", "left_anti")
    )


def _new_departments(
    departments: DataFrame, valid_requests: DataFrame, keys: _Name
) -> DataFrame:
    """Build a department for each department request and each unknown name first used by a hire."""
    requested = valid_requests.filter(IS_DEPARTMENT).selectExpr(
        "request_id", "department_name", "department_desc", "'requested' AS origin"
    )
    inferred = (
        _first_unmatched_mentions(
            valid_requests,
            departments,
            keys,
            "request_id",
            "request_kind",
            "department_name",
        )
        .filter(IS_HIRE)
        .selectExpr(
            "request_id",
            "department_name",
            "department_name AS department_desc",
            "'onboarding' AS origin",
        )
    )
    max_id = highest_key(departments, "department_id")
    return with_row_number(
        requested.union(inferred), ["request_id"], "department_id", max_id
    )


def _new_employees(employees: DataFrame, hires: DataFrame, keys: _Name) -> DataFrame:
    """Build a row for each hire and each missing manager, who inherits the hire's pay."""
    common_columns = ("request_id", "salary", "commission")
    hired = hires.selectExpr(
        *common_columns, *_PERSON_NAME_COLUMNS, f"{_HIRE_ADDED} AS event"
    )
    manager_refs = hires.selectExpr(
        *common_columns, *_MANAGER_NAME_EXPRS, f"{_PARENT_ADDED} AS event"
    )
    mentions = hired.union(manager_refs).dropna(subset=list(_PERSON_NAME_COLUMNS))
    columns = ("request_id", "event", "salary", "commission", *_PERSON_NAME_COLUMNS)
    first_mentions = _first_unmatched_mentions(mentions, employees, keys, *columns)
    managers = first_mentions.filter(col("event") == _PARENT_ADDED)
    max_id = highest_key(employees, "employee_id")
    return with_row_number(
        hired.unionByName(managers), ["request_id", "event"], "employee_id", max_id
    )


def _first_unmatched_mentions(
    mentions: DataFrame, existing: DataFrame, keys: _Name, *columns: str
) -> DataFrame:
    """Return the first mention of each name not in ``existing``.

    ``columns`` defines both the sort order and the output columns.
    """
    first_mentions = mentions.groupBy(alias_columns(keys)).agg(
        F.min(struct(*columns)).alias("first")
    )
    existing_keys = existing.select(alias_columns(keys)).distinct()
    return first_mentions.join(existing_keys, list(keys), "left_anti").select("first.*")


def _max_id_as_of_request(
    references: DataFrame,
    existing: DataFrame,
    added: DataFrame,
    keys: _Name,
    id_column: str,
) -> DataFrame:
    """Resolve each request's referenced name to the highest matching id as of that request."""
    key_names = list(keys)
    key_exprs = alias_columns(keys)
    events = union_all(
        [
            references.select(
                "request_id", lit(_PARENT_SOUGHT).alias("event"), *key_exprs
            ),
            added.select(
                "request_id", "event", *key_exprs, col(id_column).alias("added_id")
            ),
        ]
    ).dropna(subset=key_names)
    windowed = with_window_measures(
        events, key_names, ["request_id", "event"], newest=max_before("added_id")
    )
    lookup_events = windowed.filter(col("event") == _PARENT_SOUGHT)
    return lookup(
        lookup_events,
        max_id_per_name(existing.withColumns(keys), key_names, id_column),
        key_names,
    ).select("request_id", coalesce("newest", id_column).alias(id_column))


def _as_employees(
    events: DataFrame, department_ids: DataFrame, manager_ids: DataFrame
) -> DataFrame:
    managers = manager_ids.withColumnRenamed("employee_id", "manager_id")
    joined = events.join(department_ids, "request_id").join(
        managers, "request_id", "left"
    )
    is_hire = col("event") == _HIRE_ADDED
    derived_columns = {
        "manager_id": when(is_hire, col("manager_id")),
        "file_folder": concat_skip_null(*_PERSON_NAME_COLUMNS),
        "added_as": when(is_hire, "hire").otherwise("manager"),
    }
    return joined.withColumns(derived_columns).drop("event")


def _record_outcomes(
    load: LoadTransaction, validated: DataFrame, applied: DataFrame
) -> None:
    rejected = validated.filter("reason IS NOT NULL")
    outcomes = union_all(
        [
            load.warehouse.read(REQUEST_OUTCOMES, if_absent=_OUTCOME_SCHEMA).limit(0),
            applied.withColumn("status", lit("applied")),
            rejected.select("request_id", lit("refused").alias("status")),
        ]
    )
    run_concurrently(
        load.warehouse.spark,
        lambda: load.append(REQUEST_OUTCOMES, outcomes),
        lambda: load.append(REJECTED_REQUESTS, rejected),
    )
