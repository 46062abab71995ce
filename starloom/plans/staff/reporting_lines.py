"""The management hierarchy. A root is an employee without a manager; depth is not limited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from starloom.functions.conditions import first_matching_label
from starloom.functions.money import PAY_SUM_TYPE
from starloom.operators.hierarchy import CYCLE, ROOT, AncestryEndpoints, Forest
from starloom.operators.joins import alias_columns, join_parent_columns, lookup

# Folders in a path are separated by a backslash and a space.
PATH_SEPARATOR = "\\ "


def reporting_paths(employees: DataFrame) -> DataFrame:
    """Return each descendant of a root with their folder path from that root, ordered by id.

    A null folder anywhere in the management chain makes the path null.
    """
    prefix = when(isnull("manager_id"), "").otherwise(PATH_SEPARATOR)
    forest = Forest(
        employees, "employee_id", "manager_id", trail=concat(prefix, "file_folder")
    )
    paths = forest.lines().selectExpr("node AS employee_id", "trail AS file_path")

    manager_columns = {
        "manager_last_name": "last_name",
        "manager_first_name": "first_name",
    }
    non_roots = employees.filter(isnotnull("manager_id"))
    joined = join_parent_columns(
        non_roots, "manager_id", employees, "employee_id", **manager_columns
    )
    employee_columns = (
        "employee_id",
        "last_name",
        "first_name",
        "department_id",
        "file_folder",
    )
    report = joined.join(paths, "employee_id").select(
        *employee_columns, "file_path", *manager_columns, "manager_id"
    )
    return report.orderBy("employee_id")


def ancestor_bridge(employees: DataFrame) -> DataFrame:
    """Build the ancestor bridge table for employees who reach a root, including self-pairs."""
    paths = Forest(
        employees, "employee_id", "manager_id", trail=array("employee_id")
    ).lines()
    return paths.select(
        "*", posexplode("trail").alias("level", "ancestor_id")
    ).selectExpr(
        "node AS employee_id",
        "ancestor_id",
        "depth - level AS distance",
        "level = 0 AS ancestor_is_root",
    )


def team_rollup(employees: DataFrame) -> DataFrame:
    """Roll up team size and pay for each employee who reaches a root, including that employee."""
    measures = {
        "team_size": lit(1).cast("bigint"),
        "team_salary": coalesce("salary", lit(0)).cast(PAY_SUM_TYPE),
        "team_commission": coalesce("commission", lit(0)).cast(PAY_SUM_TYPE),
    }
    values = employees.select(
        col("employee_id").alias("node"), *alias_columns(measures)
    )
    direct_reports = employees.groupBy(col("manager_id").alias("node")).count()
    teams = Forest(employees, "employee_id", "manager_id").with_subtree_totals(
        values, list(measures)
    )
    return teams.join(direct_reports, "node", "left").selectExpr(
        "node AS employee_id",
        "root AS root_id",
        "depth",
        "coalesce(count, 0) AS direct_reports",
        *measures,
        "height AS levels_below",
    )


def unreachable_employees(employees: DataFrame) -> DataFrame:
    """Return the employees whose management chain never reaches a root, with the reason.

    ``anchor_id`` is the lowest id in the cycle that the chain enters or, for a dangling chain, the
    employee whose manager is unknown.
    """
    endpoints = AncestryEndpoints(employees, "employee_id", "manager_id")
    cycle_members = endpoints.cycle_members()
    cycle_lengths = cycle_members.groupBy("anchor").agg(
        count("*").cast("int").alias("cycle_length")
    )
    unreachable = endpoints.lines().filter(col("ending") != ROOT)
    unreachable = lookup(
        join_parent_columns(
            unreachable, "node", cycle_members, "node", in_cycle=lit(True)
        ),
        cycle_lengths,
        ["anchor"],
    )
    reasons = {
        "in_cycle": col("in_cycle"),
        "below_cycle": col("ending") == CYCLE,
        "unknown_manager": col("anchor") == col("node"),
    }
    return unreachable.select(
        col("node").alias("employee_id"),
        first_matching_label(reasons, otherwise="below_unknown").alias("problem"),
        col("anchor").alias("anchor_id"),
        "cycle_length",
    )
