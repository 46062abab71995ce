"""Discover the ready-to-run queries and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starloom import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    modules = pkgutil.walk_packages(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        if not module.name.endswith("_sql")
        for name, function in inspect.getmembers(import_module(module.name), _is_query)
    }


def get_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return (inspect.getdoc(query) or "").partition("\n")[0]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation == "DataFrame"
