"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently, in the caller's job group, and return their results in order.

    Waits for all steps to finish before raising the first exception.
    """
    # Wrap each step separately: Spark stores the running query's id in the wrapper's state.
    wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item (e.g. each table) using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
