"""Looking at physical plans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
_UNPARTITIONED_WINDOW = re.compile(
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan; after ``collect`` it is the one that adaptive execution ended with."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """For each shuffle that is planned, the names of the columns that it moves."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(rows._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", listed)) for listed in inputs]


def assert_scalable(rows: DataFrame) -> None:
    """No product of two tables, no Python per row and no window in a single task."""
    plan = get_physical_plan(rows)
    assert not [
        operator for operator in _UNSCALABLE_OPERATORS if operator in plan
    ], plan
    assert not _UNPARTITIONED_WINDOW.search(plan), plan


@contextmanager
def checking_every_write(
    check: Callable[[DataFrame], None] = assert_scalable,
) -> Iterator[None]:
    """Check each plan that is stored on the way, since a result that is read back shows none."""
    write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *arguments, **options) -> None:
        check(writer._df)
        write(writer, *arguments, **options)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield
