"""Replay stored tables through a streaming job in chunks, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from starloom.concurrency import map_concurrently
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import SourceTables
from starloom.streaming.batches import read_stream, run_available_now


def replay_as_streams(
    source: SourceTables,
    ordering_cols: Mapping[str, str],
    job: Callable[..., DataStreamWriter],
    num_chunks: int = 3,
) -> None:
    """Replay all rows of the given tables through ``job``, which receives one stream per table.

    ``ordering_cols`` maps each table to the column that determines its arrival order. The job
    stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = source.spark
    input_dirs = {table: new_scratch_path(spark, "inbox") for table in ordering_cols}
    chunks_per_table = map_concurrently(
        spark,
        lambda table: cut(source.read(table), ordering_cols[table], num_chunks),
        input_dirs,
    )
    for chunks in zip(*chunks_per_table):
        for chunk_df, input_dir in zip(chunks, input_dirs.values()):
            chunk_df.write.mode("append").parquet(input_dir)
        run_available_now(
            job(
                *(
                    read_stream(spark, table, input_dir)
                    for table, input_dir in input_dirs.items()
                )
            )
        )


def cut(df: DataFrame, column: str, num_chunks: int) -> list[DataFrame]:
    """Split a DataFrame into roughly equal chunks by consecutive ranges of a non-null column."""
    probabilities = [i / num_chunks for i in range(num_chunks)]
    quantiles = percentile_approx(column, probabilities, 100).cast("array<string>")
    bounds = df.agg(quantiles).first()[0] or [None] * num_chunks

    value = col(column)
    data_type = df.schema[column].dataType
    bound_conditions = [value >= lit(bound).cast(data_type) for bound in bounds[1:]]
    condition_pairs = pairwise([lit(True), *bound_conditions, lit(False)])
    return [
        df.filter(gte_lower & ~gte_upper) for gte_lower, gte_upper in condition_pairs
    ]
