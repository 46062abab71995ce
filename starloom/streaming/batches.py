"""A streaming file source and an exactly-once ``foreachBatch`` sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.sources.schemas import SCHEMAS
from starloom.sources.scratch import scratch_scope
from starloom.sources.warehouse import LoadTransaction, Warehouse


def read_stream(
    spark: SparkSession, table: str, input_dir: str, **options: str
) -> DataFrame:
    """Stream Parquet files from a directory using the source table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(input_dir)


def into_warehouse(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[LoadTransaction, DataFrame], None],
    afterwards: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Return a writer that runs ``apply_batch`` in one transaction per micro-batch.

    The caller sets a trigger and starts the query. The batch ID is committed with the data, so an
    already published batch is skipped if Spark replays it after a restart. ``afterwards`` runs
    after every batch, including skipped ones, and must be idempotent.
    """
    batch_id_key = f"stream.{name}.batch"

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            if batch_id > int(warehouse.mark(batch_id_key) or -1):
                with warehouse.load() as txn:
                    apply_batch(txn, batch_df)
                    txn.marks[batch_id_key] = str(batch_id)
            if afterwards:
                afterwards()

    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        apply_once
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
