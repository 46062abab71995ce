"""Streaming state persisted across micro-batches, bucketed to limit how much each batch reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright

from starloom.operators.layout import append_compacting, rebalance_for_write
from starloom.operators.pruning import BatchIds
from starloom.sources.warehouse import LoadTransaction

_BUCKET_COLUMN = "id_bucket"
# Ranges of about a million consecutive IDs are assigned round-robin to a fixed number of buckets.
_ID_RANGE_BITS = 20
_NUM_BUCKETS = 4096


class BucketedStateTable:
    """A table partitioned by buckets of an id, as one batch's load sees it.

    Ids that arrive together are mostly close, so a batch touches few buckets and only their files
    are listed. Nothing is forgotten: a row of any age is found in its bucket.
    """

    def __init__(self, txn: LoadTransaction, table: str, id_column: str) -> None:
        self._load = txn
        self._table = table
        self._id = id_column
        self._bucket = pmod(
            shiftright(id_column, _ID_RANGE_BITS), lit(_NUM_BUCKETS)
        ).cast("int")

    def recall(self, batch_df: DataFrame) -> DataFrame | None:
        """Return the stored state for the batch's IDs, or ``None`` if the table doesn't exist yet."""
        warehouse = self._load.warehouse
        if not warehouse.has(self._table):
            return None
        buckets = [
            bucket for (bucket,) in batch_df.select(self._bucket).distinct().collect()
        ]
        state_df = warehouse.read_partitions(self._table, buckets).drop(_BUCKET_COLUMN)
        return BatchIds(batch_df, self._id).narrow(state_df)

    def add(self, df: DataFrame) -> DataFrame:
        """Append rows to the state table and read them back."""
        bucketed_df = rebalance_for_write(
            df.withColumn(_BUCKET_COLUMN, self._bucket), _BUCKET_COLUMN
        )
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, self._id)
        return append_compacting(
            self._load, self._table, sorted_df, _BUCKET_COLUMN
        ).rows.drop(_BUCKET_COLUMN)


def deduplicate_new_records(
    df: DataFrame, id_column: str, *seen_dfs: DataFrame | None
) -> DataFrame:
    """Deduplicate by ID and drop IDs found in ``seen_dfs``. Rows sharing an ID must be identical."""
    new_df = df.dropDuplicates([id_column])
    for seen_df in seen_dfs:
        if seen_df is not None:
            new_df = new_df.join(seen_df.select(id_column), id_column, "left_anti")
    return new_df
