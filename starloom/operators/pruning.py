"""Filter a large table to the IDs in a batch while scanning as little data as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, shiftright

from starloom.operators.bitmaps import build_bitmap, holds
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

# A million IDs take 8 MB, which is in line with Spark's own broadcast threshold.
_MAX_BROADCAST_IDS = 1_000_000
# A bitmap of this size has about a million rows. It is prime, so evenly spaced IDs use all bits.
_BITMAP_BITS = 67_108_859
# A batch's ID range is split into about 2**5 buckets, and empty buckets are skipped.
_BUCKET_BITS = 5


class BatchIds:
    """The non-null IDs in one integer column of a batch, used to filter other tables."""

    def __init__(self, batch_df: DataFrame, column: str) -> None:
        self._ids = batch_df.select(column).dropna()
        self._column = column
        min_id, max_id, self._count = self._ids.agg(*self._bounds(), count("*")).first()
        self._ranges = [(min_id, max_id)] if self._count else []
        if self._count and max_id - min_id > 2 * self._count:
            shift = max((max_id - min_id).bit_length() - _BUCKET_BITS, 0)
            buckets_df = self._ids.groupBy(shiftright(column, shift)).agg(
                *self._bounds()
            )
            self._ranges = _merge_adjacent_buckets(sorted(buckets_df.collect()))

    def narrow(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows of ``table`` whose ID is in the batch, regardless of batch size.

        The ID ranges are pushed down as a literal filter. When IDs increase over time, this skips
        most Parquet files, even if the batch has a few old IDs. Batch size only determines the
        join strategy.
        """
        can_broadcast = self._count <= _MAX_BROADCAST_IDS
        ids_df = broadcast(self._ids) if can_broadcast else self._ids.distinct()
        return lookup(self._in_range(table), ids_df, [self._column], "left_semi")

    def prune(self, table: DataFrame) -> DataFrame:
        """Filter like :meth:`narrow` without shuffling the table, allowing false positives.

        If there are too many IDs to broadcast, a bounded-size bitmap is broadcast instead, in
        which distant IDs can collide.
        """
        if self._count <= _MAX_BROADCAST_IDS:
            return self.narrow(table)
        bit_index = pmod(col(self._column), lit(_BITMAP_BITS))
        bitmap_df = materialize(build_bitmap(self._ids, bit_index))
        return self._in_range(table).join(
            broadcast(bitmap_df), holds(bit_index), "left_semi"
        )

    def _in_range(self, table: DataFrame) -> DataFrame:
        predicates = [
            f"`{self._column}` BETWEEN {low} AND {high}" for low, high in self._ranges
        ]
        return table.filter(" OR ".join(predicates) or "false")

    def _bounds(self) -> list[Column]:
        return [F.min(self._column), F.max(self._column)]


def _merge_adjacent_buckets(
    buckets: list[tuple[int, int, int]],
) -> list[tuple[int, int]]:
    """Merge consecutive buckets into ranges, since filtering on dozens of ranges is slow."""
    ranges, prev_bucket_id = [], None
    for bucket_id, low, high in buckets:
        ranges.append(
            (ranges.pop()[0] if prev_bucket_id == bucket_id - 1 else low, high)
        )
        prev_bucket_id = bucket_id
    return ranges
