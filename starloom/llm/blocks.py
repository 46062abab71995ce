"""Multi-pass processing for operators that need corpus-wide information for each document.

Documents are shuffled once, into *blocks* of a few megabytes. Each block pre-aggregates by key and
sends the result to the key's shard, so even a hot key that occurs in every document is sent only
once per block. The replies are cogrouped with the same shuffled documents for the next pass.
A block's contents and order depend only on the input rows, so a lost task can be safely recomputed.
Duplicate texts are distributed by id; only rows with the same id and text are always co-located.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import RaggedArray
from starloom.llm.packets import (
    PACKET_SCHEMA,
    Packet,
    Responder,
    serialize_packets,
    deserialize_packets,
)
from starloom.llm.workers import ship_library
from starloom.operators.joins import union_all

# A task needs about 30 times its block size in memory. Larger blocks produce fewer, larger packets.
BLOCK_BYTES_SETTING = "spark.starloom.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 6 << 20
_MIN_BLOCK_BYTES = 64 << 10
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Block:
    """One partition of documents, sorted by id, with the replies to its request packets."""

    rows: pa.Table
    inbox: pa.Table | None = None

    @property
    def number(self) -> int:
        return self.rows["block"][0].as_py()

    @cached_property
    def ids(self) -> np.ndarray:
        """The ``doc_id`` values, with nulls replaced by the maximum int64 so they sort last."""
        return self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    @cached_property
    def texts(self) -> RaggedArray:
        return RaggedArray.of_texts(self.rows["text"])

    def replies(self, topic: str, column_index: int = 0) -> np.ndarray:
        """Return one column of the replies for ``topic``, concatenated in shard order."""
        packets = deserialize_packets(self.inbox.filter(pc.field("topic") == topic))
        return np.concatenate(
            [np.empty(0, np.int64), *(p.columns[column_index] for p in packets)]
        )


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus hash-partitioned into ``count`` blocks, one per Spark partition."""

    rows: DataFrame
    columns: list[str]
    count: int
    n_bytes: int
    replies: tuple[DataFrame, ...] = ()

    @classmethod
    def deal(cls, docs: DataFrame) -> BlockedCorpus:
        """Scan the documents once to compute their size, then lazily repartition into blocks."""
        spark = docs.sparkSession
        ship_library(spark)
        row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
        n_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        block_bytes = int(
            spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES))
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = max(
            -(-n_bytes // block_bytes), min(n_partitions, n_bytes // _MIN_BLOCK_BYTES)
        )
        blocks_df = docs.select(
            pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
            col("doc_id").cast("long").alias("doc_id"),
            col("text").alias("text"),
            struct("*").dropFields("text").alias("others"),
        )
        return cls(
            blocks_df.repartitionById(n_blocks, "block"),
            docs.columns,
            n_blocks,
            n_bytes,
        )

    def requests(self, request_fn: Callable[[Block], Iterable[Packet]]) -> DataFrame:
        """Build the request packets. Each block sends at most one per topic and shard."""
        return self._apply(
            lambda block: serialize_packets(request_fn(block)), PACKET_SCHEMA
        )

    def answered(
        self, requests_df: DataFrame, responder: Responder, n_shards: int = 0
    ) -> BlockedCorpus:
        """Return the corpus with the shards' replies attached.

        Packets with a negative block number receive no reply.
        """

        def build_replies(table: pa.Table) -> pa.Table:
            packets = deserialize_packets(table)
            replies = zip(packets, responder([packet.columns for packet in packets]))
            return serialize_packets(
                p._replace(columns=columns) for p, columns in replies if p.block >= 0
            )

        replies_df = (
            requests_df.repartitionById(n_shards or self.count, "shard")
            .groupBy("shard", "topic")
            .applyInArrow(build_replies, PACKET_SCHEMA)
            .repartitionById(self.count, "block")
        )
        return replace(self, replies=(*self.replies, replies_df))

    def exchange(
        self, request_fn: Callable[[Block], Iterable[Packet]], responder: Responder
    ) -> BlockedCorpus:
        """Add one request/reply round trip, using as many shards as there are blocks."""
        return self.answered(self.requests(request_fn), responder)

    def derive(
        self, compute_fn: Callable[[Block], Mapping[str, object]], added_ddl: str
    ) -> DataFrame:
        """Drop the original text and add the computed columns declared in ``added_ddl``."""
        added_schema = StructType.fromDDL(added_ddl)
        schema = StructType([*added_schema.fields, self.rows.schema["others"]])
        arrow_schema = to_arrow_schema(schema)

        def add_columns(block: Block) -> pa.Table:
            columns = {**compute_fn(block), "others": block.rows["others"]}
            return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

        passthrough_cols = {
            name.lower(): col("others")[name].alias(name) for name in self.columns
        }
        if "text" not in added_schema.names:
            del passthrough_cols["text"]
        output_cols = passthrough_cols | {
            name: col(name) for name in added_schema.names
        }
        return self._apply(add_columns, schema).select(*output_cols.values())

    def _apply(
        self, func: Callable[[Block], pa.Table], schema: StructType | str
    ) -> DataFrame:
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
        by_block = self.rows.groupBy("block")
        if not self.replies:
            return by_block.applyInArrow(
                lambda rows: func(Block(rows.sort_by(sort_keys))), schema
            )
        # A union loses its partitioning. Restore it so that Spark doesn't reshuffle the documents.
        replies_df = union_all(self.replies).repartitionById(self.count, "block")
        return by_block.cogroup(replies_df.groupBy("block")).applyInArrow(
            lambda rows, replies: func(Block(rows.sort_by(sort_keys), replies)), schema
        )
