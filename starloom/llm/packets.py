"""Compressed columnar batches that reduce shuffle size to a few bytes per row.

Even when compressed, a Spark row takes about 15 bytes in a shuffle, more than twice the size of the
word it describes. A *packet* stores, in columnar form, all the rows of a table that one block of
documents sends to one hash partition (a *shard*). Keys are sorted and delta-encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from starloom.llm.arrays import lengths_to_offsets

PACKET_SCHEMA = "topic string, block int, shard int, columns array<binary>"
# A column's header byte is either its number of byte planes or this marker for uint8 data.
_PLAIN_BYTES = b"\0"

Columns = Sequence[np.ndarray]
# Takes all the packets a shard received for one topic and returns one reply per packet.
Responder = Callable[[list[Columns]], Iterable[Columns]]


class Packet(NamedTuple):
    """Columns exchanged between a block and a shard.

    ``uint8`` columns keep their type; other integer columns are deserialized as ``int64``.
    """

    topic: str
    block: int
    shard: int
    columns: Columns


@dataclass(frozen=True)
class KeySpace:
    """Keys 0 to ``size - 1`` (at most 2**62), partitioned into ``shards`` equal ranges."""

    size: int
    shards: int

    @property
    def shard_size(self) -> int:
        return -(-self.size // self.shards)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.size)).view(np.int64)

    def packets(
        self, topic: str, block: int, keys: np.ndarray, *values: np.ndarray
    ) -> Iterator[Packet]:
        """Partition rows by shard and delta-encode their keys, which ``cumsum`` decodes.

        ``keys`` must be sorted in ascending order.
        """
        shard_starts = np.arange(self.shards + 1) * self.shard_size
        offsets = np.searchsorted(keys, shard_starts)
        shards = np.flatnonzero(np.diff(offsets))
        deltas = np.diff(keys, prepend=0)
        deltas[offsets[shards]] = keys[offsets[shards]] - shard_starts[shards]
        for shard in shards.tolist():
            rows = slice(offsets[shard], offsets[shard + 1])
            yield Packet(
                topic, block, shard, [column[rows] for column in (deltas, *values)]
            )


def concat_packet_rows(requests: list[Columns]) -> list[np.ndarray]:
    """Concatenate :class:`KeySpace` packets into decoded shard-relative keys and value columns."""
    deltas, *values = zip(*requests)
    return [
        np.concatenate([np.cumsum(part) for part in deltas]),
        *map(np.concatenate, values),
    ]


def rowwise_responder(reply_fn: Callable[..., np.ndarray]) -> Responder:
    """Create a responder that applies ``reply_fn`` to the columns from :func:`concat_packet_rows`.

    ``reply_fn`` must return one value per row.
    """

    def respond(requests: list[Columns]) -> Iterator[Columns]:
        offsets = lengths_to_offsets(np.array([len(deltas) for deltas, *_ in requests]))
        return (
            [part]
            for part in np.split(reply_fn(*concat_packet_rows(requests)), offsets[1:-1])
        )

    return respond


def serialize_packets(packets: Iterable[Packet]) -> pa.Table:
    """Serialize packets to ``PACKET_SCHEMA`` rows."""
    codec = zstandard.ZstdCompressor(level=1)
    rows = [
        (*packet[:-1], [_compress(codec, c) for c in packet.columns])
        for packet in packets
    ]
    types = [pa.string(), pa.int32(), pa.int32(), pa.list_(pa.binary())]
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(zip(Packet._fields, types)))
    )


def deserialize_packets(table: pa.Table) -> list[Packet]:
    """Deserialize ``PACKET_SCHEMA`` rows to packets, sorted to make the order deterministic."""
    codec = zstandard.ZstdDecompressor()
    sorted_rows = sorted(zip(*(table[name].to_pylist() for name in Packet._fields)))
    return [
        Packet(*row[:-1], [_decompress(codec, c) for c in row[-1]])
        for row in sorted_rows
    ]


def _compress(codec: zstandard.ZstdCompressor, values: np.ndarray) -> bytes:
    """Compress by byte plane, least significant first, since high bytes compress far better."""
    if values.dtype == np.uint8:
        return _PLAIN_BYTES + codec.compress(values.tobytes())
    values_u64 = values.astype("<u8")
    n_planes = max(-(-int(values_u64.max(initial=0)).bit_length() // 8), 1)
    stream = codec.compressobj(n_planes * len(values_u64))
    parts = [bytes([n_planes])]
    for plane in values_u64.view(np.uint8).reshape(-1, 8).T[:n_planes]:
        parts += stream.compress(plane.copy()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def _decompress(codec: zstandard.ZstdDecompressor, compressed: bytes) -> np.ndarray:
    data = np.frombuffer(codec.decompress(compressed[1:]), np.uint8)
    if compressed.startswith(_PLAIN_BYTES):
        return data
    planes = data.reshape(compressed[0], -1)
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").ravel()
