"""NumPy utilities for vectorized operations on variable-length rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_SIZE = 2 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from the UTF-8 bytes of each string. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow array of numeric lists. Nulls become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(row_values, self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each given position in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, width: int) -> RaggedArray:
        """Return the start positions in ``values`` of each row's sliding windows of ``width``."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return RaggedArray(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def regrouped(self, row_offsets: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive ``row_offsets`` into one row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def viewed_as(self, dtype: np.dtype) -> RaggedArray:
        """Reinterpret rows of bytes as rows of a wider numeric ``dtype``."""
        return RaggedArray(
            self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Remove spans of ``values``. Spans must be sorted, disjoint and each within one row."""
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.values)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        offset_shifts = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return RaggedArray(self.values[keep_mask], self.offsets - offset_shifts)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's bytes."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_strings(self) -> pa.Array:
        """Convert to an Arrow string array. Like Spark, this does not validate UTF-8."""
        return self.to_binary().view(pa.large_string())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


@dataclass(frozen=True)
class KeyGroups:
    """A sort-based group-by index. Groups are numbered in ascending key order."""

    order: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, secondary_keys: np.ndarray | None = None
    ) -> KeyGroups:
        """Group by non-negative integer keys and optional secondary keys.

        Optimized for the case where the secondary key rarely splits a group.
        """
        order = stable_argsort(keys)
        is_start = run_start_mask(keys[order])
        if (
            secondary_keys is not None
            and (run_start_mask(secondary_keys[order]) & ~is_start).any()
        ):
            order = np.lexsort([secondary_keys, keys])
            is_start |= run_start_mask(secondary_keys[order])
        return cls(order, np.flatnonzero(is_start))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def first(self, values: np.ndarray) -> np.ndarray:
        """Return the first value of each group, by input order."""
        return values[self.order[self.starts]]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per group to every member of that group, in input order."""
        result = np.empty(len(self.order), group_values.dtype)
        result[self.order] = np.repeat(group_values, self.sizes)
        return result


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Sorting values is several times faster than ``argsort``, so each key's index is packed into its
    low bits. If packing truncates the keys, a merge sort finishes the nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    overflow_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.astype(np.uint64)
    packed >>= overflow_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if overflow_bits else order


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *labels: np.ndarray
) -> list[np.ndarray]:
    """Merge consecutive spans that touch or overlap and have the same labels.

    Both ``starts`` and ``ends`` must be in ascending order.
    """
    is_start = np.any([run_start_mask(label) for label in labels], axis=0)
    is_start[1:] |= starts[1:] > ends[:-1]
    return [
        starts[is_start],
        ends[np.roll(is_start, -1)],
        *(label[is_start] for label in labels),
    ]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def iter_batch_slices(column: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or list column, each with about ``BATCH_SIZE`` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return slice_by_size(length_fn(column).fill_null(0).to_numpy(), BATCH_SIZE)
