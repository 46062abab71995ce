"""A canonical, length-limited Huffman code for token ids, with vectorized encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starloom.llm.arrays import (
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)

# The decoder reads 32 bits from a code's first byte, and up to 7 of them may precede the code.
MAX_CODE_LENGTH = 24


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code with independently decodable blocks.

    Codes are assigned in order of length and then id, so the lengths fully define them. Each row is
    byte-aligned and written most significant bit first. Its *checkpoints* are the bit offsets at
    which its blocks start.

    Attributes:
        lengths: The code length of each id, or 0 if the id has no code.
        block: The number of ids per block.
    """

    lengths: np.ndarray
    block: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, max_bits: int, block_size: int
    ) -> HuffmanCode:
        """Build an optimal code of at most ``max_bits`` by package-merge (Larmore and Hirschberg)."""
        used_ids = np.flatnonzero(counts)
        if not max(len(used_ids) - 1, 1).bit_length() <= max_bits <= MAX_CODE_LENGTH:
            raise ValueError(
                f"no code of at most {max_bits} bits for {len(used_ids)} ids"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        leaf_weights = counts[used_ids]
        weights, leaf_masks = leaf_weights[:0], []
        for _ in range(max_bits):
            weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
            order = np.argsort(weights, kind="stable")
            weights = weights[order]
            leaf_masks.append(order < len(leaf_weights))

        lengths = np.zeros(len(counts), np.uint8)
        n_selected = max(2 * len(used_ids) - 2, len(used_ids))
        for is_leaf in reversed(leaf_masks):
            n_leaves = np.count_nonzero(is_leaf[:n_selected])
            lengths[used_ids[:n_leaves]] += 1
            n_selected = 2 * (n_selected - n_leaves)
        return cls(lengths, block_size)

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the encoded bytes and the checkpoints of each row."""
        lengths = self.lengths.take(ids.values)
        if not lengths.all():
            raise ValueError("an id has no code")
        unaligned_offsets = lengths_to_offsets(lengths)
        row_bit_offsets = unaligned_offsets[ids.offsets]
        row_byte_offsets = lengths_to_offsets(-(-np.diff(row_bit_offsets) // 8))
        positions = unaligned_offsets[:-1] + ids.spread(
            (8 * row_byte_offsets - row_bit_offsets)[:-1]
        )

        # Each code fits within 64 bits of the start of the 32-bit word in which it begins.
        shifted_codes = self._codes.take(ids.values) >> (positions & 31).view(np.uint64)
        positions >>= 5
        run_starts = np.flatnonzero(run_start_mask(positions))
        merged = np.bitwise_or.reduceat(shifted_codes, run_starts)
        words = np.zeros(row_byte_offsets[-1] // 4 + 2, np.uint32)
        words[positions[run_starts]] = merged >> 32
        words[positions[run_starts] + 1] |= merged.astype(np.uint32)

        n_blocks = -(-ids.lengths // self.block)
        block_indices = RaggedArray(
            concat_ranges(np.zeros_like(n_blocks), n_blocks),
            lengths_to_offsets(n_blocks),
        )
        starts = unaligned_offsets[
            block_indices.spread(ids.offsets[:-1]) + block_indices.values * self.block
        ]
        checkpoints = RaggedArray(
            starts - block_indices.spread(row_bit_offsets[:-1]), block_indices.offsets
        )
        return (
            RaggedArray(
                words.astype(">u4").view(np.uint8)[: row_byte_offsets[-1]],
                row_byte_offsets,
            ),
            checkpoints,
        )

    def decode(
        self, rows: RaggedArray, checkpoints: RaggedArray, counts: np.ndarray
    ) -> RaggedArray:
        """Decode ``counts`` ids from each row, starting at its first given checkpoint.

        All blocks are decoded in lockstep, with one table lookup per id.
        """
        ids_by_prefix, lengths_by_prefix = self._table
        overrun_bytes = self.block * self._longest // 8 + 1
        padded = rows.values.tobytes() + bytes(overrun_bytes + 4)
        lookahead = np.ndarray(len(padded) - 4, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        positions = checkpoints.values + checkpoints.spread(8 * rows.offsets[:-1])
        decoded = np.empty((self.block, len(positions)), np.uint32)
        for step_ids in decoded:
            prefixes = (
                lookahead.take(positions >> 3)
                << (positions & 7).astype(np.uint32)
                >> 32 - self._longest
            )
            step_ids[:] = ids_by_prefix.take(prefixes)
            positions += lengths_by_prefix.take(prefixes)

        token_offsets = (
            concat_ranges(np.zeros_like(counts), checkpoints.lengths) * self.block
        )
        valid_mask = (
            np.arange(self.block)
            < (checkpoints.spread(counts) - token_offsets)[:, None]
        )
        return RaggedArray(decoded.T[valid_mask], lengths_to_offsets(counts))

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The coded ids in canonical order, and the number of decoding table entries for each."""
        order = np.argsort(self.lengths, kind="stable")
        ids = order[self.lengths[order] > 0]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        ids, entry_counts = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(entry_counts)[:-1]
        return codes << 64 - self._longest

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        ids = np.repeat(*self._in_code_order).astype(np.uint32)
        return ids, self.lengths[ids]
