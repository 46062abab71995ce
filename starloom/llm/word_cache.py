"""A word-level tokenization cache that avoids re-encoding frequent words."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np

from starloom.llm.arrays import (
    KeyGroups,
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.llm.words import WordSpans

_SLOT_BITS = 21
_MAX_CACHED_IDS = 10_000_000

_Encoder = Callable[[list[bytes]], Iterable[list[int]]]


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WordCache:
    """Caches the token ids of recent words, using about 100 MB regardless of corpus size.

    The cache is direct-mapped and keyed by a 128-bit hash. A new word evicts the entry in its slot.
    """

    def __init__(self) -> None:
        self._forget()

    def encode(self, words: WordSpans, encoder: _Encoder) -> RaggedArray:
        """Return the token ids of each text by concatenating the ids of its words.

        ``encoder`` receives the distinct uncached words in sorted order and yields the ids of each.
        """
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        hash1, hash2 = words.hashes(1), words.hashes(2)
        slots = (hash1 >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero((entries[:, 0] != hash1) | (entries[:, 1] != hash2))

        miss_groups = KeyGroups.of(hash1[misses], hash2[misses])
        unique_misses = miss_groups.first(misses)
        packed_spans = self._learn(words.spellings(unique_misses), encoder)
        new_entries = np.column_stack(
            [hash1[unique_misses], hash2[unique_misses], packed_spans]
        )
        entries[misses] = new_entries[miss_groups.spread(np.arange(len(unique_misses)))]
        insert_mask = run_start_mask(slots[unique_misses])
        self._slots[slots[unique_misses][insert_mask]] = new_entries[insert_mask]

        starts, counts = entries.view(np.int32).T[4:]
        token_ids = np.frombuffer(self._ids, np.int32).take(
            concat_ranges(starts, counts)
        )
        return RaggedArray(token_ids, lengths_to_offsets(counts)).regrouped(
            words.starts.offsets
        )

    def _learn(self, words: list[bytes], encoder: _Encoder) -> np.ndarray:
        """Store the token ids of new words and return each (offset, count) packed into a uint64."""
        order = sorted(range(len(words)), key=words.__getitem__)
        offsets = array("i", [len(self._ids)])
        for token_ids in encoder([words[index] for index in order]):
            self._ids.fromlist(token_ids)
            offsets.append(len(self._ids))
        spans = np.empty((len(order), 2), np.int32)
        spans[order] = np.column_stack([offsets[:-1], np.diff(offsets)])
        return spans.view(np.uint64)

    def _forget(self) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, 3), np.uint64)
        self._ids = array("i")
