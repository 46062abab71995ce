"""Word splitting and n-gram hashing, in NumPy and as Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from starloom.llm.arrays import RaggedArray

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_FINALIZER_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * min(n, 8)) - 1 for n in range(_SHORT_WORD_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in concatenated texts. ``starts`` has one row per text."""

    data: bytes
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordSpans:
        """Split texts on ASCII whitespace."""
        data = texts.values
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return cls._between(
            texts, starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        )

    @classmethod
    def cut_before(cls, texts: RaggedArray, start_mask: np.ndarray) -> WordSpans:
        """Split texts before each byte flagged in ``start_mask``, without dropping any bytes."""
        is_boundary = np.append(start_mask, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls._between(texts, boundaries[:-1], boundaries[1:])

    @classmethod
    def _between(
        cls, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> WordSpans:
        starts_by_text = RaggedArray(starts, np.searchsorted(starts, texts.offsets))
        return cls(texts.values.tobytes(), starts_by_text, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return self.starts.lengths

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts.values[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word to 64 bits, eight bytes at a time. ``seed`` selects the hash function."""
        chunks = sliding_uint64(self.data)
        starts = self.starts.values
        lengths = self.ends - self.starts.values
        capped_lengths = np.minimum(lengths, _SHORT_WORD_BYTES)
        length_hashes = chain_hashes(
            np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64), np.uint64(seed)
        )
        hashes = chain_hashes(
            length_hashes.take(capped_lengths),
            chunks[starts] & _PREFIX_BYTE_MASKS.take(capped_lengths),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            next_chunks = chunks[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
                capped_lengths[pending] - offset
            )
            hashes[pending] = chain_hashes(hashes[pending], next_chunks)
            pending = pending[lengths[pending] > offset + 8]
        long_word_hashes = [
            xxhash.xxh3_64_intdigest(word, seed) for word in self.spellings(pending)
        ]
        hashes[pending] = np.array(long_word_hashes, np.uint64)
        return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def chain_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each running hash with the next value in its sequence."""
    mixed = hashes * _HASH_STEP
    mixed += values
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _FINALIZER_MULTIPLIER
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = chain_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def ascii_lowercase(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` as an array. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or null (which explodes to no rows) if empty."""
    return when(count > 0, sequence(lit(0), count - 1))


def ngram_hash(words: Column, start: Column, width: int) -> Column:
    """Hash the n-gram of up to ``width`` words at the 0-based index ``start``."""
    return xxhash64(*(get(words, start + offset) for offset in range(width)))
