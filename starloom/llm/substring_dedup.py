"""Cross-document deduplication of word n-grams (windows), with a count-min sketch prefilter.

1. Each block counts its windows in a count-min sketch and sends the nonzero cells to the shards,
   which merge them. The sketch's width grows with the corpus, and it always stays distributed.
2. A sketch can only overestimate, so a window with an estimated count of one is unique. Only the
   rest are grouped, by a 126-bit fingerprint of their words, to find each one's first document.
3. Each block removes the words covered by windows that occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from starloom.llm.arrays import KeyGroups, merge_spans
from starloom.llm.blocks import Block, BlockedCorpus
from starloom.llm.packets import Columns, KeySpace, Packet, rowwise_responder
from starloom.llm.words import WordSpans, window_hashes

# Counters saturate at this value, since all that matters is whether a window repeats.
_MIN_REPEAT_COUNT = 2


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, depth: int = 2, cells_per_byte: float = 2.0
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim on the input texts. Each word is
    removed with its trailing whitespace, and the rest of ``text`` is unchanged; null becomes empty.
    Adds ``n_words`` and ``n_removed``. Rows with the same id are not deduplicated against each
    other, and null ids sort last.

    The sketch has ``depth`` rows of ``cells_per_byte`` counters per byte of text. A smaller sketch
    passes more false positives to the grouping step but gives the same result.
    """
    blocks = BlockedCorpus.deal(docs)
    sketch = CountMinSketch(
        depth, max(int(blocks.n_bytes * cells_per_byte), 1), blocks.count
    )

    def build_windows(block: Block) -> _Windows:
        return _Windows(block, window, sketch)

    return (
        blocks.exchange(lambda block: build_windows(block).own_sketch(), sketch.merge)
        .exchange(
            lambda block: build_windows(block).suspects_by_shard(),
            rowwise_responder(_has_earlier_occurrence),
        )
        .derive(
            lambda block: build_windows(block).cut(),
            "text string, n_words long, n_removed long",
        )
    )


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a count-min sketch whose rows are concatenated and split across shards."""

    depth: int
    width: int
    shards: int

    @property
    def space(self) -> KeySpace:
        return KeySpace(self.depth * self.width, self.shards)

    def cells(self, first_hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
        """Return cell indices, ordered by sketch row, from two independent hashes per item."""
        row_space = KeySpace(self.width, 1)
        return np.concatenate(
            [
                row_space.keys(first_hashes + np.uint64(row) * second_hashes)
                + row * self.width
                for row in range(self.depth)
            ]
        )

    def merge(self, sketches: list[Columns]) -> Iterator[Columns]:
        """Merge one shard of the blocks' sketches and return the totals for each block's cells."""
        totals = np.zeros(self.space.shard_size, np.uint8)
        for deltas, counts in sketches:
            cells = np.cumsum(deltas)
            totals[cells] = np.minimum(totals[cells] + counts, _MIN_REPEAT_COUNT)
        return ([totals[np.cumsum(deltas)]] for deltas, _ in sketches)


class _Windows:
    """A block's windows. Each pass recomputes them, which is cheaper than storing them."""

    def __init__(self, block: Block, width: int, sketch: CountMinSketch) -> None:
        self.block = block
        self.width = width
        self.sketch = sketch
        self.words = WordSpans.of(block.texts)
        self.starts = self.words.starts.window_starts(width)
        self.halves = [
            window_hashes(self.words.hashes(seed), width)[self.starts.values]
            for seed in (1, 2)
        ]

    def own_sketch(self) -> Iterator[Packet]:
        cells, counts = np.unique(self.sketch.cells(*self.halves), return_counts=True)
        capped_counts = np.minimum(counts, _MIN_REPEAT_COUNT)
        return self.sketch.space.packets(
            "sketch", self.block.number, cells, capped_counts
        )

    @cached_property
    def suspects(self) -> np.ndarray:
        """Indices of candidate duplicates: windows that the merged sketch counts more than once."""
        totals = self.block.replies("sketch").astype(np.uint8)
        counts = KeyGroups.of(self.sketch.cells(*self.halves)).spread(totals)
        return np.flatnonzero(
            counts.reshape(self.sketch.depth, -1).min(axis=0) >= _MIN_REPEAT_COUNT
        )

    def suspects_by_shard(self) -> Iterator[Packet]:
        keys, checks = self._fingerprints()
        groups = KeyGroups.of(keys, checks)
        doc_ids = self.block.ids[self.starts.row_at(self.suspects)]
        return KeySpace(1 << 62, self.sketch.shards).packets(
            "first", self.block.number, *map(groups.first, (keys, checks, doc_ids))
        )

    def cut(self) -> dict[str, object]:
        groups = KeyGroups.of(*self._fingerprints())
        rows = self.starts.row_at(self.suspects)
        doc_ids = self.block.ids[rows]
        is_duplicate = groups.spread(self.block.replies("first") > 0)
        is_duplicate |= groups.spread(groups.first(doc_ids)) < doc_ids

        starts = self.starts.values[self.suspects[is_duplicate]]
        starts, ends, rows = merge_spans(
            starts, starts + self.width, rows[is_duplicate]
        )
        texts = self.block.texts
        word_starts = np.append(self.words.starts.values, len(texts.values))
        byte_ends = np.minimum(word_starts[ends], texts.offsets[rows + 1])
        return {
            "text": texts.without(word_starts[starts], byte_ends).to_strings(),
            "n_words": self.words.counts,
            "n_removed": np.bincount(rows, ends - starts, len(texts)),
        }

    def _fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        first_hashes, second_hashes = (hashes[self.suspects] for hashes in self.halves)
        return (first_hashes >> 2).view(np.int64), second_hashes.view(np.int64)


def _has_earlier_occurrence(
    keys: np.ndarray, checks: np.ndarray, holders: np.ndarray
) -> np.ndarray:
    """Return whether each window also occurs in another block's document with a smaller id."""
    groups = KeyGroups.of(keys, checks)
    return groups.spread(groups.reduce(np.minimum, holders)) < holders
