"""Cross-document deduplication of exact byte substrings, using many small suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so *windows* (substrings of the
minimum length) are first partitioned such that equal windows reach the same shard:

1. Each window has an *anchor*, a shorter substring chosen by content alone (a minimizer). The
   shards count the anchors. A window whose anchor is in only one document cannot be a duplicate.
2. The remaining windows are merged into passages and shuffled by anchor. On each shard, a suffix
   array and its Burrows-Wheeler transform identify the first document containing each window.
3. Each block removes the bytes covered by windows that occur in an earlier document.

Hashes are used only for routing. Windows are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, left, lit, struct

from starloom.llm.arrays import (
    KeyGroups,
    RaggedArray,
    slice_by_size,
    run_start_mask,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from starloom.llm.blocks import Block, BlockedCorpus
from starloom.llm.bwt import group_equal_substrings
from starloom.llm.packets import Columns, KeySpace, Packet, rowwise_responder
from starloom.llm.words import chain_hashes, sliding_uint64

# Routing strategies for an anchor's windows. Most are routed by the page where the anchor first
# occurs, which keeps a duplicated passage together. Frequent anchors would skew that page's shard,
# so they are routed by anchor hash, and the most frequent ones by the hash of each window.
_NOWHERE, _BY_ANCHOR, _BY_WINDOW, _FIRST_PAGE = range(4)
_PAGE_BYTES = 8192
_HOT_KEY_THRESHOLD = 1 << 9

_KEYS_PER_BYTE = 1 << 8
_INDEX_BYTES = 1 << 18
_TILE_SIZE = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NO_OWNER = np.iinfo(np.int64).max


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    frequent: int = _HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find substrings of at least ``min_length`` UTF-8 bytes that occur in a lower-id document.

    Replaces ``text`` with ``n_bytes``, the maximal duplicate ``spans`` (``start``, exclusive
    ``end``) and the remaining bytes in ``kept``. Substrings are matched on the input and never
    cross documents; null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last.

    ``whole_characters`` widens spans to character boundaries. An anchor with more than ``frequent``
    occurrences is treated as a hot key and spread across the cluster; the result is unaffected.
    """
    if not 1 <= min_length <= _TILE_SIZE:
        raise ValueError(f"min_length must be from 1 to {_TILE_SIZE}")
    blocks = BlockedCorpus.deal(docs)
    key_space = KeySpace(blocks.n_bytes * _KEYS_PER_BYTE, blocks.count)

    def build_windows(block: Block) -> _Windows:
        return _Windows(block, min_length, key_space)

    choose_routes = rowwise_responder(partial(_assign_routes, frequent))
    return (
        blocks.exchange(
            lambda block: build_windows(block).anchor_counts(), choose_routes
        )
        .exchange(
            lambda block: build_windows(block).passage_packets(),
            partial(_index, min_length),
        )
        .derive(
            lambda block: build_windows(block).cut(whole_characters),
            "n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def remove_repeated_spans(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return ``docs`` with the spans from :func:`find_repeated_spans` removed from ``text``.

    Characters are never split. Rows whose text is entirely removed are dropped; null stays null.
    """
    # Pack the input columns into a struct to avoid name collisions with the search's columns.
    row_struct = struct("*").withField("text", left("text", lit(0))).alias("row")
    spans_df = find_repeated_spans(
        docs.select("doc_id", "text", row_struct), min_length, True
    )
    text = concat("row.text", col("kept").cast("string"))
    retained_df = spans_df.filter((F.length("kept") > 0) | (col("n_bytes") == 0))
    return retained_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


@dataclass(frozen=True)
class _Passages:
    """A block's runs of windows sharing a route, and their distinct texts ordered by shard."""

    starts: np.ndarray
    text_numbers: np.ndarray
    texts: RaggedArray
    routes: np.ndarray
    holders: np.ndarray


class _Windows:
    """A block's windows, grouped into runs that share an anchor. Recomputed on each pass."""

    def __init__(self, block: Block, length: int, key_space: KeySpace) -> None:
        self.block = block
        self.length = length
        self.space = key_space
        texts = block.texts
        self.data = texts.values.tobytes()
        self.eight_bytes = sliding_uint64(self.data)

        anchor_length = length - length * 3 // 8
        starts, anchors = self._anchor_runs(anchor_length)
        rows = texts.row_at(anchors)
        ends = np.append(starts, len(texts.values))[1:]
        ends = np.minimum(ends, texts.offsets[rows + 1] - length + 1)
        starts = np.maximum(starts, texts.offsets[rows])
        is_nonempty = starts < ends
        self.starts = starts[is_nonempty]
        self.ends = ends[is_nonempty]
        self.rows = rows[is_nonempty]
        self.keys = key_space.keys(self._hashes(anchors[is_nonempty], anchor_length))
        self.by_anchor = KeyGroups.of(self.keys)

    def anchor_counts(self) -> Iterator[Packet]:
        groups = self.by_anchor
        in_multiple_docs = groups.reduce(np.maximum, self.rows) > groups.first(
            self.rows
        )
        pages = groups.first(self.starts) // _PAGE_BYTES + (self.block.number << 16)
        return self.space.packets(
            "anchors",
            self.block.number,
            groups.first(self.keys),
            groups.sizes,
            in_multiple_docs,
            pages,
        )

    def passage_packets(self) -> Iterator[Packet]:
        passages = self._passages()
        texts = passages.texts
        lengths = passages.texts.lengths
        shards = passages.routes % self.space.shards
        shard_starts = np.flatnonzero(run_start_mask(shards)).tolist()
        for start, end in zip(shard_starts, [*shard_starts[1:], len(shards)]):
            data = texts.values[texts.offsets[start] : texts.offsets[end]]
            metadata = [
                column[start:end]
                for column in (lengths, passages.routes, passages.holders)
            ]
            yield Packet(
                "passages", self.block.number, int(shards[start]), [data, *metadata]
            )

    def cut(self, whole_characters: bool) -> dict[str, object]:
        texts = self.block.texts
        starts, ends, rows = self._late_windows()
        ends = ends + self.length - 1
        if whole_characters:
            is_continuation = np.append(texts.values >> 6 == 0b10, False)
            is_continuation[texts.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        starts, ends, rows = merge_spans(starts, ends, rows)

        relative_bounds = [starts - texts.offsets[rows], ends - texts.offsets[rows]]
        row_offsets = pa.array(
            np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()
        )
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return {
            "n_bytes": texts.lengths,
            "spans": pa.ListArray.from_arrays(row_offsets, spans),
            "kept": texts.without(starts, ends).to_binary(),
        }

    def _late_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the runs of windows that also occur in a document with a smaller id."""
        passages = self._passages()
        counts, offsets, lengths, first_doc_ids = (
            self.block.replies("passages", n) for n in range(4)
        )
        runs = RaggedArray(
            np.arange(len(first_doc_ids)), lengths_to_offsets(counts)
        ).take(passages.text_numbers)
        starts = runs.spread(passages.starts) + offsets[runs.values]
        rows = self.block.texts.row_at(starts)
        is_duplicate = first_doc_ids[runs.values] < self.block.ids[rows]
        return (
            starts[is_duplicate],
            (starts + lengths[runs.values])[is_duplicate],
            rows[is_duplicate],
        )

    def _passages(self) -> _Passages:
        starts, ends, rows, routes = merge_spans(*self._routed_runs())
        text_to_id: dict[bytes, int] = {}
        spans = zip(starts.data, (ends + self.length - 1).data)
        text_ids = (
            text_to_id.setdefault(self.data[start:end], len(text_to_id))
            for start, end in spans
        )
        groups = KeyGroups.of(np.fromiter(text_ids, np.int64, len(starts)))

        shard_order = np.argsort(
            groups.first(routes) % self.space.shards, kind="stable"
        )
        texts = RaggedArray.of_texts(
            pa.array(text_to_id.keys(), pa.large_binary()).take(shard_order)
        )
        doc_ids = self.block.ids[groups.first(rows)[shard_order]]
        text_indices = groups.spread(np.argsort(shard_order))
        return _Passages(
            starts, text_indices, texts, groups.first(routes)[shard_order], doc_ids
        )

    def _routed_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the runs of candidate duplicate windows, each with its row and route."""
        strategies = self.by_anchor.spread(self.block.replies("anchors"))
        split_counts = np.where(
            strategies == _BY_WINDOW, self.ends - self.starts, strategies != _NOWHERE
        )
        starts = concat_ranges(self.starts, split_counts)
        ends = np.repeat(self.ends, split_counts)
        routes = np.repeat(
            np.where(strategies == _BY_ANCHOR, self.keys, strategies), split_counts
        ).view(np.uint64)
        is_per_window = np.repeat(strategies == _BY_WINDOW, split_counts)
        ends[is_per_window] = starts[is_per_window] + 1
        routes[is_per_window] = self._hashes(starts[is_per_window], self.length)
        hashed_routes = (chain_hashes(routes, np.uint64(1)) >> 24).view(np.int64)
        return starts, ends, np.repeat(self.rows, split_counts), hashed_routes

    def _anchor_runs(self, anchor_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each run of windows sharing an anchor, and that anchor's offset.

        A window's anchor is the leftmost candidate whose prefix has the smallest hash. The text is
        processed in tiles that fit in the CPU cache and whose positions pack below a 16-bit hash.
        """
        n_candidates = self.length - anchor_length + 1
        hash_multiplier = _GOLDEN_RATIO << 8 * max(8 - anchor_length, 0)
        n_windows = len(self.eight_bytes) - self.length + 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for tile_start in range(0, n_windows, _TILE_SIZE):
            prefixes = self.eight_bytes[
                tile_start : min(tile_start + _TILE_SIZE, n_windows) + n_candidates - 1
            ]
            packed_keys = (prefixes * hash_multiplier >> 48).astype(np.uint32) << 16
            packed_keys |= np.arange(len(packed_keys), dtype=np.uint32)
            covered = 1
            while covered < n_candidates:
                step = min(covered, n_candidates - covered)
                packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
                covered += step
            run_starts = np.flatnonzero(run_start_mask(packed_keys))
            starts.append(run_starts + tile_start)
            anchors.append(
                (packed_keys[run_starts] & 0xFFFF).astype(np.int64) + tile_start
            )
        return np.concatenate(starts), np.concatenate(anchors)

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(1, np.uint64)
        for offset in range(0, length, 8):
            surplus_bits = 8 * max(offset + 8 - length, 0)
            hashes = chain_hashes(
                self.eight_bytes[offset:][starts] << surplus_bits, hashes
            )
        return hashes


def _assign_routes(
    frequent: int,
    keys: np.ndarray,
    counts: np.ndarray,
    in_several: np.ndarray,
    pages: np.ndarray,
) -> np.ndarray:
    groups = KeyGroups.of(keys)
    is_shared = groups.sizes + groups.first(in_several) > 1
    totals = groups.reduce(np.add, counts)
    strategies = np.select(
        [~is_shared, totals > frequent * 64, totals > frequent],
        [_NOWHERE, _BY_WINDOW, _BY_ANCHOR],
        _FIRST_PAGE + groups.first(pages),
    )
    return groups.spread(strategies)


def _index(length: int, requests: list[Columns]) -> Iterator[Columns]:
    """Split each passage sent to a shard into runs of windows with the same first document."""
    data, lengths, routes, doc_ids = zip(*requests)
    request_offsets = lengths_to_offsets(np.array([len(part) for part in lengths]))
    data = np.concatenate(data, dtype=np.uint8, casting="unsafe")
    encoded = (
        RaggedArray(data, lengths_to_offsets(np.concatenate(lengths)))
        .to_binary()
        .dictionary_encode()
    )
    text_groups = KeyGroups.of(encoded.indices.to_numpy())
    doc_ids = text_groups.reduce(np.minimum, np.concatenate(doc_ids))

    # Windows on different routes never match, so routes can be indexed in small batches.
    route_groups = KeyGroups.of(text_groups.first(np.concatenate(routes)))
    route_starts = np.append(route_groups.starts, len(doc_ids))
    route_bytes = route_groups.reduce(
        np.add, text_groups.first(np.concatenate(lengths))
    )
    results = []
    for route_slice in slice_by_size(route_bytes, _INDEX_BYTES):
        members = route_groups.order[
            route_starts[route_slice.start] : route_starts[route_slice.stop]
        ]
        passages = RaggedArray.of_texts(encoded.dictionary.take(members))
        results.append(_find_first_owners(passages, doc_ids[members], length))

    counts, *run_columns = map(np.concatenate, zip(*results))
    run_offsets = lengths_to_offsets(counts)
    for passage_indices in np.split(
        text_groups.spread(np.argsort(route_groups.order)), request_offsets[1:-1]
    ):
        runs = concat_ranges(run_offsets[passage_indices], counts[passage_indices])
        yield [counts[passage_indices], *(column[runs] for column in run_columns)]


def _find_first_owners(
    passages: RaggedArray, doc_ids: np.ndarray, length: int
) -> Columns:
    """Return the run count per passage, and each run's offset, length and first document id."""
    windows = passages.window_starts(length)
    doc_id_by_position = np.full(len(passages.values), _NO_OWNER)
    doc_id_by_position[windows.values] = windows.spread(doc_ids)
    groups = group_equal_substrings(passages.values, length)
    first_doc_ids = groups.spread(groups.reduce(np.minimum, doc_id_by_position))[
        windows.values
    ]

    is_run_start = run_start_mask(first_doc_ids)
    is_run_start[windows.offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    rows = windows.row_at(run_starts)
    lengths = np.diff(run_starts, append=len(first_doc_ids))
    return (
        np.bincount(rows),
        run_starts - windows.offsets[rows],
        lengths,
        first_doc_ids[run_starts],
    )
