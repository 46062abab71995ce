"""Find equal substrings of a text by interval expansion on its Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform", 2013, stopping at a maximum prefix length. The text is treated as
cyclic, so it needs no sentinel and may contain any byte.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import KeyGroups, run_start_mask, concat_ranges, stable_argsort

_BYTES_PER_KEY = 7


def group_equal_substrings(text: np.ndarray, length: int) -> KeyGroups:
    """Group the positions of a cyclic text by the ``length``-byte substring starting at each."""
    suffixes = suffix_array(text, length)
    lcp = bounded_lcp(text[suffixes - 1], length)
    return KeyGroups(suffixes, np.flatnonzero(lcp < length))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    byte_ranks = np.cumsum(np.bincount(text) > 0)
    digits = byte_ranks[text] - 1
    keys = digits
    for shift in range(1, _BYTES_PER_KEY):
        keys = keys * byte_ranks[-1] + np.roll(digits, -shift)
    order = stable_argsort(keys)
    prefix_length = _BYTES_PER_KEY
    while prefix_length < depth:
        keys[order] = np.cumsum(run_start_mask(keys[order])) - 1
        keys = keys * len(text) + np.roll(keys, -prefix_length)
        order = stable_argsort(keys)
        prefix_length *= 2
    return order


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, capping values at ``limit``.

    Level ``n`` prepends one byte to the strings of level ``n - 1``. If such a string's interval
    ends at a boundary that no shorter string reached, the LCP at that boundary is ``n``. Only those
    intervals are extended further, so each boundary is visited once across all levels.
    """
    index = _BackwardIndex(bwt)
    size = len(bwt)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(limit):
        starts, ends = index.extend(starts, ends)
        is_unvisited = lcp[ends] == limit
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:size]


class _BackwardIndex:
    """The last-to-first (LF) mapping, plus each row's previous and next row with the same byte."""

    def __init__(self, bwt: np.ndarray) -> None:
        size = len(bwt)
        order = np.argsort(bwt, kind="stable")
        is_run_start = run_start_mask(bwt[order])
        self.to_first, self.previous, self.next = np.empty((3, size), np.int32)
        self.to_first[order] = np.arange(size)
        self.previous[order] = np.where(is_run_start, -1, np.roll(order, 1))
        self.next[order] = np.roll(np.where(is_run_start, size, order), -1)

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all backward extensions of the given disjoint, half-open intervals.

        A byte's first and last occurrence in an interval map to the bounds of its extension. The
        extensions are also disjoint, so sorting the bounds pairs each start with its end.
        """
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        lf_rows = self.to_first[rows]
        first_rows = lf_rows[self.previous[rows] < np.repeat(starts, widths)]
        last_rows = lf_rows[self.next[rows] >= np.repeat(ends, widths)]
        return np.sort(first_rows), np.sort(last_rows) + 1
