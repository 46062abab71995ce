"""Prefix-filter signatures built from combinations of each set's rarest tokens.

Two similar sets are guaranteed to share a signature. Standard prefix filtering indexes single
tokens, so a frequent token makes candidate pairs of all sets that contain it. Here tokens are
grouped into frequency classes, and class ``k`` is indexed by combinations of ``k`` tokens, which
are far more selective. The prefix is extended to compensate. (Wang, Xiao, Qin, Wang, Zhang and
Ishikawa, "Local similarity search for unstructured text", 2016.)
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from starloom.llm.arrays import KeyGroups, concat_ranges
from starloom.llm.words import chain_hashes


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix signature scheme for a Jaccard ``threshold``.

    A token's *band* is ``floor(log2(frequency))``, where the frequency is the number of sets that
    contain it, or any overestimate that is consistent across sets. ``class_starts`` gives the first
    band of classes 2, 3 and so on.
    """

    threshold: Fraction
    class_starts: tuple[int, ...] = (5, 10)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a match, which is also the smallest matching set size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self, tokens: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of a set of ascending token hashes, and the *reach* of each.

        The reach is an upper bound on the size of a matching set: for the first signature that two
        similar sets share, neither set's size exceeds the other's reach. Tokens in band 0 are
        unique to this set and produce no signatures.
        """
        frequency_order = np.argsort(bands, kind="stable")
        tokens, bands = tokens[frequency_order], bands[frequency_order]
        size = len(tokens)
        # A pair is matched at the smaller set's level, so cover every level that set could have.
        levels = range(self._level(self.least_overlap(size)), self._level(size) + 1)
        parts = [
            part
            for level in levels
            for part in self._combinations(tokens, bands, level)
        ]
        signatures, misses = map(np.concatenate, zip(*parts))
        groups = KeyGroups.of(signatures)
        max_overlap = size - groups.reduce(np.minimum, misses)
        num, denom = self.threshold.as_integer_ratio()
        return (
            groups.first(signatures).view(np.int64),
            max_overlap * (num + denom) // num - size,
        )

    def _level(self, size: int) -> int:
        """Return the bucketing level for a set of the given size.

        Each class is hashed into ``2 ** (level - 1)`` buckets and tokens are combined only within a
        bucket, which keeps the number of combinations proportional to the set size. A bucket of
        class ``k`` has an overhead of ``k - 1`` tokens, and the total overhead must stay below the
        minimum overlap. At level 0, all tokens are indexed individually.
        """
        overhead = math.comb(len(self.class_starts) + 1, 2)
        return (
            (self.least_overlap(size) // (2 * overhead)).bit_length() if overhead else 0
        )

    def _combinations(
        self, tokens: np.ndarray, bands: np.ndarray, level: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-class prefix signatures and a lower bound on unmatched tokens before each."""
        class_ids = np.searchsorted(
            self.class_starts if level else (), bands, side="right"
        )
        n_buckets = 1 << max(level - 1, 0)
        buckets = KeyGroups.of(
            class_ids * n_buckets + (tokens >> 32).view(np.int64) % n_buckets
        )
        bucket_starts = buckets.spread(buckets.starts)
        ranks = np.empty(len(tokens), np.int64)
        ranks[buckets.order] = np.arange(len(tokens))
        ranks -= bucket_starts

        # If no signature is shared, each token that completes one implies another unmatched token.
        max_misses = len(tokens) - self.least_overlap(len(tokens))
        end_indices = np.flatnonzero(ranks >= class_ids)[: max_misses + 1]
        results = []
        for class_id in range(len(self.class_starts) + 1):
            misses = np.flatnonzero(
                (class_ids[end_indices] == class_id) & (bands[end_indices] > 0)
            )
            first_indices = end_indices[misses]
            hashes = tokens[first_indices]
            for _ in range(class_id):
                n_choices = ranks[first_indices]
                first_indices = buckets.order[
                    concat_ranges(bucket_starts[first_indices], n_choices)
                ]
                hashes = chain_hashes(
                    np.repeat(hashes, n_choices), tokens[first_indices]
                )
                misses = np.repeat(misses, n_choices)
            results.append((hashes, misses))
        return results
