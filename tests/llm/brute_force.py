"""Pure Python reference implementations of the operators, written for clarity over speed."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def compute_duplicate_masks(rows, width: int) -> list[list[bool]]:
    """For each ``(id, sequence)`` row, flag items in windows that also occur under a smaller ID."""
    ranked = [(math.inf if doc_id is None else doc_id, items) for doc_id, items in rows]
    min_rank_by_window = {}
    for rank, items in ranked:
        for window in sliding_windows(items, width):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    masks = []
    for rank, items in ranked:
        masks.append([False] * len(items))
        for start, window in enumerate(sliding_windows(items, width)):
            if min_rank_by_window[window] < rank:
                masks[-1][start : start + width] = [True] * width
    return masks


def remove_duplicate_spans(docs, min_length: int) -> list[tuple]:
    """Return (ID, byte count, removed spans, retained bytes) for each document."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    results = []
    for (doc_id, data), mask in zip(rows, compute_duplicate_masks(rows, min_length)):
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(data)), mask.__getitem__)
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple((run[0], run[-1] + 1) for run in runs),
                retained_bytes,
            )
        )
    return results


def remove_duplicate_windows(docs, width: int) -> list[tuple]:
    """Return (ID, retained words, word count, removed word count) for each document."""
    rows = [(doc_id, tuple(words(text))) for doc_id, text in docs]
    return [
        (
            doc_id,
            tuple(w for w, is_duplicate in zip(tokens, mask) if not is_duplicate),
            len(tokens),
            sum(mask),
        )
        for (doc_id, tokens), mask in zip(rows, compute_duplicate_masks(rows, width))
    ]


def count_ngrams(texts, order: int) -> Counter:
    counts = Counter()
    for text in texts:
        tokens = tuple(words(lowercase_ascii(text)))
        counts[()] += len(tokens)
        counts.update(
            ngram for n in range(1, order + 1) for ngram in sliding_windows(tokens, n)
        )
    return counts


def compute_backoff_score(
    text, counts: Counter, held_out: Counter, order: int, backoff: float
) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()] - held_out[()], 1)
        if counts[ngram] > held_out[ngram]:
            return (counts[ngram] - held_out[ngram]) / (
                counts[ngram[:-1]] - held_out[ngram[:-1]]
            )
        return backoff * score_ngram(ngram[1:])

    tokens = tuple(words(lowercase_ascii(text)))
    return sum(
        math.log10(score_ngram(tokens[max(n - order, 0) : n]))
        for n in range(1, len(tokens) + 1)
    )


def cluster_near_duplicates(docs, threshold: float, shingle_size: int) -> list[tuple]:
    """Return (ID, shingle count, smallest ID in its connected component) for each document."""
    shingle_sets = []
    for _, text in docs:
        tokens = tuple(words(lowercase_ascii(text)))
        shingle_sets.append(
            set(sliding_windows(tokens, min(shingle_size, len(tokens))))
            if tokens
            else set()
        )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b]) if labels[a] != labels[b] else 0
        )
        if (
            overlap
            and overlap * denominator
            >= (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap) * numerator
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    component_ids = {}
    for (doc_id, _), label in zip(docs, labels):
        if doc_id is not None:
            component_ids[label] = min(doc_id, component_ids.get(label, doc_id))
    return [
        (row[0], len(shingles), component_ids.get(label))
        for row, shingles, label in zip(docs, shingle_sets, labels)
    ]


def detect_contamination(docs, items, width: int) -> list[tuple]:
    """Check each document for overlap with the benchmark items.

    Return (ID, word count, matched word count, matched item IDs as sorted strings,
    contamination flag) for each document.
    """

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_window = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for window in (
            sliding_windows(tokens, min(width, len(tokens))) if tokens else []
        ):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    results = []
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(tokens, length)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window] - {None}
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                tuple(sorted(map(str, matched_ids))),
                bool(matched_positions),
            )
        )
    return results
