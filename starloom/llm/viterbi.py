"""Subword segmentation of many words in a single Viterbi pass over their trie.

Iterating over sorted words is a depth-first traversal of their trie. The best segmentation of a
prefix does not depend on what follows, so the forward scores along the current path are kept on a
stack, and only the characters after the common prefix with the previous word are processed.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import lru_cache
from math import inf

# SentencePiece's penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 1 << 17

# State of a trie node: its forward score, the last piece of its best segmentation, and the longest
# suffix of its text that is a prefix of some vocabulary piece.
_Node = tuple[float, str, str]


class Segmenter:
    """Segments words with a unigram model or, with ``merges``, byte-pair encoding (BPE).

    A unigram model maximizes the sum of ``scores``. BPE merges adjacent symbols in score order,
    producing the unique segmentation in which every adjacent pair of pieces, encoded in isolation,
    yields that same pair. Allowing only those transitions leaves exactly one path.

    ``fixed`` pieces are matched verbatim (leftmost-longest), and the remaining text is segmented.
    """

    def __init__(
        self, scores: Mapping[str, float], merges: bool, fixed: Collection[str] = ()
    ) -> None:
        vocabulary = _VocabularyCache(scores)
        fixed_pattern = "|".join(map(re.escape, sorted(fixed, key=len, reverse=True)))
        self._fixed = re.compile(f"({fixed_pattern})") if fixed else None
        self._merges = merges
        self._pieces_ending = lru_cache(_CACHE_SIZE)(vocabulary.ending)
        self._may_follow = lru_cache(_CACHE_SIZE)(vocabulary.merge_apart)

    def split(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece.

        Word order does not affect the result, but sorted input maximizes prefix reuse.
        """
        return self._split_around_fixed(words) if self._fixed else self._traverse(words)

    def _split_around_fixed(self, words: Iterable[str]) -> Iterator[list[str]]:
        word_parts = [self._fixed.split(word) for word in words]
        segmentations = self._traverse(
            part for parts in word_parts for part in parts[::2]
        )
        for parts in word_parts:
            pieces = next(segmentations)
            for fixed_piece in parts[1::2]:
                pieces += [fixed_piece, *next(segmentations)]
            yield pieces

    def _traverse(self, words: Iterable[str]) -> Iterator[list[str]]:
        pieces_ending = self._pieces_ending
        may_follow = self._may_follow
        merges = self._merges
        path: list[_Node] = [(0.0, "", "")]
        prev_word = ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            suffix = path[-1][2]
            for next_char in word[prefix_length:]:
                suffix, candidates = pieces_ending(suffix + next_char)
                best_score, best_piece = -inf, next_char
                for piece, offset, score in candidates:
                    forward_score, prev_piece, _ = path[offset]
                    if merges:
                        if may_follow(prev_piece, piece):
                            best_score = forward_score + score
                            best_piece = piece
                            break
                    elif forward_score + score > best_score:
                        best_score = forward_score + score
                        best_piece = piece
                path.append((best_score, best_piece, suffix))
            prev_word = word
            yield _backtrack(path)


class _VocabularyCache:
    """Vocabulary lookups that :class:`Segmenter` memoizes."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._openings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        } | {""}

    def ending(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix that is a prefix of a piece, and the pieces ``text`` ends with.

        Pieces are ordered longest first, each with its offset from the end and its score.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        candidates = [
            (p, -len(p), self._scores.get(p, self._unknown_score)) for p in pieces
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._openings),
            candidates,
        )

    def merge_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE to ``left + right`` reproduces the same pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        pair_scores = [
            get_score(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while (best_score := max(pair_scores, default=-inf)) > -inf:
            index = pair_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del pair_scores[index]
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -inf
                )
            if index:
                pair_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -inf
                )
        return symbols == ([left, right] if left else [right])


def _backtrack(path: list[_Node]) -> list[str]:
    pieces = []
    end = len(path) - 1
    while end:
        piece = path[end][1]
        pieces.append(piece)
        end -= len(piece)
    pieces.reverse()
    return pieces
