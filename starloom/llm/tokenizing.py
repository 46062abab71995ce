"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.arrays import RaggedArray
from starloom.llm.word_cache import WordCache
from starloom.llm.words import WordSpans

_PLAIN_WORD_PATTERN = re.compile(rb"([A-Za-z]+)([.,]?)")
_PROBE_TEXT = " It's  a\tPLAIN Probe, of 12 words.\r\n\x0b\x0cCafé ́x ΣΑΣ a.b,c. "


class TextTokenizer:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding.

    A tokenizer that has an end-of-word suffix, drops whitespace and ignores case runs once per
    distinct word, which is several times faster. All other tokenizers run on whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._definition = definition
        self.vocabulary_size = (
            max(Tokenizer.from_buffer(definition).get_vocab().values()) + 1
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text produces no ids."""
        return self._by_word(texts) if self._works_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> RaggedArray:
        text_bytes = [text.tobytes() for text in RaggedArray.of_texts(texts)]
        return RaggedArray.of_lists(
            pa.array(self._through_library(text_bytes), pa.list_(pa.int32()))
        )

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        return self._cache.encode(
            WordSpans.of(RaggedArray.of_texts(texts)), self._encode_new
        )

    def _through_library(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            e.ids
            for e in self._library.encode_batch_fast(decoded, add_special_tokens=False)
        ]

    def _encode_new(self, words: list[bytes]) -> Iterator[list[int]]:
        """Encode uncached words. Plain words skip normalization and pre-tokenization, the main cost."""
        tokenize = self._library.model.tokenize
        suffix_ids = {
            suffix: [t.id for t in tokenize(suffix.decode())]
            for suffix in (b"", b".", b",")
        }
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_ids = iter(
            self._through_library([w for w, match in zip(words, matches) if not match])
        )
        for match in matches:
            if match:
                yield [
                    token.id for token in tokenize(match[1].decode().lower())
                ] + suffix_ids[match[2]]
            else:
                yield next(fallback_ids)

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable parallelism: a Spark task gets one core, but the library would use all of them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _works_by_word(self) -> bool:
        if not getattr(self._library.model, "end_of_word_suffix", None):
            return False
        probe = pa.array([_PROBE_TEXT])
        return (
            self._by_word(probe).values.tolist() == self._by_text(probe).values.tolist()
        )
