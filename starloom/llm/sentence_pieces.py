"""SentencePiece encoding and decoding, running :mod:`.viterbi` once per distinct word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starloom.llm.arrays import RaggedArray
from starloom.llm.viterbi import Segmenter
from starloom.llm.word_cache import WordCache, read_vocabulary
from starloom.llm.words import WordSpans
from starloom.llm.workers import apply_in_batches

# SentencePiece's space marker. This module replaces it with a plain space in pieces and texts.
_SPACE_MARKER = "▁"
_PieceType = ModelProto.SentencePiece
# Score that a unigram model gives a user-defined piece for each byte after the first.
_USER_PIECE_BONUS = 0.1


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, matching the SentencePiece library's output.

    Rows are encoded independently, and a null or empty text produces no ids. ``verify`` decodes
    the ids and adds a ``round_trip`` column indicating whether the result equals the input text.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        PieceModel(read_vocabulary(model_file))
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        round_trip = pa.nulls(len(texts), pa.bool_())
        if verify:
            round_trip = pc.equal(
                broadcast_model.value.decode(ids).to_binary(),
                RaggedArray.of_texts(texts).to_binary(),
            )
        return pa.StructArray.from_arrays(
            [ids.to_lists(), round_trip], ["ids", "round_trip"]
        )

    encoded = apply_in_batches(
        spark, encode_batch, col("text"), "ids array<int>, round_trip boolean"
    )
    return docs.withColumns(
        {name: encoded[name] for name in ["ids", "round_trip"][: 1 + verify]}
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``ids``.

    A null list decodes to an empty string, and null ids and control ids are skipped.
    Out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    spark = df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        PieceModel(read_vocabulary(model_file))
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return (
            broadcast_model.value.decode(RaggedArray.of_lists(ids))
            .to_binary()
            .cast(pa.binary())
        )

    decoded = apply_in_batches(spark, decode_batch, array_compact("ids"), "binary")
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))


class PieceModel:
    """A unigram or BPE model whose lookup tables are built lazily, once per worker."""

    def __init__(self, serialized: bytes) -> None:
        spec = ModelProto.FromString(serialized)
        trainer_spec = spec.trainer_spec
        if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        if trainer_spec.treat_whitespace_as_suffix or any(
            p.type == _PieceType.UNUSED for p in spec.pieces
        ):
            raise ValueError("trailing marks and unused pieces are not supported")
        self._serialized = serialized

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, splitting words at boundaries no piece can span."""
        normalized = self._marked(texts)
        data = normalized.values
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        ids = self._cache.encode(
            WordSpans.cut_before(normalized, is_word_start), self._encode_new
        )
        if self._spec.trainer_spec.byte_fallback:
            return ids
        # Collapse consecutive unknown characters into a single unknown piece.
        is_unknown = np.append(ids.values == self._unknown_id, False)
        is_repeat = is_unknown & np.roll(is_unknown, 1)
        is_repeat[ids.offsets] = False
        return ids.without(np.flatnonzero(is_repeat), np.flatnonzero(is_repeat) + 1)

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self._surfaces))
        ids = RaggedArray(
            np.where(in_vocabulary, ids.values, self._unknown_id), ids.offsets
        )
        texts = self._surfaces.take(ids.values).regrouped(ids.offsets)
        prefix_lengths = np.fromiter(map(self._added_marks, ids), np.int64, len(ids))
        starts = texts.offsets[:-1][prefix_lengths > 0]
        return texts.without(starts, starts + prefix_lengths[prefix_lengths > 0])

    def _added_marks(self, ids: np.ndarray) -> int:
        """Count a row's leading space markers that do not correspond to spaces in the text."""
        normalizer_spec = self._spec.normalizer_spec
        n_markers = 0
        for piece in map(self._spec.pieces.__getitem__, ids):
            if piece.type != _PieceType.CONTROL:
                n_markers += piece.piece.startswith(_SPACE_MARKER)
                if (
                    piece.piece != _SPACE_MARKER
                    or not normalizer_spec.remove_extra_whitespaces
                ):
                    break
        return (
            n_markers
            if normalizer_spec.add_dummy_prefix
            or normalizer_spec.remove_extra_whitespaces
            else 0
        )

    def _marked(self, texts: pa.Array) -> RaggedArray:
        normalizer_spec = self._spec.normalizer_spec
        if (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        ):
            normalized = [
                self._library.normalize(text or "") for text in texts.to_pylist()
            ]
            texts = pa.array(normalized, pa.string())
        elif normalizer_spec.add_dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return RaggedArray.of_texts(pc.replace_substring(texts, _SPACE_MARKER, " "))

    def _encode_new(self, words: list[bytes]) -> Iterator[list[int]]:
        get_id = self._ids.get
        for pieces in self._segmenter.split(
            word.decode(errors="replace") for word in words
        ):
            ids = list(map(get_id, pieces))
            yield (
                ids
                if None not in ids
                else [token_id for piece in pieces for token_id in self._spell(piece)]
            )

    def _spell(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        if not self._spec.trainer_spec.byte_fallback:
            return [self._unknown_id]
        return [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]

    @cached_property
    def _spec(self) -> ModelProto:
        return ModelProto.FromString(self._serialized)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _unknown_id(self) -> int:
        return self._library.unk_id()

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            entry.piece.replace(_SPACE_MARKER, " "): token_id
            for token_id, entry in enumerate(self._spec.pieces)
            if entry.type in (_PieceType.NORMAL, _PieceType.USER_DEFINED)
            and " " not in entry.piece
        }

    @cached_property
    def _segmenter(self) -> Segmenter:
        """The word segmenter. BPE splits off user-defined pieces first; unigram boosts their scores."""
        pieces = {
            piece: self._spec.pieces[token_id] for piece, token_id in self._ids.items()
        }
        scores = {
            piece: entry.score
            for piece, entry in pieces.items()
            if entry.type == _PieceType.NORMAL
        }
        user_defined = pieces.keys() - scores.keys()
        if self._spec.trainer_spec.model_type == TrainerSpec.BPE:
            return Segmenter(scores, merges=True, fixed=user_defined)
        bonuses = {
            piece: _USER_PIECE_BONUS * (len(piece.encode()) - 1)
            for piece in user_defined
        }
        return Segmenter(scores | bonuses, merges=False)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Lookup table by byte pair, true at character boundaries that no piece spans."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for first, second in {
            pair for p in map(str.encode, self._ids) for pair in zip(p, p[1:])
        }:
            is_boundary[first, second] = False
        return is_boundary.ravel()

    @cached_property
    def _surfaces(self) -> RaggedArray:
        def decode_piece(piece: ModelProto.SentencePiece) -> bytes:
            if piece.type == _PieceType.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            if piece.type == _PieceType.UNKNOWN:
                return self._spec.trainer_spec.unk_surface.encode()
            return (
                b""
                if piece.type == _PieceType.CONTROL
                else piece.piece.replace(_SPACE_MARKER, " ").encode()
            )

        return RaggedArray.of_texts(
            pa.array(map(decode_piece, self._spec.pieces), pa.binary())
        )
