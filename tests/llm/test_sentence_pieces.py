from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starloom.llm.queries import PIECE_MODEL
from starloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from starloom.llm.viterbi import Segmenter
from starloom.llm.word_cache import read_vocabulary
from tests.llm.corpora import to_multiset

TEXTS_STRATEGY = st.lists(
    st.text() | st.text("aabeehnrst  T.,\n▁1é語😀="), min_size=1, max_size=8
)


def build_synthetic_unigram_model() -> bytes:
    rng = random.Random(0)
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for (
        piece
    ) in "▁ a b e h n r s t ▁a ▁t th he er ▁the an ab be re rs st es est eh ha".split():
        model.pieces.add(piece=piece, score=-rng.randint(256, 2048) / 256)
    return model.SerializeToString()


@pytest.fixture(scope="module", params=["byte pairs", "unigram"])
def ours_and_library(request) -> tuple[PieceModel, SentencePieceProcessor]:
    unigram = request.param == "unigram"
    serialized = (
        build_synthetic_unigram_model() if unigram else read_vocabulary(PIECE_MODEL)
    )
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(ours_and_library, texts):
    tokenizer, reference = ours_and_library
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == [reference.encode(text) for text in texts]
    expected_texts = [reference.decode(row.tolist()) for row in ids]
    assert tokenizer.decode(ids).to_strings().to_pylist() == expected_texts


@pytest.mark.parametrize("unigram", [False, True])
def test_user_defined_pieces_match_sentencepiece(unigram):
    # Synthetic user-defined symbols, some of which overlap each other and regular pieces.
    symbols = ["<turn>", "<turn>>", "n><", "\n", "\n\n", "▁<b>", "ehé", "a b"]
    base_model = (
        build_synthetic_unigram_model() if unigram else read_vocabulary(PIECE_MODEL)
    )
    model = ModelProto.FromString(base_model)
    for symbol in symbols:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    tokenizer = PieceModel(model.SerializeToString())
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())

    rng = random.Random(0)
    fragments = [*symbols, *"abehnrst <>é語", "<b>", "the", "<tur"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(2000)]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == [reference.encode(text) for text in texts]
    expected_texts = [reference.decode(row.tolist()) for row in ids]
    assert tokenizer.decode(ids).to_strings().to_pylist() == expected_texts


def test_shared_prefix_is_scored_once():
    segmenter = Segmenter({"a": -3.0, "b": -3.0, "ab": -4.0, "bb": -1.0}, merges=False)
    splits = list(segmenter.split(["ab", "abb", "abz"]))
    assert splits == [["ab"], ["a", "bb"], ["ab", "z"]]
    cache_stats = segmenter._pieces_ending.cache_info()
    assert cache_stats.hits + cache_stats.misses == len(["a", "ab", "abb", "abz"])


def test_edge_case_documents_round_trip(awkward_docs, awkward_rows):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    encoded_df = encode_pieces(awkward_docs, PIECE_MODEL, verify=True)
    decoded_df = decode_pieces(encoded_df.drop("text"), PIECE_MODEL)
    expected = [
        (doc_id, reference.encode(text or ""), True, text or "")
        for doc_id, text in awkward_rows
    ]
    assert to_multiset(
        decoded_df.select("doc_id", "ids", "round_trip", "text")
    ) == to_multiset(expected)


def test_literal_whitespace_marker_fails_round_trip_check(spark):
    docs_df = spark.createDataFrame([("a▁b",)], "text string")
    assert not encode_pieces(docs_df, PIECE_MODEL, verify=True).first().round_trip


def test_decode_handles_null_special_and_invalid_ids(spark):
    lead_byte_id = 3 + 0xE2
    cases = [
        (None, ""),
        ([], ""),
        ([1, 264, None, 2], "a"),
        ([264, lead_byte_id], "a�"),
    ]
    cases += [([264, 99_999, -1], "a ⁇  ⁇ ")]
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert all(
        row.text == row.expected
        for row in decode_pieces(cases_df, PIECE_MODEL).collect()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        decode_pieces(encode_pieces(no_docs, PIECE_MODEL), PIECE_MODEL).collect() == []
    )
