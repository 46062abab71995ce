from __future__ import annotations

import heapq
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starloom.llm.arrays import RaggedArray
from starloom.llm.huffman import HuffmanCode
from starloom.llm.queries import WORD_VOCABULARY
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.tokenizing import TextTokenizer
from starloom.llm.word_cache import read_vocabulary
from tests.llm.corpora import to_multiset, make_documents_df

HYPOTHESIS_SETTINGS = settings(max_examples=200, deadline=None, database=None)
FRAGMENTS = ["The", "'s", "<|endoftext|>", *"a.,7Σ \n\x1c\xa0\u0301"]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=20))
def test_loose_length_limit_matches_huffman_cost(counts):
    lengths = HuffmanCode.for_counts(np.array(counts), 24, 8).lengths
    heap, optimal_cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        optimal_cost += merged
        heapq.heappush(heap, merged)
    assert lengths @ np.array(counts) == optimal_cost


def test_tight_length_limit_yields_optimal_length_limited_code():
    counts = np.array([1, 1, 2, 4, 8, 16, 100])
    valid_lengths = [
        candidate
        for candidate in product(range(1, 5), repeat=7)
        if sum(2**-n for n in candidate) <= 1
    ]
    lengths = HuffmanCode.for_counts(counts, 4, 8).lengths
    assert tuple(lengths) in valid_lengths
    assert lengths @ counts == min(candidate @ counts for candidate in valid_lengths)
    with pytest.raises(ValueError):
        HuffmanCode.for_counts(counts, 2, 8)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8), block=2)
    payload, checkpoints = code.encode(
        RaggedArray.of_lists(pa.array([[1, 0, 3, 4, 0]]))
    )
    assert payload.values.tolist() == [0b0_10_110_11, 0b1_10_00000]
    assert checkpoints.values.tolist() == [0, 3, 9]
    second_block = code.decode(
        payload, RaggedArray.of_lists(pa.array([[3]])), np.array([2])
    )
    assert second_block.values.tolist() == [3, 4]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 31))), st.integers(5, 24), st.integers(1, 9))
def test_arbitrary_rows_round_trip(rows, max_bits, block_size):
    ids = RaggedArray.of_lists(pa.array(rows, pa.list_(pa.int32())))
    code = HuffmanCode.for_counts(
        np.bincount(ids.values, minlength=32), max_bits, block_size
    )
    assert code.decode(*code.encode(ids), ids.lengths).to_lists().to_pylist() == rows


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, "byte_bpe_50k.json"])
def ours_and_library(request) -> tuple[TextTokenizer, Tokenizer]:
    definition = read_vocabulary(request.param)
    return TextTokenizer(definition), Tokenizer.from_buffer(definition)


@HYPOTHESIS_SETTINGS
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_token_ids_match_reference_tokenizer(ours_and_library, text):
    tokenizer, reference = ours_and_library
    expected = reference.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode(pa.array([text])).values.tolist() == expected


def test_edge_case_documents_are_written_in_doc_id_order(
    spark, awkward_docs, awkward_rows, many_partitions, tmp_path
):
    reference = Tokenizer.from_buffer(read_vocabulary(WORD_VOCABULARY))
    write_token_files(awkward_docs, str(tmp_path / "tokens"), WORD_VOCABULARY, end_id=2)
    rows = read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()

    expected = [
        (doc_id, [*reference.encode(text or "").ids, 2])
        for doc_id, text in awkward_rows
    ]
    assert to_multiset(
        (r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows
    ) == to_multiset(expected)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in awkward_rows),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
    files = sorted((tmp_path / "tokens" / "documents").glob("*.parquet"))
    assert len(files) > 1
    assert (
        [r.doc_id for r in rows]
        == pq.read_table(files)["doc_id"].to_pylist()
        == sorted_doc_ids
    )


def test_reads_single_document_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs_df = make_documents_df(spark, [(5, "a b"), (3, "c")])
    write_token_files(docs_df, path, WORD_VOCABULARY, end_id=70_000)
    (row,) = read_token_files(spark, path, "doc_id = 5").collect()
    assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4")[-1]) == (
        2,
        3,
        70_000,
    )
    with pytest.raises(AnalysisException):
        write_token_files(docs_df, path, WORD_VOCABULARY, end_id=2)


def test_empty_input_writes_empty_dataset(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path / "tokens"), WORD_VOCABULARY, end_id=2)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
