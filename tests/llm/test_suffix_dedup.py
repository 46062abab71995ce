from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.bwt import bounded_lcp, suffix_array
from starloom.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, to_multiset, make_documents_df

RESULT_COLUMNS = ("doc_id", "n_bytes", "spans", "kept")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 20)
)
def test_bounded_lcp_returns_common_prefix_lengths_up_to_limit(values, limit):
    text = np.array(values, np.uint8)
    suffixes = suffix_array(text, limit)
    prefixes = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in suffixes
    ]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert prefixes == sorted(prefixes)
    assert bounded_lcp(text[suffixes - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("length", "frequent"), [(50, 512), (50, 2), (50, 0), (9, 3), (1, 512)]
)
def test_spans_match_brute_force_on_every_code_path(
    awkward_docs, awkward_rows, length, frequent
):
    spans_df = find_repeated_spans(awkward_docs, length, frequent=frequent)
    assert to_multiset(spans_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force.remove_duplicate_spans(awkward_rows, length)
    )


def test_matches_never_cross_document_boundaries(spark):
    docs = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "xabcdefghx")]
    retained_df = find_repeated_spans(make_documents_df(spark, docs), 4).select(
        "doc_id", "kept"
    )
    assert to_multiset(retained_df) == to_multiset(
        [(1, b"abcd"), (2, b"efgh"), (3, b"cdef"), (4, b"xx")]
    )


def test_handles_blocks_without_windows(spark, tiny_blocks):
    docs = [
        (1, None),
        (2, ""),
        (3, "ab"),
        (4, "abcdefgh"),
        (5, "0123456"),
        (6, "zabcdefgh"),
    ]
    spans_df = find_repeated_spans(make_documents_df(spark, docs), 5)
    assert to_multiset(spans_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force.remove_duplicate_spans(docs, 5)
    )


def test_span_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    docs = [(1, "é0123é"), (2, "xũ0123èy"), (3, "é0123é"), (4, None), (5, "")]
    deduplicated_df = remove_repeated_spans(make_documents_df(spark, docs), 4)
    assert to_multiset(deduplicated_df) == to_multiset(
        [(1, "é0123é"), (2, "xy"), (4, None), (5, "")]
    )


def test_span_removal_preserves_other_columns(awkward_docs):
    deduplicated_df = remove_repeated_spans(awkward_docs)
    assert deduplicated_df.dtypes == awkward_docs.dtypes
    assert set(to_multiset(deduplicated_df.drop("doc_id", "text"))) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    }


def test_empty_input_returns_no_rows(no_docs):
    assert find_repeated_spans(no_docs).collect() == []
