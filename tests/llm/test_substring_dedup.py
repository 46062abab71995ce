from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.substring_dedup import CountMinSketch, remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_documents_df


def collect_dedup_results(result_df) -> list[tuple]:
    return [
        (r.doc_id, brute_force.words(r.text), r.n_words, r.n_removed)
        for r in result_df.collect()
    ]


@pytest.mark.parametrize(
    ("window", "depth", "cells"), [(13, 2, 2.0), (13, 3, 0.001), (2, 1, 0.2)]
)
def test_result_is_exact_regardless_of_sketch_size(
    awkward_docs, awkward_rows, window, depth, cells
):
    result_df = remove_repeated_windows(awkward_docs, window, depth, cells)
    assert to_multiset(collect_dedup_results(result_df)) == to_multiset(
        brute_force.remove_duplicate_windows(awkward_rows, window)
    )


def test_sketch_merge_sums_counts_across_blocks():
    first_block = [np.array([1, 2, 4]), np.array([1, 1, 2])]
    second_block = [np.array([3, 2]), np.array([1, 1])]
    merged_counts = CountMinSketch(depth=1, width=10, shards=1).merge(
        [first_block, second_block]
    )
    assert [totals.tolist() for (totals,) in merged_counts] == [[1, 2, 2], [2, 1]]


def test_preserves_whitespace_in_retained_text(spark, tiny_blocks):
    docs = [
        (1, " a b\nc\td "),
        (2, "x\n\na  b c y\nz"),
        (3, "a b c"),
        (4, None),
        (5, "q"),
    ]
    result_df = remove_repeated_windows(make_documents_df(spark, docs), 3).select(
        "doc_id", "text"
    )
    assert to_multiset(result_df) == to_multiset(
        [docs[0], (2, "x\n\ny\nz"), (3, ""), (4, ""), (5, "q")]
    )


def test_texts_are_shuffled_once_for_all_three_passes(awkward_docs):
    result_df = remove_repeated_windows(awkward_docs)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in plan


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_windows(no_docs).collect() == []
