from __future__ import annotations

import math
from collections import Counter

import pytest

from starloom.llm.language_model import backoff_scores, ngram_counts
from starloom.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    to_multiset,
    make_documents_df,
)


def assert_scores(result_df, docs, score_fn) -> None:
    def sort_key(row: tuple) -> tuple:
        return str(row[0]), *row[1:]

    expected_rows = [
        (doc_id, len(brute_force.words(text)), score_fn(text)) for doc_id, text in docs
    ]
    actual_rows = result_df.select("doc_id", "n_words", "log10_score").collect()
    for actual, expected in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=True,
    ):
        assert tuple(actual) == pytest.approx(expected)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force(awkward_docs, awkward_rows, order):
    counts = brute_force.count_ngrams([text for _, text in awkward_rows], order)

    def compute_expected_score(text: str | None) -> float:
        doc_counts = brute_force.count_ngrams([text], order)
        return brute_force.compute_backoff_score(text, counts, doc_counts, order, 0.4)

    assert_scores(
        backoff_scores(awkward_docs, order=order), awkward_rows, compute_expected_score
    )


def test_scores_with_counts_from_another_corpus(spark, awkward_docs, awkward_rows):
    corpus = generate_edge_case_documents(seed=1) + awkward_rows[35:60]
    counts = brute_force.count_ngrams([text for _, text in corpus], 3)
    counts_df = materialize(ngram_counts(make_documents_df(spark, corpus)))
    assert to_multiset(counts_df.select("n", "count")) == to_multiset(
        (len(ngram), n) for ngram, n in counts.items()
    )

    def compute_expected_score(text: str | None) -> float:
        return brute_force.compute_backoff_score(text, counts, Counter(), 3, 0.3)

    assert_scores(
        backoff_scores(awkward_docs, counts_df, backoff=0.3),
        awkward_rows,
        compute_expected_score,
    )


def test_scores_match_hand_computed_example(spark, tiny_blocks):
    counts_df = ngram_counts(make_documents_df(spark, [(1, "a b c"), (2, "A b d")]))
    scores_df = backoff_scores(
        make_documents_df(spark, [(1, "a b c z"), (2, None)]), counts_df
    )
    text_row, null_row = scores_df.orderBy("doc_id").collect()
    probability = 2 / 6 * 2 / 2 * 1 / 2 * 0.4**3 / 6
    assert (text_row.n_words, text_row.n_backoffs) == (4, 3)
    assert text_row.log10_score == pytest.approx(math.log10(probability))
    assert text_row.perplexity == pytest.approx(probability**-0.25)
    assert tuple(null_row) == (2, 0, 0, 0.0, None)


def test_empty_tables(spark, no_docs):
    assert backoff_scores(no_docs).collect() == []
    (row,) = backoff_scores(
        make_documents_df(spark, [(1, "word")]), ngram_counts(no_docs)
    ).collect()
    assert row.log10_score == pytest.approx(math.log10(0.4))
