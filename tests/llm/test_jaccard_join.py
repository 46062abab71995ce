from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.prefix_signatures import PrefixScheme
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_sets_at_threshold_share_signature_within_size_bounds(threshold):
    rng = np.random.default_rng(0)
    scheme = PrefixScheme(threshold, class_starts=(2, 4))
    for _ in range(400):
        union_size = int(rng.integers(1, rng.choice([12, 60, 400])))
        tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        bands = rng.integers(rng.integers(1, 6), 6, union_size)
        # Worst case: the differing tokens are the rarest, which exhausts the prefixes fastest.
        differing_indices = np.argsort(bands, kind="stable")[
            : union_size - scheme.least_overlap(union_size)
        ]
        sides = []
        for missing_indices in np.split(
            rng.permutation(differing_indices),
            [rng.integers(len(differing_indices) + 1)],
        ):
            signatures = scheme.signatures(
                np.delete(tokens, missing_indices), np.delete(bands, missing_indices)
            )
            sides.append((union_size - len(missing_indices), dict(zip(*signatures))))
        (left_size, left_bounds), (right_size, right_bounds) = sides
        shared_signatures = left_bounds.keys() & right_bounds.keys()
        assert any(
            left_bounds[s] >= right_size and right_bounds[s] >= left_size
            for s in shared_signatures
        )


def test_single_token_forms_signature_only_when_rare():
    scheme = PrefixScheme(Fraction(4, 5))
    rng = np.random.default_rng(1)
    token_sets = [
        np.append(np.uint64(7), np.sort(rng.integers(8, 2**64, 99, np.uint64)))
        for _ in "ab"
    ]
    for band, expected in [(1, 1), (6, 0), (12, 0)]:
        first, second = (
            set(scheme.signatures(tokens, np.full(100, band))[0])
            for tokens in token_sets
        )
        assert len(first & second) == expected


@pytest.mark.parametrize("class_starts", [(5, 10), (1, 3)])
def test_clusters_match_brute_force(awkward_docs, awkward_rows, class_starts):
    result_df = JaccardJoin(awkward_docs, class_starts=class_starts).classes()
    assert to_multiset(result_df) == to_multiset(
        brute_force.cluster_near_duplicates(awkward_rows, 0.8, 5)
    )


def test_finds_similar_pairs_not_connected_through_hub(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(6, 12)))
        for _ in range(250)
    ]
    docs = list(enumerate(texts + texts[:5]))
    expected = brute_force.cluster_near_duplicates(docs, 0.7, 1)
    assert 20 < len({component for *_, component in expected}) < 230
    join = JaccardJoin(make_documents_df(spark, docs), 0.7, shingle=1)
    assert to_multiset(join.classes()) == to_multiset(expected)

    min_id_by_set = {frozenset(text.split()): doc_id for doc_id, text in reversed(docs)}
    assert to_multiset(join.representatives()) == to_multiset(
        (n, min_id_by_set[frozenset(t.split())]) for n, t in docs
    )
    pairs = [
        (min_id_by_set[a], min_id_by_set[b], len(a & b) / len(a | b))
        for a in min_id_by_set
        for b in min_id_by_set
    ]
    assert to_multiset(join.links()) == to_multiset(
        pair for pair in pairs if pair[0] < pair[1] and pair[2] >= 0.7
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    tokens = [f"w{n}" for n in range(60)]
    chain = [(9 - n, " ".join(tokens[n : n + 13])) for n in range(9)]
    docs = [*chain, (20, " ".join(tokens[10:23]))]
    result_df = JaccardJoin(make_documents_df(spark, docs)).classes()
    assert to_multiset(result_df) == to_multiset(
        [*((doc_id, 9, 1) for doc_id, _ in chain), (20, 9, 20)]
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark, no_broadcasts):
    rng = random.Random(3)
    first, second, third = (prose(rng, 80) for _ in range(3))
    expected_rows = [
        (2, first),
        (2, second),
        (None, third),
        (7, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (3, first + " more"),
        (None, first),
        (2, second),
        (None, third),
        (7, None),
    ]
    result_df = JaccardJoin(
        with_conflicting_columns(
            make_documents_df(spark, expected_rows + duplicate_rows)
        )
    ).one_per_class()
    assert to_multiset(result_df) == to_multiset(
        with_conflicting_columns(make_documents_df(spark, expected_rows))
    )
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[1]
        .count("hashpartitioning(key")
        == 2
    )


def test_empty_table_returns_no_rows(no_docs):
    assert JaccardJoin(no_docs).classes().collect() == []
