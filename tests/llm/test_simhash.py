from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from starloom.llm.simhash import (
    find_pairs_within_radius,
    compute_fingerprints,
    with_neighbours,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = tuple(brute_force.words((text or "").lower()))
    bit_weights = [0] * 64
    for shingle, weight in Counter(
        brute_force.sliding_windows(words, min(5, len(words))) if words else []
    ).items():
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
        for bit in range(64):
            bit_weights[bit] += weight if shingle_hash >> bit & 1 else -weight
    return signed(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def generate_clustered_fingerprints() -> list[int]:
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(300))
    return [
        signed(rng.choice(centres) ^ sum(1 << bit for bit in positions))
        for positions in bit_flips
    ]


def test_fingerprints_match_reference_simhash(awkward_docs, awkward_rows):
    expected = [(doc_id, reference_simhash(text)) for doc_id, text in awkward_rows]
    assert to_multiset(compute_fingerprints(awkward_docs)) == to_multiset(expected)


def test_hamming_distance_increases_with_edit_count(spark):
    rng = random.Random(1)
    original = prose(rng, 2000)
    texts = [
        original,
        apply_random_edits(rng, original, 1),
        apply_random_edits(rng, original, 60),
        prose(rng, 2000),
    ]
    fingerprints = dict(
        compute_fingerprints(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    minor_edit_dist, major_edit_dist, unrelated_dist = (
        hamming_distance(fingerprints[0], fingerprints[doc_id]) for doc_id in (1, 2, 3)
    )
    assert minor_edit_dist <= 3 < major_edit_dist < 20 < unrelated_dist


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile"), [(3, 3, 1024), (3, 1, 7), (5, 2, 20)]
)
def test_finds_each_pair_within_radius_exactly_once(spark, radius, key_blocks, tile):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert to_multiset(
        find_pairs_within_radius(fingerprints_df, radius, key_blocks, tile)
    ) == to_multiset(expected)


def test_neighbours_include_exact_duplicates(spark):
    docs = [*enumerate(generate_clustered_fingerprints()), (3, 0), (None, 0)]
    expected = [(999, None, None, "own size")]
    for doc_id, fingerprint in docs:
        neighbour_ids = [
            other_id
            for other_id, other in docs
            if hamming_distance(fingerprint, other) <= 3
        ]
        expected.append(
            (
                doc_id,
                len(neighbour_ids) - 1,
                min(set(neighbour_ids) - {None}),
                "own size",
            )
        )
    docs_df = spark.createDataFrame([*docs, (999, None)], "doc_id long, bits long")
    docs_df = with_conflicting_columns(docs_df).withColumn(
        "fingerprint", docs_df["bits"]
    )
    result_df = with_neighbours(docs_df).select(
        "doc_id", "n_neighbours", "first_neighbour_id", "size"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert with_neighbours(compute_fingerprints(no_docs)).collect() == []
