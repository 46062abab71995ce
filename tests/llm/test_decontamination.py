from __future__ import annotations

import random

import pytest

from starloom.llm import decontamination
from starloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def items(awkward_rows) -> list[tuple]:
    def get_excerpt(row_index: int, start: int, end: int | None) -> str:
        return ", ".join(awkward_rows[row_index][1].split()[start:end])

    long_items = [
        (10, get_excerpt(40, 20, 45)),
        (9, get_excerpt(41, 25, 35)),
        (9, get_excerpt(52, -10, None)),
    ]
    near_miss = (3, f"other {get_excerpt(42, 0, 9)} words")
    short_items = [
        (4, "Two WORDS!"),
        (5, "la " * 7),
        (6, get_excerpt(43, 0, 9)),
        (None, "one"),
    ]
    return [*long_items, long_items[0], near_miss, *short_items, (7, None), (8, "?!")]


@pytest.mark.parametrize(("gram", "broadcast"), [(4, True), (2, False), (10, True)])
def test_contamination_matches_brute_force(
    spark, awkward_docs, awkward_rows, items, gram, broadcast, configure, monkeypatch
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "_MAX_BROADCAST_FINGERPRINTS", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = find_contamination(
        awkward_docs, spark.createDataFrame(items, ITEMS_SCHEMA), gram=gram
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.detect_contamination(awkward_rows, items, 10)
    )


def test_hash_ties_do_not_drop_matching_windows(spark):
    rng = random.Random(1)
    texts = [
        (n, " ".join(rng.choices("ab", k=rng.randint(10, 40)))) for n in range(200)
    ]
    docs, items = texts[5:], texts[:5]
    result_df = find_contamination(
        make_documents_df(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.detect_contamination(docs, items, 10)
    )


def test_passage_shared_by_many_documents_and_items_builds_one_item_list(
    spark, monkeypatch
):
    rng = random.Random(3)
    instruction = prose(rng, 12)
    docs = [(n, f"document{n} {instruction} {n}") for n in range(300)]
    items = [(n, f"{instruction} item{n}") for n in range(200)]
    original_items_by_selection = decontamination._items_by_selection
    item_list_dfs = []

    def capture_item_lists(*args):
        item_list_dfs.append(original_items_by_selection(*args))
        return item_list_dfs[-1]

    monkeypatch.setattr(decontamination, "_items_by_selection", capture_item_lists)
    result_df = find_contamination(
        make_documents_df(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.detect_contamination(docs, items, 10)
    )
    assert [df.count() for df in item_list_dfs] == [1]


def test_tokenization_matches_brute_force_for_each_character(spark):
    characters = [*map(chr, range(256)), *"İ\u212a\u2003語😀"]
    docs = [
        (n, f"{char}Left{char}{char}right {char}") for n, char in enumerate(characters)
    ]
    items = [(1, "left right"), (2, "k"), (3, "é"), (4, "😀")]
    result_df = find_contamination(
        make_documents_df(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.detect_contamination(docs, items, 10)
    )


def test_winnowing_covers_every_window_with_few_fingerprints(spark):
    words_df = spark.createDataFrame(
        [(prose(random.Random(2), 2000).split(),)], "words array<string>"
    )
    positions = sorted(
        row.position for row in winnow(words_df, 10, 4).select("position").collect()
    )
    assert len(positions) < 2000 / 3
    assert all(
        0 < current - previous <= 7
        for previous, current in zip([-1, *positions], [*positions, 1997])
    )


def test_drop_contaminated_preserves_clean_rows(
    spark, awkward_docs, awkward_rows, items
):
    reference_results = brute_force.detect_contamination(awkward_rows, items, 10)
    clean_rows = [
        row for row, result in zip(awkward_rows, reference_results) if not result[-1]
    ]
    result_df = drop_contaminated(
        awkward_docs, spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        with_conflicting_columns(make_documents_df(spark, clean_rows))
    )


def test_empty_tables(spark, no_docs, items):
    assert (
        find_contamination(
            no_docs, spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, 0, [], False)])
