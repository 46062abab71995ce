from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.arrays import RaggedArray
from starloom.llm.byte_cnn import CHUNK_SIZE, KERNEL_WIDTH, ByteCnn, chunk_texts
from starloom.llm.quality import drop_low_quality, fit_quality_model, with_quality_score
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, make_documents_df, junk, prose

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows: high quality for odd IDs, low quality for even IDs."""
    rng = random.Random(seed)
    return [
        (doc_id, (prose if doc_id % 2 else junk)(rng, rng.randint(20, 200)))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark) -> ByteCnn:
    docs = [*generate_labelled_texts(0, 100), (100, None), (101, "x"), (None, "y")]
    edge_case_labels = [(100, 0), (101, None), (None, 1), (1, 1), (999, 0), (3, 7)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return fit_quality_model(make_documents_df(spark, docs), labels_df)


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_SIZE - 1, CHUNK_SIZE, CHUNK_SIZE + 1, 1000]
)
def test_chunks_cover_every_byte_window_without_crossing_texts(length):
    text = bytes(np.random.default_rng(0).integers(1, 250, length, np.uint8))
    _, chunks, _ = chunk_texts(
        RaggedArray.of_texts(pa.array([b"\0" * 9, text, b"\0" * 300]))
    )
    covered_windows = {
        window
        for chunk in chunks
        for window in brute_force.sliding_windows(chunk.tobytes(), KERNEL_WIDTH)
    }
    assert covered_windows >= set(brute_force.sliding_windows(text, KERNEL_WIDTH))
    assert chunks.all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [
        weights.shape for weights in ByteCnn.untrained(rng, filters=4, units=3).weights
    ]
    network = ByteCnn(*(rng.normal(0, 0.3, shape) for shape in shapes))
    chunks = rng.integers(0, 250, (4, 1, CHUNK_SIZE), np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        scores = network.probabilities(
            RaggedArray(chunks.ravel(), np.arange(5) * CHUNK_SIZE)
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(network.weights, network.gradients(chunks, labels)):
        baseline_loss = compute_loss()
        step = 1e-4 * np.sign(gradient)
        weights += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=0.05
        )
        weights -= step


def test_classifies_held_out_texts(spark, model):
    filtered_df = drop_low_quality(
        make_documents_df(spark, generate_labelled_texts(1, 200)), model
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 200, 2))


def test_end_of_long_text_affects_score(spark, model):
    rng = random.Random(2)
    prefix = prose(rng, 5000)
    docs_df = make_documents_df(
        spark, [(1, prefix), (2, f"{prefix} {junk(rng, 40_000)}")]
    )
    assert [row.doc_id for row in drop_low_quality(docs_df, model).collect()] == [1]


def test_scores_every_row_using_only_its_text(awkward_docs, awkward_rows, model):
    scored_rows = (
        with_quality_score(awkward_docs, model)
        .select("doc_id", "text", "score")
        .collect()
    )
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(awkward_rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({(r.text or "", r.score) for r in scored_rows}) == len(
        {r.text or "" for r in scored_rows}
    )


def test_keeps_all_rows_when_labels_are_empty(spark, awkward_docs, no_docs):
    neutral_model = fit_quality_model(
        awkward_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert to_multiset(drop_low_quality(awkward_docs, neutral_model)) == to_multiset(
        awkward_docs
    )
    assert with_quality_score(no_docs, neutral_model).collect() == []
