"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.llm.arrays import RaggedArray
from starloom.llm.byte_cnn import CHUNK_SIZE, ByteCnn, chunk_texts, train
from starloom.llm.frames import deterministic_sample
from starloom.llm.workers import apply_in_batches


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000, max_chunks: int = 64
) -> ByteCnn:
    """Train the classifier on the texts in ``docs`` and the 0/1 ``quality`` column of ``labels``.

    Training uses a bounded sample, under 50 MB by default: up to ``max_examples`` labelled rows
    sampled by hash, with up to ``max_chunks`` evenly spaced chunks from each. Labels with a null id
    or a value other than 0 or 1 are ignored, duplicate labels count once, and null texts are
    treated as empty. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled = deterministic_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
    )

    def sample_chunks(texts: pa.Array) -> pa.Array:
        sampled_chunks = (
            doc_chunks[
                np.linspace(0, len(doc_chunks) - 1, min(len(doc_chunks), max_chunks))
                .round()
                .astype(int)
            ]
            for doc_chunks in chunk_texts(RaggedArray.of_texts(texts))
        )
        return pa.array(
            [doc_chunks.tobytes() for doc_chunks in sampled_chunks], pa.binary()
        )

    chunks = apply_in_batches(docs.sparkSession, sample_chunks, col("text"), "binary")
    examples = (
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .withColumn("chunks", chunks)
    )
    rows = sorted(examples.groupBy("doc_id", "quality").agg(F.min("chunks")).collect())
    return train(
        [np.frombuffer(row[2], np.uint8).reshape(-1, CHUNK_SIZE) for row in rows],
        np.array([row["quality"] for row in rows], np.float32),
    )


def with_quality_score(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add a ``score`` column: the probability of label 1, based only on the row's full ``text``.

    Null texts are treated as empty, and identical texts get identical scores.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: ByteCnn, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
    return docs.filter(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: ByteCnn) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(RaggedArray.of_texts(texts)))

    return apply_in_batches(docs.sparkSession, score_batch, col("text"), "double")
