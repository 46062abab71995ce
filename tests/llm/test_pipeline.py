"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import expr, length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starloom.llm.queries import PIECE_MODEL
from starloom.llm.word_cache import read_vocabulary
from tests.llm.corpora import to_multiset, make_documents_df, junk, prose

_rng = random.Random(0)
CLEAN_DOCS = {doc_id: prose(_rng, 120) for doc_id in range(40)}
LOW_QUALITY_DOCS = {doc_id: junk(_rng, 120) for doc_id in range(40, 60)}
QUESTION = prose(_rng, 20)
OWN_PART = prose(_rng, 100) + "\n"
DUPLICATE_DOCS = {60: CLEAN_DOCS[1], 61: CLEAN_DOCS[2] + " and more"}
PARTIAL_OVERLAP_DOCS = {62: OWN_PART + CLEAN_DOCS[3][:300]}
CONTAMINATED_DOCS = {63: f"{prose(_rng, 50)} {QUESTION} {prose(_rng, 50)}"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("pipeline")
    docs_df = make_documents_df(
        spark,
        list(
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | PARTIAL_OVERLAP_DOCS
                | CONTAMINATED_DOCS
            ).items()
        ),
    )
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(10, 55)]
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    retained_docs = CLEAN_DOCS | {62: OWN_PART}
    expected = [
        (doc_id, text, len(text), reference.encode(text))
        for doc_id, text in retained_docs.items()
    ]
    result_df = corpus_pipeline.run(spark, data_dir)
    assert to_multiset(
        result_df.select("doc_id", "text", "n_chars", "ids")
    ) == to_multiset(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, awkward_docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    extra_columns = {
        "seen_at": lit("2020-01-01").cast("timestamp"),
        "meta": expr("map('k', 1.5)"),
    }
    docs_df = awkward_docs.withColumns(
        {"n_chars": lit(None).cast("long"), **extra_columns}
    )
    result_df = stage(spark, docs_df, data_dir)
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
    ignored_columns = ("doc_id", "text", "n_chars", "ids", "n_tokens", "round_trip")
    assert set(map(str, result_df.drop(*ignored_columns).collect())) == {
        str(docs_df.drop(*ignored_columns).first())
    }
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
