"""Data skew tests in which a third of the documents are near-duplicates of one synthetic text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, explode, length, lit

from starloom.llm.blocks import BlockedCorpus
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.language_model import backoff_scores
from starloom.llm.substring_dedup import remove_repeated_windows
from starloom.llm.suffix_dedup import find_repeated_spans
from tests.llm.corpora import apply_random_edits, make_documents_df, prose

NUM_DUPLICATES = 1000


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory) -> DataFrame:
    rng = random.Random(0)
    original = prose(rng, 200)
    texts = [
        prose(rng, 100) if n % 3 else apply_random_edits(rng, original, 1)
        for n in range(3 * NUM_DUPLICATES)
    ]
    path = str(tmp_path_factory.mktemp("hot") / "documents")
    make_documents_df(spark, list(enumerate(texts))).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "operator", [find_repeated_spans, remove_repeated_windows, backoff_scores]
)
def test_shards_stay_balanced_on_skewed_input(docs, monkeypatch, operator):
    original_answered = BlockedCorpus.answered
    shard_sizes = []

    def record_shard_sizes(
        blocks: BlockedCorpus, requests_df: DataFrame, *args
    ) -> BlockedCorpus:
        packed_df = requests_df.select("shard", explode("columns").alias("packed"))
        shard_sizes.append(
            [row[1] for row in packed_df.groupBy("shard").agg(total_bytes).collect()]
        )
        return original_answered(blocks, requests_df, *args)

    total_bytes = F.sum(length("packed"))
    monkeypatch.setattr(BlockedCorpus, "answered", record_shard_sizes)
    operator(docs)
    assert shard_sizes and all(
        len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8 for sizes in shard_sizes
    )


def test_join_compares_each_duplicate_about_once(docs, monkeypatch):
    # Append boilerplate to the non-duplicates. A duplicate with the same boilerplate shares the
    # duplicates' rarest shingles and has the most slack, but is too long to match them.
    boilerplate_df = docs.withColumn(
        "text", concat("text", lit(f" {prose(random.Random(1), 70)}"))
    )
    padded_duplicate_df = boilerplate_df.filter("doc_id = 0").withColumn(
        "doc_id", lit(3 * NUM_DUPLICATES)
    )
    docs = (
        docs.filter("doc_id % 3 = 0")
        .union(boilerplate_df.filter("doc_id % 3 > 0"))
        .union(padded_duplicate_df)
    )
    original_verified = JaccardJoin._verified
    pair_counts = []

    def count_and_verify(join: JaccardJoin, pairs_df: DataFrame) -> DataFrame:
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert (
        JaccardJoin(docs).classes().filter("component_id = 0").count() == NUM_DUPLICATES
    )
    assert sum(pair_counts) < 2 * NUM_DUPLICATES
