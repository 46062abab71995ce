"""Test the built-in queries on realistic tables against SQL, brute force or held-out labels."""

from __future__ import annotations

import os
import re
import zlib
from hashlib import sha256
from html import unescape

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import queries, queries_sql
from starloom.llm.word_cache import read_vocabulary
from tests.llm import brute_force
from tests.llm.corpora import to_multiset
from tests.plans import assert_scalable, checking_every_write

REFERENCE_SQL_BY_QUERY = {
    queries.repeated_words: queries_sql.WORDS_LEFT,
    queries.perplexities: queries_sql.PERPLEXITIES,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(REFERENCE_SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        for actual_row, expected_row in zip(
            sorted(result_df.collect()), sorted(expected.fetchall()), strict=True
        ):
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def test_decontamination_uses_no_python_udfs(spark, data_dir):
    with checking_every_write():
        assert_scalable(queries.benchmark_overlap(spark, data_dir))


def test_page_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page_id, url, html in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = "".join(re.findall("<article>(.*)</article>", html or "", re.DOTALL))
        paragraphs = (
            unescape(re.sub("<[^>]*>", "", part)).split()
            for part in article.split("<p>")
        )
        text = "\n\n".join(" ".join(words) for words in paragraphs if words)
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, data_dir)) == to_multiset(expected)


def test_repeated_bytes_match_brute_force(spark, data_dir, docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.remove_duplicate_spans(
            docs, 50
        )
    ]
    assert to_multiset(queries.repeated_bytes(spark, data_dir)) == to_multiset(expected)


def test_predicts_quality_for_held_out_documents(spark, data_dir, docs):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, data_dir).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id, _ in docs
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected_split)
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert len(is_correct) > 10 and np.mean(is_correct) >= min_recall


def test_piece_ids_match_sentencepiece(spark, data_dir, docs):
    reference = SentencePieceProcessor(model_proto=read_vocabulary(queries.PIECE_MODEL))
    encoded = ((doc_id, reference.encode(text or "")) for doc_id, text in docs)
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert to_multiset(queries.piece_ids(spark, data_dir)) == to_multiset(expected)


def test_stored_tokens_match_reference_tokenizer(spark, data_dir, docs):
    reference = Tokenizer.from_buffer(read_vocabulary(queries.WORD_VOCABULARY))
    expected, offset = [], 0
    for doc_id, text in docs:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.stored_tokens(spark, data_dir)) == to_multiset(expected)
