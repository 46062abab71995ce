"""Queries that apply each operator to a full table, with the signature ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``.
Texts and id lists are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from starloom.llm.decontamination import find_contamination
from starloom.llm.html_extraction import extract_main_text, fit_block_weights
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.language_model import backoff_scores
from starloom.llm.quality import fit_quality_model, with_quality_score
from starloom.llm.sentence_pieces import encode_pieces
from starloom.llm.substring_dedup import remove_repeated_windows
from starloom.llm.suffix_dedup import find_repeated_spans
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.sources.scratch import new_scratch_path

# Vocabulary file names, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_weights(pages))
    n_chars = char_length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in earlier documents."""
    deduplicated = find_repeated_spans(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word 13-grams seen in earlier documents."""
    deduplicated = remove_repeated_windows(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model of all other documents."""
    return backoff_scores(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = with_quality_score(docs, model)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component at 80% similarity."""
    return JaccardJoin(_read_texts(spark, data_dir)).classes()


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to its text."""
    encoded = encode_pieces(_read_texts(spark, data_dir), PIECE_MODEL, verify=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and summarize each document."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir), path, WORD_VOCABULARY, END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a word 10-gram from the benchmark."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
