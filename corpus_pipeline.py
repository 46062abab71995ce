"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve their input columns, including extra
ones. Null text is treated as empty but stays null, a null ``doc_id`` sorts last, and empty input
produces empty output. See each operator's docstring for how it handles ties and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, size

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.frames import materialize_and_free_shuffles
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.quality import drop_low_quality, fit_quality_model
from starloom.llm.queries import PIECE_MODEL, read_table
from starloom.llm.sentence_pieces import encode_pieces
from starloom.llm.suffix_dedup import remove_repeated_spans
from starloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on ``labels``. Keep all rows if no labels are usable."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are all kept."""
    return JaccardJoin(docs).one_per_class()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more found in an earlier document, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped.
    """
    return remove_repeated_spans(docs).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram or an entire item from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding ``ids``, ``n_tokens`` and a round-trip check flag."""
    encoded_df = encode_pieces(docs, PIECE_MODEL, verify=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline as a job, locally or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
