"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "th er on an re he in ed nd ha at en es ou ñ é ß 語 😀".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block others row key words start position length count size node component digest document "
    "score kept spans n_bytes n_words ids text_hash fingerprint item_id quality chunks a.b".split()
)


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def junk(rng: random.Random, n_words: int) -> str:
    """Generate deliberately low-quality text by appending symbols to each word."""
    return " ".join(
        word + rng.choice(["###", " |", "!!"]) for word in prose(rng, n_words).split()
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 2)] = [prose(rng, 1)]
    return " ".join(tokens)


def generate_edge_case_documents(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate documents with exact duplicates, near-duplicates and shared passages.

    The corpus also includes nulls, blanks, repetitive text and one long document.
    """
    rng = random.Random(seed)
    passage = prose(rng, 60)
    original = prose(rng, 150)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(rng, 15)} {passage}\n{prose(rng, 9)}" for _ in range(12)]
    texts += [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(30)]
    texts += [
        original.upper(),
        original.replace(" ", " \t\r\n\x0b\x0c"),
        original[:300],
        passage,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n ",
        "one",
        "ONE",
        "two words",
        " two  words ",
        "a\xa0b\x00c",
    ]
    texts += [
        "la " * 400,
        "la " * 90,
        "x" * 3000,
        "x" * 50,
        "x" * 49,
        passage + " " + passage,
    ]
    texts += [prose(rng, 30_000) + " " + passage]
    ids = rng.sample(range(-50, 5000), len(texts))
    docs = list(zip(ids, texts))
    shared_text = prose(rng, 30)
    edge_case_id_docs = [
        (None, passage),
        (None, shared_text),
        (None, shared_text),
        (None, None),
        (2**62, texts[1]),
    ]
    return [
        *docs,
        *edge_case_id_docs,
        docs[3],
        docs[45],
        (ids[5], prose(rng, 40)),
        (ids[6], texts[7]),
    ]


def make_documents_df(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of nested tuples."""

    def to_hashable(value):
        if isinstance(value, list | tuple | Row):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
