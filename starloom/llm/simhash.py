"""SimHash fingerprinting and near-duplicate search using only DataFrame functions.

Texts that share most of their terms get fingerprints that differ in few bits (Charikar, 2002). The
search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    shiftleft,
    shiftright,
    size,
    when,
    xxhash64,
)

from starloom.llm.words import ngram_hash, index_range, extract_words
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

FINGERPRINT_BITS = 64
_HALF_BITS = FINGERPRINT_BITS // 2


def compute_fingerprints(
    docs: DataFrame, key_col: str = "doc_id", shingle_size: int = 5
) -> DataFrame:
    """Return each row's ``key_col`` and the 64-bit SimHash ``fingerprint`` of its full ``text``.

    Terms are shingles of ``shingle_size`` lowercased words; a shorter text forms a single term. A
    bit is set if a strict majority of the term hashes, weighted by term frequency, have it set, so
    a tie clears it. A text that is null or has no words gets 0. Rows with a null or duplicate key
    each get their own result.
    """
    words = col("words")
    n_terms = greatest(size(words) - shingle_size + 1, lit(1))
    term_hash = when(
        size(words) > 0, ngram_hash(words, col("start"), shingle_size)
    ).otherwise(0)
    terms_df = (
        docs.select(
            col(key_col).alias("key"),
            xxhash64("text").alias("text_hash"),
            extract_words(lower("text")).alias("words"),
        )
        .withColumn("start", explode(index_range(n_terms)))
        .select("key", "text_hash", "start", term_hash.alias("term"))
    )
    # Each sum packs two bit counters, one per half. Terms are aggregated before the shuffle.
    bit_pairs = [
        shiftright("term", bit).bitwiseAND(1 << _HALF_BITS | 1)
        for bit in range(_HALF_BITS)
    ]
    bit_counts_df = terms_df.groupBy("key", "text_hash").agg(
        count("*").alias("votes"),
        count_if(col("start") == 0).alias("copies"),
        *(F.sum(pair).alias(f"ayes_{bit}") for bit, pair in enumerate(bit_pairs)),
    )
    fingerprint = reduce(
        lambda a, b: a.bitwiseOR(b), map(_majority_bit, range(FINGERPRINT_BITS))
    )
    return (
        bit_counts_df.select("key", "copies", fingerprint.alias("fingerprint"))
        .withColumn("copy", explode(index_range(col("copies"))))
        .select(col("key").alias(key_col), "fingerprint")
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_pairs_within_radius(
    df: DataFrame, radius: int = 3, n_key_blocks: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return all pairs ``low < high`` of distinct ``fingerprint`` values within ``radius`` bits.

    The bits are split into ``radius + n_key_blocks`` blocks, so a matching pair agrees on at least
    ``n_key_blocks`` of them. Each such combination of blocks defines a table, and only fingerprints
    with the same join key in a table are compared. Skewed keys are salted into tiles of about
    ``tile_size`` fingerprints per side to spread them across tasks. Null fingerprints never match.
    """
    masks = _table_masks(radius + n_key_blocks, n_key_blocks)
    entries_df = (
        df.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("mask", explode(array(*masks)))
        .withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    )
    shared_keys_df = (
        entries_df.groupBy("mask", "key")
        .count()
        .filter("count > 1")
        .select("mask", "key", ceil(col("count") / tile_size).alias("strips"))
    )
    candidates_df = materialize(
        lookup(entries_df, shared_keys_df, ["mask", "key"], "inner")
    )

    def salt_join_side(
        fingerprint_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return candidates_df.select(
            "mask",
            "key",
            col("fingerprint").alias(fingerprint_col),
            pmod(xxhash64("fingerprint"), "strips").alias(salt_col),
            explode(index_range(col("strips"))).alias(replica_col),
        )

    low, high = col("low"), col("high")
    differing_bits = low.bitwiseXOR(high)
    first_matching_mask = coalesce(
        *(when(differing_bits.bitwiseAND(m) == 0, m) for m in masks)
    )
    return (
        salt_join_side("low", "row", "column")
        .join(salt_join_side("high", "column", "row"), ["mask", "key", "row", "column"])
        .filter((low < high) & (distance(low, high) <= radius))
        .filter(col("mask") == first_matching_mask)
        .select(low, high)
    )


def with_neighbours(df: DataFrame, radius: int = 3) -> DataFrame:
    """Add neighbour statistics to a DataFrame with ``doc_id`` and ``fingerprint`` columns.

    ``n_neighbours`` counts the other rows within ``radius`` bits, and ``first_neighbour_id`` is the
    smallest id among them and the row itself; both are null for a null fingerprint. Identical
    fingerprints are aggregated before the search, so duplicates add no pairs. ``df`` is read twice.
    """
    aggregations = [F.sum("size").alias("size"), F.min("first_id").alias("first_id")]
    members_df = df.select(
        "fingerprint", lit(1).alias("size"), col("doc_id").alias("first_id")
    )
    groups_df = materialize(members_df.groupBy("fingerprint").agg(*aggregations))
    edges_df = find_pairs_within_radius(groups_df, radius).selectExpr(
        "stack(2, low, high, high, low) AS (fingerprint, neighbour)"
    )
    neighbours_df = lookup(
        edges_df, groups_df, {"neighbour": "fingerprint"}, "inner"
    ).drop("neighbour")
    totals_df = (
        groups_df.unionByName(neighbours_df).groupBy("fingerprint").agg(*aggregations)
    )
    stat_cols = {"n_neighbours": col("size") - 1, "first_neighbour_id": col("first_id")}
    stats_df = totals_df.withColumns(stat_cols).select("fingerprint", *stat_cols)
    return lookup(df.drop(*stat_cols), stats_df, ["fingerprint"])


def _majority_bit(bit: int) -> Column:
    packed_counts = col(f"ayes_{bit % _HALF_BITS}")
    set_count = shiftright(packed_counts, bit - bit % _HALF_BITS).bitwiseAND(
        (1 << _HALF_BITS) - 1
    )
    return shiftleft((2 * set_count > col("votes")).cast("long"), bit)


def _table_masks(n_blocks: int, n_key_blocks: int) -> list[Column]:
    """Return one bitmask per table, equivalent to permuting its blocks to the front and sorting."""
    block_masks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = (
        sum(subset).to_bytes(FINGERPRINT_BITS // 8)
        for subset in combinations(block_masks, n_key_blocks)
    )
    return [lit(int.from_bytes(mask, signed=True)).cast("long") for mask in masks]
