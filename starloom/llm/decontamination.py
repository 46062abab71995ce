"""Detect benchmark contamination in training documents by winnowing, using only DataFrame functions.

Both sides hash every word n-gram and keep the minimum hash of each sliding window. Identical
windows select the same hash, so joining on these fingerprints has no false negatives, while fewer
than a third of the positions enter the join. Each match is then expanded into candidate windows,
which are verified by exact comparison. (Schleimer, Wilkerson and Aiken, "Winnowing", 2003.)
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starloom.llm.words import ngram_hash, index_range, extract_words
from starloom.operators.joins import lookup, union_all
from starloom.sources.scratch import materialize

# A word is a sequence of digits, ASCII letters and non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Java regexes match single characters by table lookup, several times faster than testing ranges.
_WORD_PATTERN = (
    "[^" + "".join(f"\\x{ord(character):02X}" for character in _SEPARATORS) + "]+"
)
_POSITION_BITS = 31
# 32 MB at 16 bytes per row. Larger fingerprint sets use a shuffle join.
_MAX_BROADCAST_FINGERPRINTS = 2_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` with benchmark items (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Words are
    split on ASCII punctuation and whitespace, and A to Z are lowercased. ``gram`` is the n-gram
    size used for fingerprints; it affects performance but not the result.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``item_ids``
    (the matched items, as sorted strings) and ``contaminated``. Null text has no words. Rows with
    a null or duplicate ``doc_id`` are each evaluated on their own text. An item with a null id
    counts toward ``n_hit`` but is not listed, and a duplicate ``item_id`` is listed once.
    """
    hit_words = transform(
        "spans", lambda s: sequence(s["start"], s["start"] + s["length"] - 1)
    )
    n_hit = size(array_distinct(flatten(hit_words)))
    windows = materialize(_item_windows(benchmark, window))
    matches = materialize(
        _find_window_occurrences(docs, windows, window, gram)
        .groupBy("document")
        .agg(
            collect_set(struct("start", "length")).alias("spans"),
            sort_array(collect_set("digest")).alias("digests"),
        )
        .select(
            "document",
            "digests",
            _digest("digests").alias("selection"),
            n_hit.alias("n_hit"),
        )
    )
    n_words = size(extract_words(col("text"), _WORD_PATTERN)).cast("long")
    word_counts = docs.select(
        "doc_id", _document_key(docs).alias("document"), n_words.alias("n_words")
    )
    doc_stats = lookup(word_counts, matches.drop("digests"), ["document"])
    return lookup(
        doc_stats, _items_by_selection(matches, windows), ["selection"]
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        col("item_ids").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag, unchanged."""
    windows = materialize(_item_windows(benchmark, window))
    matches = materialize(
        _find_window_occurrences(docs, windows, window, gram)
        .select("document")
        .distinct()
    )
    return docs.join(matches, _document_key(docs) == matches["document"], "left_anti")


def _items_by_selection(hit: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the ``item_ids`` for each ``selection``, the set of windows matched by a document.

    Documents that match the same windows share one list. This avoids a many-to-many join explosion
    when a passage appears in many documents and many items.
    """
    selections = hit.select("selection", "digests").distinct()
    return (
        selections.select("selection", explode("digests").alias("digest"))
        .join(windows.select("digest", "item_id"), "digest")
        .groupBy("selection")
        .agg(sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids"))
    )


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return ``document``, ``start``, ``length`` and ``digest`` for each window occurrence."""
    length_counts = dict(windows.groupBy("length").count().collect())
    use_broadcast = sum(length_counts.values()) <= _MAX_BROADCAST_FINGERPRINTS

    # Short items need denser fingerprints. Process them separately so the rest can stay sparse.
    windows_by_min_length = {window: windows.filter(col("length") == window)}
    if min(length_counts, default=window) < window:
        windows_by_min_length[min(length_counts)] = windows.filter(
            col("length") < window
        )

    texts = docs.select(
        _document_key(docs).alias("document"), _tokenize(col("text")).alias("words")
    )
    candidates = [
        _extend_fingerprint_matches(
            texts, group, min_length, min(gram, min_length), window, use_broadcast
        )
        for min_length, group in windows_by_min_length.items()
    ]
    passages = windows.select(
        array_join("words", " ").alias("passage"), "digest"
    ).distinct()
    return lookup(union_all(candidates), passages, ["passage"], "inner").drop("passage")


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize(col("text")).alias("words"))
    length = least(size("words"), lit(window))
    n_windows = when(length > 0, size("words") - length + 1)
    return (
        items.select("*", explode(index_range(n_windows)).alias("start"))
        .select(
            "item_id",
            length.alias("length"),
            F.slice("words", col("start") + 1, length).alias("words"),
        )
        .distinct()
        .withColumn("digest", _digest("words"))
    )


def _extend_fingerprint_matches(
    texts: DataFrame,
    windows: DataFrame,
    min_length: int,
    gram: int,
    max_length: int,
    use_broadcast: bool,
) -> DataFrame:
    """Expand each fingerprint match into the candidate passages that could equal a window."""
    prefixes = windows.select("length", F.slice("words", 1, min_length).alias("words"))
    fingerprints = (
        winnow(prefixes, min_length, gram).select("fingerprint", "length").distinct()
    )

    max_offset = min_length - gram
    earliest = greatest(col("position") - max_offset, lit(0))
    probes = winnow(texts, min_length, gram).select(
        "document",
        "fingerprint",
        "position",
        earliest.alias("earliest"),
        F.slice("words", earliest + 1, max_offset + max_length).alias("context"),
    )
    matches = probes.join(
        broadcast(fingerprints) if use_broadcast else fingerprints, "fingerprint"
    )
    passage = F.slice("context", col("start") - col("earliest") + 1, col("length"))
    return (
        matches.withColumn("start", explode(sequence("earliest", "position")))
        .filter(size(passage) == col("length"))
        .select(
            "document", "start", "length", array_join(passage, " ").alias("passage")
        )
    )


def winnow(df: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per ``fingerprint`` and ``position`` selected from the ``words`` array.

    Each sliding window of ``window`` words selects its minimum ``gram``-word hash, taking the
    leftmost on ties.
    """
    words = col("words")
    packed_hashes = col("marks")
    start = col("start")
    # Pack the hash into the high bits and its position into the low bits, so one minimum finds both.
    hashed_df = df.withColumn(
        "marks",
        transform(
            index_range(size(words) - gram + 1),
            lambda pos: shiftleft(
                ngram_hash(words, pos, gram), _POSITION_BITS
            ).bitwiseOR(pos),
        ),
    )

    def get_window_min(window_start: Column) -> Column:
        hashes = [
            get(packed_hashes, window_start + i) for i in range(window - gram + 1)
        ]
        return least(*hashes) if len(hashes) > 1 else hashes[0]

    window_min = get_window_min(start)
    return (
        hashed_df.withColumn("start", explode(index_range(size(words) - window + 1)))
        .filter((start == 0) | (window_min != get_window_min(start - 1)))
        .select(
            *df.columns,
            shiftright(window_min, _POSITION_BITS).alias("fingerprint"),
            window_min.bitwiseAND((1 << _POSITION_BITS) - 1)
            .cast("int")
            .alias("position"),
        )
    )


def _digest(strings: Column | str) -> Column:
    return sha2(array_join(strings, " "), 256)


def _tokenize(text: Column) -> Column:
    """Split text into words, lowercasing A to Z and replacing separators in one ``translate``."""
    normalized = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _document_key(docs: DataFrame) -> Column:
    """Build a composite join key from the document id and a hash of its text."""
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("text_hash"))
