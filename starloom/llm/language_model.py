"""Document scoring with a distributed stupid-backoff n-gram model.

The plan is relational, so the model never has to fit on one machine. Documents are exploded into
n-grams and counted per block. Each order's count table is partitioned by n-gram hash and aggregated
per partition. Each block's n-grams are joined to these tables, and their scores are summed per
document. Rows are shuffled in the packed format described in :mod:`.packets`.
(Brants, Popat, Xu, Och and Dean, "Large language models in machine translation", 2007.)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from starloom.llm.arrays import KeyGroups, run_start_mask
from starloom.llm.blocks import Block, BlockedCorpus
from starloom.llm.packets import (
    PACKET_SCHEMA,
    KeySpace,
    Packet,
    concat_packet_rows,
    serialize_packets,
    rowwise_responder,
    deserialize_packets,
)
from starloom.llm.words import WordSpans, ascii_lowercase, window_hashes

# Size the key space so that fewer than one n-gram in a million has a hash collision.
_KEYS_PER_BYTE = 1 << 20
_FEWEST_KEYS, _MOST_KEYS = 1 << 48, 1 << 62
_COUNTS_PER_SHARD = 1 << 21
_NO_BLOCK = -1


def ngram_counts(corpus: DataFrame, order: int = 3) -> DataFrame:
    """Build a corpus's n-gram count tables, which can be saved and used to score other documents.

    Returns one row per order ``n`` and n-gram, with its 62-bit hash ``key`` and its ``count``. The
    order-0 row holds the total word count. All input rows are counted; null texts have no words.
    """
    blocks = BlockedCorpus.deal(corpus.select("doc_id", "text"))
    key_space = KeySpace(_MOST_KEYS, blocks.count)

    def sum_partition(rows: pa.Table) -> pa.Table:
        packets = deserialize_packets(rows)
        keys, counts = concat_packet_rows([packet.columns for packet in packets])
        groups = KeyGroups.of(keys)
        aggregated = {
            "n": np.full(len(groups.starts), int(packets[0].topic), np.int32),
            "key": groups.first(keys) + packets[0].shard * key_space.shard_size,
            "count": groups.reduce(np.add, counts),
        }
        return pa.table(aggregated)

    ngrams = blocks.requests(_NgramCounter(order, key_space).count).groupBy(
        "shard", "topic"
    )
    return ngrams.applyInArrow(sum_partition, "n int, key long, count long")


def backoff_scores(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row with a stupid-backoff n-gram model.

    Returns ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity``.

    A word's score is the count of the longest known n-gram ending in it, up to ``order`` words,
    divided by the count of that n-gram's context. Each backoff to a shorter n-gram multiplies the
    score by ``backoff``, and an out-of-vocabulary word scores one backoff step below a word seen
    once. Words are split on ASCII whitespace with A-Z lowercased.

    ``counts`` is the output of :func:`ngram_counts`. If omitted, scoring is leave-one-out so that a
    text cannot predict itself: each row is scored against all other rows of ``docs``, including its
    duplicates. Null texts and texts without words score 0 and have a null perplexity. Ids may be
    null or duplicated.
    """
    blocks = BlockedCorpus.deal(docs.select("doc_id", "text"))
    if counts is None:
        # The same shuffled rows serve as both the build side and the probe side of the join.
        n_keys = min(max(blocks.n_bytes * _KEYS_PER_BYTE, _FEWEST_KEYS), _MOST_KEYS)
        counter = _NgramCounter(order, KeySpace(n_keys, blocks.count))
        requests = blocks.requests(counter.count)
    else:
        n_shards = max(blocks.count, counts.count() // _COUNTS_PER_SHARD)
        counter = _NgramCounter(order, KeySpace(_MOST_KEYS, n_shards))
        count_packets = counts.select("n", "key", "count").mapInArrow(
            counter.deal_tables, PACKET_SCHEMA
        )
        requests = count_packets.unionByName(
            blocks.requests(partial(counter.count, weight=0))
        )

    joined = blocks.answered(
        requests, rowwise_responder(_sum_and_join_counts), counter.space.shards
    )
    scores = joined.derive(
        partial(counter.score, backoff=backoff, leave_out_own=counts is None),
        "n_words long, n_backoffs long, log10_score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


@dataclass(frozen=True)
class _NgramCounter:
    """Counts and scores n-grams up to ``order``. Each packet's topic is its n-gram order."""

    order: int
    space: KeySpace

    def count(self, block: Block, weight: int = 1) -> Iterator[Packet]:
        """Yield the block's partial counts for each n-gram order."""
        for n, _, keys in self._explode(WordSpans.of(ascii_lowercase(block.texts))):
            unique_keys, counts = np.unique(keys, return_counts=True)
            yield from self.space.packets(
                str(n), block.number, unique_keys, counts * weight
            )

    def deal_tables(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition precomputed counts into packets that require no reply."""
        for batch in batches:
            orders, keys, counts = (
                column.to_numpy() for column in batch.sort_by("key").columns
            )
            for n in range(self.order + 1):
                order_columns = keys[orders == n], counts[orders == n]
                yield from serialize_packets(
                    self.space.packets(str(n), _NO_BLOCK, *order_columns)
                ).to_batches()

    def score(
        self, block: Block, backoff: float, leave_out_own: bool
    ) -> dict[str, np.ndarray]:
        words = WordSpans.of(ascii_lowercase(block.texts))
        doc_indices = words.starts.spread(np.arange(len(words.starts), dtype=np.int32))
        ratios = np.ones(len(doc_indices))
        backoff_steps = np.zeros(len(doc_indices), np.int16)
        # Count of the (n-1)-gram starting at each word position.
        context_counts = np.zeros(len(doc_indices), np.int64)
        for n, starts, keys in self._explode(words):
            groups = KeyGroups.of(keys)
            counts = groups.spread(block.replies(str(n)))
            if leave_out_own:
                counts -= _in_document_counts(groups, doc_indices[starts])
            if n == 0:
                ratios /= np.maximum(counts, 1)
            else:
                known, ends = counts > 0, starts + n - 1
                ratios[ends[known]] = counts[known] / np.maximum(
                    context_counts[starts[known]], 1
                )
                backoff_steps[ends] = np.where(known, 0, backoff_steps[ends] + 1)
            context_counts[starts] = counts

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, values, len(words.starts))

        n_backoffs = sum_per_document(backoff_steps)
        return {
            "n_words": words.counts,
            "n_backoffs": n_backoffs,
            "log10_score": sum_per_document(np.log10(ratios))
            + n_backoffs * np.log10(backoff),
        }

    def _explode(
        self, words: WordSpans
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each order with its n-gram start positions and keys. Order 0 counts all words."""
        hashes = words.hashes()
        yield 0, np.arange(len(hashes)), np.zeros(len(hashes), np.int64)
        for n in range(1, self.order + 1):
            starts = words.starts.window_starts(n).values
            yield n, starts, self.space.keys(window_hashes(hashes, n)[starts])


def _sum_and_join_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum one partition's counts by key and join the totals back to the requested n-grams."""
    groups = KeyGroups.of(keys)
    return groups.spread(groups.reduce(np.add, counts))


def _in_document_counts(groups: KeyGroups, doc_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    is_group_start = run_start_mask(doc_indices[groups.order])
    is_group_start[groups.starts] = True
    doc_groups = KeyGroups(groups.order, np.flatnonzero(is_group_start))
    return doc_groups.spread(doc_groups.sizes)
