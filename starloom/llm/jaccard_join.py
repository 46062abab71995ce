"""Exact Jaccard similarity self-join of documents on their word shingles.

Shingle frequencies are counted over the whole corpus, each document computes its
:mod:`.prefix_signatures`, and candidate pairs that share a signature are verified against their
shingle sets. Identical sets are deduplicated into a single *node*.

Finding connected components does not require every pair in a cluster of near-duplicates. Each node
is first compared with up to two hub nodes, which connects most of the cluster. A second pass then
verifies only the candidate pairs that span different components. It checks all such pairs, so the
components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    KeyGroups,
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
)
from starloom.llm.blocks import Block, BlockedCorpus
from starloom.llm.frames import materialize_and_free_shuffles
from starloom.llm.packets import KeySpace, Packet, rowwise_responder
from starloom.llm.prefix_signatures import PrefixScheme
from starloom.llm.words import WordSpans, ascii_lowercase, window_hashes
from starloom.operators.components import connected_components
from starloom.operators.joins import join_parent_columns, lookup, union_all

# Key collisions overestimate shingle frequencies, which slows the join but never drops a match.
_KEYS_PER_BYTE = 1 << 6
_HOT_SIGNATURE_THRESHOLD = 8
_PROFILE_SCHEMA = (
    "node long, size long, digest binary, shared array<long>, "
    "signatures array<long>, reaches array<long>"
)


class JaccardJoin:
    """Jaccard self-join. The constructor reads the documents and materializes their signatures.

    Each text is represented by its set of distinct ``shingle``-word n-grams; a shorter text forms a
    single shingle. Words are split on ASCII whitespace with A-Z lowercased, and shingles are
    compared by 64-bit hash. Two rows match if their similarity is at least ``threshold``, using
    exact arithmetic. Null texts and texts without words never match. Matching depends only on the
    text, so duplicate ids do not connect rows. A group's id is null only if all its ids are null.

    ``class_starts`` tunes the :class:`.PrefixScheme` and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle: int = 5,
        class_starts: tuple[int, ...] = PrefixScheme.class_starts,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        blocks = BlockedCorpus.deal(docs.select("doc_id", "text", _text_hash()))
        key_space = KeySpace(blocks.n_bytes * _KEYS_PER_BYTE, blocks.count)
        profiler = _Profiler(
            shingle, PrefixScheme(self._threshold, class_starts), key_space
        )
        counted_blocks = blocks.exchange(
            profiler.count_shingles, rowwise_responder(_frequency_bands)
        )
        self._profiles = materialize_and_free_shuffles(
            counted_blocks.derive(profiler.profile, _PROFILE_SCHEMA)
        )

        set_aggs = (
            first(name).alias(name) for name in ("size", "signatures", "reaches")
        )
        min_id_aggs = (F.min(name).alias(name) for name in ("node", "doc_id"))
        candidates = self._profiles.dropna(subset="digest")
        self._nodes = materialize_and_free_shuffles(
            candidates.groupBy("digest").agg(*min_id_aggs, *set_aggs)
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the row's connected component.
        """
        members = self._components()
        component_ids = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        labelled = lookup(members, component_ids, ["group"])
        return labelled.select(
            "doc_id", col("size").alias("n_shingles"), "component_id"
        )

    def one_per_class(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the smallest id in each component.

        Rows are returned unchanged. Null ids sort last, and ties between rows with the same id and
        text are broken arbitrarily.
        """
        # A single key column lets the deduplication and join below share one shuffle of the texts.
        join_key = concat_ws(" ", "doc_id", "text_hash").alias("key")
        sort_key = struct(isnull("doc_id"), "doc_id", join_key)
        keys_to_keep = (
            self._components().groupBy("group").agg(F.min(sort_key)["key"].alias("key"))
        )
        rows = self._docs.select("doc_id", _text_hash(), struct("*").alias("row"))
        deduplicated = rows.select(join_key, "row").dropDuplicates(["key"])
        return deduplicated.join(keys_to_keep.select("key").distinct(), "key").select(
            "row.*"
        )

    def representatives(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``representative_id``, the smallest id with the same set."""
        members = self._members(self._nodes, "doc_id")
        return members.select("doc_id", col("group").alias("representative_id"))

    def links(self) -> DataFrame:
        """Return each matching pair of representatives once.

        The columns are ``doc_id``, ``other_id`` and ``similarity``. A cluster of mutually similar
        documents produces quadratically many pairs; :meth:`classes` needs only a few of them.
        """
        edges = self._verified(
            _cross_component_pairs(self._nodes.withColumn("component", col("node")))
        )
        for endpoint in ("node", "other"):
            edges = join_parent_columns(
                edges, endpoint, self._nodes, "node", **{f"{endpoint}_id": "doc_id"}
            )
        ids = array_sort(array("node_id", "other_id"))
        return edges.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )

    def _components(self) -> DataFrame:
        def build_edges(pairs: DataFrame) -> DataFrame:
            return materialize_and_free_shuffles(
                self._verified(pairs).drop("similarity")
            )

        hub_edges = build_edges(_hub_pairs(self._nodes))
        labels = materialize_and_free_shuffles(
            connected_components(hub_edges, "node", "other")
        )
        cross_edges = build_edges(
            _cross_component_pairs(_with_component_labels(self._nodes, labels))
        )
        if not cross_edges.isEmpty():
            component_edges = labels.withColumnRenamed("component", "other")
            labels = connected_components(
                union_all([component_edges, cross_edges]), "node", "other"
            )
        return materialize_and_free_shuffles(
            self._members(
                _with_component_labels(self._nodes, labels), "component", alone="node"
            )
        )

    def _members(
        self, nodes: DataFrame, label_col: str, alone: str = "doc_id"
    ) -> DataFrame:
        """Assign each row a ``group`` from its node's ``label_col``.

        Rows without a node fall back to their own value in the column named by ``alone``.
        """
        rows = self._profiles.select("doc_id", "text_hash", "size", "node", "digest")
        matched = rows.join(
            nodes.select("digest", col(label_col).alias("group")), "digest"
        )
        return (
            rows.filter("digest IS NULL")
            .withColumn("group", col(alone))
            .unionByName(matched)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        profiles = self._profiles.dropna(subset="digest")
        joined = join_parent_columns(
            pairs, "node", profiles, "node", size="size", shared="shared"
        )
        joined = join_parent_columns(
            joined, "other", profiles, "node", other_size="size", other_shared="shared"
        )
        overlap = size(array_intersect("shared", "other_shared")).cast("long")
        union_size = col("size") + col("other_size") - overlap
        num, denom = self._threshold.as_integer_ratio()
        matches = joined.filter(
            overlap * (num + denom) >= expr("size + other_size") * num
        )
        return matches.select(
            "node", "other", (overlap / union_size).alias("similarity")
        )


def _hub_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each node with up to two hubs: the most frequent of each kind across its signatures.

    A signature's primary hub is the node with the most slack (reach minus size), typically the
    original among its near-duplicates. It could also be a longer text that quotes them all, so a
    hot signature gets a second hub, sampled by hash, that is likely to belong to the cluster.
    """
    postings = _postings(nodes)
    slack = col("reach") - col("size")
    member = struct(*_alias_as_other("node", "size", "reach")).alias("member")
    hubs = postings.groupBy("signature").agg(
        count("*").alias("members"),
        F.max(struct(slack, member))["member"].alias("central"),
        F.max(struct(slack >= 0, xxhash64("node"), member))["member"].alias("drawn"),
    )
    hub_array = array(
        "central", when(col("members") >= _HOT_SIGNATURE_THRESHOLD, col("drawn"))
    )
    hubs = hubs.filter("members > 1").select("signature", hub_array.alias("hubs"))
    hub_counts = (
        lookup(postings, hubs, ["signature"], "inner")
        .select("node", "size", "reach", posexplode("hubs").alias("kind", "hub"))
        .select("*", "hub.*")
        .filter((col("node") != col("other")) & _passes_size_filter())
        .groupBy("node", "kind", "other")
        .count()
    )
    top_hub = F.max(struct("count", "other"))["other"].alias("other")
    return hub_counts.groupBy("node", "kind").agg(top_hub).drop("kind")


def _cross_component_pairs(nodes: DataFrame) -> DataFrame:
    """Return all candidate pairs whose nodes are in different components.

    The smaller node of a pair must have ``reach >= size``. These nodes are bucketed by signature,
    component and size, and a bucket is expanded only for nodes that could match one of its members.
    """
    postings = _postings(nodes, "component")
    cross_signatures = (
        postings.groupBy("signature")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    postings = materialize_and_free_shuffles(
        lookup(
            postings, cross_signatures.select("signature"), ["signature"], "left_semi"
        )
    )

    bucket_keys = ["signature", "other_component", "other_size"]
    smaller_nodes = postings.filter(col("reach") >= col("size")).select(
        "signature", *_alias_as_other("node", "size", "reach", "component")
    )
    buckets = smaller_nodes.groupBy(bucket_keys).agg(
        F.max("other_reach").alias("other_reach")
    )
    candidate_buckets = postings.join(buckets, "signature").filter(
        (col("component") != col("other_component"))
        & (col("other_size") <= col("size"))
        & _passes_size_filter()
    )
    return (
        candidate_buckets.drop("other_reach")
        .join(smaller_nodes, bucket_keys)
        .filter(_passes_size_filter())
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )


def _postings(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    entries = inline(arrays_zip("signatures", "reaches")).alias("signature", "reach")
    return nodes.select("node", "size", *extra_cols, entries)


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup(nodes, labels, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [
        col(name).alias("other" if name == "node" else f"other_{name}")
        for name in names
    ]


def _passes_size_filter() -> Column:
    return (col("other_size") <= col("reach")) & (col("size") <= col("other_reach"))


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


@dataclass(frozen=True)
class _Profiler:
    shingle: int
    scheme: PrefixScheme
    space: KeySpace

    def count_shingles(self, block: Block) -> Iterator[Packet]:
        keys, counts = np.unique(
            self.space.keys(self._sets(block).values), return_counts=True
        )
        return self.space.packets("shingles", block.number, keys, counts)

    def profile(self, block: Block) -> dict[str, object]:
        """Compute each set's size, plus its join columns if enough of its shingles are shared."""
        sets = self._sets(block)
        bands = block.replies("shingles").astype(np.uint8)
        bands = KeyGroups.of(self.space.keys(sets.values)).spread(bands)
        digests, *list_cols = zip(
            *map(self._describe, sets, RaggedArray(bands, sets.offsets))
        )
        shared, signatures, reaches = (
            pa.array(rows, pa.list_(pa.int64())) for rows in list_cols
        )
        return {
            "node": np.arange(len(sets)) + (block.number << 32),
            "size": sets.lengths,
            "digest": pa.array(digests, pa.binary()),
            "shared": shared,
            "signatures": signatures,
            "reaches": reaches,
        }

    def _describe(self, tokens: np.ndarray, bands: np.ndarray) -> tuple:
        if np.count_nonzero(bands) < max(self.scheme.least_overlap(len(tokens)), 1):
            return None, None, None, None
        shared = tokens[bands > 0].view(np.int64)
        return (
            xxhash.xxh3_128_digest(tokens),
            shared,
            *self.scheme.signatures(tokens, bands),
        )

    def _sets(self, block: Block) -> RaggedArray:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = WordSpans.of(ascii_lowercase(block.texts))
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle)
        sets = []
        for start, length in zip(words.starts.offsets.tolist(), words.counts.tolist()):
            if length < self.shingle:
                sets.append(window_hashes(hashes[start : start + length], length))
            else:
                doc_shingles = np.sort(
                    shingles[start : start + length - self.shingle + 1]
                )
                sets.append(doc_shingles[run_start_mask(doc_shingles)])
        return RaggedArray(
            np.concatenate(sets),
            lengths_to_offsets(np.array([len(doc_shingles) for doc_shingles in sets])),
        )


def _frequency_bands(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    groups = KeyGroups.of(keys)
    return groups.spread(np.log2(groups.reduce(np.add, counts)).astype(np.uint8))
