"""Read and write a corpus as Huffman-coded token ids.

A token file directory contains:

- ``documents/``: Parquet files sorted by ascending ``doc_id``. Each row has a document's
  ``n_tokens``, its encoded ``payload``, the bit offsets of its blocks (``checkpoints``), and its
  token ``offset`` within its partition (``part``).
- ``header.json``: the code lengths, the block size and each partition's starting token offset.
  It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from starloom.llm.arrays import RaggedArray, iter_batch_slices
from starloom.llm.huffman import HuffmanCode
from starloom.llm.tokenizing import TextTokenizer
from starloom.llm.word_cache import read_vocabulary
from starloom.llm.workers import apply_in_batches, ship_library
from starloom.sources.files import HadoopFolder
from starloom.sources.scratch import materialize, scratch_scope

_HEADER_FILE = "header.json"
_STORAGE_SCHEMA = "doc_id long, part int, offset long, n_tokens long, checkpoints array<long>, payload binary"
_Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    max_bits: int = 18,
    block_size: int = 128,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids to a new directory.

    The Huffman code is built from corpus-wide token counts, with at most ``max_bits`` bits per id
    and a checkpoint every ``block_size`` ids. A null or empty text is stored as just ``end_id``.
    Every row is written: duplicate document ids in a deterministic order, and null ids last.
    """
    spark = docs.sparkSession
    tokenizer = TextTokenizer(read_vocabulary(tokenizer_file))
    vocabulary_size = max(tokenizer.vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocabulary_size - 1)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        terminated_ids = np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id)
        return (
            RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids) + 1))
            .to_binary()
            .cast(pa.binary())
        )

    with scratch_scope(spark):
        ids = apply_in_batches(spark, tokenize, col("text"), "binary").alias("ids")
        tokenized_df = materialize(
            docs.select(col("doc_id").cast("long").alias("doc_id"), ids)
        )
        code = HuffmanCode.for_counts(
            _count_token_ids(tokenized_df, vocabulary_size, id_type),
            max_bits,
            block_size,
        )
        sorted_df = tokenized_df.orderBy(asc_nulls_last("doc_id"), xxhash64("ids"))
        encoded_df = sorted_df.mapInArrow(
            partial(_encode_part, code, id_type), _STORAGE_SCHEMA
        )
        encoded_df.write.parquet(f"{path}/documents")

    tokens_by_part = dict(
        _read_stored_documents(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    part_sizes = [
        tokens_by_part.get(part, 0) for part in range(max(tokens_by_part, default=0))
    ]
    header = {
        "block": block_size,
        "part_starts": np.cumsum([0, *part_sizes]).tolist(),
        "code_lengths": code.lengths.tolist(),
    }
    HadoopFolder(spark, path).create(_HEADER_FILE, json.dumps(header).encode())


def read_token_files(
    spark: SparkSession, path: str, predicate: str = "true"
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the layout a training loop memory-maps.
    ``predicate`` is a SQL filter on ``doc_id`` that is applied before decoding.
    """
    ship_library(spark)
    header = json.loads(HadoopFolder(spark, path).read_text(_HEADER_FILE))
    code = HuffmanCode(np.array(header["code_lengths"], np.uint8), header["block"])
    decode = partial(_decode, code, np.array(header["part_starts"], np.int64))
    filtered_df = _read_stored_documents(spark, path).filter(predicate)
    return filtered_df.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_stored_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORAGE_SCHEMA).parquet(f"{path}/documents")


def _count_token_ids(
    tokenized_df: DataFrame, vocabulary_size: int, id_type: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id, collecting at most one row per id to the driver."""

    def count_partition(batches: _Batches) -> _Batches:
        counts = np.zeros(vocabulary_size, np.int64)
        for _, ids in _iter_id_batches(batches, id_type):
            counts += np.bincount(ids.values, minlength=vocabulary_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    counts = np.zeros(vocabulary_size, np.int64)
    for token_id, total in partial_counts_df.groupBy("id").sum("n").collect():
        counts[token_id] = total
    return counts


def _iter_id_batches(
    batches: _Batches, id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["ids"]):
            yield batch[row_slice], RaggedArray.of_texts(
                batch["ids"][row_slice]
            ).viewed_as(id_type)


def _encode_part(code: HuffmanCode, id_type: np.dtype, batches: _Batches) -> _Batches:
    token_offset = 0
    for rows, ids in _iter_id_batches(batches, id_type):
        payloads, checkpoints = code.encode(ids)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "part": np.full(len(ids), TaskContext.get().partitionId(), np.int32),
                "offset": ids.offsets[:-1] + token_offset,
                "n_tokens": ids.lengths,
                "checkpoints": checkpoints.to_lists(),
                "payload": payloads.to_binary().cast(pa.binary()),
            }
        )
        token_offset += len(ids.values)


def _decode(code: HuffmanCode, part_starts: np.ndarray, batches: _Batches) -> _Batches:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["payload"]):
            rows = batch[row_slice]
            ids = code.decode(
                RaggedArray.of_texts(rows["payload"]),
                RaggedArray.of_lists(rows["checkpoints"]),
                rows["n_tokens"].to_numpy(),
            )
            little_endian = RaggedArray(
                ids.values.astype("<u4", copy=False), ids.offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "start": part_starts[rows["part"].to_numpy()]
                    + rows["offset"].to_numpy(),
                    "n_tokens": ids.lengths,
                    "ids": little_endian.to_binary().cast(pa.binary()),
                }
            )
