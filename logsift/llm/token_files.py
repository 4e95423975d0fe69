"""Token files: the ids of a document table in order of doc_id, range coded in blocks.

A token file table is a Parquet folder with one row per block. Each block holds whole
documents, is coded on its own (``range_coder``) and carries a checksum of its ids, so a
reader can start at any block and notices damage. Spark commits the files of a task only
when it succeeds, so a lost executor leaves no partial files behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import range_coder
from logsift.llm.tokens import ID_BYTES, text_encoder

BLOCK_IDS = 1 << 21
BLOCK_SCHEMA = ("shard int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "checksum long, coded binary")
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


def _block(shard: int, start: int, doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids).astype("<u4")
    return pa.RecordBatch.from_arrays([
        pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([len(flat)], pa.int64()),
        pa.array([doc_ids], pa.list_(pa.int64())), pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
        pa.array([zlib.crc32(flat)], pa.int64()), pa.array([range_coder.encode(flat)], pa.binary()),
    ], names=["shard", "shard_start", "n_ids", "doc_ids", "lengths", "checksum", "coded"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of every row of ``docs``, append ``end_id`` and write the coded blocks.

    A null text has only the end id. Rows without a doc_id come first; rows that share one
    follow each other in order of their text. Memory is bounded by a block or the longest
    document, whichever is larger.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encoder = TaskContext.get().partitionId(), text_encoder(tokenizer_file)
        start, held, doc_ids, lengths, ids = 0, 0, [], [], []
        for batch in batches:
            at = 0
            for flat, counts in encoder.encode(batch.column("text")):
                flat, counts = np.insert(flat, np.cumsum(counts), end_id), counts + 1
                ends = np.cumsum(counts)
                first = 0
                while first < len(counts):
                    done = ends[first - 1] if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_IDS - held, side="right")))
                    doc_ids += batch.column("doc_id").slice(at + first, last - first).to_pylist()
                    lengths.append(counts[first:last])
                    ids.append(flat[done:ends[last - 1]])
                    held += int(ends[last - 1] - done)
                    first = last
                    if first < len(counts) or held >= BLOCK_IDS:
                        yield _block(shard, start, doc_ids, lengths, ids)
                        start, held, doc_ids, lengths, ids = start + held, 0, [], [], []
                at += len(counts)
        if doc_ids:
            yield _block(shard, start, doc_ids, lengths, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(code, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` are little-endian unsigned 32-bit integers. A block whose ids do not match its
    checksum fails the read. Only one total per written shard comes to the driver.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    starts, total = {}, 0
    for shard, n in sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect()):
        starts[shard] = total
        total += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                flat = range_coder.decode(block["coded"], block["n_ids"]).astype("<u4")
                if zlib.crc32(flat) != block["checksum"]:
                    raise ValueError(f"damaged block at id {block['shard_start']} of shard {block['shard']}")
                ends = np.cumsum(block["lengths"])
                begins = ends - block["lengths"]
                offsets = pa.array(np.concatenate([[0], ends]) * ID_BYTES, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(begins + block["shard_start"] + starts[block["shard"]], pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(flat)]),
                ], names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(documents, DOCUMENT_SCHEMA)
