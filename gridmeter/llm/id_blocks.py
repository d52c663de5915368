"""Token ids in fixed-width packed blocks, for training loaders.

Every id takes the fewest bits that hold the vocabulary.  Documents lie in
ascending id order, in blocks of whole documents, and each block's header
gives the place of every document, so one block or one document can be read
alone and unpacked with a few numpy operations.

A block's bytes, little-endian:

====================  =======================================================
``magic``             4 bytes, ``TIB1``
``bits``              uint32, bits per id
``n_docs``            uint64
``doc_id``            int64 for each document
``doc_end``           uint64 for each document: ids of the block up to its end
``ids``               ids in a row, lowest bit first, padded to whole bytes
====================  =======================================================

Blocks are rows of a Parquet table (``shard, block, shard_start, n_ids,
data``), so they can lie in any store that Spark writes, and an interrupted
write leaves nothing behind.  ``shard_start`` counts the shard's ids before the
block; shards follow each other in document order.

Cases: a null or empty text holds the end id alone.  Rows that repeat an id are
kept side by side.  Rows without an id come first.  An empty table gives no
blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeter.llm.wordtable import column_texts, shared_table, vocabulary

MAGIC = b"TIB1"
HEAD = struct.Struct("<4sIQ")
BLOCKS = "shard int, block int, shard_start long, n_ids long, data binary"
#: A block is closed once it holds this many ids; a longer document fills one of its own.
BLOCK_IDS = 1 << 20
NO_ID = np.iinfo(np.int64).min


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, start: int, count: int, skip: int = 0) -> np.ndarray:
    """``count`` ids from the ``start``-th on, in data that begins at byte ``skip``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count, skip + start * bits // 8).astype(np.uint32)
    first = start * bits
    raw = np.frombuffer(data, np.uint8, (first + count * bits + 7) // 8 - first // 8, skip + first // 8)
    planes = np.unpackbits(raw, bitorder="little")[first % 8 :][: count * bits].reshape(count, bits)
    return planes @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def build_block(doc_ids: list[int | None], parts: list[np.ndarray], bits: int) -> bytes:
    """One block of whole documents."""
    ids = np.array([NO_ID if d is None else d for d in doc_ids], "<i8")
    ends = np.cumsum([len(p) for p in parts]).astype("<u8")
    return HEAD.pack(MAGIC, bits, len(parts)) + ids.tobytes() + ends.tobytes() + pack_ids(np.concatenate(parts), bits)


def read_header(data: bytes) -> tuple[int, np.ndarray, np.ndarray, int]:
    """(bits, document ids, document ends, byte where the ids begin) of a block."""
    magic, bits, n = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    return bits, np.frombuffer(data, "<i8", n, HEAD.size), np.frombuffer(data, "<u8", n, HEAD.size + 8 * n), HEAD.size + 16 * n


def read_document(data: bytes, number: int) -> np.ndarray:
    """The ids of one document of a block, without unpacking the others."""
    bits, _, ends, skip = read_header(data)
    start = int(ends[number - 1]) if number else 0
    return unpack_ids(data, bits, start, int(ends[number]) - start, skip)


def write_id_blocks(
    docs: DataFrame,
    path: str,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, add the end id, and write the blocks to the new folder ``path``."""

    def encode(batches):
        table = shared_table(vocabulary(tokenizer))
        bits = max(1, (max(table.n_ids - 1, end_id)).bit_length())
        shard, block, written = TaskContext.get().partitionId(), 0, 0
        docs, parts, held = [], [], 0

        def row():
            data = build_block(docs, parts, bits)
            return pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()), "shard_start": [written], "n_ids": [held], "data": [data]}
            )

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), table.encode_each(column_texts(batch.column(1)))):
                docs.append(doc)
                parts.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    yield row()
                    block, written = block + 1, written + held
                    docs, parts, held = [], [], 0
        if docs:
            yield row()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_id_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, with ``start``: the ids of all earlier documents before each block."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: as many as the write had tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_offset"))
    return blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("shard_offset") + F.col("shard_start"))


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the blocks in ``path``."""

    def digest(batches):
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_py()
                bits, docs, ends, skip = read_header(data)
                ids = unpack_ids(data, bits, 0, int(ends[-1]), skip).astype("<u4")
                begins = np.append(0, ends[:-1]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == NO_ID), pa.array(begins + start), pa.array(ends.astype(np.int64) - begins), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_id_blocks(spark, path).select("start", "data").mapInArrow(digest, schema)
