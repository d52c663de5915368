"""Pack tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: a document goes where the sum of the squared numbers
of open sequences per residual gap becomes smallest.  That keeps the gaps
spread out, so that a later document finds one it fills exactly.  Longer
documents go first, and short ones then close what is left open.

Pieces are dealt into groups of about ``group_rows`` by a hash of their place in
the stored table, so ids may repeat or be null, and each group is packed by one task.  A group leaves at most a few sequences
partly filled.

Cases: a null or empty text is one piece that holds the end token alone.
Repeated rows are packed once each.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.wordtable import column_texts, shared_table, vocabulary
from gridmeter.session import run_location

NO_ROOM = np.iinfo(np.int64).max
PIECES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "ids": pa.binary()})
#: Bytes of ids handed back to Spark together.
OUTPUT_BYTES = 4 << 20


def best_gap(open_bins: np.ndarray, size: int) -> int:
    """The gap to use for a piece: the one whose use makes the sum of squares smallest.

    ``open_bins[g]`` counts the open sequences with ``g`` free places.  Full
    sequences don't count, and a new one (the last gap) is opened only where no
    open sequence has room.
    """
    before, after = open_bins[size:], open_bins[: len(open_bins) - size]
    change = 2 * (after - before) + 2
    if before[0]:
        change[0] = 1 - 2 * before[0]
    change[before == 0] = NO_ROOM
    best = int(change.argmin())
    return size + best if change[best] < NO_ROOM else len(open_bins) - 1


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; each length is 1 to ``capacity``."""
    open_bins = np.zeros(capacity + 1, np.int64)
    by_gap: dict[int, list[int]] = defaultdict(list)
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gap = best_gap(open_bins, size)
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = by_gap[gap].pop()
            open_bins[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            by_gap[gap - size].append(number)
            open_bins[gap - size] += 1
    return sequence, offset


def token_pieces(
    docs: DataFrame, capacity: int, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ids and its end token, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, ids``; ids are little-endian unsigned 32-bit integers.
    """

    def cut(batches):
        table = shared_table(vocabulary(tokenizer))
        for batch in batches:
            rows, held = [], 0
            for doc, ids in zip(batch.column(0).to_pylist(), table.encode_each(column_texts(batch.column(1)))):
                data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                rows += [(doc, i, i * capacity, data[at : at + 4 * capacity]) for i, at in enumerate(range(0, len(data), 4 * capacity))]
                held += len(data)
                if held > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(PIECES.names, r)) for r in rows], PIECES)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(PIECES.names, r)) for r in rows], PIECES)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, "doc_id long, piece int, start long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int, group_rows: int = 1 << 14) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    ``pieces`` must be stored rows, since they are read twice.  Other columns are kept.
    """
    groups = max(1, round(pieces.count() / group_rows))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        first = rows["sequence_id"].to_numpy()
        return rows.drop_columns(["sequence_id", "offset"]).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumns(
        {"sequence_id": F.shiftleft(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)), 32), "offset": F.lit(0).cast("long")}
    )
    return dealt.groupBy("sequence_id").applyInArrow(pack, dealt.schema)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 0,
    content: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack their pieces into sequences of ``capacity`` ids.

    Only documents longer than a sequence are cut.  ``content`` says what to
    keep of each piece, as an expression over ``ids``; it is the ids themselves
    unless given.  The pieces are stored in the session's checkpoint folder, so
    texts are encoded once.  Returns a row per piece: ``doc_id, piece, start,
    length``, the content, ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    place = run_location(spark, "packing")
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    pieces = token_pieces(docs, capacity, tokenizer, end_id, id_col, text_col)
    pieces = pieces.select("doc_id", "piece", "start", length, F.col("ids") if content is None else content)
    pieces.write.parquet(place)
    return pack_pieces(spark.read.schema(pieces.schema).parquet(place), capacity)
