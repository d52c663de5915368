"""Line up the tokens that two tokenizers make of the same texts.

Both tokenizers' tokens are byte ranges of one text.  All ranges are sorted by
start, with the running maximum of their ends; where a start reaches that
maximum, both tokenizers have a border, and a new group begins.  Inside a group
every token is linked with the tokens of the other side whose bytes it overlaps.

Counted over a corpus, these links tell which token of one vocabulary stands for
which of the other, for example to carry embeddings from one model to another.

The first tokenizer is a byte-level one of the tokenizers library, the second a
sentencepiece model; a blank is put before each text, since the second puts one
there itself.  Special tokens' strings inside texts are plain text.

Cases: null and empty texts have no tokens, and neither have texts of which a
tokenizer doesn't keep all bytes.  Every input row gives one row, repeated rows
included.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.piece_bpe import PieceDecoder, shared_encoder
from gridmeter.llm.trie_bpe import Decoder
from gridmeter.llm.wordhash import text_blocks
from gridmeter.llm.wordtable import BLOCK_CHARS, WordTable, safe_parts, vocabulary
from gridmeter.session import run_location

#: Bytes of text aligned at once; bounds memory at about 150 bytes each.
BLOCK_BYTES = 1 << 18
#: Pairs of ids that make up this share of all links are sent to every task: at most 1 / LEAST_SHARE rows.
LEAST_SHARE = 4e-6


def align(ends_a: np.ndarray, ends_b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray):
    """Groups and links of tokens that tile the same bytes.

    Returns the tokens' order, as numbers that run on from the first side to
    the second, whether each begins a group, and the linked tokens of both sides.
    """
    starts = np.concatenate([ends_a - lengths_a, ends_b - lengths_b])
    ends = np.concatenate([ends_a, ends_b])
    side = np.repeat([0, 1], [len(ends_a), len(ends_b)])
    by_start = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[by_start])
    opens = np.append(True, starts[by_start][1:] >= reach[:-1])[: len(starts)]
    group = np.empty(len(starts), np.int64)
    group[by_start] = np.cumsum(opens)
    order = np.lexsort((starts, side, group))
    # Each token of the first side overlaps a stretch of the second side's tokens.
    first = np.searchsorted(ends_b, ends_a - lengths_a, side="right")
    count = np.searchsorted(ends_b - lengths_b, ends_a, side="left") - first
    linked_a = np.repeat(np.arange(len(ends_a)), count)
    linked_b = np.arange(len(linked_a)) + np.repeat(first - (np.cumsum(count) - count), count)
    return order, np.append(True, np.diff(group[order]) > 0)[: len(order)], linked_a, linked_b


class Aligner:
    """Both tokenizers, with the bytes of all their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.table = WordTable(path_a, specials=False)
        self.encoder = shared_encoder(path_b)
        self.bytes_a, self.bytes_b = Decoder(path_a).tokens, PieceDecoder(path_b).text
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in tokens.tolist()]) for tokens in (self.bytes_a, self.bytes_b))
        size = max(len(self.bytes_a), len(self.bytes_b))
        # Each id's decimal digits behind the mark that separates it from the token before it.
        self.written = np.array([[mark + str(i) for i in range(size)] for mark in ";|,"], object)

    def __call__(self, texts: list[bytes]) -> pa.RecordBatch:
        ids_a, ids_b = [], []
        spaced = [b" " + t if t else t for t in texts]
        for text, a in zip(spaced, self.table.encode_each(t.decode() for t in spaced)):
            b = np.frombuffer(self.encoder.encode(text[1:].decode()), "<u4")
            whole = b"".join(self.bytes_a[a].tolist()) == text == b"".join(self.bytes_b[b].tolist())
            ids_a.append(a if whole else a[:0])
            ids_b.append(b if whole else b[:0])
        n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
        a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
        lengths_a, lengths_b = self.lengths_a[a], self.lengths_b[b]
        order, opens, linked_a, linked_b = align(np.cumsum(lengths_a), np.cumsum(lengths_b), lengths_a, lengths_b)

        ids, second = np.concatenate([a, b])[order], order >= len(a)
        marks = np.where(opens, 0, np.where(np.diff(second, prepend=False), 1, 2))
        written = self.written[marks, ids].tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(written[s:e])[1:] for s, e in zip([0, *ends], ends)]
        text_of = np.repeat(np.arange(len(texts)), n_a + n_b)
        link_ends = np.searchsorted(np.repeat(np.arange(len(texts)), n_a)[linked_a], np.arange(len(texts) + 1))
        links = pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), pa.array(a[linked_a] << 32 | b[linked_b]))
        n_groups = np.bincount(text_of[opens], minlength=len(texts))
        return pa.RecordBatch.from_arrays([pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), links], COLUMNS)

    def long_text(self, text: bytes) -> pa.RecordBatch:
        """The row of one text, aligned part by part to bound the memory it takes."""
        parts = [p.removeprefix(" ") if i else p for i, p in enumerate(safe_parts(text.decode(), BLOCK_CHARS))]
        rows = [self([p.encode()]) for p in parts]
        if len(rows) == 1:
            return rows[0]
        if any(r["n_a"][0].as_py() == 0 for r in rows):
            return self([b""])
        found = pa.Table.from_batches(rows)
        links = pa.concat_arrays([r["links"].flatten() for r in rows])
        sums = [pa.array([pc.sum(found[c]).as_py()]) for c in COLUMNS[:3]]
        groups = pa.array([";".join(found["groups"].to_pylist())])
        return pa.RecordBatch.from_arrays([*sums, groups, pa.ListArray.from_arrays(pa.array([0, len(links)], pa.int32()), links)], COLUMNS)


COLUMNS = ["n_a", "n_b", "n_groups", "groups", "links"]


@lru_cache(maxsize=1)
def _shared_aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` of every text.

    ``groups`` lists the ids of both sides, as in ``5,6|7;8|9,10`` for two
    groups.  ``links`` holds a number for each linked pair of tokens: the first
    side's id times 2^32 plus the second side's.
    """

    def build(batches):
        aligner = _shared_aligner(vocabulary(tokenizer_a), vocabulary(tokenizer_b))
        for batch in batches:
            for rows, texts in text_blocks(batch, 1, BLOCK_BYTES):
                found = aligner(texts) if len(texts) > 1 else aligner.long_text(texts[0])
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *found.columns], ["doc_id", *COLUMNS])

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(build, schema)


def link_agreement(aligned: DataFrame) -> DataFrame:
    """Add ``n_links, n_best, count_sum`` to rows with ``links``, and take ``links`` away.

    A pair of ids counts as often as the whole table links it.  ``n_best`` says
    how many of a row's links have the highest count of their second id, ties
    included, and ``count_sum`` adds up the counts of all its links.
    """
    spark = aligned.sparkSession
    place = run_location(spark, "token_alignment")
    aligned.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{place}/rows")
    rows = spark.read.parquet(f"{place}/rows")
    pairs = rows.select("row_key", F.explode("links").alias("pair"))
    pairs.groupBy("pair").agg(F.count("*").alias("n")).write.parquet(f"{place}/counts")
    counts = spark.read.parquet(f"{place}/counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of the second vocabulary.
    highest = counts.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    judged = counts.withColumn("second", second).join(F.broadcast(highest), "second")
    judged = judged.select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") >= LEAST_SHARE * total

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row_key").agg(F.count("*").alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))

    common = F.broadcast(judged.where(frequent))
    rest = pairs.join(common, "pair", "left_anti")
    sums = summed(pairs.join(common, "pair")).union(summed(rest.join(judged.where(~frequent), "pair")))
    sums = sums.groupBy("row_key").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    return rows.drop("links").join(sums, "row_key", "left").drop("row_key").fillna(0, ["n_links", "n_best", "count_sum"])
