"""Score documents with a language model of their own corpus: stupid backoff over word pairs.

A word's score after another is the share of the earlier word's occurrences
that it follows, or ``BACKOFF`` times its own share of all words if the pair
occurs nowhere else (Brants et al., 2007).  Each occurrence is scored by the
others: it is taken off its own count.  A document's score is the mean natural
logarithm over its words, so odd text scores low.

Words that make up ``LEAST_SHARE`` of all words or more have a bounded table of
counts that every task holds, and so do pairs of the ``HEAD`` most frequent
words.  All other pairs are dealt by hash: each partition counts its pairs, and
what then still needs a rare word's count is joined to the table of all words.
So every word and every pair counts, however rare.  Occurrences travel packed, a
few bytes each.

Cases: texts without words have 0 words and a null score.  A text's first word
is scored by its share.  Rows that repeat a ``doc_id`` are scored together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.wordhash import hash_words, mix, text_blocks
from gridmeter.session import run_location

BACKOFF = 0.4
LEAST_SHARE = 1e-6
HEAD = 1000
NO_ID = np.iinfo(np.int64).min


def planes(values: np.ndarray) -> bytes:
    """64-bit integers as eight runs of bytes, which compress well where values are small or alike."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _counted(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A negative code for each word of the texts in a row, and the number of words of each text."""
    hashes, counts = hash_words(texts)
    return (hashes | np.uint64(1 << 63)).view(np.int64), counts


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before.view(np.uint64)) + word.view(np.uint64))


class Vocabulary:
    """Numbers from 1 for the frequent words, by falling frequency; rare words keep their codes."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int):
        order = np.lexsort((words, -counts))
        by_code = np.argsort(words[order])
        self.words, self.numbers = words[order][by_code], by_code + 1
        self.counts, self.total = np.append(1, counts[order]).astype(np.int64), total

    def number(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return codes
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, self.numbers[at], codes)

    def pairs(self, texts: list[bytes]):
        """The text, the word before and the word, for every word; 0 stands before a text's first word."""
        codes, counts = word_codes(texts)
        word, text = self.number(codes), np.repeat(np.arange(len(texts)), counts)
        before = np.append(0, word[:-1])[: len(word)]
        before[np.diff(text, prepend=-1) != 0] = 0
        return text, before, word

    def log_score(self, before: np.ndarray, word: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log score of pairs that occur so many times, the word whose count it rests on, and whether the pair is seen elsewhere.

        Where that word is rare, its count is still to be added.
        """
        seen = (times > 1) & (before != 0)
        rests_on = np.where(seen, before, word)
        count = self.counts[np.maximum(rests_on, 0)]
        backed_off = np.where(before != 0, np.log(BACKOFF), 0) - np.log(self.total)
        value = np.where(seen, np.log(np.maximum(times - 1, 1)), backed_off)
        return value + np.where(seen, -np.log(count), np.log(np.maximum(count - 1, 1))), rests_on, seen


def count_words(texts: DataFrame) -> DataFrame:
    """``key, n``: the code and the number of occurrences of every word of the column ``text``."""

    def count(batches):
        for batch in batches:
            for _, block in text_blocks(batch, 0):
                yield _counted(*np.unique(word_codes(block)[0], return_counts=True))

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, score`` of every document."""
    spark = docs.sparkSession
    place = run_location(spark, "backoff_scores")
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"))
    count_words(texts).write.parquet(f"{place}/words")
    counts = spark.read.parquet(f"{place}/words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") >= max(2, LEAST_SHARE * total)
    # At most 1 / LEAST_SHARE rows.
    common = counts.where(frequent).toArrow()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(common["key"].to_numpy(), common["n"].to_numpy(), total))
    size = HEAD
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def in_head(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (before >= 0) & (before < size) & (word > 0) & (word < size)

    def count_head(batches):
        for batch in batches:
            for _, block in text_blocks(batch, 0):
                _, before, word = vocabulary.value.pairs(block)
                head = in_head(before, word)
                yield _counted(*np.unique(before[head] * size + word[head], return_counts=True))

    found = texts.select("text").mapInArrow(count_head, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, np.int64)
    table[found["key"].to_numpy()] = found["n"].to_numpy()
    head_counts = spark.sparkContext.broadcast(table)

    def deal(batches):
        """Score what the shared tables can, and deal all other pairs to their partitions."""
        words = vocabulary.value
        for batch in batches:
            ids, rest = batch.column(1).to_numpy(), []
            sums, counts = np.zeros(len(ids)), np.zeros(len(ids), np.int64)
            for rows, block in text_blocks(batch, 0):
                text, before, word = words.pairs(block)
                head = in_head(before, word)
                known, _, _ = words.log_score(before[head], word[head], head_counts.value[before[head] * size + word[head]])
                sums[rows] = np.bincount(text[head], known, len(block))
                counts[rows] = np.bincount(text[head], minlength=len(block))
                rest.append((before[~head], word[~head], ids[rows][text[~head]]))
            before, word, owner = (np.concatenate(x) for x in zip(*rest)) if rest else (ids[:0],) * 3
            part = (pair_keys(before, word) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=parts))
            for p, (s, e) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                own = slice(p, None, parts)  # the documents' own sums are dealt out evenly
                if e > s or len(ids[own]):
                    packed = [*[planes(x[order[s:e]]) for x in (before, word, owner)], planes(ids[own]), sums[own].tobytes(), planes(counts[own])]
                    yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), *[pa.array([x], pa.binary()) for x in packed]], ["part", *columns])

    def score(rows: pa.Table) -> pa.Table:
        """Count the pairs of one partition and sum their scores per document; rare words that scores rest on follow in rows of their own."""
        before, word, owner, ids, counts = (np.concatenate([from_planes(x) for x in rows[c].to_pylist()]) for c in columns if c != "sums")
        sums = np.concatenate([np.frombuffer(x) for x in rows["sums"].to_pylist()])
        _, first, which, times = np.unique(pair_keys(before, word), return_index=True, return_inverse=True, return_counts=True)
        value, rests_on, seen = (x[which] for x in vocabulary.value.log_score(before[first], word[first], times))
        found, at = np.unique(np.concatenate([owner, ids]), return_inverse=True)
        total = np.bincount(at, np.concatenate([value, sums]), len(found))
        n = np.bincount(at, np.concatenate([np.ones(len(owner)), counts]), len(found)).astype(np.int64)
        open_ = rests_on < 0
        more = int(open_.sum())
        return pa.table(
            {
                "doc_id": np.concatenate([found, owner[open_]]),
                "total": np.concatenate([total, np.zeros(more)]),
                "n_words": np.concatenate([n, np.zeros(more, np.int64)]),
                "key": pa.chunked_array([pa.nulls(len(found), pa.int64()), pa.array(rests_on[open_])]),
                "seen": np.concatenate([np.zeros(len(found), bool), seen[open_]]),
            }
        )

    columns = ["before", "word", "owner", "ids", "sums", "counts"]
    packed = texts.mapInArrow(deal, "part int, " + ", ".join(f"{c} binary" for c in columns))
    scored = packed.groupBy("part").applyInArrow(score, "doc_id long, total double, n_words long, key long, seen boolean")
    scored.write.parquet(f"{place}/scored")
    scored = spark.read.parquet(f"{place}/scored")
    rare = scored.where("key is not null").select("doc_id", "key", "seen").join(counts.where(~frequent), "key")
    count_of = F.when(F.col("seen"), -F.log("n")).otherwise(F.log(F.greatest(F.col("n") - 1, F.lit(1))))
    rare = rare.select("doc_id", count_of.alias("total"), F.lit(0).cast("long").alias("n_words"))
    summed = scored.where("key is null").select("doc_id", "total", "n_words").union(rare)
    summed = summed.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
    score_of = F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words"))
    return summed.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_words", score_of.alias("score"))
