"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent four-character n-grams.  The
filters share their hash functions and are stored bit-sliced: one mask of
languages for each bit.  So a few lookups joined by AND give all languages that
hold an n-gram.  A text goes to the language that holds most of its n-grams,
after taking off the hits that a filter of that fill gives by chance.

An n-gram is frequent if it makes up at least ``LEAST_SHARE`` of a language's
n-grams.  That bounds each filter, whatever the size of the corpus.  Languages that
write with thousands of characters have few frequent n-grams, so a text's score is
its share of held n-grams relative to the share that the language's own texts reach.

Cases: a null text or one without a letter is ``und`` with score 0.  Ties go to
the language that comes first by name.  Rows without text or language teach
nothing; with none to learn from, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.wordhash import mix
from gridmeter.llm.wordtable import LETTER, TEXT_END, character_kinds, safe_parts

GRAM = 4
#: At most 1 / LEAST_SHARE n-grams enter a language's filter.
LEAST_SHARE = 2e-5
#: Shares of held n-grams are never compared with less than this.
LEAST_REACH = 0.1
HASHES = 4
#: Bits for each n-gram of the fullest language.
BITS_PER_GRAM = 12
BLOCK_CHARS = 1 << 19
UNKNOWN = "und"


def _gram_blocks(texts: list[str | None]):
    """(text numbers, n-gram hashes) for blocks of texts; each letter gives the n-gram around it."""
    part, numbers, size = [], [], 0

    def grams():
        joined = TEXT_END + TEXT_END.join(part).lower() + TEXT_END * GRAM
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        letters = character_kinds()[points] == LETTER
        plain = np.where(letters, points, 0).astype(np.uint64)
        at = np.flatnonzero(letters) - 1
        # 21 bits a character: three fill a word, the fourth is mixed in.
        code = plain[at] << np.uint64(42) | plain[at + 1] << np.uint64(21) | plain[at + 2]
        text = np.cumsum(points == ord(TEXT_END))[at + 1] - 1
        return np.array(numbers)[text], mix(mix(code) + plain[at + 3])

    for i, text in enumerate(texts):
        for piece in safe_parts(text or "", BLOCK_CHARS):
            if part and size + len(piece) > BLOCK_CHARS:
                yield grams()
                part, numbers, size = [], [], 0
            part.append(piece)
            numbers.append(i)
            size += len(piece) + 1
    if part:
        yield grams()


@dataclass
class LanguageFilters:
    """The bit-sliced filters; ``slices[bit]`` holds one bit for each language.

    ``reach`` is the share of n-grams that a new text of each language should find in its filter.
    """

    languages: list[str]
    slices: np.ndarray
    chance: np.ndarray
    reach: np.ndarray

    @staticmethod
    def places(grams: np.ndarray, bits: int) -> list[np.ndarray]:
        step = mix(grams) | np.uint64(1)
        return [((grams + np.uint64(i) * step) % np.uint64(bits)).astype(np.int64) for i in range(HASHES)]

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], reach: dict[str, float]) -> LanguageFilters:
        names = sorted(grams)
        bits = max([64, *(BITS_PER_GRAM * len(g) for g in grams.values())])
        slices = np.zeros((bits, (len(names) + 7) // 8), np.uint8)
        for i, name in enumerate(names):
            for at in cls.places(grams[name], bits):
                slices[at, i // 8] |= np.uint8(1 << i % 8)
        fill = np.unpackbits(slices, axis=1, count=len(names), bitorder="little").mean(axis=0)
        return cls(names, slices, fill**HASHES, np.array([max(LEAST_REACH, reach[name]) for name in names]))

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its score: the corrected share of held n-grams, relative to the language's reach."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for numbers, grams in _gram_blocks(texts):
            held = np.bitwise_and.reduce([self.slices[at] for at in self.places(grams, len(self.slices))])
            total += np.bincount(numbers, minlength=len(texts))
            for i in range(len(self.languages)):
                hits[:, i] += np.bincount(numbers, (held[:, i // 8] >> (i % 8)) & 1, len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), total * 0
        share = (hits / np.maximum(total, 1)[:, None] - self.chance) / (1 - np.minimum(self.chance, 0.99))
        best = share.argmax(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), total.tolist())]
        return names, np.where(total > 0, np.clip(share.max(axis=1) / self.reach[best], 0, 1), 0.0)


def learn_filters(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Count the n-grams of all labelled texts and keep each language's frequent ones."""

    def count(batches):
        for batch in batches:
            names = batch.column(1).to_pylist()
            known = {name: i for i, name in enumerate(dict.fromkeys(names))}
            language = np.array([known[n] for n in names])
            for numbers, grams in _gram_blocks(batch.column(0).to_pylist()):
                for name, i in known.items():
                    values, counts = np.unique(grams[language[numbers] == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
                    )

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # An n-gram seen once would be new to the filter without the text it came from.
    share = F.when(F.col("n") > 1, F.col("n") / F.col("total")).otherwise(0.0).alias("share")
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "gram", share).toArrow()
    counts.unpersist()
    names = np.array(frequent["lang"].to_pylist(), object)
    grams = frequent["gram"].to_numpy().view(np.uint64)
    shares = frequent["share"].to_numpy()
    rows = {name: names == name for name in sorted(set(names))}
    return LanguageFilters.build({name: grams[at] for name, at in rows.items()}, {name: float(shares[at].sum()) for name, at in rows.items()})


def identify(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """Add each document's language and score; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = docs.drop(lang_col, score_col)
    at = kept.columns.index(text_col)

    def decide(batches):
        for batch in batches:
            names, scores = shared.value.decide(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, lang_col, score_col])

    return kept.mapInArrow(decide, kept.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema)
