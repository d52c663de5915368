"""Byte-pair encoding and decoding of texts, word by distinct word, over a trie.

The last token of a prefix's encoding is the one token that ends there and
stays apart from the last token before it.  So a word's encoding follows from
the last tokens of its prefixes, and words with a common prefix share them.
The distinct words of a block are put into a trie, kept as a sorted list in
which each word branches off its predecessor; a depth-first walk carries the
last tokens along the current path and works out each shared prefix once.

Ids travel as binary, little-endian unsigned 32-bit integers.

Cases: a null text counts as empty and has no ids; decoding no ids gives an
empty text.  Every input row gives one row, repeated rows included.
"""

from __future__ import annotations

import json
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.wordtable import WordTable, byte_letters, column_texts, vocabulary

NEVER = 1 << 60
#: Rows handed back to Spark together hold about this many ids.
OUTPUT_IDS = 1 << 20


class TrieEncoder:
    """Encodes lists of distinct pre-tokens with the merges of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        suffix = model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        self.ids = model["vocab"]
        self.merges = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.halves = {self.ids[a + b]: (self.ids[a], self.ids[b], rank) for rank, (a, b) in enumerate(model["merges"])}
        self.closes = bool(suffix)
        self.inner = {t: i for t, i in self.ids.items() if not suffix or not t.endswith(suffix) or t == suffix}
        self.closing = {t[: -len(suffix)]: i for t, i in self.ids.items() if t.endswith(suffix) and t != suffix} if suffix else self.inner
        self.width = {i: len(t) for table in (self.inner, self.closing) for t, i in table.items()}
        self.longest = max(self.width.values())
        self.right = lru_cache(None)(lambda token: self._edge(token, 1))
        self.left = lru_cache(None)(lambda token: self._edge(token, 0))
        self.apart: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one edge while ``token`` was built, each with the merge that used it up."""
        out = [(token, NEVER)]
        while token in self.halves:
            rank = self.halves[token][2]
            token = self.halves[token][side]
            out.append((token, rank))
        return out

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` side by side are the encoding of their joined text.

        They are not if two tokens at their border would merge before either
        is used up.  Of equal merges the left one comes first.
        """
        get = self.merges.get
        return not any(
            (rank := get((x, y))) is not None and rank < x_until and rank <= y_until
            for x, x_until in self.right(a)
            for y, y_until in self.left(b)
        )

    def _last_token(self, word: str, end: int, last: list[int], table: dict[str, int]) -> int:
        apart = self.apart
        for start in range(max(0, end - self.longest), end):
            token = table.get(word[start:end])
            if token is None:
                continue
            if not start:
                return token
            pair = last[start], token
            if (fits := apart.get(pair)) is None:
                fits = apart[pair] = self._stay_apart(*pair)
            if fits:
                return token
        raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        if len(self.apart) > 1 << 21:
            self.apart.clear()
        spelled = [w.encode().decode("latin-1").translate(self.letters) for w in words]
        encoded: list[list[int]] = [[]] * len(words)
        last, path = [0], ""
        for i in sorted(range(len(words)), key=spelled.__getitem__):
            word = spelled[i]
            shared = len(commonprefix((path, word)))
            del last[shared + 1 :]
            for end in range(len(last), len(word) + (not self.closes)):
                last.append(self._last_token(word, end, last, self.inner))
            path = word[: len(last) - 1]
            at = len(word)
            token = self._last_token(word, at, last, self.closing) if self.closes else last[at]
            out = [token]
            while (at := at - self.width[token]) > 0:
                token = last[at]
                out.append(token)
            encoded[i] = out[::-1]
        return np.array([t for ids in encoded for t in ids], np.uint32), np.array([len(ids) for ids in encoded], np.int64)


@lru_cache(maxsize=1)
def _trie_table(path: str) -> WordTable:
    return WordTable(path, TrieEncoder(path))


class Decoder:
    """Texts from ids, special tokens included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(max(names.values()) + 1, object)
        self.byte_level = spec["decoder"] is not None
        back = {ord(c): b for b, c in byte_letters().items()}
        for name, i in names.items():
            self.tokens[i] = name.translate(back).encode("latin-1") if self.byte_level else name

    def __call__(self, ids: np.ndarray) -> str:
        tokens = self.tokens[ids].tolist()
        return b"".join(tokens).decode("utf-8", "replace") if self.byte_level else " ".join(tokens)


@lru_cache(maxsize=1)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def _in_parts(rows: int, values, size, kind: pa.DataType):
    """(first row, end row, values) of arrays that are closed once their sizes add up to ``OUTPUT_IDS``."""
    held, start, total = [], 0, 0
    for i, value in enumerate(values):
        held.append(value)
        total += size(value)
        if total >= OUTPUT_IDS or i == rows - 1:
            yield start, i + 1, pa.array(held, kind)
            held, start, total = [], i + 1, 0


def encode_texts(
    docs: DataFrame, tokenizer: str = "word_bpe_49k.json", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, ids`` of every text."""

    def encode(batches):
        table = _trie_table(vocabulary(tokenizer))
        for batch in batches:
            values = (ids.astype("<u4").tobytes() for ids in table.encode_each(column_texts(batch.column(1))))
            for start, end, ids in _in_parts(len(batch), values, lambda v: len(v) // 4, pa.binary()):
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], ids], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to ``doc_id, ids``."""

    def decode(batches):
        decoder = _decoder(vocabulary(tokenizer))
        for batch in batches:
            values = (decoder(np.frombuffer(v or b"", "<u4")) for v in column_texts(batch.column(1)))
            for start, end, texts in _in_parts(len(batch), values, lambda v: len(v) // 4, pa.string()):
                columns = [batch.column(0)[start:end], batch.column(1)[start:end], texts]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded string")
