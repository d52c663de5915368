"""Encode texts through a table of their distinct pre-tokens.

Byte-pair encoding never merges across pre-tokens, so a text's ids are the ids
of its pre-tokens in a row.  A corpus repeats its words, so this module splits
whole blocks of text with numpy, encodes each distinct pre-token once and
gathers the ids of every text from that table.  The result equals the
tokenizers library's ``encode(text, add_special_tokens=False)``.

Two split rules are known, those of word-end vocabularies and of byte-level
ones.  Both break at changes between letters, digits, white space and other
characters and keep English contractions whole.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace

MARK, LETTER, DIGIT, SPACE, OTHER = range(5)
#: Lone surrogates cannot occur in a text, so they mark text ends and special tokens.
TEXT_END = "\udfff"
FIRST_SPECIAL = 0xD800
#: Stands for the characters that a pattern matches; of no class itself.
PRIVATE = "\ue000"
#: Characters split and encoded at once; bounds memory at about 60 bytes a character.
BLOCK_CHARS = 1 << 19
#: Bytes of an Arrow column turned into Python strings at once.
SLICE_BYTES = 1 << 21
#: Distinct pre-tokens held before the table starts anew.
MAX_WORDS = 1 << 20


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The class of each code point: mark, letter, digit, white space or other.

    The tokenizers library tells them itself, since its Unicode tables may be newer than Python's.
    """
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), slice(0xD800, 0xE000))
    text = every.tobytes().decode("utf-32-le")
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", SPACE)):
        changed = Replace(Regex(pattern), PRIVATE).normalize_str(text)
        kinds[every[np.frombuffer(changed.encode("utf-32-le"), "<u4") != every]] = kind
    kinds[0xD800:0xE000] = MARK
    return kinds


#: Places the characters' keys in a block.
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _character_keys() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, sys.maxunicode + 1, np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _segments(points: np.ndarray, kinds: np.ndarray, byte_level: bool) -> np.ndarray:
    """Start of every segment: pre-tokens, runs of white space and marks."""
    before = np.empty_like(kinds)
    before[0], before[1:] = MARK, kinds[:-1]
    start = (kinds != before) | (kinds == MARK)
    if byte_level:
        # The last white space before a word stands alone, and a blank joins the word.
        joint = np.flatnonzero((before == SPACE) & (kinds != SPACE) & (kinds != MARK))
        start[joint - 1] = True
        start[joint[points[joint - 1] == 32]] = False
    else:
        start |= kinds == DIGIT
    quote = np.flatnonzero((points == 39) & start)
    follow = np.append(points, np.zeros(3, points.dtype))
    one, two = follow[quote + 1], follow[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return np.flatnonzero(start)


def gather(flat: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The slices ``flat[first[i] : first[i] + counts[i]]`` in a row."""
    ends = np.cumsum(counts)
    index = np.repeat(first - (ends - counts), counts)
    index += np.arange(len(index))
    return flat[index]


class WordTable:
    """Ids of the distinct pre-tokens seen so far, and the texts encoded through them.

    ``encode_words`` turns a list of distinct pre-tokens into their ids and
    the number of ids of each; it defaults to the library's own model.  Special
    tokens' strings inside texts give their ids, or are plain text without ``specials``.
    """

    def __init__(self, path: str, encode_words: Callable | None = None, specials: bool = True):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.byte_level = spec["normalizer"] is None
        self.normalize = None if self.byte_level else self.tokenizer.normalizer.normalize_str
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"] if specials}
        self.special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")
        self.encode_words = encode_words or library_words(path)
        self.n_ids = self.tokenizer.get_vocab_size()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.rows = np.empty(0, np.int64)
        self.flat = np.array(list(self.specials.values()), np.uint32)
        self.first = np.arange(len(self.specials))
        self.counts = np.ones(len(self.specials), np.int64)

    def _plain(self, text: str) -> str:
        if self.normalize is None:
            return text
        try:
            text.encode("latin-1")  # composed already, and lower() maps it as the library does
            return text.lower()
        except UnicodeEncodeError:
            return self.normalize(text)

    def _prepared(self, text: str) -> str:
        """The normalised text, with special tokens as marks."""
        if not self.special.search(text):
            return self._plain(text)
        names, out, at = list(self.specials), [], 0
        for m in self.special.finditer(text):
            out += [self._plain(text[at : m.start()]), chr(FIRST_SPECIAL + names.index(m[0]))]
            at = m.end()
        return "".join([*out, self._plain(text[at:])])

    def _add(self, keys: np.ndarray, words: list[str]) -> None:
        ids, counts = self.encode_words(words)
        at = len(self.counts) + np.arange(len(words))
        self.first = np.append(self.first, len(self.flat) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.flat = np.append(self.flat, ids)
        where = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, where, keys), np.insert(self.rows, where, at)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        joined = TEXT_END.join([self._prepared(t) for t in texts]) + TEXT_END
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = character_kinds()[points]
        starts = _segments(points, kinds, self.byte_level)
        ends = np.append(starts[1:], len(points))
        closing = points[starts] == ord(TEXT_END)
        kept = ~closing if self.byte_level else ~closing & (kinds[starts] != SPACE)
        text_of = np.cumsum(closing)[kept]
        starts, ends = starts[kept], ends[kept]
        if len(self.keys) > MAX_WORDS:
            self._clear()
        size = 1 << int(len(points)).bit_length()
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(_character_keys()[points] * _powers(BASE, size)[: len(points)], out=sums[1:])
        inverse = pow(BASE, -1, 1 << 64)
        hashes = (sums[ends] - sums[starts]) * _powers(inverse, size)[starts]
        del sums
        keys, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        found = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = found < len(self.keys)
        known[inside] = self.keys[found[inside]] == keys[inside]
        rows = np.empty(len(keys), np.int64)
        marks = kinds[starts[at]] == MARK
        rows[marks] = points[starts[at[marks]]].astype(np.int64) - FIRST_SPECIAL
        new = ~known & ~marks
        if new.any():
            rows[new] = len(self.counts) + np.arange(new.sum())
            rows[known] = self.rows[found[known]]
            self._add(keys[new], [joined[s:e] for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        else:
            rows[known] = self.rows[found[known]]
        rows = rows[which]
        counts = self.counts[rows]
        per_text = np.bincount(text_of, counts, len(texts)).astype(np.int64)
        return gather(self.flat, self.first[rows], counts), per_text

    def encode_blocks(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, text numbers, counts) for blocks of about ``BLOCK_CHARS`` characters.

        A longer text comes in several parts, cut where its encoding can't change.
        """
        part, numbers, size = [], [], 0
        for i, text in enumerate(texts):
            for piece in safe_parts(text, BLOCK_CHARS):
                if part and size + len(piece) > BLOCK_CHARS:
                    yield *self._numbered(part, numbers),
                    part, numbers, size = [], [], 0
                part.append(piece)
                numbers.append(i)
                size += len(piece) + 1
        if part:
            yield *self._numbered(part, numbers),

    def _numbered(self, part, numbers):
        ids, counts = self.encode(part)
        return ids, np.array(numbers), counts

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null counts as empty."""
        held, last = [], 0
        for ids, numbers, counts in self.encode_blocks(t or "" for t in texts):
            for i, own in zip(numbers.tolist(), np.split(ids, np.cumsum(counts)[:-1])):
                if i != last:
                    yield held[0] if len(held) == 1 else np.concatenate(held)
                    held, last = [], i
                held.append(own)
        if held:
            yield held[0] if len(held) == 1 else np.concatenate(held)


#: A blank between ASCII letters or digits: every split rule breaks before it, and nothing composes over it.
_SAFE = re.compile(r"(?<=[A-Za-z0-9])(?= [A-Za-z0-9])")


def safe_parts(text: str, size: int) -> Iterator[str]:
    """Cut a text before blanks between plain words, into parts of about ``size`` characters.

    A stretch without such a blank stays whole, however long it is.
    """
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def column_texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column, of which Python holds about ``SLICE_BYTES`` at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
        yield from column[start:end].to_pylist()
        start = end


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def library_words(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encode distinct pre-tokens with the library's byte-pair model."""
    model = Tokenizer.from_file(path).model
    letters = byte_letters()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            own = [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(letters))]
            ids += own
            counts[i] = len(own)
        return np.array(ids, np.uint32), counts

    return encode


def vocabulary(name: str) -> str:
    """A vocabulary file: a path, or the name of a file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


@lru_cache(maxsize=2)
def shared_table(path: str) -> WordTable:
    """One table for each vocabulary and Python worker, kept from task to task."""
    return WordTable(path)
