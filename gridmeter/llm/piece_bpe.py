"""Sentencepiece encoding and decoding of texts by backtracking.

A row of tokens is a text's encoding exactly if each token encodes to itself and
no two neighbours would have merged otherwise.  So the encoder takes the longest
token at each place, found with an Aho-Corasick automaton, and checks that it
stays apart from the token before it by merging their joined text again.  If no
token fits, it steps back; a bitfield keeps the places that failed, so none is
tried twice.

Texts are cut where no token of the vocabulary reaches across, and each distinct
part is encoded once per Python worker.  Ids travel as binary, little-endian
unsigned 32-bit integers.  The results equal those of the sentencepiece library
for byte-pair models.

Cases: a null text counts as empty and has the begin and end ids alone, if those
are wanted.  Decoding no ids gives an empty text.  Every input row gives one
row, repeated rows included.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridmeter.llm.wordhash import text_blocks
from gridmeter.llm.wordtable import vocabulary

BLANK = "▁"
#: Distinct parts held before a new table is begun; the table before it is kept for parts that come back.
MAX_PARTS = 1 << 17
#: Pairs of neighbours held before their table starts anew.
MAX_PAIRS = 1 << 20
#: Longer parts are encoded each time instead of being held.
MAX_HELD = 64


def part_pattern(pieces: list[str]) -> re.Pattern:
    """Splits a text where no piece reaches across: before blanks, and behind words where the vocabulary allows it."""
    odd = ""
    while len(odd) < 100:
        word, other = rf"[^\W\d_{odd}]", rf"(?:[^\w{BLANK}]|[\d_{odd}])"
        pattern = re.compile(f"{BLANK}*{other}*{word}*")
        across = {p[pattern.match(p).end() - 1] for p in pieces if not pattern.fullmatch(p)}
        if not across:
            return pattern
        # These letters stand before other characters in a piece, so they don't end a word.
        if not all(re.fullmatch(word, c) for c in across):
            break
        odd += "".join(sorted(across))
    pattern = re.compile(f"{BLANK}*[^{BLANK}]*")
    return pattern if all(map(pattern.fullmatch, pieces)) else re.compile("(?s:.*)")


class PieceEncoder:
    """Encodes texts with the byte-pair model in a sentencepiece file."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        every = range(self.model.get_piece_size())
        text_ids = [i for i in every if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.names = [self.model.id_to_piece(i) for i in every]
        self.ids = {self.names[i]: i for i in text_ids}
        self.score = {self.names[i]: self.model.get_score(i) for i in text_ids}
        self.unknown = self.model.unk_id()
        self.bytes = {int(self.names[i][3:5], 16): i for i in every if self.model.is_byte(i)}
        self.longest = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.longest.add_word(name, (len(name) - 1, i))
        self.longest.make_automaton()
        if any(c not in self.ids for name in self.ids for c in name):
            raise ValueError(f"{path} has pieces of characters that are no pieces themselves")
        self.width = [len(name) for name in self.names]
        self.parts = part_pattern(list(self.ids))
        self.shorter = {i: self._next_shorter(i) for i in text_ids}
        self.apart: dict[tuple[int, int], bool] = {}
        self.held: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: best score first, then the leftmost."""
        parts, score = list(text), self.score
        while True:
            joined = [(-score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]
            if not joined:
                return parts
            i = min(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, before: int, token: int) -> bool:
        """Whether merging leaves ``token`` whole and apart from the token before it, if there is one (not -1)."""
        names = [self.names[i] for i in (before, token) if i >= 0]
        return self.merged("".join(names)) == names

    def _next_shorter(self, token: int) -> int:
        """The longest other token that ``token`` begins with, or -1."""
        name = self.names[token]
        return next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), -1)

    def _stretch(self, first: list[int]) -> list[int]:
        """The encoding of a stretch of known characters; ``first`` holds the longest token at each place."""
        size, width, apart, shorter = len(first), self.width, self.apart, self.shorter
        failed = bytearray(size // 8 + 1)
        out, at, before, token = [], 0, -1, first[0]
        while True:
            end = at + width[token]
            if not failed[end >> 3] >> (end & 7) & 1:
                pair = before, token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._fits(before, token)
                if fits:
                    out.append(token)
                    if end == size:
                        return out
                    at, before, token = end, token, first[end]
                    continue
            token = shorter[token]
            while token < 0:
                failed[at >> 3] |= 1 << (at & 7)
                token = out.pop()
                at -= width[token]
                before = out[-1] if out else -1
                token = shorter[token]

    def encode_part(self, text: str) -> list[int]:
        """The ids of a normalised text; characters outside the vocabulary become bytes or the unknown id."""
        first = [-1] * len(text)
        for end, (back, token) in self.longest.iter(text):
            first[end - back] = token
        if -1 not in first:
            return self._stretch(first) if first else []
        out, at = [], 0
        for i in [i for i, token in enumerate(first) if token < 0] + [len(text)]:
            if i > at:
                out += self.encode_part(text[at:i])
            if i < len(text):
                if self.bytes:
                    out += [self.bytes[b] for b in text[i].encode()]
                elif not out or out[-1] != self.unknown:
                    out.append(self.unknown)
            at = i + 1
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without begin and end."""
        if len(self.held) > MAX_PARTS:
            self.held, self.before = {}, self.held
        held, before = self.held, self.before
        if len(self.apart) > MAX_PAIRS:
            self.apart.clear()
        out = []
        for part in self.parts.findall(self.model.normalize(text)):
            ids = held.get(part)
            if ids is None:
                ids = before.get(part)
                if ids is None:
                    ids = np.array(self.encode_part(part), "<u4").tobytes()
                if len(part) <= MAX_HELD:
                    held[part] = ids
            out.append(ids)
        return b"".join(out)


class PieceDecoder:
    """Texts from ids, as the library puts them together."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.control = np.array([model.is_control(i) for i in every])
        self.leads = np.array([model.id_to_piece(i).startswith(BLANK) for i in every])
        self.text = np.array([self._text(model, i) for i in every], object)
        self.adds_blank = model.normalize("a") != "a"

    @staticmethod
    def _text(model: SentencePieceProcessor, i: int) -> bytes:
        if model.is_control(i):
            return b""
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return model.decode([i]).encode() if model.is_unknown(i) else model.id_to_piece(i).replace(BLANK, " ").encode()

    def __call__(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        # Bytes on both sides of a control token don't join to a character.
        controls = np.flatnonzero(self.control[ids]).tolist()
        stretches = [self.text[ids[a:b]].tolist() for a, b in zip([0, *controls], [*controls, len(ids)]) if b > a]
        text = "".join([_decoded(b"".join(s)) for s in stretches])
        first = next((i for i in ids.tolist() if not self.control[i]), None)
        return text[1:] if first is not None and self.adds_blank and self.leads[first] else text


def _decoded(data: bytes) -> str:
    """UTF-8 as text, with one replacement mark for each byte that belongs to no character."""
    out = []
    while True:
        try:
            return "".join([*out, data.decode()])
        except UnicodeDecodeError as e:
            out += [data[: e.start].decode(), "\ufffd"]
            data = data[e.start + 1 :]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def _shared_decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def encode_pieces(
    docs: DataFrame,
    model: str = "piece_bpe_32k.model",
    begin: bool = True,
    end: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, ids`` of every text, with the model's begin and end ids if wanted."""

    def encode(batches):
        encoder = shared_encoder(vocabulary(model))
        head = np.array([encoder.model.bos_id()] * begin, "<u4").tobytes()
        tail = np.array([encoder.model.eos_id()] * end, "<u4").tobytes()
        for batch in batches:
            for rows, texts in text_blocks(batch, 1):
                ids = pa.array([head + encoder.encode(t.decode()) + tail for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], ids], ["doc_id", "ids"])

    return docs.select(F.col(id_col), text_col).mapInArrow(encode, _with_id(docs, id_col, "ids binary"))


def decode_pieces(encoded: DataFrame, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to ``doc_id, ids``."""

    def decode(batches):
        decoder = _shared_decoder(vocabulary(model))
        for batch in batches:
            for rows, ids in text_blocks(batch, 1):
                texts = pa.array([decoder(np.frombuffer(i, "<u4")) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], batch.column(1)[rows], texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, _with_id(encoded, "doc_id", "ids binary, decoded string"))


def _with_id(rows: DataFrame, id_col: str, others: str) -> str:
    """A schema of ``doc_id``, in the type it has in ``rows``, and other columns."""
    return f"doc_id {rows.schema[id_col].dataType.simpleString()}, {others}"
