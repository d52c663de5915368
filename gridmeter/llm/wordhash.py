"""Hash the words of many texts at once with numpy.

Words are the stretches between white space (blank, tab to carriage return),
with A-Z in lower case.  A word's 64-bit hash depends on its bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once; bounds memory at about 40 bytes each.
BLOCK_BYTES = 1 << 20
BLANKS = b" \t\n\v\f\r"


@lru_cache(maxsize=1)
def _bytes() -> tuple[np.ndarray, np.ndarray]:
    keys = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
    keys[65:91] = keys[97:123]
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    return keys, blank


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in one block."""
    keys, blank = _bytes()
    raw = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(blank[raw], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    bits = max(21, len(raw).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(keys[raw] * _powers(BASE, bits)[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), bits)[start]), start


def _cuts(data: bytes) -> Iterator[bytes]:
    """Parts of about ``BLOCK_BYTES`` that end at white space."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and data[end] not in BLANKS:
            end += 1
        yield data[at:end]
        at = end


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a row, and the number of words of each text."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    hashes, counts, at = [], np.zeros(len(texts), np.int64), 0
    for part in _cuts(b" ".join(texts)):
        own, start = _block(part)
        hashes.append(own)
        counts += np.bincount(np.searchsorted(ends, start + at, side="right"), minlength=len(texts))
        at += len(part)
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), counts


def text_blocks(batch: pa.RecordBatch, column: int, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, list[bytes]]]:
    """Rows of a batch whose texts hold about ``limit`` bytes together, null as empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.binary())
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield slice(start, end), texts[start:end].to_pylist()
        start = end
