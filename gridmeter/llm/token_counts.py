"""Count the tokens of texts without keeping their ids.

Texts reach Arrow functions in batches that are balanced by bytes; long texts
are split at blanks where no tokenizer rule looks across, and only lengths
come back.  Files ending in ``.json`` are read with the tokenizers library and
``.model`` files with sentencepiece.

Cases: null and empty texts have no tokens and no bytes.  Every input row gives
one row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.wordtable import BLOCK_CHARS, safe_parts, shared_table, vocabulary

#: Bytes of text encoded at once; a longer text makes a batch of its own.
BATCH_BYTES = 4 << 20


def byte_batches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of rows in a row, each of at most ``limit`` bytes or of one row."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


@lru_cache(maxsize=2)
def _pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def text_lengths(texts: list[str], tokenizer: str) -> np.ndarray:
    """Number of tokens of each text."""
    path = vocabulary(tokenizer)
    lengths = np.zeros(len(texts), np.int64)
    if path.endswith(".model"):
        for i, text in enumerate(texts):
            # The model adds the blank before a text's first word itself.
            for k, part in enumerate(safe_parts(text, BLOCK_CHARS)):
                lengths[i] += len(_pieces(path).encode(part[1:] if k else part))
    else:
        for _, numbers, counts in shared_table(path).encode_blocks(texts):
            np.add.at(lengths, numbers, counts)
    return lengths


def token_counts(
    docs: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every text (UTF-8 bytes; more than ``limit`` tokens)."""

    def count(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in byte_batches(sizes, BATCH_BYTES):
                lengths = text_lengths(texts[part].to_pylist(), tokenizer)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(sizes[part]), pa.array(lengths), pa.array(lengths > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, schema)
