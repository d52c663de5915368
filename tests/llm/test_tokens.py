"""Token operators against the tokenizers library itself."""

import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridmeter.llm import id_blocks, packing, token_counts, trie_bpe
from gridmeter.llm.wordtable import WordTable, safe_parts, vocabulary

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made up to cover contractions, runs of white space, special tokens, composing marks and rare scripts.
TEXTS = [
    "It's  he'll  we're\n\n x 's ''s  don't'sx",
    "a\t\tb \n c  ",
    "  <|endoftext|> x<|startoftext|>  ",
    "İstanbul ΣΑΣ naïve é H̱",
    "١٢ 12 3a4 ½²",
    "日本語 テスト。",
    "",
    None,
    "same same same",
    "same same same",
    "x" * 3000,
    "long words and more " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def expected(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("encoder", [None, trie_bpe.TrieEncoder])
def test_table_encodes_as_the_library(name, encoder):
    path = vocabulary(name)
    table = WordTable(path, encoder and encoder(path))
    assert [ids.tolist() for ids in table.encode_each(TEXTS)] == expected(name)[1]


@pytest.mark.parametrize("name", FILES)
def test_encode_and_decode(docs, name):
    tokenizer, ids = expected(name)
    rows = trie_bpe.decode_ids(trie_bpe.encode_texts(docs, name), name).collect()
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in rows}
    assert got == {i: (x, tokenizer.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)}


def test_every_character_encodes_as_the_library():
    """Each character between letters, beside digits and alone, also those newer than Python's Unicode tables."""
    points = [i for i in range(0x33480) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}b 1{c}{c}. {c} " for c in map(chr, points[at : at + 64])) for at in range(0, len(points), 64)]
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert all(a == b.tolist() for a, b in zip(ids, WordTable(vocabulary("word_bpe_49k.json")).encode_each(texts), strict=True))


def test_special_strings_as_plain_text():
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    table = WordTable(vocabulary("byte_bpe_50k.json"), specials=False)
    assert next(table.encode_each([TEXTS[2]])).tolist() == tokenizer.encode(TEXTS[2], add_special_tokens=False).ids


def test_safe_parts_join_to_the_text():
    text = "one two  three\nfour " * 50
    parts = list(safe_parts(text, 40))
    assert "".join(parts) == text and len(parts) > 10
    assert list(safe_parts("x" * 100, 10)) == ["x" * 100]


def test_counts(docs):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.token_counts(docs).collect()}
    ids = expected("word_bpe_49k.json")[1]
    assert got == {i: (len((t or "").encode()), len(x), len(x) > 2048) for i, (t, x) in enumerate(zip(TEXTS, ids))}


def test_counts_with_sentencepiece(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(docs, "piece_bpe_32k.model").collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001, np.uint32)
    data = id_blocks.pack_ids(ids, bits)
    assert len(data) == (1001 * bits + 7) // 8
    assert (id_blocks.unpack_ids(data, bits, 0, 1001) == ids).all()
    assert (id_blocks.unpack_ids(data, bits, 333, 100) == ids[333:433]).all()


def test_blocks_read_back_in_document_order(spark, docs):
    place = f"{tempfile.mkdtemp()}/blocks"
    id_blocks.write_id_blocks(docs, place)
    rows = sorted(id_blocks.document_digests(spark, place).collect())
    lengths = [len(x) + 1 for x in expected("byte_bpe_50k.json")[1]]
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in rows] == [(i, sum(lengths[:i]), n) for i, n in enumerate(lengths)]
    first = min(id_blocks.read_id_blocks(spark, place).collect(), key=lambda r: r["start"])
    assert id_blocks.read_document(first["data"], 0).tolist() == expected("byte_bpe_50k.json")[1][0] + [2]
    assert os.path.exists(place)


def test_packing_fills_sequences_without_gaps(spark, docs):
    rows = packing.pack_documents(docs, capacity=64).collect()
    lengths = [len(x) + 1 for x in expected("word_bpe_49k.json")[1]]
    assert sum(r["length"] for r in rows) == sum(lengths)
    assert all(r["length"] == 64 for r in rows if r["start"] + 64 <= lengths[r["doc_id"]])
    placed = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == placed.get(r["sequence_id"], 0)
        placed[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(placed.values()) <= 64 and len(placed) == -(-sum(lengths) // 64)


def test_documents_without_ids_are_packed_in_many_groups(spark):
    place = f"{tempfile.mkdtemp()}/pieces"
    spark.range(4000).selectExpr("cast(null as long) AS doc_id", "0 AS piece", "id % 30 + 1 AS length").write.parquet(place)
    rows = packing.pack_pieces(spark.read.parquet(place), 64, group_rows=100).selectExpr("sequence_id >> 32 AS part").groupBy("part").count().collect()
    assert len(rows) == 40 and max(r["count"] for r in rows) < 200


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert trie_bpe.encode_texts(none).count() == token_counts.token_counts(none).count() == packing.pack_documents(none).count() == 0
    place = f"{tempfile.mkdtemp()}/blocks"
    id_blocks.write_id_blocks(none, place)
    assert id_blocks.document_digests(spark, place).count() == 0
