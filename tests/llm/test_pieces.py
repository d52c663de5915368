"""Sentencepiece encoding against the library, and token alignment against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridmeter.llm import piece_bpe, token_alignment
from gridmeter.llm.wordtable import byte_letters, vocabulary

MODEL = "piece_bpe_32k.model"
# Made up to cover runs of blanks, control strings, the blank's own sign, byte fallback and rare scripts.
TEXTS = [
    "It's  he'll  we're\n\n x 's",
    "  <s> x</s> <0x41> ",
    "a ▁ b",
    "日本語 テスト。 \U00010348 é ²² m².",
    "<|endoftext|>",
    "\x00a\x00",
    " ",
    "",
    None,
    "same same",
    "same same",
    "x" * 3000,
    "long words and more " * 40000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary(MODEL))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_encode_and_decode(docs, library):
    rows = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs)).collect()
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in rows}
    ids = [library.encode(t or "", add_bos=True, add_eos=True) for t in TEXTS]
    assert len(rows) == len(TEXTS) and got == {i: (x, library.decode(x)) for i, x in enumerate(ids)}
    plain = piece_bpe.encode_pieces(docs.where("doc_id = 7"), begin=False, end=False).first()
    assert plain["ids"] == b""
    assert piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs.limit(0))).count() == 0


def test_random_pieces_in_a_row_encode_as_the_library(library):
    encoder, decoder = piece_bpe.PieceEncoder(vocabulary(MODEL)), piece_bpe.PieceDecoder(vocabulary(MODEL))
    draw = random.Random(5)
    names = list(encoder.ids)
    for _ in range(5000):
        text = "".join(draw.choice(names).replace("▁", " ") for _ in range(draw.randint(1, 8)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text)
        # Ids at random hold broken characters and control tokens.
        ids = [draw.randrange(draw.choice([260, 32000])) for _ in range(draw.randint(0, 6))]
        assert decoder(np.array(ids, np.int64)) == library.decode(ids)


def test_parts_end_where_no_piece_reaches_across():
    assert piece_bpe.part_pattern(["▁a", "b."]).findall("▁ab.c▁d")[:3] == ["▁a", "b.c", "▁d"]
    assert piece_bpe.part_pattern(["▁a", "ab"]).findall("▁ab.c")[:2] == ["▁ab", ".c"]
    assert piece_bpe.part_pattern(["a▁b"]).findall("a▁b c")[0] == "a▁b c"


def brute_force(texts, library):
    """Per text: both sides' tokens, the groups as text, and the linked pairs of ids."""
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    back = {c: b for b, c in byte_letters().items()}
    out = []
    for text in texts:
        text = text or ""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = library.encode(text)
        bytes_a = [bytes(back[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([i - 3]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            out.append(([], [], "", []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b)]
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(cut) + 1, ends[1].index(cut) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            i, j = x, y
        links, j = [], 0
        for x, end, size in zip(a, ends[0], map(len, bytes_a)):
            while ends[1][j] <= end - size:
                j += 1
            k = j
            while k < len(b) and ends[1][k] - len(bytes_b[k]) < end:
                links.append((x, b[k]))
                k += 1
        out.append((a, b, ";".join(groups), links))
    return out


@pytest.mark.parametrize("least_share", [4e-6, 0.001, 2.0])
def test_alignment_matches_brute_force(docs, library, monkeypatch, least_share):
    monkeypatch.setattr(token_alignment, "LEAST_SHARE", least_share)
    texts = [t if t is None or len(t) < 10000 else t[:8000] for t in TEXTS]
    rows = docs.selectExpr("doc_id", "if(length(text) < 10000, text, left(text, 8000)) AS text", "ids AS n_links")
    expected = brute_force(texts, library)
    counts = Counter(pair for *_, links in expected for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {r["doc_id"]: r for r in token_alignment.link_agreement(token_alignment.align_tokens(rows)).collect()}
    assert len(got) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_groups"]) == (len(a), len(b), groups, groups.count("|") if groups else 0)
        best = sum(counts[p] == highest[p[1]] for p in links)
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (len(links), best, sum(counts[p] for p in links))


def test_long_texts_align_part_by_part(docs):
    whole = token_alignment._shared_aligner(vocabulary("byte_bpe_50k.json"), vocabulary(MODEL))
    text = TEXTS[-1].encode()
    assert whole.long_text(text).to_pylist() == whole([text]).to_pylist()
    broken = text + "▁".encode()
    assert whole.long_text(broken).to_pylist() == whole([broken]).to_pylist() == whole([b""]).to_pylist()
    assert token_alignment.link_agreement(token_alignment.align_tokens(docs.limit(0))).count() == 0
