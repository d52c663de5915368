"""Near copies of texts and vectors, and fingerprints, against brute force on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridmeter.llm import cells, order_minhash, shingle_links, vector_links
from gridmeter.llm.components import connected_components


def groups_of(links, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            x = min(low[a], low[b])
            changed |= (low[a], low[b]) != (x, x)
            low[a] = low[b] = x
    return low


def test_components(spark):
    links = [(i, i + 1) for i in range(50, 80)] + [(3, 9), (9, 3), (9, 1), (7, 7), (None, 2)]
    got = {r["node"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of([x for x in links if None not in x], {n for x in links[:-1] for n in x})


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: three originals with many copies, each with up to ten changed words."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    out = ["", None, " \n ", "two words", "Two  words", "one"]
    for _ in range(3):
        base = [word() for _ in range(150)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(10)):
                copy[rng.randrange(150)] = word()
            out.append(" ".join(copy))
    return out + out[10:14]


@pytest.mark.parametrize("block_rows", [2048, 8])
def test_near_duplicates_match_brute_force(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(cells, "BLOCK_ROWS", block_rows)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    low = groups_of(links, range(len(sets)))
    got = {r["doc_id"]: tuple(r)[1:] for r in shingle_links.near_duplicates(docs, 85).collect()}
    assert got == {i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def test_borderline_pair_is_confirmed(spark):
    """Two made-up texts of similarity 0.859 whose registers suggest less than 0.77."""
    rng = random.Random(1715)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(430)]
    docs = spark.createDataFrame([(1, " ".join(words[:400])), (2, " ".join(words[30:]))], "doc_id long, text string")
    assert {r["component_id"] for r in shingle_links.near_duplicates(docs, 85).collect()} == {1}


def test_single_copies_of_repeated_clashing_and_null_ids(spark):
    """Made-up texts; one id stands for two texts, and some rows have no id."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(None, a), (7, a), (3, a), (3, a), (7, b), (None, c), (None, c), (None, d), (5, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.single_copies(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(3, a), (7, b), (None, c), (5, d)]


def test_near_duplicates_of_nothing(spark):
    assert shingle_links.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 32))
    rows = [base[i % 30] + rng.standard_normal(32) * rng.choice([0.1, 0.3]) for i in range(300)]
    rows = [r.astype(np.float32).tolist() for r in rows]
    rows += [rows[0], rows[0], None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], []]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    unit = np.array(rows[:302]) / np.linalg.norm(rows[:302], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in vector_links.near_vectors(frame).collect()}
    assert len(got) == len(rows)
    found = sum(got[i]["n_links"] for i in range(302))
    assert 0.99 * linked.sum() <= found <= linked.sum()
    assert all(got[i]["n_links"] <= n for i, n in enumerate(linked.sum(axis=1)))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(302, len(rows)))


def test_fingerprints_follow_order_and_equality(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    text, turned = " ".join(words), " ".join(words[200:] + words[:200])
    rows = [(5, text), (4, text), (3, turned), (2, None), (1, ""), (0, "日本語のテスト")]
    got = {r["doc_id"]: r for r in order_minhash.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5]["signature"] == got[4]["signature"] and got[5]["near_next"] == 1.0
    assert 0.3 < got[4]["near_next"] < 0.8  # the same words with the halves exchanged
    assert got[2]["near_next"] == 1.0 and got[1]["near_next"] == 0.0
    assert got[0]["edited"] == "日本語の" + text[:3] and got[0]["n_chars"] == 7
    assert order_minhash.edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_pairs_are_numbered(spark):
    rows = [(1, "a b " * 50), (0, "a b " * 100)]
    got = {r["doc_id"]: r["near_next"] for r in order_minhash.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 0 < got[1] < 1


def test_likeness_of_short_texts_follows_order(spark):
    """Made-up texts of 20 words: exchanged halves keep most word pairs, but only half of their orders."""
    rng = random.Random(6)
    texts = [["".join(rng.choices("abcdefgh", k=6)) for _ in range(20)] for _ in range(50)]
    rows = [(" ".join(w), " ".join(w[10:] + w[:10])) for w in texts] + [("one two", "one two"), ("one", "one two"), ("", " ")]
    frame = spark.createDataFrame(rows, "text string, turned string")
    for name in ("text", "turned"):
        frame = order_minhash.with_signature(frame, name, f"{name}_signature")
    a, b = F.col("text_signature"), F.col("turned_signature")
    got = frame.select(F.size(a), order_minhash.likeness(a, b)).collect()
    assert [r[0] for r in got] == [order_minhash.SLOTS] * 52 + [0]
    assert 0.25 < sum(r[1] for r in got[:50]) / 50 < 0.45
    assert [r[1] for r in got[50:]] == [1.0, 0.0, 1.0]
