"""Learnt operators by held-out accuracy, and corpus scores against brute force."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import LEAST_LANGUAGE
from gridmeter.llm import backoff_scores, language_filter, quality_rules


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").persist()


def test_language_of_held_out_texts(spark, corpus):
    filters = language_filter.learn_filters(corpus.where("doc_id % 4 != 1"))
    found = language_filter.identify(corpus.where("doc_id % 4 = 1"), filters)
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 !?", 5)], "doc_id long, text string, score int")
    rows = language_filter.identify(odd, filters).collect()
    assert {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0.0)}
    nothing = language_filter.learn_filters(corpus.limit(0))
    assert language_filter.identify(odd, nothing).where("lang_pred = 'und'").count() == 3


def test_quality_of_held_out_texts(spark, corpus, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rules = quality_rules.learn_rules(corpus, labels.where("doc_id % 4 != 1"))
    found = rules.score(corpus).join(labels.where("doc_id % 4 = 1"), "doc_id")
    assert found.where((F.col("score") >= 0.3) == (F.col("quality") == 1)).count() >= 0.95 * found.count()
    odd = rules.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    one_label = quality_rules.learn_rules(corpus, labels.where("quality = 1"))
    assert one_label.score(corpus).where("score > 0.99").count() == corpus.count()


def test_tree_paths_become_rules():
    # As Spark prints a fitted tree.
    tree = "  Tree 0 (weight 1.0):\n    If (feature 1 <= 0.5)\n     If (feature 0 <= 2.0)\n      Predict: 0.0\n     Else (feature 0 > 2.0)\n      Predict: 1.0\n    Else (feature 1 > 0.5)\n     Predict: 1.0\n"
    a, b = ("y", "<=", 0.5), ("y", ">", 0.5)
    assert quality_rules.tree_rules(tree, ["x", "y"]) == [(a,), (a, ("x", "<=", 2.0)), (a, ("x", ">", 2.0)), (b,)]


@pytest.mark.parametrize(("head", "least_share"), [(1000, 1e-6), (2, 1e-6), (1000, 0.2), (2, 1.0)])
def test_backoff_scores_match_brute_force(spark, monkeypatch, head, least_share):
    monkeypatch.setattr(backoff_scores, "HEAD", head)
    monkeypatch.setattr(backoff_scores, "LEAST_SHARE", least_share)
    texts = ["The cat sat", "the cat ran the cat sat", "a dog ran", "", None, "dog", "the  CAT\nsat", "emu egg", "emu egg"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = [(t or "").lower().split() for t in texts]
    total = sum(map(len, words))
    one, two = Counter(w for x in words for w in x), Counter(p for x in words for p in zip(x, x[1:]))
    share = lambda w: max(one[w] - 1, 1) / total
    pair = lambda a, b: (two[a, b] - 1) / one[a] if two[a, b] > 1 else 0.4 * share(b)
    got = {r["doc_id"]: r for r in backoff_scores.backoff_scores(docs).collect()}
    assert len(got) == len(texts)
    for i, x in enumerate(words):
        assert got[i]["n_words"] == len(x)
        if x:
            mean = (math.log(share(x[0])) + sum(math.log(pair(*p)) for p in zip(x, x[1:]))) / len(x)
            assert got[i]["score"] == pytest.approx(mean)
        else:
            assert got[i]["score"] is None
    assert backoff_scores.backoff_scores(docs.limit(0)).count() == 0


def test_clean_texts_in_a_script_of_thousands_of_characters(spark):
    # Made up for the test: sentences of words that are one or two of 3,000 ideographs, common ones more often.
    chance = random.Random(7)
    signs = [chr(0x4E00 + i) for i in range(3000)]
    weights = [1 / (i + 3) for i in range(len(signs))]
    words = ["".join(chance.choices(signs, weights, k=chance.choice([1, 2, 2]))) for _ in range(4000)]
    often = [1 / (i + 3) for i in range(len(words))]
    texts = ["".join(chance.choices(words, often, k=400)) for _ in range(400)]
    english = "the meter was read again in the morning and the figures were sent to the office "
    learnt = [(text, "zh") for text in texts[:350]] + [(english * 5, "en")] * 3
    filters = language_filter.learn_filters(spark.createDataFrame(learnt, "text string, lang string"))
    clean = language_filter.identify(spark.createDataFrame([(text,) for text in texts[350:]], "text string"), filters).collect()
    assert all(r["lang_pred"] == "zh" and r["score"] >= LEAST_LANGUAGE for r in clean)
    # Ideographs in no order that the language knows.
    noise = ["".join(chance.choices(signs, k=700)) for _ in range(50)]
    assert all(r["score"] < LEAST_LANGUAGE for r in language_filter.identify(spark.createDataFrame([(text,) for text in noise], "text string"), filters).collect())
