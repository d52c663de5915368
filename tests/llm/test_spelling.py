"""Spelling variants against brute force over invented words."""

import random
from collections import Counter

import pytest

from gridmeter.llm import spelling_variants as sv


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def expected(counts, min_length, min_count):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return out


@pytest.mark.parametrize(("letters", "min_length"), [("ab", 4), ("abé", 6), ("aÀz", 5)])
def test_variants_match_brute_force(spark, letters, min_length):
    draw = random.Random(letters)
    counts = Counter()
    while len(counts) < 250:
        word = "".join(draw.choice(letters) for _ in range(draw.randint(3, 10)))
        counts[word] += draw.choice([1, 1, 2, 3, 5, 12, 60, 300])
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "12 !?"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    rows = sv.spelling_variants(docs, min_length=min_length, min_count=2).collect()
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(got) == len(rows) and got == expected(counts, min_length, 2)


def test_words_are_runs_of_letters_with_only_a_to_z_lowered(spark):
    docs = spark.createDataFrame([("Été-ÉTÉ x1X", 1)], "text string, n int")
    assert {tuple(r) for r in sv.count_words(docs).collect()} == {("Été", 1), ("ÉtÉ", 1), ("x", 2)}


def test_pivots_are_the_rarest_bigrams_apart():
    assert sv.pivots([(1, "ab", 0), (2, "bc", 1), (9, "xy", 5)]) == [(1, "ab", 0), (9, "xy", 5)]
    assert sv.pivots([(5, "ab", 0), (1, "bc", 1), (2, "cd", 2)]) == [(5, "ab", 0), (2, "cd", 2)]


def test_no_words(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert sv.spelling_variants(docs).count() == sv.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        sv.spelling_variants(docs, min_length=3)
