"""Group spelling variants of frequent words by pivotal bigrams.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Such an edit touches at most two neighbouring bigrams.  So of a
word's three rarest bigrams, its prefix, two are apart from each other, and at
least one of these pivots stays whole (Deng, Li and Feng, "A pivotal prefix based
filtering algorithm for string similarity search", 2014).  The pivots, chosen by
dynamic programming to be as rare as possible, are looked up among the other
words' prefixes.

The edit lies on one side of a pivot, and in one half of that side.  The pivot,
the other side and the other half are the same in both words, at places that
differ by one at most.  All that is part of the lookup key, so a frequent bigram
doesn't bring all its words together.  Each pair that meets is verified.

Words are runs of the letters in ``WORD``, with A-Z in lower case.

Cases: null and empty texts have no words; an empty table gives no rows.
Repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.wordhash import text_blocks
from gridmeter.session import run_location

WORD = "[A-Za-zÀ-ÿ]+"
#: Bigrams beyond this many, the rarest, all count as equally rare.
MAX_BIGRAMS = 1 << 16
#: Bigrams in a prefix: one more than an edit can touch.
PREFIX = 3


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all texts."""
    find = re.compile(WORD).findall

    def count(batches):
        for batch in batches:
            for _, texts in text_blocks(batch, 0):
                # The bytes' lower() changes A-Z only.
                words = Counter(w for t in texts for w in find(t.lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(grams: list[tuple[int, str, int]], wanted: int = 2) -> list[tuple[int, str, int]]:
    """The ``wanted`` bigrams that don't touch each other and occur least often together.

    ``grams`` are (occurrences, bigram, position).
    """
    # choices[k]: ways to take k of the bigrams up to the current position, with what each costs.
    choices: list[list[tuple[int, list]]] = [[(0, [])]] + [[] for _ in range(wanted)]
    for gram in sorted(grams, key=lambda g: g[2]):
        for k in range(wanted, 0, -1):
            before = [(cost, chosen) for cost, chosen in choices[k - 1] if not chosen or chosen[-1][2] + 2 <= gram[2]]
            if before:
                cost, chosen = min(before, key=lambda c: c[0])
                choices[k].append((cost + gram[0], [*chosen, gram]))
    return min(choices[wanted], key=lambda c: c[0])[1]


def _unchanged(word: str, at: int, lengths: range) -> set[str]:
    """What an edit before the bigram at ``at`` may leave as it was, for an original with so many characters there.

    That is all from the bigram on, with the first or with the second half of what stands before it.
    """
    behind = len(word) - at
    return {
        key
        for before in lengths
        for half in [before // 2]
        if 0 <= before - half <= at
        for key in (f"{behind} {word[:half]} {word[at:]}", f"{behind} {word[at - before + half :]}")
    }


def word_keys(word: str, counts: dict[str, int]) -> tuple[list[str], list[str]]:
    """The keys under which a word looks others up, and those under which others find it."""
    grams = sorted((counts.get(a + b, 0), a + b, i) for i, (a, b) in enumerate(pairwise(word)))
    last = grams[PREFIX - 1][:2]
    # Further places of the prefix's last bigram belong to it too.
    prefix = [g for g in grams if g[:2] <= last]

    def keys(chosen, slack):
        out = set()
        for _, _, at in chosen:
            # An edit behind the bigram is one before it in the reversed word.
            for mark, text, i in ((">", word, at), ("<", word[::-1], len(word) - 2 - at)):
                out |= {mark + key for key in _unchanged(text, i, range(i - slack, i + slack + 1))}
        return list(out)

    return keys(pivots(grams[:PREFIX]), 0), keys(prefix, 1)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all pairs of words that one edit tells apart, in both directions.

    ``words`` must be stored rows with distinct values in ``word``, each of four characters or more.
    """
    spark = words.sparkSession
    bigrams = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
    counts = words.select(bigrams.alias("bigram")).groupBy("bigram").count()
    # At most MAX_BIGRAMS rows.
    common = counts.orderBy(F.desc("count"), "bigram").limit(MAX_BIGRAMS).toArrow()
    shared = spark.sparkContext.broadcast(dict(zip(common["bigram"].to_pylist(), common["count"].to_pylist())))

    def build(batches):
        for batch in batches:
            names = batch.column(0)
            keys = [word_keys(w, shared.value) for w in names.to_pylist()]
            columns = [pa.array(side, pa.list_(pa.string())) for side in zip(*keys)] if keys else [pa.array([], pa.list_(pa.string()))] * 2
            yield pa.RecordBatch.from_arrays([names, *columns], ["word", "pivots", "prefix"])

    keyed = words.select("word").mapInArrow(build, "word string, pivots array<string>, prefix array<string>")
    place = run_location(spark, "near_words")
    keyed.write.parquet(place)
    keyed = spark.read.parquet(place)
    asking = keyed.select("word", F.explode("pivots").alias("key"))
    found = keyed.select(F.col("word").alias("near"), F.explode("prefix").alias("key"))
    pairs = asking.join(found, "key").where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.col("word") != F.col("near")))
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    return pairs.union(pairs.select("near", "word")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends, for stored rows ``word, form``.

    Each round doubles the length of the chains followed.  They are short, since
    a form is several times as frequent as its word.
    """
    spark = forms.sparkSession
    place = run_location(spark, "forms")
    reached = forms.where("form is not null").select("word", F.col("form").alias("root"))
    step = 0
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved.write.parquet(f"{place}/{step}")
        moved = spark.read.parquet(f"{place}/{step}")
        reached, step = moved.select("word", "root"), step + 1
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, text_col: str = "text"
) -> DataFrame:
    """The likely right form of every frequent word of a corpus.

    Takes words of at least ``min_length`` characters (four or more) that occur
    ``min_count`` times.  A word's ``form`` is its most frequent near word, the
    first in code-point order among equals, if that occurs at least ``times``
    as often as the word; else null.  ``root`` is the last form of the chain that
    starts at the word.  Returns ``word, form, root, n, n_near, form_n``.
    """
    if min_length < PREFIX + 1:
        raise ValueError(f"words need {PREFIX + 1} characters or more")
    spark = docs.sparkSession
    place = run_location(spark, "spelling_variants")
    counted = count_words(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    counted.write.parquet(f"{place}/words")
    words = spark.read.parquet(f"{place}/words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    form = F.when(-F.col("best.rank") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")))
    judged = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("found"))
    judged.select("word", "found.form", "n", "n_near", "found.form_n").write.parquet(f"{place}/forms")
    forms = spark.read.parquet(f"{place}/forms")
    ended = forms.join(follow_forms(forms), "word", "left")
    return ended.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
