"""Order MinHash fingerprints: signatures that follow edit distance.

A text's k-mers are its pairs of neighbouring words, numbered where a pair
occurs again.  Hashing deals them into ``SLOTS`` slots; each slot keeps its two
smallest, in the order in which they stand in the text, and hashes that tuple.
Two texts agree in a slot only if they share both pairs and their order, so
moved passages lower the likeness just as changed words do.

A slot that was dealt fewer than two k-mers takes the missing ones from the
whole text, by a hash of its own.  So each slot ranks all k-mers in one fixed
order, those dealt to it first, and likeness means the same at every length.

Everything is a Spark expression over arrays within a row: no text leaves the
JVM and no word is shuffled.

Cases: null counts as the empty text.  Equal texts have equal fingerprints and
likeness 1, empty ones too.  A single word fills its slots alone.  Characters of scripts written without blanks count
as words.  Documents without an id stand last in id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 64
SLOT_SHIFT = 58
#: Low bits of a sort key that hold a word's position.
PLACE_BITS = 27
PLACE = (1 << PLACE_BITS) - 1
#: Bits of a sort key between the slot's number and the position.
RANK = (1 << SLOT_SHIFT) - 1 - PLACE
#: White space, or the end of a character that is a word by itself.
WORD_BREAK = r"\s+|(?<=[\x{0e00}-\x{0eff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}])"


def _times_before(keys: Column, at: Column, own: Column) -> Column:
    """How many elements before ``at`` in the sorted ``keys`` belong to the same k-mer, by bisection."""

    def same(back: Column) -> Column:
        return (at >= back) & (F.shiftrightunsigned(F.get(keys, at - back), PLACE_BITS) == own)

    steps = F.lit([1 << i for i in reversed(range(PLACE_BITS))])
    count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
    return F.when(same(F.lit(1)), count).otherwise(0)


def with_signature(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the signature of the column ``text``: an integer for each slot, none for a text without words.

    Each step is a column of its own, so that sorting runs on plain arrays of
    numbers.
    """
    a, b = f"{name}_a", f"{name}_b"
    low = F.lit(PLACE).cast("long")

    def pair(keys: Column):
        return lambda x, i: F.shiftleft(F.xxhash64(x, F.get(keys, i + 1)), PLACE_BITS).bitwiseOR(i)

    def numbered(keys: Column):
        def one(x: Column, i: Column) -> Column:
            own = F.shiftrightunsigned(x, PLACE_BITS)
            return F.xxhash64(own, _times_before(keys, i, own)).bitwiseAND(~PLACE).bitwiseOR(x.bitwiseAND(low))

        return one

    def slot(x: Column) -> Column:
        return F.shiftrightunsigned(x, SLOT_SHIFT)

    def two_smallest(keys: Column):
        return lambda x, i: (i < 2) | (slot(x) != slot(F.get(keys, i - 2)))

    def missing(keys: Column, dealt: Column) -> Column:
        """What slots with fewer than two k-mers take from the whole text."""

        def first(s: Column) -> Column:
            ranked = F.transform(keys, lambda x: F.xxhash64(F.shiftrightunsigned(x, PLACE_BITS), s).bitwiseAND(RANK).bitwiseOR(x.bitwiseAND(low)))
            return F.transform(F.slice(F.sort_array(ranked), 1, 2), lambda x: x.bitwiseOR(F.shiftleft(s, SLOT_SHIFT)))

        def partner(own: Column) -> Column:
            return F.slice(F.filter(first(slot(own)), lambda x: x.bitwiseAND(low) != own.bitwiseAND(low)), 1, 1)

        def alone(x: Column, i: Column) -> Column:
            return ~F.coalesce(slot(F.get(dealt, i - 1)) == slot(x), F.lit(False)) & ~F.coalesce(slot(F.get(dealt, i + 1)) == slot(x), F.lit(False))

        empty = F.array_except(F.lit(list(range(SLOTS))).cast("array<bigint>"), F.transform(dealt, slot))
        return F.flatten(F.concat(F.transform(empty, first), F.transform(F.filter(dealt, alone), partner)))

    def in_text_order(keys: Column):
        def one(x: Column, i: Column) -> Column:
            other = F.get(keys, i + 1)
            paired = F.coalesce(slot(other) == slot(x), F.lit(False))
            first, second = F.shiftrightunsigned(x, PLACE_BITS), F.shiftrightunsigned(other, PLACE_BITS)
            swapped = x.bitwiseAND(low) > other.bitwiseAND(low)
            both = F.when(swapped, F.hash(second, first)).otherwise(F.hash(first, second))
            # The slot's number in the top six bits, the tuple's hash in the others.
            value = F.when(paired, both).otherwise(F.hash(first))
            begins = (i == 0) | (slot(F.get(keys, i - 1)) != slot(x))
            return F.when(begins, F.shiftleft(slot(x).cast("int"), 26).bitwiseOR(F.shiftrightunsigned(value, 6)))

        return one

    df = df.withColumn(a, F.transform(F.array_remove(F.split(text, WORD_BREAK), ""), lambda w: F.xxhash64(w)))
    for out, keys, step in ((b, a, pair), (a, b, numbered)):
        df = df.withColumn(out, F.transform(keys, step(F.col(keys)))).withColumn(out, F.sort_array(out))
    df = df.withColumn(b, F.filter(a, two_smallest(F.col(a))))
    lacking = (F.size(b) > 0) & (F.size(b) < 2 * SLOTS)
    df = df.withColumn(b, F.when(lacking, F.sort_array(F.concat(b, missing(F.col(a), F.col(b))))).otherwise(F.col(b)))
    return df.withColumn(name, F.array_compact(F.transform(b, in_text_order(F.col(b))))).drop(a, b)


def fingerprint(signature: Column) -> Column:
    """A signature as text, eight hexadecimal digits for each slot."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two signatures agree, 0 to 1; two without slots are alike."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.greatest(F.size(a), F.size(b))), F.lit(1.0))


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next row in descending ``order``; the first follows the last.

    Rows are dealt into ranges of ``order`` that end at values found in the
    data.  The row at each range's end is also sent to the range before it in
    the walk, so every row meets its successor after one shuffle.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx(order, [i / n for i in range(1, n)], 100 * n), F.max(order)).first()
    ends = sorted({*(found[0] or []), found[1]} - {None}) or [0]

    def search(lower: Column, step: Column) -> Column:
        return F.when(F.get(F.lit(ends), lower + step - 1) < F.col(order), lower + step).otherwise(lower)

    steps = F.lit([1 << i for i in reversed(range(len(ends).bit_length()))])
    placed = docs.withColumn("own_range", F.aggregate(steps, F.lit(0), search))
    own = F.struct(F.col("own_range").alias("number"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("own_range") + 1) % len(ends)).alias("number"), F.lit(True).alias("guest"))
    at_end = F.get(F.lit(ends), F.col("own_range")) == F.col(order)
    placed = placed.withColumn("place", F.explode(F.when(at_end, F.array(own, guest)).otherwise(F.array(own))))
    walk = Window.partitionBy("place.number").orderBy("place.guest", F.desc(order), *columns)
    placed = placed.withColumns({f"next_{c}": F.lead(c).over(walk) for c in columns})
    return placed.where(~F.col("place.guest")).drop("own_range", "place")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a half-rewritten copy of it, and compare them.

    The copy's last half (rounded down) is the beginning of the next document
    by descending id.  Returns ``doc_id, n_chars, edited, signature,
    edited_signature, near_edited, near_next``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("place_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    rows = with_next(with_signature(rows, "text", "signature"), "place_key", ["text", "signature"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "signature", "next_signature")
    rows = with_signature(rows, "edited", "edited_signature")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited",
        "signature",
        "edited_signature",
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
