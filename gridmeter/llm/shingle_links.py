"""Near-duplicate documents by SetSketch registers over word shingles.

Each document's set of five-word shingles gets ``REGISTERS`` registers: the
smallest of its exponential hash values, on a scale of powers of ``SCALE`` and
cut off at both ends (Ertl, "SetSketch", 2021).  Documents that agree in a band
of registers meet in a bucket.  There the registers give the likeliest overlap
of each pair, and pairs near the wanted similarity are confirmed on their full
shingle sets.

Equal sets are one representative from the start, so copies cost nothing.  A
bucket first proposes each member's likeliest links only, enough to join it up.
Once those are confirmed, a second pass goes through the remaining likely pairs
between different groups and confirms them in place.  So no link that matters
is left out, and groups of near copies never expand into all their pairs.
Large buckets are dealt to several tasks in blocks.

Cases: a text of fewer than five words has its whole word sequence as its only
shingle.  Null and blank texts have none and are linked with nothing.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.cells import into_cells, whole_cells
from gridmeter.llm.components import connected_components
from gridmeter.llm.wordhash import hash_words, mix, text_blocks
from gridmeter.operators.spread import spread_join
from gridmeter.session import run_location

WORDS = 5
#: Bands times registers in a band.  At similarity 0.85 one pair in four million meets in no band.
BANDS, WIDTH = 32, 6
REGISTERS = BANDS * WIDTH
SCALE = 1.1
#: A pair is confirmed unless its likeliest similarity is this far below the wanted one.  Of equally large sets at the wanted
#: similarity, 0.80 or more, about one pair in a million lies lower, fewer than meet in no band.
SLACK = 0.15

_ODD = np.random.default_rng(23).integers(0, 1 << 32, (REGISTERS, 1), np.uint32) | np.uint32(1)
_SHIFT = np.random.default_rng(29).integers(0, 1 << 32, (REGISTERS, 1), np.uint32)
_TURN = np.random.default_rng(31).integers(0, 1 << 63, WORDS, np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, counts = hash_words(texts)
    ends = np.cumsum(counts)
    n = max(0, len(words) - WORDS + 1)
    shingles = mix(sum((words[i : i + n] * _TURN[i] for i in range(WORDS)), np.zeros(n, np.uint64)))
    out = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= WORDS:
            out.append(np.unique(shingles[end - count : end - WORDS + 1]))
        elif count:
            short = words[end - count : end]
            out.append(mix(np.array([int(np.sum(short * _TURN[:count])) ^ count], np.uint64)))
        else:
            out.append(words[:0])
    return out


def registers(shingles: np.ndarray) -> bytes:
    """The SetSketch registers of a set that isn't empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(low, (values[at : at + 4096] * _ODD + _SHIFT).min(axis=1), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.floor(32 - np.log(smallest) / np.log(SCALE)), 0, 255).astype(np.uint8).tobytes()


def likely_similar(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether two sets' likeliest Jaccard similarity is ``least`` or more.

    ``above`` and ``below`` count the registers in which the first set has the
    larger and the smaller value.  The sizes are known, so the likelihood of
    these counts has one peak; it lies higher if the likelihood still rises at
    ``least``.
    """
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def share(x):
        return -np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE)

    def fit(j):
        p, q = share(np.maximum(u - v * j, 1e-9)), share(np.maximum(v - u * j, 1e-9))
        return above * np.log(p) + below * np.log(q) + (REGISTERS - above - below) * np.log(1 - p - q)

    return (np.minimum(u, v) >= least * np.maximum(u, v)) & (fit(least + 1e-4) > fit(least - 1e-4))


def document_sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, digest, registers`` of every text; the last two are null for an empty set."""

    def sketch(batches):
        for batch in batches:
            for rows, texts in text_blocks(batch, 1):
                sets = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[rows],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([registers(s) if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "registers"],
                )

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sketch, schema)


def _likely_pairs(members: dict[str, np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one cell's members, of different groups, that may reach ``least``; the likeliest first."""
    codes, sizes, group, side = (members[c] for c in ("registers", "n_shingles", "component_id", "side"))
    found = []
    for i in range(len(codes) - 1):
        rest = np.arange(i + 1, len(codes))
        rest = rest[(group[rest] != group[i]) & ((side[rest] != side[i]) | (side[i] == 0))]
        above, below = (codes[i] > codes[rest]).sum(axis=1), (codes[i] < codes[rest]).sum(axis=1)
        keep = likely_similar(above, below, sizes[i], sizes[rest], least)
        found.append((np.full(keep.sum(), i), rest[keep], (above + below)[keep]))
    a, b, unequal = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(unequal, kind="stable")
    return a[order], b[order]


def _first_met(codes: np.ndarray, a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
    """Whether each pair agrees in no band before ``band``."""
    out = np.ones(len(a), bool)
    for i in range(band):
        part = codes[:, i * WIDTH : (i + 1) * WIDTH]
        out &= (part[a] != part[b]).any(axis=1)
    return out


def _joining(groups: np.ndarray, pairs, accept) -> list[int]:
    """The pairs that join two groups, in order, if ``accept`` agrees; pairs within a joined group are passed over."""
    parent = {g: g for g in groups.tolist()}

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    chosen = []
    for k, (i, j) in enumerate(zip(pairs[0].tolist(), pairs[1].tolist())):
        x, y = root(groups[i].item()), root(groups[j].item())
        if x != y and accept(i, j):
            parent[x] = y
            chosen.append(k)
    return chosen


def cell_links(heads: DataFrame, percent: int, sets: DataFrame | None = None) -> DataFrame:
    """Distinct pairs ``a < b`` that join up the members of each bucket.

    ``heads`` must be stored rows: ``doc_id, n_shingles, registers,
    component_id``.  Without ``sets`` the pairs are a likeliest spanning forest,
    still to be confirmed.  With them every likely pair between two groups is
    confirmed in place, until the groups are joined.
    """
    least, confirm = percent / 100 - SLACK, sets is not None
    bands = [F.substring("registers", i * WIDTH + 1, WIDTH) for i in range(BANDS)]
    met = heads.select(F.col("doc_id").alias("node"), "component_id", F.posexplode(F.array(*bands)).alias("number", "code"))
    met = met.select("node", "component_id", F.struct("number", "code").alias("bucket"))
    groups = met.groupBy("bucket").agg(F.count("*").alias("members"), F.min("component_id").alias("x"), F.max("component_id").alias("y"))
    met = into_cells(met, groups.where("x < y"), keep="bucket.number").withColumnRenamed("node", "doc_id").join(heads, "doc_id")
    met = met.join(sets, "doc_id") if confirm else met.withColumn("shingles", F.lit(None).cast("binary"))
    met = met.repartition("cell").sortWithinPartitions("cell")

    def links(batches):
        for table, cells in whole_cells(batches):
            columns = {c: table[c].to_numpy() for c in ("doc_id", "n_shingles", "component_id", "side", "number")}
            columns["registers"] = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            out = []
            for rows in cells:
                own = {c: x[rows] for c, x in columns.items()}
                a, b = _likely_pairs(own, least)
                full = table["shingles"][rows]
                if confirm:
                    new = _first_met(own["registers"], a, b, int(own["number"][0]))
                    a, b = a[new], b[new]

                def accept(i: int, j: int, full=full) -> bool:
                    return not confirm or overlap(full[i].as_py(), full[j].as_py(), percent)

                chosen = _joining(own["component_id"], (a, b), accept)
                out.append((own["doc_id"][a[chosen]], own["doc_id"][b[chosen]]))
            if out:
                a, b = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    columns = met.select("cell", "side", "number", "doc_id", "n_shingles", "component_id", "registers", "shingles")
    return columns.mapInArrow(links, "a long, b long").distinct()


def overlap(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two full sets share at least ``percent`` hundredths of their union."""
    both = np.sort(np.frombuffer(a + b, np.uint64), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``wanted``: sorted 64-bit hashes as binary."""

    def build(batches):
        for batch in batches:
            for rows, texts in text_blocks(batch, 1):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())], ["doc_id", "shingles"]
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(build, "doc_id long, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap in at least ``percent`` hundredths of their union."""

    def check(batches):
        for batch in batches:
            kept = [overlap(a, b, percent) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    first, second = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = pairs.join(first, "a").join(second, "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are similar to at least ``percent`` hundredths.

    Returns ``doc_id, n_shingles, component_id, kept`` for every document: the
    component is the smallest id that can be reached over links.
    """
    spark = docs.sparkSession
    place = run_location(spark, "shingle_links")
    document_sketches(docs, id_col, text_col).write.parquet(f"{place}/sketches")
    sketches = spark.read.parquet(f"{place}/sketches")
    heads = sketches.where("digest is not null").groupBy("digest")
    heads = heads.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    heads.where("doc_id is not null").write.parquet(f"{place}/heads")
    heads = spark.read.parquet(f"{place}/heads")

    single = heads.select("doc_id", "n_shingles", "registers", F.col("doc_id").alias("component_id"))
    cell_links(single, percent).write.parquet(f"{place}/pairs")
    pairs = spark.read.parquet(f"{place}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full_sets(docs, wanted, id_col, text_col).write.parquet(f"{place}/sets")
    sets = spark.read.parquet(f"{place}/sets")
    confirmed(pairs, sets, percent).write.parquet(f"{place}/links")
    links = spark.read.parquet(f"{place}/links")

    # What is still apart after the likeliest links may be joined by others.
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    joined = heads.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    joined.select("doc_id", "n_shingles", "registers", "component_id").write.parquet(f"{place}/grouped")
    more = cell_links(spark.read.parquet(f"{place}/grouped"), percent, sets)
    groups = connected_components(links.union(more)).withColumnRenamed("node", "head")

    component = F.coalesce("component_id", "head")
    named = heads.select("digest", F.col("doc_id").alias("head")).join(groups, "head", "left").select("digest", component.alias("component_id"))
    named.write.parquet(f"{place}/named")
    # A text may have any number of copies.
    found = spread_join(sketches.select("doc_id", "n_shingles", "digest"), spark.read.parquet(f"{place}/named"), ["digest"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
