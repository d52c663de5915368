"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one.  In each of ``TABLES`` tables, ``WIDTH``
random projections are cut into steps of ``STEP``, and vectors with equal steps
meet in a bucket (Datar et al., 2004).  Cosines are then computed exactly, in
double precision.  A pair that meets in several tables is counted in the first
one, so link counts are exact for the pairs found; at cosine 0.9 a pair is
missed about once in 400, and less often the closer it is.

Only counts and one link per vector and bucket leave a task, never all pairs.
Equal vectors are one representative with a number of copies.

Cases: vectors that are null, zero, or hold null or non-finite numbers have no
links, nor do two vectors of different lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.cells import into_cells, whole_cells
from gridmeter.llm.components import connected_components
from gridmeter.operators.spread import spread_join
from gridmeter.session import run_location

TABLES, WIDTH, STEP = 32, 14, 3.0


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision; safe for very large and small numbers."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """Each unit vector's bucket in every table, as 32-bit codes."""
    rng = np.random.default_rng(vectors.shape[1])
    lines = rng.standard_normal((vectors.shape[1], TABLES * WIDTH))
    steps = np.floor((vectors @ lines + rng.uniform(0, STEP, TABLES * WIDTH)) / STEP).astype(np.int64)
    turn = rng.integers(1, 1 << 62, TABLES * WIDTH) | 1
    return ((steps * turn).reshape(-1, TABLES, WIDTH).sum(axis=2) >> 24).astype(np.int32)


def _hashed(vectors: DataFrame) -> DataFrame:
    """``node, copies, vector, codes`` of distinct usable vectors ``node, copies, embedding``."""

    def code(batches):
        for batch in batches:
            lists = batch.column(2).to_pylist()
            sizes = np.array([len(x) for x in lists])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                own = np.array([lists[i] for i in rows.tolist()], np.float64)
                codes = bucket_codes(unit(own))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        batch.column(1).take(pa.array(rows)),
                        pa.array([v.tobytes() for v in own], pa.binary()),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(codes.tolist(), pa.list_(pa.int32())),
                    ],
                    ["node", "copies", "vector", "codes", "buckets"],
                )

    schema = "node long, copies long, vector binary, codes binary, buckets array<int>"
    return vectors.select("node", "copies", "embedding").mapInArrow(code, schema)


def _cell_links(vectors, codes, copies, side, nodes, table, least):
    """For each member with links first met here: its node, weighted link count and smallest linked group member."""
    linked = unit(vectors) @ unit(vectors).T >= least
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side
    a, b = np.nonzero(linked)
    if len(a):
        for at in range(0, len(a), 1 << 18):
            part = slice(at, at + (1 << 18))
            earlier = (codes[a[part], :] == codes[b[part], :]) & (np.arange(TABLES) < table)
            linked[a[part], b[part]] = ~earlier.any(axis=1)
    used = np.flatnonzero(linked.any(axis=1))
    if not len(used):
        return None
    linked = linked[np.ix_(used, used)]
    label = nodes[used]
    while True:
        lower = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return nodes[used], linked @ copies[used], label
        label = lower


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept``: each vector's links at cosine ``least`` and its group."""
    spark = vectors.sparkSession
    place = run_location(spark, "vector_links")
    every = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    # Adding zero makes -0.0 and 0.0 one value.
    vector = F.when(F.coalesce(usable, F.lit(False)), F.transform("embedding", lambda x: x + F.lit(0.0)))
    every = every.select("vec_id", vector.alias("embedding"))
    heads = every.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    _hashed(heads).write.parquet(f"{place}/heads")
    heads = spark.read.parquet(f"{place}/heads")

    met = heads.select("node", F.octet_length("vector").alias("size"), F.posexplode("buckets").alias("number", "code"))
    met = met.select("node", F.struct("number", "code", "size").alias("bucket"))
    cells = into_cells(met, met.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), keep="bucket.number")
    met = cells.join(heads.drop("buckets"), "node").repartition("cell").sortWithinPartitions("cell")

    def links(batches):
        for table, members in whole_cells(batches):
            node, copies, side, number = (table[c].to_numpy() for c in ("node", "copies", "side", "number"))
            vector, code = table["vector"].to_pylist(), table["codes"].to_pylist()
            out = []
            for rows in members:
                own = np.frombuffer(b"".join(vector[rows]), np.float64).reshape(rows.stop - rows.start, -1)
                codes = np.frombuffer(b"".join(code[rows]), np.int32).reshape(-1, TABLES)
                found = _cell_links(own, codes, copies[rows], side[rows], node[rows], number[rows.start], least)
                if found:
                    out.append(found)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["node", "links", "low"])

    columns = met.select("cell", "side", "number", "node", "copies", "vector", "codes")
    columns.mapInArrow(links, "node long, links long, low long").write.parquet(f"{place}/links")
    found = spark.read.parquet(f"{place}/links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "low"))
    heads = heads.select("node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    heads.select("node", "copies", "links", "component_id").write.parquet(f"{place}/groups")

    # Each vector finds its representative again by its own value, of which there may be any number of copies.
    named = every.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("node"))
    named.join(spark.read.parquet(f"{place}/groups"), "node", "left").write.parquet(f"{place}/named")
    named = spread_join(every, spark.read.parquet(f"{place}/named"), ["embedding"], "left")
    component = F.coalesce("component_id", "node", "vec_id")
    return named.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
