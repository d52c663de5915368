"""Connected components of a link table, as Spark jobs.

Alternating star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014): every node's larger neighbours, then its smaller ones, are
linked to the smallest node around it, until each component is one star.  The
number of steps grows with the logarithm of the component size, and each
step's links are written to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.session import run_location


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of ``a`` to the smallest node around ``a``: the larger ones, or ``a`` and the smaller ones."""
    if larger:
        links = links.union(links.select("b", "a"))
    low = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    near = links.join(low, "a")
    if larger:
        near = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = low.select("a", F.col("low").alias("b"))
        near = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)
    return near.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` of every node in the links ``a, b``.

    The component is the smallest node that can be reached.  Links may repeat,
    run either way, or join a node to itself; null ends are left out.
    """
    spark = links.sparkSession
    place = run_location(spark, "components")
    a, b = links.columns
    both = links.dropna().select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"))
    both.distinct().write.parquet(f"{place}/0")
    step, seen = 0, None
    nodes = spark.read.parquet(f"{place}/0")
    current = nodes.where("a > b")
    while True:
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            break
        step, seen = step + 1, state
        _star(_star(current, True), False).write.parquet(f"{place}/{step}")
        current = spark.read.parquet(f"{place}/{step}")
    every = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = every.join(current.withColumnRenamed("a", "node"), "node", "left")
    return found.select("node", F.coalesce("b", "node").alias("component_id"))
