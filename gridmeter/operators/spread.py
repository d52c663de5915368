"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A right side of at most this many rows, and bytes of texts and arrays, is sent to every task.
BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 << 20
#: No task gets much more than one part in this many of the rows because of their key.
SHARES = 1000


def is_small(df: DataFrame) -> bool:
    """Whether ``df`` may be broadcast; looks at ``BROADCAST_ROWS`` rows at most."""
    sizes = {"string": F.octet_length, "binary": F.octet_length, "array": lambda name: 8 * F.size(name)}
    long = [F.coalesce(sizes[kind](f.name), F.lit(0)) for f in df.schema.fields if (kind := f.dataType.typeName()) in sizes]
    size = sum(long, F.lit(0)).cast("long")
    rows, size = df.limit(BROADCAST_ROWS + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES


def spread_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join a large table with a table that has few rows for each key.

    A small right side is broadcast.  Otherwise the rows of each frequent key are
    dealt into shares, and the right side's rows of that key are copied to each
    share.  ``how`` is ``inner`` or ``left``.
    """
    if is_small(right):
        return left.join(F.broadcast(right), on, how)
    fair = max(1, left.count() // SHARES)
    # At most SHARES keys have more rows than that.
    frequent = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > fair)
    frequent = F.broadcast(frequent.select(*on, F.ceil(F.col("_rows") / fair).cast("int").alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    dealt = left.join(frequent, on, "left").withColumn("_share", F.pmod(F.xxhash64(*left.columns), shares).cast("int"))
    copied = right.join(frequent, on, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return dealt.drop("_shares").join(copied.drop("_shares"), [*on, "_share"], how).drop("_share")
