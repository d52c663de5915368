"""Deal the members of hash buckets to tasks, whatever the buckets' sizes.

A bucket is compared in cells of bounded size.  Small buckets are one cell;
large ones are cut into blocks, with one cell for each pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket in one block.
BLOCK_ROWS = 2048


def into_cells(met: DataFrame, buckets: DataFrame, keep: str | None = None) -> DataFrame:
    """``node, cell, side`` and the column ``keep`` for the rows ``node, bucket`` of the listed ``bucket, members``.

    ``side`` is 0 in a cell where all members are compared, and 1 or 2 where
    only members of different blocks are.
    """
    blocks = buckets.select("bucket", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.expr("pmod(xxhash64(node, bucket), blocks)").cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("cell"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    return met.select("node", "bucket").join(blocks, "bucket").select("node", *([keep] if keep else []), F.inline(cells))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[slice]]]:
    """Tables of whole cells, with the rows of each cell, from batches sorted by ``cell``."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            cell = table["cell"].to_numpy()
            edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist()]
            yield table, (slice(s, e) for s, e in zip(edges, edges[1:]) if e - s > 1)
            held = table[edges[-1] :]
    if held and len(held) > 1:
        yield held, iter([slice(0, len(held))])
