"""Partial aggregates of wattage and energy that can be merged exactly.

Reports that join readings to a dimension first aggregate the readings by
device and their own keys, join the (much smaller) partials, and merge
them.  The partials are exact decimal sums and counts, so merging gives
the same answer as aggregating the joined rows directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmeter.functions.energy import kwh_exact
from gridmeter.functions.numeric import exact


def reading_partials(slot_hours: float = 1) -> list[Column]:
    """rows, non-null wattage count, exact wattage sum, peak wattage, exact kWh sum."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("wattage").alias("n_watts"),
        F.sum(exact("wattage")).alias("sum_watts"),
        F.max("wattage").alias("max_watts"),
        F.sum(kwh_exact("wattage", slot_hours)).alias("sum_kwh"),
    ]


def merged_partials() -> list[Column]:
    """Merge rows produced by :func:`reading_partials`."""
    return [
        F.sum("rows").alias("rows"),
        F.sum("n_watts").alias("n_watts"),
        F.sum("sum_watts").alias("sum_watts"),
        F.max("max_watts").alias("max_watts"),
        F.sum("sum_kwh").alias("sum_kwh"),
    ]
