"""Approximate aggregates for fleet-scale monitoring.

``percentile_approx`` and ``approx_count_distinct`` merge fixed-size
sketches per group, so they need no sort or distinct shuffle of the
values however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.operators.enrich import clean_readings

# Sketch accuracy: rank error at most 1/ACCURACY of a group's size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_hourly_wattage_quantiles(readings: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 of clean wattage per hour of day."""
    values = clean_readings(readings).where(F.col("wattage").isNotNull())
    q = F.percentile_approx("wattage", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = values.groupBy(cal.hour_of_day("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("long").alias("value_count"), q.alias("_q")
    )
    return agg.select(
        "hour_of_day",
        "value_count",
        F.col("_q")[0].alias("p50_wattage"),
        F.col("_q")[1].alias("p95_wattage"),
        F.col("_q")[2].alias("p99_wattage"),
    )


def approx_device_wattage_p95(readings: DataFrame) -> DataFrame:
    """Approximate 95th percentile of each meter's clean wattage."""
    values = clean_readings(readings).where(F.col("wattage").isNotNull())
    return values.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("long").alias("value_count"),
        F.max("wattage").alias("max_wattage"),
        F.percentile_approx("wattage", 0.95, QUANTILE_ACCURACY).alias("p95_wattage"),
    )


def approx_active_devices_per_day(readings: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct reporting meters per day."""
    return readings.groupBy(cal.calendar_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.greatest(F.approx_count_distinct("device_id", DISTINCT_RSD), F.lit(1))
        .cast("long")
        .alias("active_devices"),
    )
