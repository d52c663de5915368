"""Made-up readings for registered meters, to try loads and reports before real data arrives.

Every random number is a hash of the seed, the meter, the hour and what the number
is for.  So a seed gives the same readings however Spark splits the work.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter import schemas

#: Readings that one task makes, about.
TASK_ROWS = 1_000_000
ANOMALY_SHARE = 0.015


def _between(low: float, high: float, seed: int, *what: Column | str) -> Column:
    """A number from ``low`` to ``high``, evenly spread, that ``seed`` and ``what`` fix."""
    # The 53 bits that a double holds, moved off zero.
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *what), 11)
    return low + (high - low) * (bits + 0.5) / float(2**53)


def _normal(seed: int, *what: Column | str) -> Column:
    """A normally distributed number of mean 0 and deviation 1."""
    radius = F.sqrt(-2 * F.log(_between(0, 1, seed, F.lit("radius"), *what)))
    return radius * F.cos(_between(0, 2 * math.pi, seed, F.lit("angle"), *what))


def daily_shape(hour: Column) -> Column:
    """Share of the base load at an hour of day: a slow wave with a second rise on top."""
    wave = 0.5 + 0.5 * F.sin(2 * math.pi * (hour - 14) / 24)
    rise = 0.25 * F.greatest(F.lit(0.0), F.sin(2 * math.pi * (hour - 4) / 14))
    return 0.15 + 0.68 * (wave + rise)


def simulated_readings(
    devices: DataFrame, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 7, 1), seed: int = 42, base_watts: float = 500
) -> DataFrame:
    """One reading for each registered meter and hour from ``start`` up to ``end``, ordered by time, then meter.

    Hours are put in order before any number is drawn, so that sorting moves keys only.
    Meters differ in size, use more at weekends, and flag about 1.5 % of their
    readings as anomalies, half of them spikes and half dropouts.
    """
    hours = (end - start).days * 24
    meters = devices.select("device_id").where("device_id is not null").distinct()
    tasks = max(devices.sparkSession.sparkContext.defaultParallelism, math.ceil(meters.count() * hours / TASK_ROWS))
    slots = meters.repartition(tasks, "device_id").select("device_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("slot"))
    timed = slots.repartitionByRange(tasks, "slot", "device_id").sortWithinPartitions("slot", "device_id")
    first = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    hour = F.col("slot") % 24
    weekend = (F.floor(F.col("slot") / 24) + start.weekday()) % 7 >= 5

    row = ("device_id", "slot")
    size = _between(0.7, 1.55, seed, F.lit("size"), "device_id")
    uplift = F.when(weekend, _between(1.15, 1.25, seed, F.lit("weekend"), *row)).otherwise(1.0)
    mean = base_watts * size * uplift * daily_shape(hour)
    usual = F.greatest(F.lit(50.0), mean * (1 + 0.1 * _normal(seed, F.lit("load"), *row)))
    chance = _between(0, 1, seed, F.lit("anomaly"), *row)
    factor = (
        F.when(chance < ANOMALY_SHARE / 2, _between(3.5, 6, seed, F.lit("spike"), *row))
        .when(chance < ANOMALY_SHARE, _between(0, 0.05, seed, F.lit("dropout"), *row))
        .otherwise(1.0)
    )
    drawn = timed.select(
        (first + F.make_dt_interval(hours=F.col("slot"))).alias("timestamp"),
        "device_id",
        (230 + 2.5 * _normal(seed, F.lit("voltage"), *row)).alias("voltage"),
        (usual * factor).alias("wattage"),
        (chance < ANOMALY_SHARE).cast("int").alias("is_anomaly"),
    )
    current = F.round(F.col("wattage") / F.col("voltage"), 4).alias("current")
    rounded = drawn.select("timestamp", "device_id", F.round("voltage", 3).alias("voltage"), current, F.round("wattage", 2).alias("wattage"), "is_anomaly")
    return rounded.select(*schemas.READING_COLUMNS)
