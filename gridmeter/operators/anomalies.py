"""Anomaly counts and rates.

The meters flag spikes and dropouts themselves (``is_anomaly``); these
reports count the flags over all rows, anomalies included.  A rate counts
flags equal to 1, while the per-device sums add the flag as stored, so a
2 adds 2 and a null adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.functions.numeric import pct
from gridmeter.operators.devices import device_join
from gridmeter.functions.sqltext import ISO_WEEK, ISO_YEAR, PAIRS, sql_pct


def is_flagged():
    """Rows flagged as anomalies: is_anomaly = 1 (2 and null do not count)."""
    return F.col("is_anomaly") == 1


def _rate_columns(total: str = "total_readings") -> list:
    return [
        F.col(total).cast("long").alias(total),
        F.col("anomaly_count").cast("long").alias("anomaly_count"),
        pct(F.col("anomaly_count"), F.col(total)).alias("anomaly_pct"),
    ]


def _counts() -> list:
    return [
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(is_flagged()).alias("anomaly_count"),
    ]


def anomaly_by_week(readings: DataFrame, by_year: bool = False) -> DataFrame:
    """Share of flagged rows per ISO week number, ordered by week.

    Weeks carry no year, so the same week of different years merges;
    ``by_year=True`` keeps them apart under ``iso_year``.
    """
    keys = [cal.iso_week("timestamp").alias("week_number")]
    if by_year:
        keys.insert(0, cal.iso_year("timestamp").alias("iso_year"))
    names = [k for k in (["iso_year"] if by_year else []) + ["week_number"]]
    agg = readings.groupBy(*keys).agg(*_counts())
    return agg.select(*names, *_rate_columns()).orderBy(*names)


def anomaly_by_iso_year_week(readings: DataFrame) -> DataFrame:
    """Share of flagged rows per ISO year and week."""
    return anomaly_by_week(readings, by_year=True)


def anomaly_rate_by_device(readings: DataFrame) -> DataFrame:
    """Share of each meter's rows flagged over the whole period."""
    agg = readings.groupBy("device_id").agg(*_counts())
    return agg.select("device_id", *_rate_columns())


def anomaly_rate_by_property_type(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Share of flagged rows for each property type of the registered meters."""
    per_device = readings.groupBy("device_id").agg(*_counts())
    agg = device_join(per_device, devices).groupBy("property_type").agg(
        F.sum("total_readings").alias("total_readings"),
        F.sum("anomaly_count").alias("anomaly_count"),
    )
    return agg.select("property_type", *_rate_columns())


def device_week_anomalies(readings: DataFrame, by_year: bool = False) -> DataFrame:
    """Sum of the flag per meter and ISO week, zeros included, ordered by week."""
    keys = ["device_id"]
    cols = [cal.iso_week("timestamp").alias("iso_week")]
    if by_year:
        cols.insert(0, cal.iso_year("timestamp").alias("iso_year"))
    agg = readings.groupBy(*keys, *cols).agg(
        F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("anomaly_count")
    )
    order = (["iso_year"] if by_year else []) + ["iso_week", "device_id"]
    return agg.orderBy(*order)


def present_weeks(readings: DataFrame) -> list[int]:
    """The ISO week numbers present in the readings (at most 53 values)."""
    rows = readings.select(cal.iso_week("timestamp").alias("w")).distinct().collect()
    return sorted(r["w"] for r in rows if r["w"] is not None)


def anomaly_matrix(readings: DataFrame, weeks: list[int] | None = None) -> DataFrame:
    """Device x ISO-week grid of flag sums, with 0 for empty cells.

    One row per meter and one column ``week_NN`` per week, ascending.  With
    ``weeks`` given, the plan needs no extra job to find the columns.  Flags
    are summed per meter and week first, so only those sums are spread over
    the columns.
    """
    if weeks is None:
        weeks = present_weeks(readings)
    sums = readings.groupBy("device_id", cal.iso_week("timestamp").alias("week")).agg(F.sum("is_anomaly").alias("flags"))
    cells = [
        F.coalesce(F.sum(F.when(F.col("week") == F.lit(w), F.col("flags"))), F.lit(0))
        .cast("long")
        .alias(f"week_{w:02d}")
        for w in sorted(weeks)
    ]
    if not cells:
        return readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n")).select("device_id")
    return sums.groupBy("device_id").agg(*cells)


# The same results stated in plain SQL (DuckDB dialect), used by the test suite.

_RATE = f"""COUNT(*) AS total_readings,
       COUNT(*) FILTER (WHERE is_anomaly = 1) AS anomaly_count,
       {sql_pct("COUNT(*) FILTER (WHERE is_anomaly = 1)", "COUNT(*)")} AS anomaly_pct"""

ANOMALY_BY_WEEK_SQL = f"""
SELECT {ISO_WEEK} AS week_number, {_RATE}
FROM meter_readings GROUP BY 1 ORDER BY 1
"""

ANOMALY_BY_ISO_YEAR_WEEK_SQL = f"""
SELECT {ISO_YEAR} AS iso_year, {ISO_WEEK} AS week_number, {_RATE}
FROM meter_readings GROUP BY 1, 2 ORDER BY 1, 2
"""

ANOMALY_RATE_BY_DEVICE_SQL = f"""
SELECT device_id, {_RATE}
FROM meter_readings GROUP BY 1
"""

ANOMALY_RATE_BY_PROPERTY_TYPE_SQL = f"""
SELECT p.property_type, {_RATE}
FROM meter_readings r JOIN {PAIRS} p USING (device_id)
GROUP BY 1
"""

DEVICE_WEEK_ANOMALIES_SQL = f"""
SELECT device_id, {ISO_WEEK} AS iso_week, CAST(COALESCE(SUM(is_anomaly), 0) AS BIGINT) AS anomaly_count
FROM meter_readings GROUP BY 1, 2 ORDER BY 2, 1
"""
