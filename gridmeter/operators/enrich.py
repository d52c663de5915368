"""Per-reading derived columns and row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.functions import calendar as cal
from gridmeter.functions.energy import kwh
from gridmeter.functions.numeric import WIDE, exact, exact_div
from gridmeter.functions.sqltext import DOW, HOUR, ISO_WEEK, KWH


def enrich(readings: DataFrame, slot_hours: float = 1) -> DataFrame:
    """Add hour_of_day, day_of_week (0 = Monday), iso_week and kwh.

    ``kwh`` is round(wattage * slot_hours / 1000, 6); null for null wattage.
    """
    return readings.select(
        *[F.col(c) for c in schemas.READING_COLUMNS],
        cal.hour_of_day("timestamp").alias("hour_of_day"),
        cal.day_of_week("timestamp").alias("day_of_week"),
        cal.iso_week("timestamp").alias("iso_week"),
        kwh("wattage", slot_hours).alias("kwh"),
    )


def calendar_features(readings: DataFrame) -> DataFrame:
    """Add hour_of_day, day_of_week (0 = Monday) and iso_week from the wall clock."""
    return readings.withColumns(
        {
            "hour_of_day": cal.hour_of_day("timestamp"),
            "day_of_week": cal.day_of_week("timestamp"),
            "iso_week": cal.iso_week("timestamp"),
        }
    )


def energy_kwh(readings: DataFrame, slot_hours: float = 1) -> DataFrame:
    """Add ``kwh``: round(wattage * slot_hours / 1000, 6)."""
    return readings.withColumn("kwh", kwh("wattage", slot_hours))


def day_type(readings: DataFrame) -> DataFrame:
    """Add ``day_type``: 'Weekend' on Saturday and Sunday, else 'Weekday'."""
    return readings.withColumn("day_type", cal.day_type("timestamp"))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings the meter did not flag: is_anomaly = 0 (1, 2 and null drop)."""
    return readings.where(F.col("is_anomaly") == 0)


def threshold_flag(readings: DataFrame, watts: float = schemas.THRESHOLD_WATTS) -> DataFrame:
    """Add ``over_thresh``: 1 when wattage is strictly above ``watts``, else 0."""
    return readings.withColumn(
        "over_thresh", F.when(F.col("wattage") > F.lit(watts), 1).otherwise(0).cast("int")
    )


def with_day_type(readings: DataFrame) -> DataFrame:
    """Add ``day_type``: 'Weekend' on Saturday and Sunday, else 'Weekday'."""
    return readings.withColumn("day_type", cal.day_type("timestamp"))


def rounded_quotient(num, den, digits: int):
    """round(num / den, digits) half away from zero, as a double; null when den is 0.

    ``num`` and ``den`` are exact integer counts in the same unit (such as
    micro-watts over micro-volts).  Small values take a long-arithmetic
    path; larger ones the same formula on wide decimals.
    """
    scale = 2 * 10**digits

    def rounded(n, d):
        magnitude = exact_div(F.abs(n) * F.lit(scale) + F.abs(d), F.abs(d) * F.lit(2))
        return F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)

    limit = F.lit(9 * 10**18 // (2 * scale))
    is_long = (F.abs(num) < limit) & (F.abs(den) < limit)
    fast = rounded(num.cast("long"), den.cast("long"))
    wide = rounded(num.cast(WIDE), den.cast(WIDE))
    value = F.when(is_long, fast).otherwise(wide)
    return F.when(den != 0, value.cast("double") / F.lit(float(10**digits)))


def expected_current(wattage="wattage", voltage="voltage"):
    """Current in amps, round(wattage / voltage, 4) on the exact quotient."""
    return rounded_quotient(exact(wattage), exact(voltage), 4)


def derive_current(readings: DataFrame) -> DataFrame:
    """Replace ``current`` with wattage / voltage rounded to 4 decimals.

    Null when wattage or voltage is null or voltage is 0.
    """
    return readings.select(
        *[
            expected_current().alias("current") if c == "current" else F.col(c)
            for c in schemas.READING_COLUMNS
        ]
    )


# The same results stated in plain SQL (DuckDB dialect), used by the test suite.

ENRICH_READINGS_SQL = f"""
SELECT timestamp, device_id, voltage, current, wattage, is_anomaly,
       {HOUR} AS hour_of_day, {DOW} AS day_of_week, {ISO_WEEK} AS iso_week,
       CAST({KWH} AS DOUBLE) AS kwh
FROM meter_readings
"""

CLEAN_READINGS_SQL = """
SELECT timestamp, device_id, voltage, current, wattage, is_anomaly
FROM meter_readings WHERE is_anomaly = 0
"""

DERIVE_CURRENT_SQL = """
SELECT timestamp, device_id, voltage,
       (CASE WHEN TRY_CAST(voltage AS DECIMAL(24,6)) <> 0 THEN
          CAST(SIGN(CAST(TRY_CAST(wattage AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
             * SIGN(CAST(TRY_CAST(voltage AS DECIMAL(24,6)) * 1000000 AS HUGEINT))
             * ((2 * ABS(CAST(TRY_CAST(wattage AS DECIMAL(24,6)) * 1000000 AS HUGEINT)) * 10000
                 + ABS(CAST(TRY_CAST(voltage AS DECIMAL(24,6)) * 1000000 AS HUGEINT)))
                // (2 * ABS(CAST(TRY_CAST(voltage AS DECIMAL(24,6)) * 1000000 AS HUGEINT)))) AS DOUBLE)
          / 10000.0 END) AS current,
       wattage, is_anomaly
FROM meter_readings
"""
