"""Load profiles and energy totals over clean readings.

Means are taken as an exact decimal sum over a count, so the value does
not depend on partitioning; rounded outputs round that exact ratio half
away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.functions.energy import kwh_exact
from gridmeter.functions.numeric import exact, mean_double, round_exact, round_ratio, to_double
from gridmeter.operators.devices import device_join
from gridmeter.operators.enrich import clean_readings
from gridmeter.operators.measures import merged_partials, reading_partials
from gridmeter.functions.sqltext import (
    CLEAN, DATE, DAY_TYPE, HOUR, ISO_WEEK, ISO_YEAR, KWH, MONTH, PAIRS, W, sql_mean, sql_ratio, sql_round_double,
)


def _clean(readings: DataFrame) -> DataFrame:
    return clean_readings(readings)


def _mean_and_peak() -> list:
    return [
        round_ratio(F.col("sum_watts"), F.col("n_watts"), 1).alias("avg_wattage_w"),
        round_exact(exact(F.col("max_watts")), 1).alias("peak_wattage_w"),
    ]


def peak_by_hour(readings: DataFrame) -> DataFrame:
    """Average and peak clean wattage per wall-clock hour, ordered by hour.

    ``avg_kwh`` is the mean kWh times 1000, which is watt-hours per reading
    despite its name; the column keeps that name so existing consumers of
    the report keep working.
    """
    agg = (
        _clean(readings)
        .groupBy(cal.hour_of_day("timestamp").alias("hour"))
        .agg(*reading_partials())
    )
    return agg.select(
        F.col("hour"),
        *_mean_and_peak(),
        round_ratio(F.col("sum_kwh") * F.lit(1000), F.col("n_watts"), 4).alias("avg_kwh"),
        F.col("rows").cast("long").alias("reading_count"),
    ).orderBy("hour")


def load_curve(readings: DataFrame) -> DataFrame:
    """Mean clean wattage by hour of day and day type, ordered by hour."""
    agg = (
        _clean(readings)
        .groupBy(
            cal.hour_of_day("timestamp").alias("hour_of_day"),
            cal.day_type("timestamp").alias("day_type"),
        )
        .agg(F.count("wattage").alias("n"), F.sum(exact("wattage")).alias("s"))
    )
    return agg.select(
        "hour_of_day", "day_type", mean_double(F.col("s"), F.col("n")).alias("avg_wattage")
    ).orderBy("hour_of_day", "day_type")


def device_load_profile(readings: DataFrame) -> DataFrame:
    """Mean clean wattage of each meter by hour of day and day type."""
    agg = (
        _clean(readings)
        .groupBy(
            "device_id",
            cal.hour_of_day("timestamp").alias("hour_of_day"),
            cal.day_type("timestamp").alias("day_type"),
        )
        .agg(
            F.count("wattage").alias("n"),
            F.sum(exact("wattage")).alias("s"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return agg.select(
        "device_id",
        "hour_of_day",
        "day_type",
        mean_double(F.col("s"), F.col("n")).alias("avg_wattage"),
        F.col("rows").cast("long").alias("reading_count"),
    )


def device_peak_hour(readings: DataFrame) -> DataFrame:
    """Per meter, the hour of day with the highest mean clean wattage.

    Ties go to the lowest hour.  ``day_avg_wattage`` is the meter's mean
    over all its clean readings.
    """
    hourly = (
        _clean(readings)
        .groupBy("device_id", cal.hour_of_day("timestamp").alias("hour"))
        .agg(F.count("wattage").alias("n"), F.sum(exact("wattage")).alias("s"))
        .withColumn("mean", mean_double(F.col("s"), F.col("n")))
    )
    best = F.max(
        F.when(F.col("mean").isNotNull(), F.struct(F.col("mean"), (-F.col("hour")).alias("neg_hour")))
    )
    per_device = hourly.groupBy("device_id").agg(
        best.alias("best"), F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    return per_device.where(F.col("best").isNotNull()).select(
        "device_id",
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.mean").alias("peak_avg_wattage"),
        mean_double(F.col("s"), F.col("n")).alias("day_avg_wattage"),
    )


def weekend_uplift_by_device(readings: DataFrame) -> DataFrame:
    """Weekend over weekday mean clean wattage per meter."""
    weekend = cal.is_weekend("timestamp")
    w = exact("wattage")
    agg = _clean(readings).groupBy("device_id").agg(
        F.count(F.when(~weekend, F.col("wattage"))).alias("n_wd"),
        F.sum(F.when(~weekend, w)).alias("s_wd"),
        F.count(F.when(weekend, F.col("wattage"))).alias("n_we"),
        F.sum(F.when(weekend, w)).alias("s_we"),
    )
    out = agg.where((F.col("n_wd") > 0) & (F.col("n_we") > 0)).select(
        "device_id",
        mean_double(F.col("s_wd"), F.col("n_wd")).alias("weekday_avg_wattage"),
        mean_double(F.col("s_we"), F.col("n_we")).alias("weekend_avg_wattage"),
    )
    return out.withColumn(
        "uplift_ratio",
        F.when(
            F.col("weekday_avg_wattage") != 0,
            F.col("weekend_avg_wattage") / F.col("weekday_avg_wattage"),
        ),
    )


def _energy_by(readings: DataFrame, *keys) -> DataFrame:
    return _clean(readings).groupBy(*keys).agg(*reading_partials())


def daily_energy(readings: DataFrame) -> DataFrame:
    """Clean kWh of each meter per wall-clock day, ordered by date."""
    agg = _energy_by(readings, cal.calendar_date("timestamp").alias("date"), "device_id")
    return agg.select(
        "date", "device_id", to_double(F.col("sum_kwh")).alias("daily_kwh")
    ).orderBy("date", "device_id")


def cumulative_energy(readings: DataFrame) -> DataFrame:
    """Daily clean kWh of each meter with its running total.

    The running total is a window over the daily table, which holds one
    row per meter and day, so a meter's group is bounded by the number of
    days however many readings it sends.
    """
    daily = _energy_by(readings, cal.calendar_date("timestamp").alias("date"), "device_id")
    running = Window.partitionBy("device_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "date",
        "device_id",
        to_double(F.col("sum_kwh")).alias("daily_kwh"),
        to_double(F.sum(F.coalesce(F.col("sum_kwh"), F.lit(0))).over(running)).alias("cum_kwh"),
    )


def weekly_energy_by_device(readings: DataFrame) -> DataFrame:
    """Clean kWh of each meter per ISO year and week."""
    agg = _energy_by(
        readings,
        "device_id",
        cal.iso_year("timestamp").alias("iso_year"),
        cal.iso_week("timestamp").alias("iso_week"),
    )
    return agg.select(
        "device_id",
        "iso_year",
        "iso_week",
        F.col("rows").cast("long").alias("reading_count"),
        to_double(F.col("sum_kwh")).alias("weekly_kwh"),
    )


def monthly_energy_by_device(readings: DataFrame) -> DataFrame:
    """Clean kWh of each meter per calendar month (month = its first day)."""
    agg = _energy_by(readings, "device_id", cal.month_start("timestamp").alias("month"))
    return agg.select(
        "device_id",
        "month",
        F.col("rows").cast("long").alias("reading_count"),
        to_double(F.col("sum_kwh")).alias("monthly_kwh"),
    )


def hourly_device_energy(readings: DataFrame) -> DataFrame:
    """Resample clean readings to clock hours: mean power and one hour's energy.

    Works for meters reporting at any rate; a meter with one reading per
    hour gets its own kWh back.
    """
    agg = _clean(readings).groupBy("device_id", cal.hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("wattage").alias("n"),
        F.sum(exact("wattage")).alias("s"),
    )
    avg = mean_double(F.col("s"), F.col("n"))
    return agg.select(
        "device_id",
        "hour_start",
        F.col("rows").cast("long").alias("reading_count"),
        avg.alias("avg_wattage"),
        (avg / F.lit(1000.0)).alias("energy_kwh"),
    )


def top_consumers(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k meters with the most clean kWh, ranked 1..k (ties by device_id).

    Sorting uses the exact totals; the top-k cut runs as a per-partition
    top-k followed by a merge of at most k rows per partition.
    """
    totals = (
        _clean(readings)
        .groupBy("device_id")
        .agg(F.sum(kwh_exact("wattage")).alias("sum_kwh"))
        .where(F.col("sum_kwh").isNotNull())
    )
    top = totals.orderBy(F.col("sum_kwh").desc(), F.col("device_id").asc()).limit(k)
    ranked = Window.orderBy(F.col("sum_kwh").desc(), F.col("device_id").asc())
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "device_id",
        to_double(F.col("sum_kwh")).alias("total_kwh"),
    )


def peak_by_hour_by_property_type(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Average and peak clean wattage by hour for each registered property type."""
    partial = _clean(readings).groupBy("device_id", cal.hour_of_day("timestamp").alias("hour")).agg(
        *reading_partials()
    )
    merged = device_join(partial, devices).groupBy("property_type", "hour").agg(*merged_partials())
    return merged.select(
        "property_type",
        "hour",
        *_mean_and_peak(),
        F.col("rows").cast("long").alias("reading_count"),
    )


def load_curve_by_property_type(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Weekday and weekend load curves for each registered property type."""
    partial = (
        _clean(readings)
        .groupBy(
            "device_id",
            cal.hour_of_day("timestamp").alias("hour_of_day"),
            cal.day_type("timestamp").alias("day_type"),
        )
        .agg(F.count("wattage").alias("n"), F.sum(exact("wattage")).alias("s"))
    )
    merged = (
        device_join(partial, devices)
        .groupBy("property_type", "hour_of_day", "day_type")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    return merged.select(
        "property_type",
        "hour_of_day",
        "day_type",
        mean_double(F.col("s"), F.col("n")).alias("avg_wattage"),
    )



def peak_demand_by_device(readings: DataFrame) -> DataFrame:
    """Each meter's highest clock-hour mean demand per calendar month.

    Capacity charges bill the largest hourly demand, so readings are first
    resampled to clock hours (mean clean wattage per hour, any reporting
    rate) and the greatest hourly mean of the month is kept with its hour
    (the earliest on a tie).
    """
    hourly = hourly_device_energy(readings).where(F.col("avg_wattage").isNotNull())
    best = F.max(F.struct(F.col("avg_wattage"), F.lit(0) - cal.epoch_micros("hour_start"), F.col("hour_start")))
    per_month = hourly.groupBy("device_id", F.trunc(F.to_date("hour_start"), "month").alias("month")).agg(
        best.alias("_b"), F.count(F.lit(1)).cast("long").alias("hours_with_readings")
    )
    return per_month.select(
        "device_id",
        "month",
        F.col("_b.avg_wattage").alias("peak_demand_w"),
        F.col("_b.hour_start").alias("peak_hour_start"),
        "hours_with_readings",
    )

# The same results stated in plain SQL (DuckDB dialect) over the tables
# meter_readings and devices, used by the test suite as an independent check.

PEAK_BY_HOUR_SQL = f"""
SELECT {HOUR} AS hour,
       {sql_ratio(f"SUM({W})", "COUNT(wattage)", 1)} AS avg_wattage_w,
       {sql_round_double("MAX(wattage)", 1)} AS peak_wattage_w,
       {sql_ratio(f"SUM({KWH}) * 1000", "COUNT(wattage)", 4)} AS avg_kwh,
       COUNT(*) AS reading_count
FROM meter_readings WHERE {CLEAN}
GROUP BY 1 ORDER BY 1
"""

LOAD_CURVE_SQL = f"""
SELECT {HOUR} AS hour_of_day, {DAY_TYPE} AS day_type,
       {sql_mean(f"SUM({W})", "COUNT(wattage)")} AS avg_wattage
FROM meter_readings WHERE {CLEAN}
GROUP BY 1, 2 ORDER BY 1, 2
"""

DEVICE_LOAD_PROFILE_SQL = f"""
SELECT device_id, {HOUR} AS hour_of_day, {DAY_TYPE} AS day_type,
       {sql_mean(f"SUM({W})", "COUNT(wattage)")} AS avg_wattage,
       COUNT(*) AS reading_count
FROM meter_readings WHERE {CLEAN}
GROUP BY 1, 2, 3
"""

DEVICE_PEAK_HOUR_SQL = f"""
WITH hourly AS (
  SELECT device_id, {HOUR} AS hour, {sql_mean(f"SUM({W})", "COUNT(wattage)")} AS m
  FROM meter_readings WHERE {CLEAN} GROUP BY 1, 2
), ranked AS (
  SELECT device_id, hour, m,
         ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY m DESC, hour ASC) AS rn
  FROM hourly WHERE m IS NOT NULL
), whole AS (
  SELECT device_id, {sql_mean(f"SUM({W})", "COUNT(wattage)")} AS d
  FROM meter_readings WHERE {CLEAN} GROUP BY 1
)
SELECT r.device_id, r.hour AS peak_hour, r.m AS peak_avg_wattage, w.d AS day_avg_wattage
FROM ranked r JOIN whole w USING (device_id) WHERE r.rn = 1
"""

WEEKEND_UPLIFT_BY_DEVICE_SQL = f"""
WITH m AS (
  SELECT device_id,
    {sql_mean(f"SUM(CASE WHEN isodow(timestamp) < 6 THEN {W} END)",
          "COUNT(CASE WHEN isodow(timestamp) < 6 THEN wattage END)")} AS weekday_avg_wattage,
    {sql_mean(f"SUM(CASE WHEN isodow(timestamp) >= 6 THEN {W} END)",
          "COUNT(CASE WHEN isodow(timestamp) >= 6 THEN wattage END)")} AS weekend_avg_wattage
  FROM meter_readings WHERE {CLEAN} GROUP BY 1
)
SELECT device_id, weekday_avg_wattage, weekend_avg_wattage,
       CASE WHEN weekday_avg_wattage <> 0 THEN weekend_avg_wattage / weekday_avg_wattage END AS uplift_ratio
FROM m WHERE weekday_avg_wattage IS NOT NULL AND weekend_avg_wattage IS NOT NULL
"""

DAILY_ENERGY_SQL = f"""
SELECT {DATE} AS date, device_id, CAST(SUM({KWH}) AS DOUBLE) AS daily_kwh
FROM meter_readings WHERE {CLEAN}
GROUP BY 1, 2 ORDER BY 1, 2
"""

CUMULATIVE_ENERGY_SQL = f"""
WITH d AS (
  SELECT {DATE} AS date, device_id, SUM({KWH}) AS k
  FROM meter_readings WHERE {CLEAN} GROUP BY 1, 2
)
SELECT date, device_id, CAST(k AS DOUBLE) AS daily_kwh,
       CAST(SUM(COALESCE(k, 0)) OVER (PARTITION BY device_id ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cum_kwh
FROM d
"""

WEEKLY_ENERGY_BY_DEVICE_SQL = f"""
SELECT device_id, {ISO_YEAR} AS iso_year, {ISO_WEEK} AS iso_week,
       COUNT(*) AS reading_count, CAST(SUM({KWH}) AS DOUBLE) AS weekly_kwh
FROM meter_readings WHERE {CLEAN}
GROUP BY 1, 2, 3
"""

MONTHLY_ENERGY_BY_DEVICE_SQL = f"""
SELECT device_id, {MONTH} AS month,
       COUNT(*) AS reading_count, CAST(SUM({KWH}) AS DOUBLE) AS monthly_kwh
FROM meter_readings WHERE {CLEAN}
GROUP BY 1, 2
"""

HOURLY_DEVICE_ENERGY_SQL = f"""
SELECT device_id, date_trunc('hour', timestamp) AS hour_start, COUNT(*) AS reading_count,
       {sql_mean(f"SUM({W})", "COUNT(wattage)")} AS avg_wattage,
       {sql_mean(f"SUM({W})", "COUNT(wattage)")} / 1000.0 AS energy_kwh
FROM meter_readings WHERE {CLEAN}
GROUP BY 1, 2
"""

TOP_CONSUMERS_SQL = f"""
WITH t AS (
  SELECT device_id, SUM({KWH}) AS k FROM meter_readings WHERE {CLEAN} GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY k DESC, device_id) AS INTEGER) AS rank,
       device_id, CAST(k AS DOUBLE) AS total_kwh
FROM t WHERE k IS NOT NULL
ORDER BY k DESC, device_id LIMIT 10
"""

PEAK_BY_HOUR_BY_PROPERTY_TYPE_SQL = f"""
SELECT p.property_type, {HOUR} AS hour,
       {sql_ratio(f"SUM({W})", "COUNT(wattage)", 1)} AS avg_wattage_w,
       {sql_round_double("MAX(wattage)", 1)} AS peak_wattage_w,
       COUNT(*) AS reading_count
FROM meter_readings r JOIN {PAIRS} p USING (device_id)
WHERE {CLEAN}
GROUP BY 1, 2
"""

LOAD_CURVE_BY_PROPERTY_TYPE_SQL = f"""
SELECT p.property_type, {HOUR} AS hour_of_day, {DAY_TYPE} AS day_type,
       {sql_mean(f"SUM({W})", "COUNT(wattage)")} AS avg_wattage
FROM meter_readings r JOIN {PAIRS} p USING (device_id)
WHERE {CLEAN}
GROUP BY 1, 2, 3
"""

PEAK_DEMAND_BY_DEVICE_SQL = f"""
WITH h AS (
  SELECT device_id, date_trunc('hour', timestamp) AS hour_start,
         {sql_mean(f"SUM({W})", "COUNT(wattage)")} AS w
  FROM meter_readings WHERE {CLEAN} GROUP BY 1, 2
), r AS (
  SELECT *, CAST(date_trunc('month', hour_start) AS DATE) AS month,
         ROW_NUMBER() OVER (PARTITION BY device_id, date_trunc('month', hour_start) ORDER BY w DESC, hour_start) AS rn,
         COUNT(*) OVER (PARTITION BY device_id, date_trunc('month', hour_start)) AS n
  FROM h WHERE w IS NOT NULL
)
SELECT device_id, month, w AS peak_demand_w, hour_start AS peak_hour_start, n AS hours_with_readings
FROM r WHERE rn = 1
"""
