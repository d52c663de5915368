"""Data-quality checks on readings, the register and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.functions import calendar as cal
from gridmeter.functions.numeric import mean_double, exact
from gridmeter.operators.enrich import expected_current
from gridmeter.functions.sqltext import DATE

CONSTRAINT_RULES = [
    "null_timestamp",
    "null_device_id",
    "null_voltage",
    "null_current",
    "null_wattage",
    "null_is_anomaly",
    "flag_not_0_1",
    "repeated_rows",
]


def reading_constraint_check(readings: DataFrame) -> DataFrame:
    """Violation count of each not-null and flag rule, and repeated rows.

    Rows are first grouped by their full value (nulls equal), so one
    aggregation gives both the per-rule counts, weighted by how often each
    distinct row occurs, and the number of distinct rows.
    """
    cols = schemas.READING_COLUMNS
    distinct = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    flag = F.col("is_anomaly")
    totals = distinct.agg(
        *[weighted(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
        weighted(flag.isNotNull() & ~flag.isin(0, 1)).alias("flag_not_0_1"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"),
    )
    stacked = ", ".join(f"'{r}', cast(`{r}` as bigint)" for r in CONSTRAINT_RULES)
    return totals.selectExpr(f"stack({len(CONSTRAINT_RULES)}, {stacked}) as (rule, violations)")


def constraint_check(df: DataFrame, not_null: list[str], unique: list[str] | None = None) -> DataFrame:
    """Violation count per rule: ``null_<column>`` for each not-null column and,
    with ``unique`` key columns, ``repeated_key`` (rows beyond the first per key).

    Every rule is listed, 0 included, so a load can refuse on any non-zero.
    """
    rules = [f"null_{c}" for c in not_null]
    if unique:
        # Group by the key first; the null counts and row counts then add up,
        # and the number of groups is the number of distinct keys.
        per_key = df.groupBy(*unique).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null],
        )
        totals = per_key.agg(
            *[F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("long").alias(f"null_{c}") for c in not_null],
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_key"),
        )
        rules.append("repeated_key")
    else:
        totals = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in not_null])
    stacked = ", ".join(f"'{r}', cast(`{r}` as bigint)" for r in rules)
    return totals.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, violations)")


def device_register_check(devices: DataFrame) -> DataFrame:
    """Device ids that occur in more than one register row.

    ``distinct_rows`` counts distinct full rows (nulls equal) and
    ``property_types`` lists the distinct non-null types in byte order.
    """
    cols = schemas.DEVICES.fieldNames()
    distinct = devices.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct.groupBy("device_id").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.sort_array(F.collect_set("property_type")).alias("property_types"),
    )
    return per_id.where(F.col("row_count") >= 2)


def duplicate_reading_keys(readings: DataFrame) -> DataFrame:
    """(device_id, timestamp) pairs with more than one row.

    The rows are hash-partitioned once on the key; grouping by the full
    row and then by the key both reuse that partitioning, so the check
    costs a single shuffle.
    """
    cols = schemas.READING_COLUMNS
    keyed = readings.repartition("device_id", "timestamp")
    distinct = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy("device_id", "timestamp").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.min("wattage").alias("min_wattage"),
        F.max("wattage").alias("max_wattage"),
    )
    return per_key.where(F.col("row_count") >= 2)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One copy of each distinct full reading row (nulls equal)."""
    return readings.select(*schemas.READING_COLUMNS).distinct()


def orphan_device_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings of meters missing from the register, summarised per meter.

    Readings are aggregated per meter before the anti join, so the join
    sees one row per meter.
    """
    per_device = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("is_anomaly") == 0).cast("long").alias("clean_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    registered = devices.select("device_id").distinct()
    return per_device.join(registered, "device_id", "left_anti")


def devices_without_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered meters with no reading at all."""
    per_id = devices.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("long").alias("register_rows"),
        F.min("property_type").alias("property_type"),
    )
    reporting = readings.select("device_id").distinct()
    return per_id.join(reporting, "device_id", "left_anti")


def voltage_quality_by_device(readings: DataFrame) -> DataFrame:
    """Supply voltage count, range, mean and sample standard deviation per meter."""
    agg = readings.groupBy("device_id").agg(
        F.count("voltage").alias("voltage_rows"),
        F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"),
        F.sum(exact("voltage")).alias("_s"),
        F.stddev_samp("voltage").alias("stddev_voltage"),
    )
    return agg.select(
        "device_id",
        F.col("voltage_rows").cast("long"),
        "min_voltage",
        "max_voltage",
        mean_double(F.col("_s"), F.col("voltage_rows")).alias("mean_voltage"),
        F.when(F.col("voltage_rows") >= 2, F.col("stddev_voltage")).alias("stddev_voltage"),
    )


def current_consistency_check(readings: DataFrame) -> DataFrame:
    """Per meter, checked rows whose current differs from round(wattage / voltage, 4)."""
    checked = readings.where(
        F.col("voltage").isNotNull()
        & F.col("current").isNotNull()
        & F.col("wattage").isNotNull()
        & (F.col("voltage") != 0)
    )
    expected = expected_current()
    return checked.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("long").alias("checked_rows"),
        F.count_if(~F.col("current").eqNullSafe(expected)).cast("long").alias("mismatches"),
        F.count_if((F.col("current") == 0) & (F.col("wattage") != 0)).cast("long").alias("zero_current_rows"),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Stretches of missing clock hours between two reported hours of a meter.

    The window runs over distinct hour slots, at most 24 per meter-day, so
    a meter that reports many times an hour does not enlarge its group.
    """
    slots = readings.select("device_id", cal.hour_start("timestamp").alias("slot")).distinct()
    w = Window.partitionBy("device_id").orderBy("slot")
    paired = slots.select(
        "device_id", F.lag("slot").over(w).alias("gap_after"), F.col("slot").alias("gap_before")
    )
    hours = F.call_function(
        "div",
        cal.epoch_micros("gap_before") - cal.epoch_micros("gap_after"),
        F.lit(3_600_000_000),
    )
    return paired.where(F.col("gap_after").isNotNull()).select(
        "device_id", "gap_after", "gap_before", (hours - 1).cast("long").alias("missing_hours")
    ).where(F.col("missing_hours") >= 1)


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Per meter and day: rows, clock hours reported and missing, flags and null wattage.

    The hours of a day are the bits of one number, so tasks hold one row for
    each meter-day and not for each meter-hour.
    """
    # Readings without a time share one hour.
    hour_bit = F.call_function("shiftleft", F.lit(1), F.coalesce(cal.hour_of_day("timestamp"), F.lit(24)))
    daily = readings.groupBy("device_id", cal.calendar_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.bit_count(F.bit_or(hour_bit)).cast("int").alias("hours_reported"),
        F.count_if(F.col("is_anomaly") == 1).cast("long").alias("anomaly_rows"),
        F.count_if(F.col("wattage").isNull()).cast("long").alias("null_wattage_rows"),
    )
    return daily.select(
        "device_id",
        "date",
        "row_count",
        "hours_reported",
        (F.lit(24) - F.col("hours_reported")).cast("int").alias("missing_hours"),
        "anomaly_rows",
        "null_wattage_rows",
    )


# The same results stated in plain SQL (DuckDB dialect), used by the test suite.

_ROW = "timestamp, device_id, voltage, current, wattage, is_anomaly"

READING_CONSTRAINT_CHECK_SQL = f"""
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
         COUNT(*) FILTER (WHERE device_id IS NULL) AS null_device_id,
         COUNT(*) FILTER (WHERE voltage IS NULL) AS null_voltage,
         COUNT(*) FILTER (WHERE current IS NULL) AS null_current,
         COUNT(*) FILTER (WHERE wattage IS NULL) AS null_wattage,
         COUNT(*) FILTER (WHERE is_anomaly IS NULL) AS null_is_anomaly,
         COUNT(*) FILTER (WHERE is_anomaly IS NOT NULL AND is_anomaly NOT IN (0, 1)) AS flag_not_0_1,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_ROW} FROM meter_readings)) AS repeated_rows
  FROM meter_readings
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (null_timestamp, null_device_id, null_voltage, null_current,
         null_wattage, null_is_anomaly, flag_not_0_1, repeated_rows))
"""

DEVICE_REGISTER_CHECK_SQL = """
WITH d AS (SELECT DISTINCT device_id, location, property_type, occupants FROM devices),
n AS (SELECT device_id, COUNT(*) AS row_count FROM devices GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT n.device_id, n.row_count, COUNT(*) AS distinct_rows,
       COALESCE(list_sort(list(DISTINCT d.property_type) FILTER (WHERE d.property_type IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS property_types
FROM n JOIN d USING (device_id)
GROUP BY 1, 2
"""

DUPLICATE_READING_KEYS_SQL = f"""
WITH k AS (
  SELECT device_id, timestamp, COUNT(*) AS row_count, MIN(wattage) AS min_wattage,
         MAX(wattage) AS max_wattage
  FROM meter_readings GROUP BY 1, 2 HAVING COUNT(*) >= 2
), d AS (
  SELECT device_id, timestamp, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT {_ROW} FROM meter_readings) GROUP BY 1, 2
)
SELECT k.device_id, k.timestamp, k.row_count, d.distinct_rows, k.min_wattage, k.max_wattage
FROM k JOIN d USING (device_id, timestamp)
"""

DISTINCT_READINGS_SQL = f"SELECT DISTINCT {_ROW} FROM meter_readings"

ORPHAN_DEVICE_READINGS_SQL = """
SELECT device_id, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE is_anomaly = 0) AS clean_rows,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM meter_readings
WHERE device_id NOT IN (SELECT device_id FROM devices)
GROUP BY 1
"""

DEVICES_WITHOUT_READINGS_SQL = """
SELECT device_id, COUNT(*) AS register_rows, MIN(property_type) AS property_type
FROM devices
WHERE device_id NOT IN (SELECT DISTINCT device_id FROM meter_readings)
GROUP BY 1
"""

VOLTAGE_QUALITY_BY_DEVICE_SQL = """
SELECT device_id, COUNT(voltage) AS voltage_rows, MIN(voltage) AS min_voltage,
       MAX(voltage) AS max_voltage,
       CASE WHEN COUNT(voltage) > 0
            THEN CAST(SUM(TRY_CAST(voltage AS DECIMAL(24,6))) AS DOUBLE) / COUNT(voltage) END AS mean_voltage,
       stddev_samp(voltage) AS stddev_voltage
FROM meter_readings GROUP BY 1
"""


def _quotient_sql(num: str, den: str, digits: int) -> str:
    n = f"CAST(TRY_CAST({num} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)"
    d = f"CAST(TRY_CAST({den} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)"
    p = 10**digits
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(SIGN({n}) * SIGN({d}) * "
        f"((2 * ABS({n}) * {p} + ABS({d})) // (2 * ABS({d}))) AS DOUBLE) / {p}.0 END)"
    )


EXPECTED_CURRENT_SQL = _quotient_sql("wattage", "voltage", 4)

CURRENT_CONSISTENCY_CHECK_SQL = f"""
SELECT device_id, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE current IS DISTINCT FROM {EXPECTED_CURRENT_SQL}) AS mismatches,
       COUNT(*) FILTER (WHERE current = 0 AND wattage <> 0) AS zero_current_rows
FROM meter_readings
WHERE voltage IS NOT NULL AND current IS NOT NULL AND wattage IS NOT NULL AND voltage <> 0
GROUP BY 1
"""

READING_GAPS_SQL = """
WITH s AS (SELECT DISTINCT device_id, date_trunc('hour', timestamp) AS slot FROM meter_readings),
p AS (
  SELECT device_id, LAG(slot) OVER (PARTITION BY device_id ORDER BY slot) AS gap_after, slot AS gap_before
  FROM s
)
SELECT device_id, gap_after, gap_before,
       CAST((epoch_us(gap_before) - epoch_us(gap_after)) // 3600000000 - 1 AS BIGINT) AS missing_hours
FROM p
WHERE gap_after IS NOT NULL AND (epoch_us(gap_before) - epoch_us(gap_after)) // 3600000000 > 1
"""

DAILY_COMPLETENESS_SQL = f"""
SELECT device_id, {DATE} AS date, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT hour(timestamp)) AS INTEGER) AS hours_reported,
       CAST(24 - COUNT(DISTINCT hour(timestamp)) AS INTEGER) AS missing_hours,
       COUNT(*) FILTER (WHERE is_anomaly = 1) AS anomaly_rows,
       COUNT(*) FILTER (WHERE wattage IS NULL) AS null_wattage_rows
FROM meter_readings GROUP BY 1, 2
"""
