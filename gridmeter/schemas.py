"""Table schemas and the default constants of the reports."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

READING_COLUMNS = ["timestamp", "device_id", "voltage", "current", "wattage", "is_anomaly"]

READINGS = StructType(
    [
        StructField("timestamp", TimestampNTZType()),
        StructField("device_id", StringType()),
        StructField("voltage", DoubleType()),
        StructField("current", DoubleType()),
        StructField("wattage", DoubleType()),
        StructField("is_anomaly", IntegerType()),
    ]
)

CALENDAR_COLUMNS = ["hour_of_day", "day_of_week", "iso_week", "kwh"]

ENRICHED_READINGS = StructType(
    READINGS.fields
    + [
        StructField("hour_of_day", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("iso_week", IntegerType()),
        StructField("kwh", DoubleType()),
    ]
)

TARIFFS = StructType(
    [
        StructField("tier_name", StringType()),
        StructField("start_hour", IntegerType()),
        StructField("end_hour", IntegerType()),
        StructField("rate_pence_per_kwh", DoubleType()),
    ]
)

DEVICES = StructType(
    [
        StructField("device_id", StringType()),
        StructField("location", StringType()),
        StructField("property_type", StringType()),
        StructField("occupants", IntegerType()),
    ]
)

LINE_TEXT_COLUMNS = ["timestamp", "device_id", "voltage", "current", "wattage", "is_anomaly"]

READING_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampNTZType()),
    ]
    + [StructField(c, StringType()) for c in LINE_TEXT_COLUMNS]
)

# Sustained-load defaults: a reading is high above 800 W, and a run needs at
# least 3 readings; the headline report lists the 20 longest runs.
THRESHOLD_WATTS = 800
MIN_RUN_READINGS = 3
TOP_RUNS = 20
