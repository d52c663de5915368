"""Joins between readings and the meter register."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmeter import schemas
from gridmeter.operators.spread import spread_join


def property_pairs(devices: DataFrame) -> DataFrame:
    """Distinct (device_id, property_type) pairs of the register.

    A meter registered twice with different property types yields two pairs
    and so counts under both types.
    """
    return devices.select("device_id", "property_type").distinct()


def device_join(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Inner join on device_id with the register's distinct pairs.

    Readings of unregistered meters drop.  ``df`` should already be
    aggregated per device where possible, so the join moves few rows.
    """
    return df.join(property_pairs(devices), "device_id", "inner")


def readings_with_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Each reading with the property data of every distinct register row of its meter."""
    register = devices.select(*schemas.DEVICES.fieldNames()).distinct()
    return spread_join(readings, register, ["device_id"]).select(
        *schemas.READING_COLUMNS, "location", "property_type", "occupants"
    )


# The same result stated in plain SQL (DuckDB dialect), used by the test suite.
READINGS_WITH_DEVICES_SQL = """
SELECT r.timestamp, r.device_id, r.voltage, r.current, r.wattage, r.is_anomaly,
       d.location, d.property_type, d.occupants
FROM meter_readings r
JOIN (SELECT DISTINCT device_id, location, property_type, occupants FROM devices) d USING (device_id)
"""
