"""Simulated readings keep to their stated sizes, shapes and shares."""

import datetime as dt
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gridmeter.operators.simulate import daily_shape, simulated_readings
from gridmeter.plans import loads

DEVICES = "device_id string, location string, property_type string, occupants int"


@pytest.fixture(scope="module")
def devices(spark):
    return spark.createDataFrame([(f"M{i}", None, None, None) for i in range(20)] + [("M0", "again", "flat", 1)], DEVICES)


def test_one_row_for_each_meter_and_hour(spark, devices):
    found = simulated_readings(devices, dt.date(2024, 3, 30), dt.date(2024, 4, 2))
    assert found.count() == found.select("device_id", "timestamp").distinct().count() == 20 * 72
    assert found.agg(F.min("timestamp"), F.max("timestamp")).first() == (dt.datetime(2024, 3, 30), dt.datetime(2024, 4, 1, 23))


def test_a_seed_gives_the_same_rows(spark, devices):
    def rows(df, seed):
        return sorted(tuple(r) for r in simulated_readings(df, dt.date(2024, 1, 1), dt.date(2024, 1, 3), seed).collect())

    assert rows(devices, 1) == rows(devices.repartition(7), 1) != rows(devices, 2)


def test_loads_follow_the_daily_shape(spark, devices):
    found = simulated_readings(devices).cache()
    share = found.agg(F.avg("is_anomaly")).first()[0]
    assert share == pytest.approx(0.015, abs=0.005)
    hour = F.hour("timestamp")
    weekdays = found.where("is_anomaly = 0").where(F.weekday("timestamp") < 5)
    means = weekdays.groupBy("device_id", hour.alias("h")).agg((F.avg("wattage") / 500 / F.first(daily_shape(hour))).alias("size"))
    for r in means.groupBy("device_id").agg(F.min("size").alias("low"), F.avg("size").alias("mean"), F.max("size").alias("high")).collect():
        assert 0.69 < r["mean"] < 1.57
        assert r["low"] > 0.94 * r["mean"] and r["high"] < 1.06 * r["mean"]
    volts = found.agg(F.avg("voltage"), F.stddev("voltage")).first()
    assert volts[0] == pytest.approx(230, abs=0.1) and volts[1] == pytest.approx(2.5, abs=0.1)
    assert found.where("abs(current - wattage / voltage) > 0.0002").count() == 0
    found.unpersist()


def test_only_keys_are_sorted(devices):
    drawn, _, moved = simulated_readings(devices)._jdf.queryExecution().executedPlan().toString().partition("rangepartitioning")
    assert "xxhash64" in drawn and moved and "xxhash64" not in moved


def test_files_are_in_order(spark, devices, scratch):
    devices.write.parquet(f"{scratch}/devices.parquet")
    files = sorted(loads.simulated_readings_job(spark, scratch).inputFiles())
    keys = [tuple(line.split(",")[:2]) for f in files for line in open(urlparse(f).path).read().splitlines()[1:]]
    assert len(files) > 1 and len(keys) == 20 * 182 * 24 and keys == sorted(keys)


def test_written_and_read_back(spark, data_root):
    found = loads.simulated_readings_job(spark, f"{data_root}/odd")
    meters = spark.read.parquet(f"{data_root}/odd/devices.parquet").select("device_id").distinct().count()
    assert found.count() == meters * 182 * 24
