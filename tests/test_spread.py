"""Joins on a meter that holds a large share of the readings."""

import pytest
from pyspark.sql import functions as F

from gridmeter.operators import spread
from gridmeter.operators.devices import readings_with_devices
from gridmeter.sources import tables


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    """Joins as for a register too large to broadcast, without Spark mending the plan as it runs."""
    monkeypatch.setattr(spread, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(spread, "SHARES", 50)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_no_task_gets_all_readings_of_one_meter(spark, sf001, no_broadcast):
    readings, register = tables.readings(spark, sf001), tables.devices(spark, sf001)
    busiest = readings.groupBy("device_id").count().orderBy(F.desc("count")).first()
    # The register may lack that meter.
    register = register.where(F.col("device_id") != busiest["device_id"]).union(
        spark.createDataFrame([(busiest["device_id"], "Main switch room", "Small Business", 0)], register.schema)
    )
    joined = readings_with_devices(readings, register)
    assert joined.where(F.col("device_id") == busiest["device_id"]).count() == busiest["count"]
    by_task = joined.where(F.col("device_id") == busiest["device_id"]).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in by_task) < busiest["count"] / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_a_plain_join(spark, no_broadcast, how):
    left = spark.createDataFrame([("hot", i % 7) for i in range(500)] + [(f"k{i}", i) for i in range(60)] + [(None, 1)] * 20, "k string, v int")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), (None, "e"), ("else", "f")], "k string, w string")
    got, plain = spread.spread_join(left, right, ["k"], how), left.join(right, "k", how)
    assert got.columns == plain.columns
    assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()


def test_small_side_is_broadcast(spark):
    assert spread.is_small(spark.range(10).selectExpr("cast(id AS string) AS k"))
    assert not spread.is_small(spark.range(40).selectExpr("repeat('x', 1 << 20) AS k"))
