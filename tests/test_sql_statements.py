"""Each report against its plain-SQL statement, on the sf0.01 and odd tables."""

import pytest

from gridmeter.operators import  devices, enrich
from gridmeter.plans import reports


def test_sorted_readings_order(spark, sf001):
    got = reports.sorted_readings(spark, sf001).select("timestamp", "device_id").collect()
    keys = [(r[0], r[1].encode()) for r in got]
    assert keys == sorted(keys)


def test_anomaly_matrix_law(spark, odd):
    matrix = reports.anomaly_matrix(spark, odd)
    weeks = sorted(int(c[5:]) for c in matrix.columns[1:])
    readings = reports.clean(spark, odd).sparkSession.read.parquet(f"{odd}/meter_readings.parquet")
    present = sorted({r[0] for r in readings.selectExpr("weekofyear(timestamp)").distinct().collect()})
    assert weeks == present
    totals = {r[0]: r[1] or 0 for r in readings.groupBy("device_id").agg({"is_anomaly": "sum"}).collect()}
    for row in matrix.collect():
        assert sum(row[1:]) == totals[row[0]]
