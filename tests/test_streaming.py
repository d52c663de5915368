"""Streaming jobs on small landed files: restarts, late lines and the watermark."""

import datetime as dt
import os
import time

import pytest

from gridmeter import schemas
from gridmeter.streaming import jobs

LANDED = dt.datetime(2024, 1, 11, 6, 0)


def land(spark, landing, name, rows):
    """Write one landed export file (rows: timestamp text, device, wattage, flag)."""
    data = [
        (name, i + 1, LANDED, ts, dev, "240.0", "1.0", w, flag) for i, (ts, dev, w, flag) in enumerate(rows)
    ]
    spark.createDataFrame(data, schemas.READING_LINES).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}/{name}"
    )
    time.sleep(1.1)


def run(query):
    jobs.run_to_end(query)


def test_alerts_revised_by_late_lines(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"

    def step():
        run(jobs.high_load_alerts(jobs.landed_lines_stream(spark, f"{landing}/*/*.parquet"), out, ck))
        return sorted(tuple(r) for r in jobs.read_alerts(spark, out).collect())

    land(spark, landing, "f1", [("2024-01-10 10:00:00", "M1", "900", "0"), ("2024-01-10 11:00:00", "M1", "900", "0"),
                                ("2024-01-10 12:00:00", "M1", "950", "0")])
    assert step() == [("M1", dt.datetime(2024, 1, 10, 10), dt.datetime(2024, 1, 10, 12), 3, 950.0)]
    land(spark, landing, "f2", [("2024-01-10 11:30:00", "M1", "100", "0")])
    assert step() == []
    land(spark, landing, "f3", [("2024-01-10 13:00:00", "M1", "900", "0"), ("2024-01-10 14:00:00", "M1", "990", "0"),
                                ("2024-01-10 15:00:00", "M2", "5000", "1")])
    assert step() == [("M1", dt.datetime(2024, 1, 10, 12), dt.datetime(2024, 1, 10, 14), 3, 990.0)]


def test_totals_survive_restart_without_double_counting(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"

    def step():
        run(jobs.device_totals(jobs.landed_lines_stream(spark, f"{landing}/*/*.parquet"), out, ck))
        return {r["device_id"]: (r["valid_lines"], r["clean_lines"], r["clean_kwh"]) for r in jobs.read_totals(spark, out).collect()}

    land(spark, landing, "f1", [("2024-01-10 10:00:00", "M1", "1000", "0"), ("2024-01-10 11:00:00", "M1", "500", "1"),
                                ("bad", "M1", "500", "0")])
    assert step() == {"M1": (2, 1, 1.0)}
    assert step() == {"M1": (2, 1, 1.0)}
    land(spark, landing, "f2", [("2024-01-10 12:00:00", "M1", "250", "0"), ("2024-01-10 12:00:00", "M2", "100", "0")])
    assert step() == {"M1": (3, 2, 1.25), "M2": (1, 1, 0.1)}


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_watermark_drops_lines_older_than_48_hours(spark, scratch, files_per_batch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"

    def step():
        run(jobs.daily_energy_watermarked(jobs.landed_lines_stream(spark, f"{landing}/*/*.parquet", files_per_batch), out, ck))
        return {(r["device_id"], r["date"].isoformat()): (r["line_count"], r["daily_kwh"]) for r in jobs.read_daily_energy(spark, out).collect()}

    land(spark, landing, "f1", [("2024-01-10 00:00:00", "M1", "1000", "0")])
    land(spark, landing, "f2", [("2024-01-07 23:59:59.999999", "M1", "1000", "0"), ("2024-01-08 00:00:00", "M1", "2000", "0")])
    # The flagged line moves the watermark on, though only for later files.
    land(spark, landing, "f3", [("2024-01-10 05:00:00", "M1", "1000", "1"), ("2024-01-08 01:00:00", "M1", "500", "0")])
    first = {("M1", "2024-01-10"): (1, 1.0), ("M1", "2024-01-08"): (2, 2.5)}
    assert step() == first
    land(spark, landing, "f4", [("2024-01-08 04:59:59", "M1", "1000", "0"), ("2024-01-08 05:00:00", "M1", "250", "0"), ("2024-01-10 07:00:00", "M2", "0", "0")])
    second = {("M1", "2024-01-10"): (1, 1.0), ("M1", "2024-01-08"): (3, 2.75), ("M2", "2024-01-10"): (1, 0.0)}
    assert step() == second
    # A stop before Spark noted the last batch as done runs that batch again.
    last = max(int(name) for name in os.listdir(f"{ck}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{ck}/commits/{name}")
    assert step() == second


def test_hourly_load_and_weekly_rate_equal_batch(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, "f1", [("2024-01-10 10:05:00", "M1", "1000", "0"), ("2024-01-10 10:50:00", "M1", "3000", "1")])
    land(spark, landing, "f2", [("2024-01-10 10:30:00", "M1", "500", "0"), ("2024-01-01 10:30:00", "M1", "500", "0")])
    run(jobs.hourly_load(jobs.landed_lines_stream(spark, f"{landing}/*/*.parquet", 1), f"{scratch}/h", f"{scratch}/hc"))
    hourly = {(r["window_start"]): (r["line_count"], r["clean_lines"], r["avg_wattage"], r["anomaly_count"])
              for r in jobs.read_hourly_load(spark, f"{scratch}/h").collect()}
    assert len(hourly) == 2
    assert hourly[dt.datetime(2024, 1, 10, 10)] == (3, 2, 750.0, 1)
    run(jobs.anomaly_by_week(jobs.landed_lines_stream(spark, f"{landing}/*/*.parquet"), f"{scratch}/w", f"{scratch}/wc"))
    weekly = sorted(tuple(r) for r in jobs.read_updates(spark, f"{scratch}/w", ["iso_year", "iso_week"]).collect())
    assert weekly == [(2024, 1, 1, 0, 0.0), (2024, 2, 3, 1, 33.33)]


def test_ingest_appends_each_line_once(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    land(spark, landing, "f1", [("2024-01-10 10:00:00", "M1", "1000", "0"), ("x", "M1", "1", "0")])
    for q in jobs.ingest(jobs.landed_lines_stream(spark, f"{landing}/*/*.parquet"), out, ck):
        run(q)
    land(spark, landing, "f2", [("2024-01-10 11:00:00", "M1", "NaN", "0")])
    for q in jobs.ingest(jobs.landed_lines_stream(spark, f"{landing}/*/*.parquet"), out, ck):
        run(q)
    assert spark.read.parquet(f"{out}/readings").count() == 1
    assert sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["bad_timestamp", "bad_wattage"]
