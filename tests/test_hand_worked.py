"""Bills under two tariffs, complete hours, forecasts and repaired lines against hand-worked results."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.operators import billing, hours
from gridmeter.operators.corrections import bill_corrections
from gridmeter.plans import jobs, loads
from gridmeter.sources import lines, sinks, tables
from tests import fixture_rows as fx


def test_two_tariffs_side_by_side(spark):
    # The other supplier has no band from 17 to 19 and two from 19 on.
    other = fx.tariffs(spark, [("a", 0, 17, 30.0), ("b", 19, 24, 5.0), ("c", 19, 24, 10.0)])
    twice = fx.devices(spark).union(fx.devices(spark))
    got = {r[0]: tuple(r)[1:] for r in billing.tariff_comparison(fx.readings(spark), fx.tariffs(spark), other, twice).collect()}
    # KILN-1: 1.7 kWh by day, 2.6 in the evening (1.0 of it at 17), all clean.
    # LOCK-4: 1.8 late, 1.05 at night, 1.35 by day.
    assert got == {"KILN-1": (4.3, 1.38, 0.75, 0.63), "LOCK-4": (4.2, 0.74, 0.99, -0.26)}
    kinds = billing.tariff_comparison_by_property_type(fx.readings(spark), fx.tariffs(spark), other, twice)
    assert {tuple(r) for r in kinds.collect()} == {("Terraced", 1, 1.38, 0.75), ("Bungalow", 1, 0.74, 0.99)}


def hourly(spark, start, watts):
    first = fx.ts(start)
    return fx.readings(spark, [(str(first + timedelta(hours=h)), "M", 230.0, 1.0, w, 0) for h, w in watts.items()])


def test_missing_hours_get_typical_energy(spark):
    # Friday 22:00 to Sunday 23:00 over a change to summer time, with Saturday 22:00 and 23:00 measured.
    got = hours.gap_filled_hourly_energy(hourly(spark, "2024-03-29 22:00:00", {0: 1000.0, 24: 3000.0, 25: 5000.0, 49: 7000.0})).collect()
    assert len(got) == 50 and len({r["hour_start"] for r in got}) == 50
    by_hour = {r["hour_start"]: (r["energy_kwh"], r["estimated"]) for r in got}
    assert by_hour[fx.ts("2024-03-30 22:00:00")] == (3.0, 0)
    assert by_hour[fx.ts("2024-03-31 22:00:00")] == (3.0, 1)  # the other weekend day at that hour
    assert by_hour[fx.ts("2024-03-29 23:00:00")] == (6.0, 1)  # that hour on any day
    assert by_hour[fx.ts("2024-03-31 01:00:00")] == (4.0, 1)  # all hours
    assert hours.gap_filled_hourly_energy(fx.readings(spark).limit(0)).count() == 0


def test_forecast_learns_from_earlier_days_only(spark, scratch):
    watts = {h: 100.0 * (1 + h % 24) for h in range(24 * 21)}
    changed = {h: w * (9 if h >= 24 * 14 else 1) for h, w in watts.items()}
    for n, rows in enumerate((watts, changed)):
        got = hours.hourly_energy_forecast(hourly(spark, "2024-01-01 00:00:00", rows), f"{scratch}/{n}").collect()
        assert len(got) == 24 * 7
        assert all(r["forecast_kwh"] == pytest.approx(0.1 * (1 + r["hour_start"].hour)) for r in got)
    assert hours.hourly_energy_forecast(fx.readings(spark).limit(0), f"{scratch}/none").count() == 0


def test_forecast_is_close_on_real_meters(spark, sf001, scratch):
    found = hours.hourly_energy_forecast(tables.readings(spark, sf001), f"{scratch}/model")
    missed, total = found.agg(F.sum(F.abs(F.col("forecast_kwh") - F.col("energy_kwh"))), F.sum(F.abs("energy_kwh"))).first()
    assert missed <= 0.2 * total


def test_resent_lines_repair_each_other(spark):
    # Made up: the first file has a damaged wattage, its copy a damaged voltage and another meter id.
    first, second = datetime(2024, 1, 2), datetime(2024, 1, 3)
    rows = [
        ("a.csv", 1, first, "2024-01-01 00:00:00", "M1", "230", "1", "-", "0"),
        ("a_resend.csv", 1, second, "2024-01-01 00:00:00", "M2", "?", "1.0", "500", "0"),
        ("b_resend.csv", 1, second, None, "M1", "230", "1", "5", "0"),
    ]
    got = {r[0]: tuple(r)[1:] for r in lines.resent_line_repair(spark.createDataFrame(rows, schemas.READING_LINES)).collect()}
    assert got["a.csv"] == (1, fx.ts("2024-01-01 00:00:00"), "M2", 230.0, 1.0, 500.0, 0, 2, 1)
    assert got["b.csv"] == (1, None, "M1", 230.0, 1.0, 5.0, 0, 1, 0)


def test_published_reports_stay_behind(spark, scratch):
    inputs = fx.readings(spark), fx.tariffs(spark), fx.devices(spark)
    results = {**jobs.analytics_reports(*inputs), **jobs.dashboard_datasets(*inputs)}
    for _ in range(2):
        got = {r[0]: (r[1], r[2]) for r in jobs.publish(spark, results, scratch).collect()}
    assert len(got) == 8
    assert got["device_comparison"] == (2, pytest.approx(8.5))
    assert got["anomaly_matrix"] == (3, 2.0)
    assert spark.read.parquet(f"{scratch}/cost_by_device").count() == 2


def test_queries_leave_the_callers_views_alone(spark, sf001):
    spark.range(3).createOrReplaceTempView("readings")
    found = jobs.sql_report(spark, sf001)
    assert found.columns == ["occupants", "device_count", "total_kwh"] and found.count() > 1
    assert jobs.sql_report(spark, sf001, "SELECT count(*) AS n FROM tariff_rates; ").first()[0] == 5
    assert spark.table("readings").count() == 3
    spark.catalog.dropTempView("readings")


def test_refused_csv_rows_are_kept_apart(spark, scratch):
    # Made up: a reading without a wattage, one that isn't a number, and a meter registered in two ways.
    files = {
        "readings/a.csv": "timestamp,device_id,voltage,current,wattage,is_anomaly\n2024-01-01 00:00:00,M1,230,1,500,0\n2024-01-01 01:00:00,M1,230,1,,0\n",
        "readings/b.csv": "wattage,is_anomaly,device_id,timestamp,current,voltage\n1500,1,M2,2024-01-01 00:00:00,7,230\nNaN,0,M2,2024-01-01 01:00:00,7,230\n",
        "tariffs/t.csv": "tier_name,start_hour,end_hour,rate_pence_per_kwh\nall,0,24,12.5\n",
        "devices/d.csv": 'device_id,location,property_type,occupants\nM1,"",Flat,2\nM1,"",Flat,2\nM2,,Flat,3\nM2,"",Flat,3\nM2,"",Flat,3\n',
    }
    for name, text in files.items():
        path = Path(scratch, "csv", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    for _ in range(2):
        found = jobs.csv_refresh_with_rejects(spark, *[f"{scratch}/csv/{n}" for n in ("readings", "tariffs", "devices")], f"{scratch}/out")
        assert {tuple(r) for r in found.collect()} == {("readings", 2, 2, 2.0), ("tariff_rates", 1, 0, 12.5), ("devices", 1, 3, 2.0)}
    assert loads.loaded_table(spark, f"{scratch}/out", "devices").first()["location"] == ""


def test_csv_refresh_parses_each_reading_once(spark, scratch, monkeypatch):
    parsed, ingest = spark.sparkContext.accumulator(0), tables.csv_ingest

    def counted(*args):
        def count(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch

        return ingest(*args).mapInArrow(count, schemas.READINGS)

    monkeypatch.setattr(tables, "csv_ingest", counted)
    sinks.csv_export(fx.readings(spark), f"{scratch}/readings")
    fx.tariffs(spark).write.csv(f"{scratch}/tariffs", header=True)
    fx.devices(spark).write.csv(f"{scratch}/devices", header=True)
    jobs.csv_refresh_with_rejects(spark, *[f"{scratch}/{n}" for n in ("readings", "tariffs", "devices")], f"{scratch}/out")
    assert parsed.value == fx.readings(spark).count()


def test_csv_refresh_without_any_good_reading(spark, scratch):
    # Made up: the first load has a good reading, the second only one without a wattage.
    head = "timestamp,device_id,voltage,current,wattage,is_anomaly\n"
    fx.tariffs(spark).write.csv(f"{scratch}/tariffs", header=True)
    fx.devices(spark).write.csv(f"{scratch}/devices", header=True)
    for watts, good, bad in (("500", 1, 0), ("", 0, 1)):
        Path(scratch, "r.csv").write_text(f"{head}2024-01-01 00:00:00,M1,230,1,{watts},0\n")
        found = jobs.csv_refresh_with_rejects(spark, f"{scratch}/r.csv", f"{scratch}/tariffs", f"{scratch}/devices", f"{scratch}/out")
        assert found.where("table_name = 'readings'").first()[:3] == ("readings", good, bad)
        assert loads.loaded_table(spark, f"{scratch}/out", "readings").count() == good


def test_bills_corrected_for_late_and_resent_lines(spark):
    def line(file, at, watts, landed, meter="M", flag="0"):
        return (file, 1, fx.ts(landed), at, meter, "230", "1", str(watts), flag)

    rows = [
        line("a", "2024-01-31 07:00:00", 1000, "2024-02-01 07:00:00"),
        # Resent with another value on the day after the bill was issued, and a late one at that very instant.
        line("b", "2024-01-31 07:00:00", 3000, "2024-02-03 07:00:00"),
        line("c", "2024-01-15 22:00:00", 500, "2024-02-02 00:00:00"),
        line("d", "2024-01-16 22:00:00", 500, "2024-02-01 23:59:59"),
        # Flagged readings cost nothing, but their month has a bill.
        line("e", "2024-02-10 08:00:00", 9000, "2024-02-11 07:00:00", flag="1"),
        # A resent line takes its flag along: the bill issued held it as clean.
        line("f", "2024-01-20 08:00:00", 2000, "2024-01-21 07:00:00", meter="N"),
        line("g", "2024-01-20 08:00:00", 2000, "2024-03-01 07:00:00", meter="N", flag="1"),
        line("h", "not a time", 2000, "2024-01-21 07:00:00", meter="N"),
    ]
    lines_ = spark.createDataFrame(rows, schemas.READING_LINES)
    # 20 p by day, and 20 p late in a second band of 4 p.
    tariffs = fx.tariffs(spark, [*fx.TARIFF, ("extra", 22, 24, 4.0)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in bill_corrections(lines_, tariffs).collect()}
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    assert got == {("M", january): (0.32, 0.84, 0.52), ("M", february): (0.0, 0.0, 0.0), ("N", january): (0.4, 0.0, -0.4)}
