"""Landed-line parsing, loads, writers and their rerun behaviour."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.plans import loads
from gridmeter.sources import lines as landed
from gridmeter.sources import sinks, tables
from tests import fixture_rows as fx

LANDED = dt.datetime(2024, 1, 6, 7, 0)

# Made-up landed lines for the test: each breaks one rule, or is an awkward valid form.
LINES = [
    ("a.csv", 1, "2024-01-05 10:00:00", "EM00-000001", "240.1", "1.5", "360.15", "0", None),
    ("a.csv", 2, " 2024-01-05T11:00:00.123456 ", " em00-000002 ", " 239.9 ", "+1.2", "287.88", " 1 ", None),
    ("a.csv", 3, "05/01/2024 12:00", "EM00-000001", "240", "1", "240", "0", "bad_timestamp"),
    ("a.csv", 4, "N/A", "EM00-000001", "240", "1", "240", "0", "bad_timestamp"),
    ("a.csv", 5, "2024-01-05 12:00:00.1234567", "EM00-000001", "240", "1", "240", "0", "bad_timestamp"),
    ("a.csv", 6, None, "EM00-000001", "240", "1", "240", "0", "bad_timestamp"),
    ("b.csv", 1, "2024-01-05 13:00:00", " 　 ", "240", "1", "240", "0", "bad_device_id"),
    ("b.csv", 2, "2024-01-05 13:00:00", "EM00‐000003", "NaN", "1", "240", "0", "bad_voltage"),
    ("b.csv", 3, "2024-01-05 13:00:00", "EM00-000003", "240", "-", "240", "0", "bad_current"),
    ("b.csv", 4, "2024-01-05 13:00:00", "EM00-000003", "240", "1", "1,234.56", "0", "bad_wattage"),
    ("b.csv", 5, "2024-01-05 13:00:00", "EM00-000003", "240", "1", "5.", "0", "bad_wattage"),
    ("b.csv", 6, "2024-01-05 13:00:00", "EM00-000003", "240", "1", "240", "true", "bad_flag"),
    ("b.csv", 7, "2024-01-05 13:00:00", "EM00-000003", "240", "1", "240", "", "bad_flag"),
    ("b.csv", 8, "2024-01-05 13:00:00", "EM00-000003", "240", "1", "240", None, "bad_flag"),
    ("b.csv", 9, "2024-02-30 13:00:00", "EM00-000003", "240", "1", "240", "0", "bad_timestamp"),
]


def line_frame(spark, rows=LINES, landed_at=LANDED):
    data = [(f, n, landed_at, t, d, v, c, w, a) for f, n, t, d, v, c, w, a, _ in rows]
    return spark.createDataFrame(data, schemas.READING_LINES)


def test_reasons_and_parsing(spark):
    v = landed.validated_lines(line_frame(spark)).orderBy("file_name", "line_no").collect()
    assert [r["reason"] for r in v] == [x[-1] for x in LINES]
    second = v[1]
    assert second["timestamp"] == dt.datetime(2024, 1, 5, 11, 0, 0, 123456)
    assert second["device_id"] == "em00-000002"
    assert (second["voltage"], second["current"], second["is_anomaly"]) == (239.9, 1.2, 1)
    assert v[7]["device_id"] == "EM00‐000003"


def test_quarantine_load_puts_each_line_once(spark, scratch):
    counts = loads.load_with_quarantine(line_frame(spark), f"{scratch}/r", f"{scratch}/q").collect()
    got = {(r["target"], r["reason"]): r["line_count"] for r in counts}
    assert got[("readings", None)] == 2
    assert sum(got.values()) == len(LINES)
    again = loads.load_with_quarantine(line_frame(spark), f"{scratch}/r", f"{scratch}/q").collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, counts), key=str)
    q = spark.read.parquet(f"{scratch}/q")
    assert set(q.columns) >= {"file_name", "line_no", "reason", "raw_wattage"}


def test_full_load_refuses_then_loads(spark, scratch):
    devices = fx.devices(spark)
    with pytest.raises(loads.LoadRejected):
        loads.full_load(line_frame(spark), fx.tariffs(spark), devices, scratch)
    assert loads.loaded_table(spark, scratch, "readings").isEmpty()
    good = line_frame(spark, LINES[:2])
    twice = devices.unionByName(devices.limit(1))
    with pytest.raises(loads.LoadRejected):
        loads.full_load(good, fx.tariffs(spark), twice, scratch)
    counts = {r[0]: r[1] for r in loads.full_load(good, fx.tariffs(spark), devices, scratch).collect()}
    assert counts == {"readings": 2, "tariff_rates": 4, "devices": 3}
    first = sorted(map(tuple, loads.loaded_table(spark, scratch, "readings").collect()), key=str)
    loads.full_load(good, fx.tariffs(spark), devices, scratch)
    assert sorted(map(tuple, loads.loaded_table(spark, scratch, "readings").collect()), key=str) == first


def test_stopped_load_leaves_all_old_tables(spark, scratch):
    readings, tariffs, devices = fx.readings(spark), fx.tariffs(spark), fx.devices(spark)
    loads.atomic_refresh(readings, tariffs, devices, scratch)
    pinned = loads.loaded_table(spark, scratch, "readings")

    def totals():
        return {r[0]: tuple(r)[1:] for r in loads.loaded_totals(spark, scratch).collect()}

    first = totals()
    assert first["tariff_rates"] == (4, 90.0) and first["devices"] == (3, 10.0) and first["readings"][0] == 14
    for broken in ("tariff_rates", "devices"):
        # The readings are written before this table fails.
        fails = F.raise_error(F.lit("stopped"))
        frames = [
            readings.limit(2),
            tariffs.withColumn("rate_pence_per_kwh", fails) if broken == "tariff_rates" else tariffs.limit(1),
            devices.withColumn("occupants", fails),
        ]
        with pytest.raises(Exception, match="stopped"):
            loads.atomic_refresh(*frames, scratch)
        assert totals() == first
    loads.atomic_refresh(readings.limit(2), tariffs.limit(1), devices.limit(0), scratch)
    assert {name: t[0] for name, t in totals().items()} == {"readings": 2, "tariff_rates": 1, "devices": 0}
    assert pinned.count() == 14


def test_loads_leave_no_copies_of_their_lines(spark, scratch):
    loads.load_with_quarantine(line_frame(spark), f"{scratch}/r", f"{scratch}/q")
    assert not glob.glob(f"{sinks.run_location(spark, 'x').rsplit('/', 2)[0].removeprefix('file:')}/validated_lines/*")


def test_key_merge_rewrites_only_days_with_new_lines(spark, scratch):
    lines = line_frame(spark, LINES[:2])
    loads.key_merge(scratch, lines)
    before = {p for p in loads.keyed_table(spark, scratch).inputFiles()}
    later = lines.withColumn("timestamp", F.lit("2031-05-06 07:00:00"))
    merged = loads.key_merge(scratch, later)
    assert before < set(merged.inputFiles())
    assert merged.where("timestamp >= '2031-05-06'").count() == later.select("device_id").distinct().count()


def test_incremental_load_exactly_once(spark, scratch):
    lines = line_frame(spark)
    loads.incremental_load(lines, scratch, max_files=1)
    # A run that stopped after writing data but before recording its files.
    stray = landed.valid_readings(landed.validated_lines(lines)).withColumn("batch_id", F.lit("stopped"))
    stray.write.mode("append").partitionBy("batch_id").parquet(f"{scratch}/readings")
    log = loads.incremental_load(lines, scratch)
    assert sorted(r["file_name"] for r in log.collect()) == ["a.csv", "b.csv"]
    loads.incremental_load(lines, scratch)
    readings = loads.committed_table(spark, scratch, "readings")
    quarantine = loads.committed_table(spark, scratch, "quarantine")
    assert readings.count() == 2 and quarantine.count() == len(LINES) - 2


def test_committed_quarantine_without_rows(spark, scratch):
    loads.incremental_load(line_frame(spark, LINES[:2]), scratch)
    assert loads.committed_table(spark, scratch, "quarantine").count() == 0
    assert loads.committed_table(spark, scratch, "readings").count() == 2


def test_key_merge_independent_of_batches(spark, sf001):
    lines = tables.reading_lines(spark, sf001)
    base_a = f"{spark.sparkContext.getCheckpointDir()}/merge-a"
    base_b = f"{spark.sparkContext.getCheckpointDir()}/merge-b"
    whole = loads.key_merge(base_a, lines)
    parts = lines.withColumn("_p", F.pmod(F.xxhash64("file_name"), F.lit(3)))
    for p in range(3):
        loads.key_merge(base_b, parts.where(F.col("_p") == p).drop("_p"))
    loads.key_merge(base_b, parts.where(F.col("_p") == 1).drop("_p"))
    merged = loads.keyed_table(spark, base_b)
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0
    assert merged.groupBy("device_id", "timestamp").count().where("count > 1").count() == 0


def test_csv_round_trip(spark, scratch):
    r = fx.readings(spark).unionByName(
        fx.readings(spark, [("2024-03-31 01:00:00", "KILN-1", None, 0.5, 120.25, None)])
    )
    sinks.csv_export(r, f"{scratch}/csv")
    back = tables.csv_ingest(spark, f"{scratch}/csv")
    assert back.exceptAll(r).count() == 0 and r.exceptAll(back).count() == 0
    files = sorted(glob.glob(f"{scratch}/csv/part-*.csv"))
    text = []
    for f in files:
        with open(f) as fh:
            lines_ = fh.read().splitlines()
        assert lines_[0] == ",".join(schemas.READING_COLUMNS)
        text.extend(lines_[1:])
    keys = [(t.split(",")[0], t.split(",")[1]) for t in text]
    assert keys == sorted(keys)
    assert any(t.startswith("2024-03-31 01:00:00,KILN-1,,0.5,120.25,") for t in text)


def test_csv_ingest_binds_by_name_and_defaults_flag(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/x.csv", "w") as fh:
        fh.write("wattage,device_id,timestamp,current,voltage\n100.5,KILN-1,2024-01-05 10:00:00,0.4,250\n")
    row = tables.csv_ingest(spark, f"{scratch}/in").collect()[0]
    assert tuple(row) == (dt.datetime(2024, 1, 5, 10), "KILN-1", 250.0, 0.4, 100.5, 0)


def test_csv_files_with_different_column_orders(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in {
        "a.csv": "timestamp,device_id,voltage,current,wattage,is_anomaly\n2024-01-05 10:00:00,KILN-1,250,0.4,100.5,0\n",
        "b.csv": "is_anomaly,wattage,voltage,device_id,current,timestamp\n1,90,240,KILN-2,0.3,2024-01-05 11:00:00\n",
    }.items():
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write(text)
    got = sorted(tuple(r)[1:] for r in tables.csv_ingest(spark, f"{scratch}/in").collect())
    assert got == [("KILN-1", 250.0, 0.4, 100.5, 0), ("KILN-2", 240.0, 0.3, 90.0, 1)]


def test_csv_header_without_a_needed_column_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/good.csv", "w") as fh:
        fh.write("timestamp,device_id,voltage,current,wattage\n2024-01-05 10:00:00,KILN-1,250,0.4,100.5\n")
    with open(f"{scratch}/in/odd.csv", "w") as fh:
        fh.write("timestamp,device_id,voltage,current,watts\n2024-01-05 10:00:00,KILN-1,250,0.4,100.5\n")
    with pytest.raises(Exception, match="odd.csv has no column wattage"):
        tables.csv_ingest(spark, f"{scratch}/in").collect()


def test_csv_keeps_line_breaks_and_quotes_in_ids(spark, scratch):
    rows = [("2024-01-05 15:00:00", name, 250.0, 3.2, 800.0, 0) for name in ("two\nlines", 'a "b", c', "timestamp", "")]
    sinks.csv_export(fx.readings(spark, rows), f"{scratch}/out")
    got = {r["device_id"] for r in tables.csv_ingest(spark, f"{scratch}/out").collect()}
    assert got == {"two\nlines", 'a "b", c', "timestamp", ""}


def test_csv_export_sorts_written_seconds_and_keeps_spaces(spark, scratch):
    rows = [(dt.datetime(2024, 1, 5, 10, 0, 0, 100000), "b", 1.0, 1.0, 1.0, 0), (dt.datetime(2024, 1, 5, 10, 0, 0, 900000), " a ", 1.0, 1.0, 1.0, 0)]
    sinks.csv_export(spark.createDataFrame(rows, schemas.READINGS), f"{scratch}/out")
    lines_ = [line for f in sorted(glob.glob(f"{scratch}/out/part-*.csv")) for line in open(f).read().splitlines()[1:]]
    assert [line.split(",")[1].strip('"') for line in lines_] == [" a ", "b"]


def test_load_without_invalid_lines_leaves_an_empty_quarantine(spark, scratch, sf001):
    lines_ = tables.reading_lines(spark, sf001).where("wattage = '100.0' or wattage rlike '^[0-9]+[.][0-9]+$'")
    good = lines_.where("device_id rlike '^EM' and timestamp rlike '^2024' and is_anomaly in ('0', '1') and voltage is not null and current is not null")
    counts = loads.load_with_quarantine(good.limit(20), f"{scratch}/r", f"{scratch}/q").collect()
    assert sum(r["line_count"] for r in counts) == 20


def test_month_partitioned_write(spark, scratch):
    r = fx.readings(spark).unionByName(fx.readings(spark, [("2024-02-01 00:00:00", "KILN-2", 240.0, 1.0, 240.0, 0)]))
    sinks.write_month_partitioned(r, scratch)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/month=*")) == ["month=2024-01-01", "month=2024-02-01"]
    whole = spark.read.parquet(scratch)
    assert whole.count() == 15 and whole.columns[-1] == "month"
    jan = spark.read.parquet(f"{scratch}/month=2024-01-01")
    assert jan.count() == 14
    for f in glob.glob(f"{scratch}/month=2024-01-01/*.parquet"):
        rows = [tuple(x) for x in spark.read.parquet(f).select("device_id", "timestamp").collect()]
        assert rows == sorted(rows)


def test_full_refresh_rerun_and_batch_append(spark, scratch):
    r = fx.readings(spark)
    first = loads.full_refresh(r, f"{scratch}/t").collect()
    second = loads.full_refresh(r, f"{scratch}/t").collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str) and len(first) == 14
    sinks.table_append(r, f"{scratch}/a")
    no_flag = r.drop("is_anomaly").select("wattage", "device_id", "timestamp", "current", "voltage")
    table = loads.batch_append(f"{scratch}/a", no_flag)
    assert table.count() == 28 and table.where("is_anomaly = 0").count() == 12 + 14


def test_constraint_check_and_csv_full_refresh(spark, scratch):
    from gridmeter.operators.quality import constraint_check
    from gridmeter.plans.jobs import csv_full_refresh

    devs = fx.devices(spark)
    rules = {r[0]: r[1] for r in constraint_check(devs.unionByName(devs.limit(1)), ["device_id"], ["device_id"]).collect()}
    assert rules == {"null_device_id": 0, "repeated_key": 1}
    sinks.csv_export(fx.readings(spark), f"{scratch}/csv")
    counts = {r[0]: r[1] for r in csv_full_refresh(spark, f"{scratch}/csv", f"{scratch}/out", fx.tariffs(spark), devs).collect()}
    assert counts == {"readings": 14, "tariff_rates": 4, "devices": 3}
    with pytest.raises(loads.LoadRejected):
        csv_full_refresh(spark, f"{scratch}/csv", f"{scratch}/out2", fx.tariffs(spark), devs.unionByName(devs))


def test_sql_query_over_named_frames(spark):
    got = tables.sql_query(
        spark,
        "WITH c AS (SELECT device_id FROM r WHERE is_anomaly = 0) SELECT count(*) FROM c",
        {"r": fx.readings(spark)},
    ).collect()[0][0]
    assert got == 12
