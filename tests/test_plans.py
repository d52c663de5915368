"""Physical-plan checks: pushdown, join strategies, one top-k, no Python."""

import re

from pyspark.sql import functions as F

from gridmeter.operators import billing, learn, quality, runs, spread
from gridmeter.plans import reports
from gridmeter.sources import sinks, tables
from tests import fixture_rows as fx


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(reports.peak_by_hour(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_anomaly), EqualTo(is_anomaly,0)]" in p
    assert "ReadSchema: struct<timestamp:timestamp_ntz,wattage:double,is_anomaly:int>" in p


def test_tariff_join_is_a_hash_join(spark, sf001):
    r, t = tables.readings(spark, sf001), tables.tariffs(spark, sf001)
    for df in (billing.priced_readings(r, t), billing.cost_by_device(r, t, tables.devices(spark, sf001))):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
        assert "BroadcastHashJoin" in p


def test_top_runs_use_take_ordered(spark, sf001):
    p = plan(runs.high_consumption(tables.readings(spark, sf001)))
    assert "TakeOrderedAndProject" in p


def test_no_python_in_report_plans(spark, sf001):
    for job in (reports.cost_by_device, reports.sustained_runs, reports.daily_completeness, reports.reading_gaps):
        p = plan(job(spark, sf001))
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_runs_take_one_scan_and_one_full_shuffle(spark, sf001):
    r = tables.readings(spark, sf001)
    for gap in (None, 1):
        p = plan(runs.sustained_runs(r, max_gap=gap))
        # One shuffle deals readings to slices, the other run pieces to meters.
        assert p.count("FileScan") == 1 and p.count("Exchange hashpartitioning") == 2


def test_run_windows_are_partitioned_by_slice(spark, sf001):
    p = plan(runs.run_groups(tables.readings(spark, sf001)))
    assert "windowspecdefinition(device_id" in p
    assert "SinglePartition" not in p


def hourly_readings(spark, days=30):
    """Made-up hourly readings of three meters, one in fifty of them a flagged spike."""
    row, spike = F.col("id"), F.col("id") % 50 == 7
    watts = F.when(spike, 9000.0).otherwise(300.0 + 10 * (row % 83))
    time = F.lit("2024-01-05 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.floor(row / 3).cast("int"))
    made = {"timestamp": time, "device_id": F.concat(F.lit("KILN-"), row % 3), "voltage": F.lit(250.0), "current": watts / 250, "wattage": watts, "is_anomaly": spike.cast("int")}
    return spark.range(72 * days).select([c.alias(name) for name, c in made.items()])


def test_run_tasks_grow_with_the_readings(spark, monkeypatch):
    monkeypatch.setattr(runs, "TASK_ROWS", 10)
    r = hourly_readings(spark)
    for df in (runs.run_summary_by_device(r), runs.sustained_runs_by_week(r)):
        assert len(re.findall(r"hashpartitioning\(device_id#\d+, _(?:slice|seat)#\d+L?, 216\)", plan(df))) == 2


def test_completeness_holds_one_group_for_each_meter_day(spark):
    assert plan(quality.daily_completeness(hourly_readings(spark))).count("Exchange hashpartitioning") == 1


def test_daily_bills_hold_one_group_for_each_meter_day(spark):
    p = plan(billing.daily_cost_by_device(hourly_readings(spark), fx.tariffs(spark)))
    assert len(re.findall(r"Exchange hashpartitioning\(device_id", p)) == 1


def test_large_baselines_are_joined_once(spark, scratch, monkeypatch):
    r = hourly_readings(spark)
    few = learn.anomaly_classifier(r, scratch)
    monkeypatch.setattr(spread, "BROADCAST_ROWS", 0)
    many = learn.score_with_saved_model(r.where(learn.holdout_flag(42)), scratch)
    assert len(re.findall(r"Join \[[^]]*_share#", plan(many))) == 1
    assert few.count() > 0 and few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()


def test_csv_readings_are_parsed_without_python(spark, scratch):
    sinks.csv_export(hourly_readings(spark), f"{scratch}/csv")
    p = plan(tables.csv_ingest(spark, f"{scratch}/csv"))
    assert "FileScan csv" in p and "MapInArrow" not in p
