"""Laws that hold whatever the input order or partitioning."""

from pyspark.sql import functions as F

from gridmeter.operators import anomalies, billing, profiles, runs
from gridmeter.sources import tables


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, "" if v is None else v) for v in row))


def test_results_ignore_partitioning_and_order(spark, odd):
    r = tables.readings(spark, odd)
    shuffled = r.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(4))
    t, d = tables.tariffs(spark, odd), tables.devices(spark, odd)
    for op in (
        lambda x: billing.cost_by_device(x, t, d),
        lambda x: profiles.cumulative_energy(x),
        lambda x: runs.sustained_runs(x),
        lambda x: runs.sustained_runs(x, max_gap=24),
        lambda x: anomalies.anomaly_by_week(x),
        lambda x: profiles.peak_by_hour(x),
    ):
        assert as_set(op(r)) == as_set(op(shuffled))


def test_hourly_counts_add_up_to_clean_rows(spark, odd):
    r = tables.readings(spark, odd)
    total = sum(row["reading_count"] for row in profiles.peak_by_hour(r).collect())
    assert total == r.where("is_anomaly = 0").count()


def test_last_cumulative_value_is_the_device_total(spark, odd):
    r = tables.readings(spark, odd)
    cum = profiles.cumulative_energy(r)
    last = {row["device_id"]: row["cum_kwh"] for row in cum.groupBy("device_id").agg(
        F.max_by("cum_kwh", "date").alias("cum_kwh")).collect()}
    totals = {row["device_id"]: row["s"] or 0.0 for row in profiles.daily_energy(r).groupBy("device_id").agg(
        F.sum("daily_kwh").alias("s")).collect()}
    for dev, value in last.items():
        assert abs(value - totals[dev]) < 1e-6


def test_runs_of_one_device_never_overlap(spark, odd):
    rows = runs.sustained_runs(tables.readings(spark, odd)).orderBy("device_id", "window_start").collect()
    for a, b in zip(rows, rows[1:]):
        if a["device_id"] == b["device_id"]:
            assert a["window_end"] < b["window_start"]


def test_slices_do_not_change_runs(spark, sf001):
    r = tables.readings(spark, sf001)
    for gap in (None, 1):
        whole = as_set(runs.sustained_runs(r, max_gap=gap))
        split = as_set(runs.sustained_runs(r, max_gap=gap, slice_hours=0.5))
        assert whole == split and len(whole) > 0
    grouped = runs.run_groups(r, slice_hours=0.5)
    assert as_set(grouped.select("device_id", "timestamp", "wattage", "run_grp")) == as_set(
        runs.run_groups(r).select("device_id", "timestamp", "wattage", "run_grp")
    )
