"""Sketch accuracy bounds and the learned models' quality laws."""

import datetime as dt
import math

from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.operators import approx, learn
from gridmeter.sources import tables


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= math.ceil((q - 0.01) * n) and above >= math.ceil((1 - q - 0.01) * n)


def test_hourly_quantiles_within_rank_error(spark, sf001):
    r = tables.readings(spark, sf001)
    got = {row["hour_of_day"]: row for row in approx.approx_hourly_wattage_quantiles(r).collect()}
    clean = r.where("is_anomaly = 0 and wattage is not null").select(
        F.hour("timestamp").alias("h"), "wattage"
    ).collect()
    by_hour = {}
    for row in clean:
        by_hour.setdefault(row["h"], []).append(row["wattage"])
    assert set(got) == set(by_hour)
    for h, values in by_hour.items():
        assert got[h]["value_count"] == len(values)
        for q, name in ((0.5, "p50_wattage"), (0.95, "p95_wattage"), (0.99, "p99_wattage")):
            assert _rank_ok(values, got[h][name], q)


def test_device_p95_and_active_devices(spark, odd):
    r = tables.readings(spark, odd)
    for row in approx.approx_device_wattage_p95(r).collect():
        assert row["p95_wattage"] <= row["max_wattage"]
    exact = {
        row["d"]: row["n"]
        for row in r.groupBy(F.to_date("timestamp").alias("d")).agg(F.countDistinct("device_id").alias("n")).collect()
    }
    for row in approx.approx_active_devices_per_day(r).collect():
        assert abs(row["active_devices"] - exact[row["date"]]) <= 0.05 * exact[row["date"]]


def test_holdout_split_keeps_repeats_together(spark, odd):
    r = learn.labelled_readings(tables.readings(spark, odd)).withColumn("held", learn.holdout_flag(42))
    sides = r.groupBy("device_id", "timestamp").agg(F.countDistinct("held").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = r.where("held").count() / r.count()
    assert 0.15 < share < 0.25


def test_anomaly_classifier_quality(spark, sf001, scratch):
    scored = learn.anomaly_classifier(tables.readings(spark, sf001), f"{scratch}/model").cache()
    tp = scored.where("predicted = 1 and is_anomaly = 1").count()
    fp = scored.where("predicted = 1 and is_anomaly = 0").count()
    fn = scored.where("predicted = 0 and is_anomaly = 1").count()
    assert tp / (tp + fp) >= 0.85 and tp / (tp + fn) >= 0.85
    assert scored.where("score < 0 or score > 1").count() == 0
    again = learn.score_with_saved_model(
        learn.labelled_readings(tables.readings(spark, sf001)).limit(50), f"{scratch}/model"
    )
    assert again.count() == 50


def test_load_shape_clusters_are_a_fixed_point(spark, sf001):
    r = tables.readings(spark, sf001)
    profiles = {row["device_id"]: row["profile"] for row in learn.daily_profiles(r).collect()}
    clusters = {row["device_id"]: (row["cluster"], row["distance"]) for row in learn.load_shape_clusters(r).collect()}
    assert set(clusters) == set(profiles)
    ids = sorted({c for c, _ in clusters.values()})
    assert ids == list(range(len(ids))) and len(ids) == min(4, len(profiles))
    centroids = {}
    for c in ids:
        members = [profiles[d] for d, (k, _) in clusters.items() if k == c]
        centroids[c] = [sum(x[i] for x in members) / len(members) for i in range(24)]
    for d, (c, dist) in clusters.items():
        dists = {k: math.dist(profiles[d], cen) for k, cen in centroids.items()}
        assert math.isclose(dists[c], dist, rel_tol=1e-6, abs_tol=1e-12)
        assert dists[c] <= min(dists.values()) + 1e-12


def test_clusters_with_few_different_shapes(spark):
    # Made-up meters: two flat ones and one that peaks at noon.
    hours = [dt.datetime(2024, 1, 5, h) for h in range(24)]
    rows = [(t, d, 240.0, 1.0, 900.0 if d == "peak" and t.hour == 12 else 100.0, 0) for t in hours for d in ("flat-1", "flat-2", "peak")]
    got = {r[0]: r[1] for r in learn.load_shape_clusters(spark.createDataFrame(rows, schemas.READINGS)).collect()}
    assert got["flat-1"] == got["flat-2"] != got["peak"] and set(got.values()) == {0, 1}
