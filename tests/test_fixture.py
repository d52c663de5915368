"""Exact results on the hand-worked readings."""

import datetime as dt

from gridmeter.operators import anomalies, billing, profiles, runs
from tests import fixture_rows as fx

D = dt.datetime


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_high_consumption_default(spark):
    got = rows(runs.high_consumption(fx.readings(spark)))
    assert got == [
        ("LOCK-4", D(2024, 1, 7, 22), D(2024, 1, 8, 6), 4, 1000.0, 1150.0),
        ("KILN-1", D(2024, 1, 5, 16), D(2024, 1, 5, 19), 3, 1000.0, 1100.0),
    ]


def test_runs_with_one_hour_gap(spark):
    got = rows(runs.sustained_runs(fx.readings(spark), max_gap=1))
    assert got == [("LOCK-4", D(2024, 1, 7, 22), D(2024, 1, 8, 0), 3, 950.0, 1050.0)]


def test_runs_do_not_depend_on_slices(spark):
    r = fx.readings(spark)
    whole = sorted(rows(runs.sustained_runs(r)))
    split = sorted(rows(runs.sustained_runs(r, slice_hours=1)))
    assert whole == split
    assert sorted(rows(runs.sustained_runs(r, max_gap=1, slice_hours=1))) == sorted(
        rows(runs.sustained_runs(r, max_gap=1))
    )


def test_cost_by_device(spark):
    got = rows(billing.cost_by_device(fx.readings(spark), fx.tariffs(spark), fx.devices(spark)))
    assert got == [
        ("KILN-1", "Terraced", 4.3, 1.38, 32.0),
        ("LOCK-4", "Bungalow", 4.2, 0.74, 18.0),
    ]
    comparison = rows(billing.device_comparison(fx.readings(spark), fx.tariffs(spark), fx.devices(spark)))
    assert comparison == [("KILN-1", "Terraced", 4.3, 1.38), ("LOCK-4", "Bungalow", 4.2, 0.74)]


def test_peak_by_hour(spark):
    got = {r[0]: r[1:] for r in rows(profiles.peak_by_hour(fx.readings(spark)))}
    assert len(got) == 10 and 18 not in got
    assert got[16] == (1050.0, 1200.0, 1050.0, 2)
    assert got[17] == (1150.0, 1300.0, 1150.0, 2)


def test_anomaly_by_week(spark):
    assert rows(anomalies.anomaly_by_week(fx.readings(spark))) == [(1, 10, 1, 10.0), (2, 4, 1, 25.0)]


def test_load_curve(spark):
    got = rows(profiles.load_curve(fx.readings(spark)))
    assert len(got) == 12
    curve = {(h, t): v for h, t, v in got}
    assert curve[(16, "Weekday")] == 900.0 and curve[(16, "Weekend")] == 1200.0


def test_device_week_anomalies_and_matrix(spark):
    got = set(rows(anomalies.device_week_anomalies(fx.readings(spark))))
    assert got == {("KILN-1", 1, 1), ("LOCK-4", 1, 0), ("MOOR-9", 1, 0), ("LOCK-4", 2, 1)}
    matrix = anomalies.anomaly_matrix(fx.readings(spark))
    assert matrix.columns == ["device_id", "week_01", "week_02"]
    assert set(rows(matrix)) == {("KILN-1", 1, 0), ("LOCK-4", 0, 1), ("MOOR-9", 0, 0)}


def test_daily_and_cumulative_energy(spark):
    got = {(r[0].isoformat(), r[1]): (round(r[2], 9), round(r[3], 9)) for r in rows(profiles.cumulative_energy(fx.readings(spark)))}
    assert got == {
        ("2024-01-05", "KILN-1"): (4.3, 4.3),
        ("2024-01-06", "MOOR-9"): (2.5, 2.5),
        ("2024-01-07", "LOCK-4"): (1.8, 1.8),
        ("2024-01-08", "LOCK-4"): (2.4, 4.2),
    }


def test_week_numbers_ignore_and_keep_year(spark):
    r = fx.readings(
        spark,
        [("2024-01-01 10:00:00", "KILN-1", 240.0, 1.0, 240.0, 0), ("2024-12-30 10:00:00", "KILN-1", 240.0, 1.0, 240.0, 1)],
    )
    assert rows(anomalies.anomaly_by_week(r)) == [(1, 2, 1, 50.0)]
    assert rows(anomalies.anomaly_by_week(r, by_year=True)) == [(2024, 1, 1, 0, 0.0), (2025, 1, 1, 1, 100.0)]


def test_equal_times_share_run_group(spark):
    rows_in = [
        ("2024-01-05 10:00:00", "KILN-1", 240.0, 1.0, 900.0, 0),
        ("2024-01-05 11:00:00", "KILN-1", 240.0, 1.0, 900.0, 0),
        ("2024-01-05 11:00:00", "KILN-1", 240.0, 1.0, 100.0, 0),
        ("2024-01-05 12:00:00", "KILN-1", 240.0, 1.0, 900.0, 0),
    ]
    for order in (rows_in, list(reversed(rows_in))):
        groups = {(r[1], r[2]): r[4] for r in rows(runs.run_groups(fx.readings(spark, order)))}
        assert groups[(D(2024, 1, 5, 11), 900.0)] == groups[(D(2024, 1, 5, 11), 100.0)] == 1
        assert groups[(D(2024, 1, 5, 10), 900.0)] == 0


def test_tariff_edges(spark):
    bands = [("overlap", 6, 9, 10.0), ("base", 0, 8, 20.0), ("wrap", 22, 6, 99.0)]
    hour_map = rows(billing.tariff_hour_map(fx.tariffs(spark, bands)))
    per_hour = {}
    for h, tier, rate, n in hour_map:
        per_hour.setdefault(h, []).append((tier, n))
    assert sorted(per_hour[6]) == [("base", 2), ("overlap", 2)]
    assert per_hour[10] == [(None, 0)]
    assert all(t != "wrap" for h in per_hour for t, _ in per_hour[h])
    r = fx.readings(spark, [("2024-01-05 07:00:00", "KILN-1", 250.0, 4.0, 1000.0, 0),
                            ("2024-01-05 12:00:00", "KILN-1", 250.0, 4.0, 1000.0, 0)])
    priced = rows(billing.priced_readings(r, fx.tariffs(spark, bands)))
    assert sorted(p[5] for p in priced) == ["base", "overlap"]


def test_kwh_and_cost_orders_can_differ(spark):
    r = fx.readings(spark, [
        ("2024-01-05 03:00:00", "KILN-1", 250.0, 4.0, 2000.0, 0),
        ("2024-01-05 17:00:00", "KILN-2", 250.0, 4.0, 1500.0, 0),
    ])
    cost = [x[0] for x in rows(billing.cost_by_device(r, fx.tariffs(spark), fx.devices(spark)))]
    kwh = [x[0] for x in rows(billing.device_comparison(r, fx.tariffs(spark), fx.devices(spark)))]
    assert cost == ["KILN-2", "KILN-1"] and kwh == ["KILN-1", "KILN-2"]


def test_empty_input_gives_empty_reports(spark):
    r = fx.readings(spark, [])
    assert profiles.peak_by_hour(r).count() == 0
    assert runs.sustained_runs(r).count() == 0
    assert anomalies.anomaly_by_week(r).count() == 0
    assert billing.cost_by_device(r, fx.tariffs(spark), fx.devices(spark)).count() == 0
