"""Bills and comparisons from complete hours, by hand-worked rows and by laws over the given tables."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from gridmeter.operators import usage
from gridmeter.plans import reports

HOURS = "device_id string, hour_start timestamp_ntz, energy_kwh double, estimated int"
DEVICES = "device_id string, location string, property_type string, occupants int"


def at(day, hour):
    return dt.datetime(2024, 1, day, hour)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_invoice_lines(spark):
    hours = [("a", at(1, 1), 1.0, 0), ("a", at(2, 1), 2.0, 1), ("a", at(1, 9), 4.0, 0), ("a", at(1, 20), 8.0, 0), ("x", at(1, 1), 9.0, 0)]
    tariffs = spark.createDataFrame([("night", 0, 7, 10.0), ("early", 0, 2, 1.0), ("day", 7, 20, 30.0)], "tier_name string, start_hour int, end_hour int, rate_pence_per_kwh double")
    devices = spark.createDataFrame([("a", "here", "flat", 1), ("a", "there", "flat", 2)], DEVICES)
    month = dt.date(2024, 1, 1)
    assert rows(usage.monthly_invoices(spark.createDataFrame(hours, HOURS), tariffs, devices)) == [
        ("a", month, "day", 1, 0, 4.0, 0.0, pytest.approx(1.2)),
        ("a", month, "early", 2, 1, 3.0, 2.0, pytest.approx(0.03)),
        ("a", month, "night", 2, 1, 3.0, 2.0, pytest.approx(0.3)),
    ]


def test_earliest_peak_hour_wins_a_tie(spark):
    hours = [("a", at(1, 1), 1.0, 0), ("b", at(1, 1), 3.0, 0), ("a", at(1, 2), 4.0, 1), ("a", at(1, 3), 0.5, 0)]
    month = dt.date(2024, 1, 1)
    assert rows(usage.network_peak_shares(spark.createDataFrame(hours, HOURS))) == [
        (month, "a", at(1, 1), 4.0, 1.0, 25.0),
        (month, "b", at(1, 1), 4.0, 3.0, 75.0),
    ]
    nothing = spark.createDataFrame([("a", at(1, 1), 0.0, 0)], HOURS)
    assert usage.network_peak_shares(nothing).first()["share_pct"] is None


def test_peers_share_type_and_household_size(spark):
    hours = [(d, at(1, 1), kwh, 0) for d, kwh in [("a", 1.0), ("b", 1.0), ("c", 2.0), ("d", 5.0), ("e", 7.0)]]
    devices = [("a", "", "Flat", 2), ("b", "", " flat ", 2), ("b", "again", "flat", 2), ("c", "", "FLAT", 2), ("d", "", "flat", 3), ("e", "", " ", 2), ("e", "", "flat", None)]
    assert rows(usage.peer_comparison(spark.createDataFrame(hours, HOURS), spark.createDataFrame(devices, DEVICES))) == [
        ("a", "flat", 2, 24.0, 2, 24.0, 0.0),
        ("b", "flat", 2, 24.0, 2, 24.0, 0.0),
        ("c", "flat", 2, 48.0, 2, 24.0, 100.0),
        ("d", "flat", 3, 120.0, 0, 120.0, None),
    ]


def days_of(spark, uses):
    """Even hourly energy for each meter's daily uses, from 1 January on; None leaves out an hour of the day."""
    start = dt.datetime(2024, 1, 1)
    rows = [
        (meter, start + dt.timedelta(days=day, hours=hour), (use or 24.0) / 24, 0)
        for meter, daily in uses.items()
        for day, use in enumerate(daily)
        for hour in range(24 if use is not None else 23)
    ]
    return spark.createDataFrame(rows, HOURS)


def test_shift_of_one_meter_among_steady_ones(spark):
    # Everybody uses twice as much from the fifth day on; only "b" also halves its use on the seventh.
    season = [1, 1, 1, 1, 2, 2, 2, 2, 2, 2]
    steady = {f"m{i:03}": [24.0 * s for s in season] for i in range(60)}
    uses = steady | {"b": [48.0 * s * (0.5 if day >= 6 else 1) for day, s in enumerate(season)], "short": [24.0] * 3}
    found = {r["device_id"]: r for r in usage.consumption_shifts(days_of(spark, uses), min_days=2).collect()}
    assert "short" not in found
    assert found["b"]["change_date"] == dt.date(2024, 1, 7)
    assert found["b"]["change_pct"] == pytest.approx(-50, abs=2)
    assert abs(found["m000"]["change_pct"]) < 3


def brute_force_shifts(rows, min_days):
    """Every split of every meter, by the definition."""
    days = {}
    for r in rows:
        days.setdefault(r["device_id"], {}).setdefault(r["hour_start"].date(), []).append(r["energy_kwh"])
    uses = {m: {d: math.fsum(h) for d, h in by_day.items() if len(h) == 24} for m, by_day in days.items()}
    means = {m: statistics.fmean(u.values()) for m, u in uses.items() if u}
    means = {m: mean for m, mean in means.items() if mean > 0}
    shares = {}
    for m, mean in means.items():
        for d, use in uses[m].items():
            shares.setdefault(d, []).append(use / mean)
    norms = {d: statistics.fmean(s) for d, s in shares.items()}
    found = {}
    for m in means:
        series = sorted((d, use / norms[d]) for d, use in uses[m].items() if norms[d] > 0)
        splits = []
        for at in range(min_days, len(series) - min_days + 1):
            sides = [[use for _, use in part] for part in (series[:at], series[at:])]
            centres = [statistics.fmean(side) for side in sides]
            spread = sum(math.fsum((use - c) ** 2 for use in side) for side, c in zip(sides, centres))
            splits.append((round(spread, 6), series[at][0], *centres))
        if splits:
            found[m] = min(splits)[1:]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shifts_equal_brute_force(spark, data_root, folder):
    hours = reports.gap_filled_hourly_energy(spark, f"{data_root}/{folder}").collect()
    expected = brute_force_shifts(hours, 14)
    found = {r["device_id"]: (r["change_date"], r["before_kwh"], r["after_kwh"]) for r in reports.consumption_shifts(spark, f"{data_root}/{folder}").collect()}
    assert found and found.keys() == expected.keys()
    for meter, (date, before, after) in expected.items():
        assert found[meter] == (date, pytest.approx(before), pytest.approx(after))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_add_up_to_the_network(spark, data_root, folder):
    found = reports.network_peak_shares(spark, f"{data_root}/{folder}")
    months = found.groupBy("month").agg(F.sum("device_kwh").alias("all"), F.max("network_kwh").alias("network")).collect()
    assert months and all(m["all"] == pytest.approx(m["network"]) for m in months)
    assert reports.monthly_invoices(spark, f"{data_root}/{folder}").where("billed_hours < estimated_hours or billed_hours < 1").count() == 0
    assert reports.peer_comparison(spark, f"{data_root}/{folder}").where("lower_pct > 100").count() == 0
