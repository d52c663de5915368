"""Runs of high load against a walk through each meter's readings in time order."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from gridmeter.plans import reports


def walked_runs(spark, data_dir, max_gap=None):
    """``(device_id, first, last, readings, mean, peak)`` of every run of three or more high readings."""
    meters = defaultdict(lambda: defaultdict(list))
    for r in reports.clean(spark, data_dir).collect():
        meters[r["device_id"]][r["timestamp"]].append(r["wattage"])
    for meter, by_time in meters.items():
        run, before = [], None
        for time in [*sorted(by_time), None]:
            watts = by_time[time] if time else [None]
            high = [(time, w) for w in watts if w is not None and w > 800]
            apart = max_gap and time and before and time - before > max_gap
            # A low reading ends the run before it, and those at its own time follow it.
            if len(high) < len(watts) or apart:
                if len(run) >= 3:
                    values = [w for _, w in run]
                    yield meter, run[0][0], run[-1][0], len(run), sum(values) / len(run), max(values)
                run = []
            run, before = run + high, time


def near(found):
    return sorted((*r[:4], pytest.approx(r[4], abs=0.0501), pytest.approx(r[5], abs=0.0501)) for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_match_a_walk(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    runs = list(walked_runs(spark, data_dir))
    assert runs
    assert sorted(map(tuple, reports.sustained_runs(spark, data_dir).collect())) == near(runs)
    apart = walked_runs(spark, data_dir, dt.timedelta(hours=1))
    assert sorted(map(tuple, reports.sustained_runs_with_gap(spark, data_dir).collect())) == near(apart)
    longest = sorted(runs, key=lambda r: (-r[3], r[0], r[1]))[:20]
    assert [tuple(r[:4]) for r in reports.high_consumption(spark, data_dir).collect()] == [r[:4] for r in longest]
    weeks = Counter(r[1].isocalendar()[:2] for r in runs)
    assert {(r["iso_year"], r["iso_week"]): r["run_count"] for r in reports.sustained_runs_by_week(spark, data_dir).collect()} == weeks
    meters = Counter(r[0] for r in runs)
    summed = {r["device_id"]: r["run_count"] for r in reports.run_summary_by_device(spark, data_dir).collect()}
    assert {k: n for k, n in summed.items() if n} == meters
