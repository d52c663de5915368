"""Exact rounding helpers against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmeter.functions.energy import kwh, kwh_exact
from gridmeter.functions.numeric import exact, mean_double, round_exact, round_ratio
from gridmeter.operators.enrich import expected_current

# Values with up to two decimals, as meters report watts; ties included.
cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda n: n / 100)


def half_away(x: Decimal, digits: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40), st.integers(min_value=0, max_value=4))
def test_mean_rounding_matches_decimal(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "w double")
    got = df.agg(
        round_ratio(F.sum(exact("w")), F.count("w"), digits).alias("m"),
        round_exact(exact(F.max("w")), 1).alias("peak"),
        mean_double(F.sum(exact("w")), F.count("w")).alias("raw"),
    ).collect()[0]
    exact_values = [Decimal(str(v)) for v in values]
    total = sum(exact_values)
    assert got["m"] == half_away(total / len(values), digits)
    assert got["peak"] == half_away(max(exact_values), 1)
    assert got["raw"] == float(total) / len(values)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, st.integers(min_value=1, max_value=500000).map(lambda n: n / 1000)), min_size=1, max_size=30))
def test_kwh_and_current_match_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "w double, v double")
    rows = df.select("w", "v", kwh_exact("w").alias("k"), expected_current("w", "v").alias("c")).collect()
    for r in rows:
        w, v = Decimal(str(r["w"])), Decimal(str(r["v"]))
        assert Decimal(int(r["k"])) / Decimal(10**9) == (w / 1000).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        assert r["c"] == half_away(w / v, 4)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(0.25, 1), (-0.25, 1), (0.35, 1), (2.5, 1)], "w double, n int")
    got = [r[0] for r in df.select(round_ratio(exact("w"), F.col("n"), 1)).collect()]
    assert got == [0.3, -0.3, 0.4, 2.5]
    k = [r[0] for r in spark.createDataFrame([(0.0005,), (-0.0005,), (0.0015,)], "w double").select(kwh_exact("w")).collect()]
    assert [int(x) for x in k] == [1000, -1000, 2000]


def test_very_large_wattages_are_kept(spark):
    df = spark.createDataFrame([(1e13, 250.0), (-3e15, 1e13)], "w double, v double")
    rows = df.select(kwh_exact("w").alias("k"), expected_current("w", "v").alias("c")).collect()
    assert [int(r["k"]) for r in rows] == [10**19, -3 * 10**21]
    assert [r["c"] for r in rows] == [4e10, -300.0]


def test_more_than_six_decimals_count(spark):
    # Rounded to six decimals first, 0.04999999 would give 0.1.
    df = spark.createDataFrame([(0.04999999,), (48318.12345678,), (5000000.12345678,)], "w double")
    assert [r[0] for r in df.select(round_exact(exact("w"), 1)).collect()] == [0.0, 48318.1, 5000000.1]
    assert [int(r[0]) for r in df.select(exact("w")).collect()] == [49999990, 48318123456780, 5000000123456780]
    assert int(spark.createDataFrame([(0.00049999,)], "w double").select(kwh_exact("w")).first()[0]) == 0


def test_energy_of_extreme_wattages(spark):
    # Energy in kWh, rounded to six decimals on the stored value.
    cases = {1e18: 1e15, -2.5e18: -2.5e15, 0.0005: 1e-6, 0.00049999999999: 0.0, -0.0005: -1e-6, 123456789.1234567: 123456.789123, 1e-40: 0.0, 799.9995: 0.8}
    rows = spark.createDataFrame([(w,) for w in cases] + [(float("nan"),), (float("inf"),), (None,)], "wattage double")
    got = [r[0] for r in rows.coalesce(1).select(kwh("wattage")).collect()]
    assert got == [*cases.values(), None, None, None]
