"""Time-of-use pricing: tariff bands, priced readings and bills.

A reading is priced by every band with start_hour <= hour_of_day <
end_hour.  Instead of a range join on the reading table, the bands are
expanded once to the hours they cover (at most 24 rows per band) and
joined on the hour.  Bills add up the bands of each hour of day first, 24
rows at most, and price readings by these.  So they hold one sum per
device (or device and day), and not one for each of its hours.  Reports by
band sum kWh per device and hour before the join.  Both are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.functions.energy import GBP_UNIT, kwh_exact, pence_double, pence_to_gbp, rate_exact, rounded_gbp
from gridmeter.functions.numeric import UNITS, round_exact, round_ratio, to_double
from gridmeter.operators.devices import device_join
from gridmeter.operators.enrich import clean_readings, rounded_quotient
from gridmeter.functions.sqltext import (
    BAND_JOIN, CLEAN, HOUR, KWH, PAIRS, RATE, sql_gbp, sql_quotient, sql_ratio, sql_round,
    sql_rounded_gbp,
)

# A tariff with at most this many bands is broadcast to every task; its
# hour map then holds at most 24 rows per band.
MAX_BROADCAST_BANDS = 10_000
# Salt buckets used to spread the hour join when the tariff is too big to
# broadcast, since a join on the hour alone has only 24 keys.
HOUR_JOIN_SALT = 64


def band_hours(tariffs: DataFrame) -> DataFrame:
    """(hour_of_day, tier_name, rate_pence_per_kwh) for each hour a band covers.

    Bands whose end is not above their start cover nothing; hours are
    clipped to 0-23.
    """
    lo = F.greatest(F.col("start_hour"), F.lit(0))
    hi = F.least(F.col("end_hour"), F.lit(24)) - 1
    return tariffs.where(lo <= hi).select(
        F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("hour_of_day"),
        "tier_name",
        "rate_pence_per_kwh",
    )


def tariff_hour_map(tariffs: DataFrame) -> DataFrame:
    """Every hour 0-23 with the bands that cover it and how many do.

    An hour that no band covers gives one row with a null band and 0.
    """
    spark = tariffs.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    covered = band_hours(tariffs)
    per_hour = covered.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("bands_at_hour"))
    return (
        hours.join(covered, "hour_of_day", "left")
        .join(per_hour, "hour_of_day", "left")
        .select(
            "hour_of_day",
            "tier_name",
            "rate_pence_per_kwh",
            F.coalesce(F.col("bands_at_hour"), F.lit(0)).cast("long").alias("bands_at_hour"),
        )
    )


def join_bands(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Inner join of rows carrying ``hour_of_day`` with the bands covering that hour.

    The hour map is broadcast when the tariff has at most
    MAX_BROADCAST_BANDS bands (one small count job).  A larger tariff is
    joined on (hour, salt) with the map replicated over the salt values,
    so no task receives all rows of one hour.
    """
    hours = band_hours(tariffs)
    if tariffs.count() <= MAX_BROADCAST_BANDS:
        return df.join(F.broadcast(hours), "hour_of_day", "inner")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(HOUR_JOIN_SALT)))
    replicated = hours.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(HOUR_JOIN_SALT - 1))))
    return salted.join(replicated, ["hour_of_day", "_salt"], "inner").drop("_salt")


def tariff_band_join(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each reading with every band covering its wall-clock hour (inner range join)."""
    return join_bands(readings.withColumn("hour_of_day", cal.hour_of_day("timestamp")), tariffs)


def priced_readings(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each reading (all rows) with every band covering its hour and its cost in pence."""
    kwh = kwh_exact("wattage")
    base = readings.select(
        "device_id",
        "timestamp",
        "is_anomaly",
        cal.hour_of_day("timestamp").alias("hour_of_day"),
        kwh.alias("_kwh"),
    )
    joined = join_bands(base, tariffs)
    return joined.select(
        "device_id",
        "timestamp",
        "is_anomaly",
        "hour_of_day",
        to_double(F.col("_kwh")).alias("kwh"),
        "tier_name",
        "rate_pence_per_kwh",
        pence_double(F.col("_kwh") * rate_exact()).alias("cost_pence"),
    )


def _hourly_clean(readings: DataFrame, **keys) -> DataFrame:
    """Clean rows and exact kWh per device, extra keys (name: column) and hour of day."""
    extra = [c.alias(name) for name, c in keys.items()]
    return (
        clean_readings(readings)
        .groupBy("device_id", *extra, cal.hour_of_day("timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(kwh_exact("wattage")).alias("kwh"),
        )
    )


def _priced(hourly: DataFrame, tariffs: DataFrame) -> DataFrame:
    rate = rate_exact()
    return join_bands(hourly, tariffs).select(
        "*",
        (F.col("kwh") * rate).alias("pence"),
        (F.col("rows").cast(UNITS) * rate).alias("rate_rows"),
    )


def _bill_sums() -> list:
    return [
        F.sum("rows").alias("rows"),
        F.sum("kwh").alias("kwh"),
        F.sum("pence").alias("pence"),
        F.sum("rate_rows").alias("rate_rows"),
    ]


def device_bills(readings: DataFrame, tariffs: DataFrame, **keys) -> DataFrame:
    """Exact clean kWh, pence and rate totals per device (and keys) over priced rows.

    ``keys`` maps extra grouping names to columns of the readings, such as
    ``date=calendar_date("timestamp")``.
    """
    hours = band_hours(tariffs).groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("bands"), F.sum(rate_exact()).alias("rate"))
    clean = clean_readings(readings).select(
        "device_id",
        *[c.alias(name) for name, c in keys.items()],
        cal.hour_of_day("timestamp").alias("hour_of_day"),
        kwh_exact("wattage").alias("kwh"),
    )
    return clean.join(F.broadcast(hours), "hour_of_day").groupBy("device_id", *keys.keys()).agg(
        F.sum("bands").alias("rows"),
        F.sum(F.col("kwh") * F.col("bands")).alias("kwh"),
        F.sum(F.col("kwh") * F.col("rate")).alias("pence"),
        F.sum("rate").alias("rate_rows"),
    )


def cost_by_device(readings: DataFrame, tariffs: DataFrame, devices: DataFrame) -> DataFrame:
    """Clean kWh and time-of-use cost per registered meter, dearest first.

    ``avg_rate_p_per_kwh`` is the mean rate over priced readings, not
    weighted by energy.  A meter registered under two property types gives
    two rows with the same totals.
    """
    bills = device_join(device_bills(readings, tariffs), devices)
    return bills.select(
        "device_id",
        "property_type",
        round_exact(F.col("kwh"), 2).alias("total_kwh"),
        rounded_gbp(F.col("pence")).alias("total_cost_gbp"),
        round_ratio(F.col("rate_rows"), F.col("rows"), 2).alias("avg_rate_p_per_kwh"),
    ).orderBy(F.col("total_cost_gbp").desc_nulls_last(), "device_id", "property_type")


def device_comparison(readings: DataFrame, tariffs: DataFrame, devices: DataFrame) -> DataFrame:
    """Clean kWh (1 decimal) and cost per registered meter, largest consumer first."""
    bills = device_join(device_bills(readings, tariffs), devices)
    return bills.select(
        "device_id",
        "property_type",
        round_exact(F.col("kwh"), 1).alias("total_kwh"),
        rounded_gbp(F.col("pence")).alias("total_cost_gbp"),
    ).orderBy(F.col("total_kwh").desc_nulls_last(), "device_id", "property_type")


def cost_by_property_type(readings: DataFrame, tariffs: DataFrame, devices: DataFrame) -> DataFrame:
    """Clean kWh and cost totalled by property type of the registered meters."""
    bills = device_join(device_bills(readings, tariffs), devices)
    agg = bills.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("device_count"),
        F.sum("kwh").alias("kwh"),
        F.sum("pence").alias("pence"),
    )
    return agg.select(
        "property_type",
        F.col("device_count").cast("long"),
        round_exact(F.col("kwh"), 2).alias("total_kwh"),
        rounded_gbp(F.col("pence")).alias("total_cost_gbp"),
    )


def energy_by_tariff_band(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Clean kWh and cost of each meter split by band (unregistered meters too)."""
    priced = _priced(_hourly_clean(readings), tariffs)
    agg = priced.groupBy("device_id", "tier_name").agg(*_bill_sums())
    return agg.select(
        "device_id",
        "tier_name",
        F.col("rows").cast("long").alias("reading_count"),
        to_double(F.col("kwh")).alias("band_kwh"),
        pence_to_gbp(F.col("pence")).alias("band_cost_gbp"),
    )


def _daily_bills(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    return device_bills(readings, tariffs, date=cal.calendar_date("timestamp"))


def daily_cost_by_device(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Clean kWh and cost per meter and wall-clock day, unrounded."""
    return _daily_bills(readings, tariffs).select(
        "date",
        "device_id",
        to_double(F.col("kwh")).alias("daily_kwh"),
        pence_to_gbp(F.col("pence")).alias("daily_cost_gbp"),
    )


def cumulative_cost(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Running total of each meter's cost, day by day.

    The window runs over the daily table (one row per meter-day).
    """
    running = Window.partitionBy("device_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily = _daily_bills(readings, tariffs)
    return daily.select(
        "date",
        "device_id",
        pence_to_gbp(F.col("pence")).alias("daily_cost_gbp"),
        pence_to_gbp(F.sum(F.coalesce(F.col("pence"), F.lit(0))).over(running)).alias("cum_cost_gbp"),
    )


def monthly_cost_by_device(readings: DataFrame, tariffs: DataFrame, devices: DataFrame) -> DataFrame:
    """Monthly time-of-use bill of each registered meter."""
    bills = device_bills(readings, tariffs, month=cal.month_start("timestamp"))
    return device_join(bills, devices).select(
        "device_id",
        "property_type",
        "month",
        round_exact(F.col("kwh"), 2).alias("total_kwh"),
        rounded_gbp(F.col("pence")).alias("total_cost_gbp"),
    )


def _two_bills(readings: DataFrame, tariffs: DataFrame, other: DataFrame) -> DataFrame:
    """Exact clean kWh per meter and its bills in pence under two tariffs, from one scan of the readings."""

    def rates(bands: DataFrame, name: str) -> DataFrame:
        # Bands that overlap each bill the hour, so their rates add up; at most 24 rows.
        return F.broadcast(band_hours(bands).groupBy("hour_of_day").agg(F.sum(rate_exact()).cast(UNITS).alias(name)))

    hourly = _hourly_clean(readings).join(rates(tariffs, "rate"), "hour_of_day", "left")
    hourly = hourly.join(rates(other, "other_rate"), "hour_of_day", "left")
    totals = {"kwh": F.col("kwh"), "pence": F.col("kwh") * F.col("rate"), "other_pence": F.col("kwh") * F.col("other_rate")}
    return hourly.groupBy("device_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in totals.items()])


def tariff_comparison(readings: DataFrame, tariffs: DataFrame, other: DataFrame, devices: DataFrame) -> DataFrame:
    """Each registered meter's bill under two tariffs, and what the other one would save.

    An hour that a tariff doesn't cover is free under it.
    """
    bills = _two_bills(readings, tariffs, other).join(devices.select("device_id"), "device_id", "left_semi")
    return bills.select(
        "device_id",
        round_exact(F.col("kwh"), 2).alias("total_kwh"),
        rounded_gbp(F.col("pence")).alias("cost_gbp"),
        rounded_gbp(F.col("other_pence")).alias("alt_cost_gbp"),
        rounded_gbp(F.col("pence") - F.col("other_pence")).alias("saving_gbp"),
    )


def tariff_comparison_by_property_type(readings: DataFrame, tariffs: DataFrame, other: DataFrame, devices: DataFrame) -> DataFrame:
    """Mean bill per property type under two tariffs; each meter weighs the same."""
    bills = device_join(_two_bills(readings, tariffs, other), devices).groupBy("property_type")
    sums = bills.agg(F.count(F.lit(1)).alias("device_count"), F.sum("pence").alias("pence"), F.sum("other_pence").alias("other_pence"))
    return sums.select(
        "property_type",
        "device_count",
        round_ratio(F.col("pence"), F.col("device_count"), 2, GBP_UNIT).alias("avg_cost_gbp"),
        round_ratio(F.col("other_pence"), F.col("device_count"), 2, GBP_UNIT).alias("avg_alt_cost_gbp"),
    )


def tariff_band_share(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Share of each meter's priced clean energy drawn in each band.

    A meter whose load sits in dear bands pays more per kWh than its
    neighbours; ``share_pct`` is 100 x band kWh / the meter's kWh over all
    bands, rounded half away from zero to two decimals on the exact value
    (null when the meter's total is not positive).
    """
    per_band = _priced(_hourly_clean(readings), tariffs).groupBy("device_id", "tier_name").agg(
        F.sum("kwh").alias("kwh")
    )
    totals = per_band.groupBy("device_id").agg(F.sum("kwh").alias("_total"))
    joined = per_band.join(totals, "device_id", "inner")
    share = rounded_quotient(F.col("kwh") * F.lit(100), F.col("_total"), 2)
    return joined.select(
        "device_id",
        "tier_name",
        to_double(F.col("kwh")).alias("band_kwh"),
        F.when(F.col("_total") > 0, share).alias("share_pct"),
    )

# The same results stated in plain SQL (DuckDB dialect) over meter_readings,
# tariff_rates and devices, used by the test suite as an independent check.

_PRICED = f"""
  SELECT r.device_id, r.timestamp, {KWH} AS kwh, {RATE} AS rate, t.tier_name
  FROM meter_readings r {BAND_JOIN}
  WHERE r.{CLEAN}
"""

_BILL = f"""
  SELECT device_id, SUM(kwh) AS kwh, SUM(kwh * rate) AS pence, SUM(rate) AS rate_sum, COUNT(*) AS n
  FROM ({_PRICED}) GROUP BY 1
"""

TARIFF_HOUR_MAP_SQL = """
WITH hours AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)),
covered AS (
  SELECT h.hour_of_day, t.tier_name, t.rate_pence_per_kwh
  FROM hours h JOIN tariff_rates t ON h.hour_of_day >= t.start_hour AND h.hour_of_day < t.end_hour
),
n AS (SELECT hour_of_day, COUNT(*) AS bands_at_hour FROM covered GROUP BY 1)
SELECT h.hour_of_day, c.tier_name, c.rate_pence_per_kwh, COALESCE(n.bands_at_hour, 0) AS bands_at_hour
FROM hours h LEFT JOIN covered c USING (hour_of_day) LEFT JOIN n USING (hour_of_day)
"""

PRICED_READINGS_SQL = f"""
SELECT r.device_id, r.timestamp, r.is_anomaly, {HOUR} AS hour_of_day,
       CAST({KWH} AS DOUBLE) AS kwh, t.tier_name, t.rate_pence_per_kwh,
       CAST({KWH} * {RATE} AS DOUBLE) AS cost_pence
FROM meter_readings r {BAND_JOIN}
"""

COST_BY_DEVICE_SQL = f"""
SELECT b.device_id, p.property_type, {sql_round("b.kwh", 2)} AS total_kwh,
       {sql_rounded_gbp("b.pence")} AS total_cost_gbp,
       {sql_ratio("b.rate_sum", "b.n", 2)} AS avg_rate_p_per_kwh
FROM ({_BILL}) b JOIN {PAIRS} p USING (device_id)
ORDER BY total_cost_gbp DESC, device_id, property_type
"""

DEVICE_COMPARISON_SQL = f"""
SELECT b.device_id, p.property_type, {sql_round("b.kwh", 1)} AS total_kwh,
       {sql_rounded_gbp("b.pence")} AS total_cost_gbp
FROM ({_BILL}) b JOIN {PAIRS} p USING (device_id)
ORDER BY total_kwh DESC, device_id, property_type
"""

COST_BY_PROPERTY_TYPE_SQL = f"""
SELECT p.property_type, COUNT(DISTINCT b.device_id) AS device_count,
       {sql_round("SUM(b.kwh)", 2)} AS total_kwh, {sql_rounded_gbp("SUM(b.pence)")} AS total_cost_gbp
FROM ({_BILL}) b JOIN {PAIRS} p USING (device_id)
GROUP BY 1
"""

ENERGY_BY_TARIFF_BAND_SQL = f"""
SELECT device_id, tier_name, COUNT(*) AS reading_count,
       CAST(SUM(kwh) AS DOUBLE) AS band_kwh, {sql_gbp("SUM(kwh * rate)")} AS band_cost_gbp
FROM ({_PRICED}) GROUP BY 1, 2
"""

DAILY_COST_BY_DEVICE_SQL = f"""
SELECT CAST(timestamp AS DATE) AS date, device_id,
       CAST(SUM(kwh) AS DOUBLE) AS daily_kwh, {sql_gbp("SUM(kwh * rate)")} AS daily_cost_gbp
FROM ({_PRICED}) GROUP BY 1, 2
"""

CUMULATIVE_COST_SQL = f"""
WITH d AS (
  SELECT CAST(timestamp AS DATE) AS date, device_id, SUM(kwh * rate) AS pence
  FROM ({_PRICED}) GROUP BY 1, 2
)
SELECT date, device_id, {sql_gbp("pence")} AS daily_cost_gbp,
       {sql_gbp("SUM(COALESCE(pence, 0)) OVER (PARTITION BY device_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cum_cost_gbp
FROM d
"""

MONTHLY_COST_BY_DEVICE_SQL = f"""
WITH m AS (
  SELECT device_id, CAST(date_trunc('month', timestamp) AS DATE) AS month,
         SUM(kwh) AS kwh, SUM(kwh * rate) AS pence
  FROM ({_PRICED}) GROUP BY 1, 2
)
SELECT m.device_id, p.property_type, m.month, {sql_round("m.kwh", 2)} AS total_kwh,
       {sql_rounded_gbp("m.pence")} AS total_cost_gbp
FROM m JOIN {PAIRS} p USING (device_id)
"""

TARIFF_BAND_SHARE_SQL = f"""
WITH b AS (SELECT device_id, tier_name, SUM(kwh) AS kwh FROM ({_PRICED}) GROUP BY 1, 2),
t AS (SELECT device_id, SUM(kwh) AS total FROM b GROUP BY 1)
SELECT b.device_id, b.tier_name, CAST(b.kwh AS DOUBLE) AS band_kwh,
       CASE WHEN t.total > 0 THEN {sql_quotient("b.kwh * 100", "t.total", 2)} END AS share_pct
FROM b JOIN t USING (device_id)
"""
