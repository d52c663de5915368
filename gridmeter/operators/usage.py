"""Bills and comparisons from complete hourly energy.

Each takes the rows of ``gap_filled_hourly_energy``, so a meter that reports many
times an hour counts once for that hour, and missing hours count by estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.operators.billing import band_hours

#: Unicode white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def monthly_invoices(hours: DataFrame, tariffs: DataFrame, devices: DataFrame) -> DataFrame:
    """Invoice lines: hours, energy and cost of each registered meter by month and tariff band.

    An hour in several bands is billed in each, and one in no band isn't billed.
    """
    hour = cal.hour_of_day("hour_start")
    estimated = F.col("estimated") == 1
    # At most 24 rows for each meter and month, before bands are joined.
    summed = hours.groupBy("device_id", cal.month_start("hour_start").alias("month"), hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("estimated").alias("estimated"),
        F.sum("energy_kwh").alias("kwh"),
        F.sum(F.when(estimated, F.col("energy_kwh")).otherwise(0.0)).alias("estimated_kwh"),
    )
    billed = summed.join(devices.select("device_id").distinct(), "device_id", "left_semi")
    return (
        billed.join(band_hours(tariffs), "hour_of_day")
        .groupBy("device_id", "month", "tier_name")
        .agg(
            F.sum("hours").alias("billed_hours"),
            F.sum("estimated").alias("estimated_hours"),
            F.sum("kwh").alias("energy_kwh"),
            F.sum("estimated_kwh").alias("estimated_kwh"),
            F.sum(F.col("kwh") * F.col("rate_pence_per_kwh") / 100).alias("cost_gbp"),
        )
    )


def network_peak_shares(hours: DataFrame) -> DataFrame:
    """Each month's hour of greatest load over all meters, and each meter's share of it.

    Loads are compared to six decimals; the earliest hour wins a tie.
    """
    load = hours.groupBy("hour_start").agg(F.sum("energy_kwh").alias("network_kwh"))
    rank = F.struct(F.round("network_kwh", 6), -cal.epoch_micros("hour_start"))
    peaks = load.groupBy(cal.month_start("hour_start").alias("month")).agg(F.max_by(F.struct("hour_start", "network_kwh"), rank).alias("peak"))
    # One row for each month.
    found = hours.join(F.broadcast(peaks.select("month", "peak.*")), "hour_start")
    share = F.when(F.col("network_kwh") != 0, 100 * F.col("energy_kwh") / F.col("network_kwh"))
    return found.select(
        "month", "device_id", F.col("hour_start").alias("peak_hour"), "network_kwh", F.col("energy_kwh").alias("device_kwh"), share.alias("share_pct")
    )


def peer_comparison(hours: DataFrame, devices: DataFrame) -> DataFrame:
    """Each meter's daily energy beside that of properties of the same type and household size.

    Types are compared without outer white space and in lower case.  Register
    entries without a type or a number of occupants don't count.
    """
    group = ["property_type", "occupants"]
    kind = F.lower(F.trim(F.col("property_type"), F.lit(WHITE_SPACE)))
    members = devices.select("device_id", kind.alias("property_type"), "occupants").where("property_type != '' and occupants is not null")
    daily = hours.groupBy("device_id").agg((24 * F.avg("energy_kwh")).alias("daily_kwh"))
    found = daily.join(members.distinct(), "device_id")
    typical = found.groupBy(*group).agg(F.median("daily_kwh").alias("typical_kwh"), (F.count(F.lit(1)) - 1).alias("peer_count"))
    below = F.rank().over(Window.partitionBy(*group).orderBy("daily_kwh")) - 1
    lower = F.when(F.col("peer_count") > 0, 100 * F.col("below") / F.col("peer_count"))
    return (
        found.withColumn("below", below)
        .join(typical, group)
        .select("device_id", *group, "daily_kwh", "peer_count", "typical_kwh", lower.alias("lower_pct"))
    )


def consumption_shifts(hours: DataFrame, min_days: int = 14) -> DataFrame:
    """The day from which each meter's use differs most from before, season aside.

    Only whole days count.  A day's use is divided by that date's norm, the mean over
    all meters of use relative to their own mean, so weather and holidays that
    everyone shares don't look like a shift.  The chosen day splits a meter's days
    into two sides, of at least ``min_days`` each, with the least squared deviation
    from their own means; the earliest wins a tie.  A meter has one row per date
    here, so its windows are bounded by the calendar.
    """
    meter = Window.partitionBy("device_id")
    days = hours.groupBy("device_id", cal.calendar_date("hour_start").alias("date")).agg(F.count(F.lit(1)).alias("hours"), F.sum("energy_kwh").alias("kwh"))
    relative = days.where("hours = 24").withColumn("mean", F.avg("kwh").over(meter)).where("mean > 0")
    norms = relative.groupBy("date").agg(F.avg(F.col("kwh") / F.col("mean")).alias("norm")).where("norm > 0")
    adjusted = relative.join(norms, "date").select("device_id", "date", (F.col("kwh") / F.col("norm")).alias("kwh"))

    sides = {
        "before": meter.orderBy("date").rowsBetween(Window.unboundedPreceding, -1),
        "after": meter.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow),
    }
    splits = adjusted
    for side, rows in sides.items():
        count = F.count("kwh").over(rows)
        splits = splits.withColumns(
            {f"{side}_days": count, f"{side}_kwh": F.avg("kwh").over(rows), f"{side}_deviation": count * F.var_pop("kwh").over(rows)}
        )
    possible = splits.where((F.col("before_days") >= min_days) & (F.col("after_days") >= min_days))
    deviation = F.round(F.col("before_deviation") + F.col("after_deviation"), 6)
    best = possible.groupBy("device_id").agg(F.min_by(F.struct("date", "before_kwh", "after_kwh"), F.struct(deviation, "date")).alias("best"))
    change = F.when(F.col("best.before_kwh") != 0, 100 * (F.col("best.after_kwh") / F.col("best.before_kwh") - 1))
    return best.select("device_id", F.col("best.date").alias("change_date"), "best.before_kwh", "best.after_kwh", change.alias("change_pct"))
