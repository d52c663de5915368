"""Complete hourly energy series and forecasts from each meter's typical hours.

Both work on measured hours, one row per meter and clock hour, so a meter that
reports every second weighs no more than one that reports hourly.  A meter's
typical hours are a map of at most 73 entries: for each hour of day and day type,
for each hour of day, and overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.operators.profiles import hourly_device_energy

#: Dates at the end of the data that a forecast is tried on.
HELD_OUT_DAYS = 7


def measured_hours(readings: DataFrame) -> DataFrame:
    """``device_id, hour_start, energy_kwh`` of every hour with a clean measured load."""
    return hourly_device_energy(readings).where("energy_kwh is not null").select("device_id", "hour_start", "energy_kwh")


def _keys(hour_start: str) -> list[Column]:
    """Keys of a typical hour, the closest first."""
    hour = cal.hour_of_day(hour_start).cast("string")
    return [F.concat_ws(" ", hour, cal.day_type(hour_start)), hour, F.lit("all")]


def typical_hours(hours: DataFrame, middle=F.avg) -> DataFrame:
    """``device_id, typical``: each meter's mean (or other ``middle``) energy by key."""
    keyed = hours.select("device_id", "energy_kwh", F.explode(F.array(*_keys("hour_start"))).alias("key"))
    means = keyed.groupBy("device_id", "key").agg(middle("energy_kwh").alias("kwh"))
    return means.groupBy("device_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "kwh"))).alias("typical"))


def typical(hour_start: str) -> Column:
    """The closest typical energy that a meter has for an hour."""
    return F.coalesce(*[F.try_element_at("typical", key) for key in _keys(hour_start)])


def gap_filled_hourly_energy(readings: DataFrame) -> DataFrame:
    """Every hour from a meter's first measured one to its last, the missing ones estimated.

    A missing hour gets the mean of the meter's measured hours at that hour of
    day on that day type, or else at that hour, or else of all.
    """
    measured = measured_hours(readings)
    number = F.expr("epoch_micros div 3600000000")
    numbered = measured.withColumn("epoch_micros", cal.epoch_micros("hour_start")).withColumn("number", number)
    following = F.lead("number").over(Window.partitionBy("device_id").orderBy("number"))
    # Each measured hour brings the gap after it along.
    gaps = numbered.withColumn("last", F.coalesce(following - 1, F.col("number")))
    gaps = gaps.select("device_id", "hour_start", "energy_kwh", F.posexplode(F.sequence("number", "last")).alias("after", "_"))
    filled = gaps.select(
        "device_id",
        (F.col("hour_start") + F.make_dt_interval(hours=F.col("after"))).alias("hour_start"),
        F.when(F.col("after") == 0, F.col("energy_kwh")).alias("measured"),
    )
    means = typical_hours(measured).withColumnRenamed("device_id", "meter")
    joined = filled.join(means, F.col("device_id").eqNullSafe(F.col("meter")))
    return joined.select(
        "device_id",
        "hour_start",
        F.coalesce("measured", typical("hour_start")).alias("energy_kwh"),
        F.col("measured").isNull().cast("int").alias("estimated"),
    )


def forecast(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast_kwh`` to hours of the meters that the model knows."""
    return hours.join(model, "device_id").withColumn("forecast_kwh", typical("hour_start")).drop("typical")


def hourly_energy_forecast(readings: DataFrame, model_path: str, days: int = HELD_OUT_DAYS) -> DataFrame:
    """Learn typical hours from all but the last ``days`` dates, save them, and forecast those dates.

    The model is a table at ``model_path``; ``forecast`` applies it to later
    hours.  Medians keep single spikes out of it.
    """
    hours = measured_hours(readings)
    last = F.date_sub(F.lit(hours.agg(F.to_date(F.max("hour_start"))).first()[0]).cast("date"), days)
    day = cal.calendar_date("hour_start")
    typical_hours(hours.where(day <= last), F.median).write.mode("overwrite").parquet(model_path)
    return forecast(hours.where(day > last), saved_forecast(readings.sparkSession, model_path)).select(
        "device_id", "hour_start", "energy_kwh", "forecast_kwh"
    )


def saved_forecast(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.schema("device_id string, typical map<string, double>").parquet(model_path)
