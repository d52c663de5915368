"""Sustained high load: gaps-and-islands over each meter's clean readings.

A clean reading is high when its wattage is strictly above the limit.
High readings at times a <= b belong to one run when no clean reading at
or below the limit has a time in (a, b]; anomalous rows and missing hours
do not break a run.  ``run_grp``, the number of clean low readings at or
before a row's time (ties included), is therefore equal for the readings
of one run, and a run is a group of high readings sharing it.

A window over a meter's whole history would put a site meter that reports
many times an hour into one task.  Readings are numbered within time slices
instead.  Equal timestamps always share a slice, so ties count as in a RANGE
frame.  Run reports then reduce each slice to its pieces of runs, and only the
pieces at a slice's edges are put together per meter: at most three rows a
slice, however many readings it holds.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.functions import calendar as cal
from gridmeter.functions.numeric import exact, round_exact, round_ratio
from gridmeter.operators.enrich import clean_readings

#: Length of a time slice; one task numbers one meter's readings in it.
SLICE_HOURS = 6
HOUR_MICROS = 3_600_000_000
#: Readings that one task puts in order, about; their sorting and grouping takes some 500 bytes each.
TASK_ROWS = 1_000_000


def _micros(hours) -> int:
    if isinstance(hours, timedelta):
        return int(hours / timedelta(microseconds=1))
    return int(round(float(hours) * HOUR_MICROS))


def _tasks(readings: DataFrame) -> int:
    """Number of tasks that keeps each at about ``TASK_ROWS`` readings, however well they compress."""
    return max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / TASK_ROWS))


def _sliced(readings: DataFrame, watts: float, slice_hours: float, tasks: int) -> DataFrame:
    """Clean rows with their high-load flag and the start of their time slice, dealt to tasks by slice."""
    at = cal.epoch_micros("timestamp")
    rows = clean_readings(readings).select(
        "device_id",
        "timestamp",
        "wattage",
        F.when(F.col("wattage") > F.lit(watts), 1).otherwise(0).cast("int").alias("over_thresh"),
        (at - F.pmod(at, F.lit(_micros(slice_hours)))).alias("_slice"),
    )
    return rows.repartition(tasks, "device_id", "_slice")


def _earlier_slices(*keys: str):
    return Window.partitionBy(*keys).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)


def run_groups(
    readings: DataFrame, watts: float = schemas.THRESHOLD_WATTS, slice_hours: float = SLICE_HOURS
) -> DataFrame:
    """Each clean reading with its high-load flag and run group."""
    rows = _sliced(readings, watts, slice_hours, _tasks(readings))
    low = (1 - F.col("over_thresh")).cast("long")
    lows = rows.groupBy("device_id", "_slice").agg(F.sum(low).alias("_lows"))
    earlier = F.coalesce(F.sum("_lows").over(_earlier_slices("device_id")), F.lit(0))
    within = F.sum(low).over(Window.partitionBy("device_id", "_slice").orderBy("timestamp"))
    return (
        rows.withColumn("_within", within)
        .join(lows.select("device_id", "_slice", earlier.alias("_earlier")), ["device_id", "_slice"])
        .select("device_id", "timestamp", "wattage", "over_thresh", (F.col("_earlier") + F.col("_within")).alias("run_grp"))
    )


def _over(gap: Column, limit) -> Column:
    return F.coalesce(gap > F.lit(_micros(limit)), F.lit(False)).cast("long")


def whole_runs(readings: DataFrame, watts: float, max_gap=None, slice_hours: float = SLICE_HOURS) -> DataFrame:
    """Every run: ``device_id, window_start, window_end, readings``, exact ``total`` and greatest wattage ``peak``.

    A break is a low reading or, with ``max_gap``, too long a time without a
    clean reading.  Within a slice a run piece is known by the breaks before it.
    """
    in_slice = Window.partitionBy("device_id", "_slice")
    in_order = in_slice.orderBy("timestamp")
    tasks = _tasks(readings)
    rows = _sliced(readings, watts, slice_hours, tasks)
    breaks = (1 - F.col("over_thresh")).cast("long")
    if max_gap is not None:
        at = cal.epoch_micros("timestamp")
        rows = rows.withColumn("_gap", _over(at - F.lag(at).over(in_order), max_gap))
        breaks = breaks + F.col("_gap")
    rows = rows.withColumn("_breaks", F.sum(breaks).over(in_order))
    # The low readings of a slice share one row, without a piece number.
    pieces = rows.groupBy("device_id", "_slice", F.when(F.col("over_thresh") == 1, F.col("_breaks")).alias("_piece")).agg(
        F.min("timestamp").alias("_from"),
        F.max("timestamp").alias("_to"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(exact("wattage")).alias("_sum"),
        F.max("wattage").alias("_max"),
        F.max("_breaks").alias("_breaks"),
    )
    piece = F.col("_piece")
    pieces = pieces.select(
        "*",
        F.max("_breaks").over(in_slice).alias("_all"),
        F.min("_from").over(in_slice).alias("_first"),
        F.max("_to").over(in_slice).alias("_last"),
        # One row speaks for its slice: the low readings or, without any, the first piece.
        (F.row_number().over(in_slice.orderBy(piece.asc_nulls_first())) == 1).alias("_speaks"),
    )
    # Only pieces that touch a slice's edge can go on in another slice; the others stay in seats of their own.
    inner = (piece > 0) & (piece < F.col("_all"))
    pieces = pieces.withColumn("_seat", F.when(inner, F.col("_slice"))).repartition(tasks, "device_id", "_seat")
    earlier = _earlier_slices("device_id", "_seat")
    offset = F.coalesce(F.sum(F.when(F.col("_speaks"), F.col("_all"))).over(earlier), F.lit(0))
    if max_gap is not None:
        since = cal.epoch_micros("_first") - cal.epoch_micros(F.max("_last").over(earlier))
        pieces = pieces.withColumn("_gap", F.when(F.col("_speaks"), _over(since, max_gap)))
        offset = offset + F.coalesce(F.sum("_gap").over(Window.partitionBy("device_id", "_seat").orderBy("_slice")), F.lit(0))
    return (
        pieces.withColumn("_run", offset + piece)
        .where(piece.isNotNull())
        .groupBy("device_id", "_seat", "_run")
        .agg(
            F.min("_from").alias("window_start"),
            F.max("_to").alias("window_end"),
            F.sum("_n").alias("readings"),
            F.sum("_sum").alias("total"),
            F.max("_max").alias("peak"),
        )
        .drop("_seat", "_run")
    )


def sustained_runs(
    readings: DataFrame,
    watts: float = schemas.THRESHOLD_WATTS,
    min_readings: int = schemas.MIN_RUN_READINGS,
    max_gap=None,
    slice_hours: float = SLICE_HOURS,
) -> DataFrame:
    """Every run of at least ``min_readings`` consecutive clean high readings.

    With ``max_gap`` (hours, or a timedelta) a run also breaks where two
    time-adjacent clean readings of the meter are more than that apart.
    """
    runs = whole_runs(readings, watts, max_gap, slice_hours).where(F.col("readings") >= min_readings)
    return runs.select(
        "device_id",
        "window_start",
        "window_end",
        F.col("readings").alias("consecutive_hours"),
        round_ratio(F.col("total"), F.col("readings"), 1).alias("avg_wattage_w"),
        round_exact(exact("peak"), 1).alias("max_wattage_w"),
    )


def sustained_runs_with_gap(
    readings: DataFrame,
    watts: float = schemas.THRESHOLD_WATTS,
    min_readings: int = schemas.MIN_RUN_READINGS,
    max_gap=1,
) -> DataFrame:
    """Runs that also break where consecutive clean readings are more than max_gap apart."""
    return sustained_runs(readings, watts, min_readings, max_gap)


def high_consumption(
    readings: DataFrame,
    watts: float = schemas.THRESHOLD_WATTS,
    min_readings: int = schemas.MIN_RUN_READINGS,
    k: int = schemas.TOP_RUNS,
    max_gap=None,
) -> DataFrame:
    """The k longest runs over all meters (ties by device_id, then window_start)."""
    runs = sustained_runs(readings, watts, min_readings, max_gap)
    return runs.orderBy(
        F.col("consecutive_hours").desc(), F.col("device_id").asc(), F.col("window_start").asc()
    ).limit(k)


def run_summary_by_device(
    readings: DataFrame,
    watts: float = schemas.THRESHOLD_WATTS,
    min_readings: int = schemas.MIN_RUN_READINGS,
) -> DataFrame:
    """Per meter: number of qualifying runs, their readings, longest run, first and last."""
    runs = sustained_runs(readings, watts, min_readings)
    return runs.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("long").alias("run_count"),
        F.sum("consecutive_hours").cast("long").alias("run_readings"),
        F.max("consecutive_hours").cast("long").alias("longest_run"),
        F.min("window_start").alias("first_run_start"),
        F.max("window_end").alias("last_run_end"),
    )


def sustained_runs_by_week(
    readings: DataFrame,
    watts: float = schemas.THRESHOLD_WATTS,
    min_readings: int = schemas.MIN_RUN_READINGS,
) -> DataFrame:
    """Runs, meters with runs and run readings by ISO year and week of the run's start."""
    runs = sustained_runs(readings, watts, min_readings)
    return runs.groupBy(
        cal.iso_year("window_start").alias("iso_year"), cal.iso_week("window_start").alias("iso_week")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("run_count"),
        F.countDistinct("device_id").cast("long").alias("device_count"),
        F.sum("consecutive_hours").cast("long").alias("run_readings"),
    )
