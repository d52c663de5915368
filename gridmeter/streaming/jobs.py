"""Streaming jobs: ingest, hourly load, weekly anomaly rate, watermarked daily
energy, per-meter totals and sustained-load alerts.

Result tables are written from ``foreachBatch`` so that a replayed batch leaves
the same content, and each table is exactly-once even though ``foreachBatch``
itself is at-least-once.  Aggregates run in update mode.  Small tables keep one
folder per batch with the rows it changed, of which :func:`read_updates` takes
the newest per key; the hourly and daily tables are merged day by day instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from gridmeter import schemas
from gridmeter.functions import calendar as cal
from gridmeter.functions.energy import kwh_exact
from gridmeter.functions.numeric import WIDE, exact, mean_double, pct, to_double
from gridmeter.functions.sqltext import KWH, W, sql_mean, sql_pct
from gridmeter.operators import runs as run_ops
from gridmeter.sources import lines as landed
from gridmeter.sources import releases, sinks
from gridmeter.sources.lines import VALID_LINES_SQL

#: Files written for each day that a batch changes, at most: 24 rows for each meter need more than one.
HOURLY_FILES = 8
DAILY_FILES = 1
#: How far a line's reading time may lie behind the newest one that landed before it.
ALLOWED_DELAY_HOURS = 48


def landed_lines_stream(spark: SparkSession, landing_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines as a stream of Parquet files, oldest file first.

    ``files_per_batch`` bounds the files per micro-batch (one file per
    batch replays arrival order exactly).
    """
    reader = spark.readStream.schema(schemas.READING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_glob)


def valid_lines(stream: DataFrame) -> DataFrame:
    """Valid landed lines with parsed fields and their landing time."""
    v = landed.validated_lines(stream)
    return v.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "landed_at", "timestamp", "device_id", "voltage", "current", "wattage", "is_anomaly"
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(df: DataFrame, checkpoint: str, sink, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(sink)
        .start()
    )


def batch_folder_sink(table_dir: str):
    """foreachBatch sink writing each batch to ``batch_id=<id>`` (replays overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def read_updates(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """Current rows of an update-mode table: the newest row per key."""
    return sinks.latest_by_key(spark.read.parquet(table_dir), keys, "batch_id").drop("batch_id")


def current_rows_sink(table_dir: str, keys: list[str], time_col: str):
    """foreachBatch sink that keeps one current row for each key, in parts by the day of ``time_col``.

    Update mode hands over the full new row of every key that a batch changed.
    Only the days of those rows are read and written again, and a replayed batch
    leaves the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.date_format(time_col, "yyyy-MM-dd").alias("day")
        with sinks.stored(batch, "changed_rows") as changed:
            # One row for each calendar day.
            days = [r["day"] for r in changed.select(day).distinct().collect()]
            if not days:
                return
            kept = releases.read_table(spark, table_dir, "current", batch.schema, days).join(changed, keys, "left_anti")
            _replace_days(spark, table_dir, kept.unionByName(changed), time_col, days, HOURLY_FILES)

    return write


def _replace_days(spark: SparkSession, table_dir: str, rows: DataFrame, time_col: str, days: list[str], files: int) -> None:
    """Replace the listed days of the current table, each with up to ``files`` files that split its meters."""
    day = F.date_format(time_col, "yyyy-MM-dd").alias("day")
    slot = F.pmod(F.xxhash64("device_id"), F.lit(files)).alias("slot")
    dealt = rows.select("*", day, slot).repartition("day", "slot").drop("slot")
    releases.replace_parts(spark, table_dir, "current", dealt, "day", days)


# Ingest


def ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> list[StreamingQuery]:
    """Append valid lines to ``readings`` and invalid ones to ``quarantine``.

    Two file-sink queries over the same source, each exactly-once through
    its own checkpoint and the file sink's commit log.
    """
    validated = landed.validated_lines(stream)
    out = []
    for name, df in (
        ("readings", landed.valid_readings(validated)),
        ("quarantine", landed.quarantined_lines(validated)),
    ):
        out.append(
            df.writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    return out


# Windowed and grouped aggregates


def hourly_load(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Per meter and clock hour: lines, clean lines, mean clean wattage, anomalies.

    Late lines are kept whatever their delay, so there is no watermark and
    the state keeps every (meter, hour) seen.  :func:`read_hourly_load` gives
    the current table.
    """
    v = valid_lines(stream)
    clean = F.col("is_anomaly") == 0
    agg = v.groupBy("device_id", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(clean).alias("clean_lines"),
        F.count(F.when(clean, F.col("wattage"))).alias("_n"),
        F.sum(F.when(clean, exact("wattage"))).alias("_s"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomaly_count"),
    )
    out = agg.select(
        "device_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("line_count").cast("long"),
        F.col("clean_lines").cast("long"),
        mean_double(F.col("_s"), F.col("_n")).alias("avg_wattage"),
        F.col("anomaly_count").cast("long"),
    )
    return _start(out, checkpoint, current_rows_sink(table_dir, ["device_id", "window_start"], "window_start"))


HOURLY_LOAD = StructType(
    [
        StructField("device_id", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("line_count", LongType()),
        StructField("clean_lines", LongType()),
        StructField("avg_wattage", DoubleType()),
        StructField("anomaly_count", LongType()),
    ]
)


def read_hourly_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each meter's hours as they stand after the last finished batch."""
    return releases.read_table(spark, table_dir, "current", HOURLY_LOAD)


def anomaly_by_week(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Running anomaly rate per ISO year and week of the reading time."""
    v = valid_lines(stream)
    agg = v.groupBy(
        cal.iso_year("timestamp").alias("iso_year"), cal.iso_week("timestamp").alias("iso_week")
    ).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomaly_count"),
    )
    out = agg.select(
        "iso_year",
        "iso_week",
        F.col("total_lines").cast("long"),
        F.col("anomaly_count").cast("long"),
        pct(F.col("anomaly_count"), F.col("total_lines")).alias("anomaly_pct"),
    )
    return _start(out, checkpoint, batch_folder_sink(table_dir))


DAILY_ENERGY = StructType(
    [
        StructField("device_id", StringType()),
        StructField("date", DateType()),
        StructField("line_count", LongType()),
        StructField("kwh", WIDE),
        # The two figures as they stood before the batch that last changed the day.
        StructField("lines_before", LongType()),
        StructField("kwh_before", WIDE),
        StructField("batch_id", LongType()),
    ]
)
NEWEST_READING = StructType([StructField("newest", TimestampNTZType())])


def daily_energy_watermarked(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Daily clean kWh per meter, without lines that land more than 48 hours behind.

    Each export file has its own watermark: the greatest reading time of valid
    lines, clean or not, in all files that landed before it, less 48 hours.  So
    the result doesn't depend on how many files a batch holds.  A file is judged
    whole, so its lines must land together, and batches must come in landing order.

    Late lines go before anything is summed.  What is kept between batches is one
    row for each meter and day, of which a batch rewrites only the days it adds
    to, and the greatest reading time so far.
    """

    allowed = F.make_dt_interval(hours=F.lit(ALLOWED_DELAY_HOURS))

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with sinks.stored(batch, "daily_energy_lines") as lines:
            files = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"), F.max("timestamp").alias("newest"))
            before = sinks.read_latest(spark, f"{table_dir}/newest", NEWEST_READING, before=batch_id)
            if before is not None:
                files = files.unionByName(before, allowMissingColumns=True)
            # One row for each file of the batch, after the row of all earlier batches.
            earlier = Window.orderBy(F.asc_nulls_first("landed_at"), "file_name").rowsBetween(Window.unboundedPreceding, -1)
            marks = files.select("file_name", (F.max("newest").over(earlier) - allowed).alias("watermark"))
            in_time = lines.join(marks, "file_name").where("is_anomaly = 0 and (watermark is null or timestamp >= watermark)")
            added = in_time.groupBy("device_id", cal.calendar_date("timestamp").alias("date")).agg(
                F.count(F.lit(1)).alias("line_count"), F.sum(kwh_exact("wattage")).cast(WIDE).alias("kwh")
            )
            with sinks.stored(added, "daily_energy_added") as added:
                _add_to_days(spark, table_dir, added, batch_id)
            sinks.write_version(files.agg(F.max("newest").alias("newest")), f"{table_dir}/newest", batch_id)

    kept = ["file_name", "landed_at", "timestamp", "device_id", "wattage", "is_anomaly"]
    return _start(valid_lines(stream).select(*kept), checkpoint, add, mode="append")


def _add_to_days(spark: SparkSession, table_dir: str, added: DataFrame, batch_id: int) -> None:
    """Add a batch's sums to the stored days; a replayed batch starts from the figures before it."""
    # One row for each calendar day.
    days = [str(r["date"]) for r in added.select("date").distinct().collect()]
    if not days:
        return
    replayed = F.col("batch_id") == batch_id
    old = releases.read_table(spark, table_dir, "current", DAILY_ENERGY, days).select(
        "device_id",
        "date",
        F.when(replayed, F.col("lines_before")).otherwise(F.col("line_count")).alias("lines_before"),
        F.when(replayed, F.col("kwh_before")).otherwise(F.col("kwh")).alias("kwh_before"),
    )
    both = old.unionByName(added, allowMissingColumns=True).groupBy("device_id", "date")
    sums = both.agg(*[F.sum(name).alias(name) for name in ("lines_before", "kwh_before", "line_count", "kwh")])

    def total(now: str, before: str):
        return F.coalesce(F.col(now) + F.col(before), now, before).cast(DAILY_ENERGY[now].dataType).alias(now)

    rows = sums.select(
        "device_id",
        "date",
        total("line_count", "lines_before"),
        total("kwh", "kwh_before"),
        "lines_before",
        "kwh_before",
        F.lit(batch_id).cast("long").alias("batch_id"),
    ).where("line_count > 0")
    _replace_days(spark, table_dir, rows, "date", days, DAILY_FILES)


def read_daily_energy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily clean kWh per meter as it stands after the last finished batch."""
    found = releases.read_table(spark, table_dir, "current", DAILY_ENERGY)
    return found.select("device_id", "date", "line_count", to_double(F.col("kwh")).alias("daily_kwh"))


# Per-meter totals merged batch by batch

TOTALS_COLUMNS = ["device_id", "valid_lines", "clean_lines", "clean_kwh", "first_ts", "last_ts", "last_landed_at"]


def _batch_totals(lines: DataFrame) -> DataFrame:
    clean = F.col("is_anomaly") == 0
    return lines.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("long").alias("valid_lines"),
        F.count_if(clean).cast("long").alias("clean_lines"),
        F.sum(F.when(clean, kwh_exact("wattage"))).cast(WIDE).alias("clean_kwh"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max("landed_at").alias("last_landed_at"),
    )


def merge_totals(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert or update totals by device_id: sums add, bounds widen."""
    if current is None:
        return batch
    c, b = current.alias("c"), batch.alias("b")
    j = c.join(b, "device_id", "full_outer")

    def add(name):
        return (F.coalesce(F.col(f"c.{name}"), F.lit(0)) + F.coalesce(F.col(f"b.{name}"), F.lit(0))).alias(name)

    def nsum(name):
        return F.when(
            F.col(f"c.{name}").isNull() & F.col(f"b.{name}").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col(f"c.{name}"), F.lit(0)) + F.coalesce(F.col(f"b.{name}"), F.lit(0))).cast(
            WIDE
        ).alias(name)

    return j.select(
        "device_id",
        add("valid_lines").cast("long").alias("valid_lines"),
        add("clean_lines").cast("long").alias("clean_lines"),
        nsum("clean_kwh"),
        F.least("c.first_ts", "b.first_ts").alias("first_ts"),
        F.greatest("c.last_ts", "b.last_ts").alias("last_ts"),
        F.greatest("c.last_landed_at", "b.last_landed_at").alias("last_landed_at"),
    )


def device_totals(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep per-meter totals current, merging each batch into the table by device_id.

    Batch k writes version k from the newest version before k and the
    batch, so a replay of batch k after a restart rewrites the same
    version and no batch is counted twice.
    """
    v = valid_lines(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = sinks.read_latest(spark, table_dir, _totals_schema(spark), before=batch_id)
        merged = merge_totals(previous, _batch_totals(batch))
        sinks.write_version(merged, table_dir, batch_id)

    return _start(v, checkpoint, merge, mode="append")


def _totals_schema(spark: SparkSession):
    return StructType(
        [
            StructField("device_id", StringType()),
            StructField("valid_lines", LongType()),
            StructField("clean_lines", LongType()),
            StructField("clean_kwh", DecimalType(38, 0)),
            StructField("first_ts", TimestampNTZType()),
            StructField("last_ts", TimestampNTZType()),
            StructField("last_landed_at", TimestampNTZType()),
        ]
    )


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    t = sinks.read_latest(spark, table_dir, _totals_schema(spark))
    return t.withColumn("clean_kwh", to_double(F.col("clean_kwh")))


# Sustained-load alerts revised by late lines

ALERT_COLUMNS = ["device_id", "window_start", "window_end", "line_count", "max_wattage"]


def high_load_alerts(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    watts: float = schemas.THRESHOLD_WATTS,
    min_lines: int = schemas.MIN_RUN_READINGS,
) -> StreamingQuery:
    """Alerts for runs of at least ``min_lines`` clean lines above ``watts``.

    Runs follow reading time, not arrival, so a late line can extend or
    split a run.  For every meter with new clean lines each batch finds the
    cut: the last clean low line before the earliest new one.  Runs that start
    before the cut cannot change; those from the cut on are found again and
    replace the old ones in a new alert version.

    Each batch adds its clean lines to the line history, by day, and the last
    low line of every meter and day to a much smaller table.  The cut's day
    comes from that table, so only the history from that day on is read.
    """
    v = valid_lines(stream)
    out_dir = out_dir.rstrip("/")
    is_low = ~F.coalesce(F.col("wattage") > F.lit(watts), F.lit(False))

    def revise(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with sinks.stored(batch.where("is_anomaly = 0").withColumn("day", cal.calendar_date("timestamp")), "alert_lines") as new:
            _revise(spark, new, batch_id)

    def _so_far(spark: SparkSession, name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}").where(F.col("batch_id") <= batch_id)

    def _revise(spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        if new.isEmpty():
            return
        new.write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/lines/batch_id={batch_id}")
        days = new.groupBy("device_id", "day").agg(F.max(F.when(is_low, F.col("timestamp"))).alias("last_low"))
        days.write.mode("overwrite").parquet(f"{out_dir}/days/batch_id={batch_id}")

        earliest = new.groupBy("device_id").agg(F.min("timestamp").alias("_tmin"))
        before = _so_far(spark, "days", batch_id).join(earliest, "device_id").where(F.col("day") <= F.to_date("_tmin"))
        earlier_low = F.when(F.col("day") < F.to_date("_tmin"), F.col("last_low"))
        # Without an earlier day that has a low line, the meter's history counts from its first day.
        start = F.coalesce(F.to_date(F.max(earlier_low)), F.min("day")).alias("_day")
        starts = before.groupBy("device_id", "_tmin").agg(start)
        with sinks.stored(starts, "alert_starts") as starts:
            first_day = starts.agg(F.min("_day")).first()[0]
            history = _so_far(spark, "lines", batch_id).where(F.col("day") >= F.lit(first_day)).join(starts, "device_id").where("day >= _day")
            low = history.where(is_low & (F.col("timestamp") < F.col("_tmin")))
            cuts = low.groupBy("device_id").agg(F.max("timestamp").alias("_cut"))
            with sinks.stored(starts.join(cuts, "device_id", "left").select("device_id", "_cut"), "alert_cuts") as scope:
                _replace_alerts(spark, history.select(*schemas.READING_COLUMNS), scope, batch_id)

    def _replace_alerts(spark: SparkSession, history: DataFrame, scope: DataFrame, batch_id: int) -> None:
        affected = history.join(scope, "device_id").where("_cut IS NULL OR timestamp >= _cut").select(*schemas.READING_COLUMNS)
        found = run_ops.whole_runs(affected, watts).withColumnsRenamed({"readings": "line_count", "peak": "max_wattage"})
        fresh = found.where(F.col("line_count") >= min_lines).select(*ALERT_COLUMNS)
        previous = sinks.read_latest(spark, f"{out_dir}/alerts", _alert_schema(), before=batch_id)
        if previous is not None:
            untouched = previous.join(scope, "device_id", "left_anti")
            kept = previous.join(scope, "device_id", "inner").where(
                F.col("_cut").isNotNull() & (F.col("window_start") < F.col("_cut"))
            ).select(*ALERT_COLUMNS)
            fresh = untouched.unionByName(kept).unionByName(fresh)
        sinks.write_version(fresh, f"{out_dir}/alerts", batch_id)

    return _start(v, checkpoint, revise, mode="append")


def _alert_schema():
    return StructType(
        [
            StructField("device_id", StringType()),
            StructField("window_start", TimestampNTZType()),
            StructField("window_end", TimestampNTZType()),
            StructField("line_count", LongType()),
            StructField("max_wattage", DoubleType()),
        ]
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    found = sinks.read_latest(spark, f"{out_dir.rstrip('/')}/alerts", _alert_schema())
    return sinks.empty_frame(spark, _alert_schema()) if found is None else found


# Final results of the streams stated in plain SQL (DuckDB dialect) over
# reading_lines, used by the test suite as an independent check.

STREAM_INGEST_SQL = f"""
SELECT file_name, line_no, timestamp, device_id, voltage, current, wattage, is_anomaly,
       CAST(hour(timestamp) AS INTEGER) AS hour_of_day, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(week(timestamp) AS INTEGER) AS iso_week, CAST({KWH} AS DOUBLE) AS kwh
FROM ({VALID_LINES_SQL})
"""

HOURLY_LOAD_SQL = f"""
SELECT device_id, date_trunc('hour', timestamp) AS window_start,
       date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS line_count, COUNT(*) FILTER (WHERE is_anomaly = 0) AS clean_lines,
       {sql_mean(f"SUM(CASE WHEN is_anomaly = 0 THEN {W} END)", "COUNT(CASE WHEN is_anomaly = 0 THEN wattage END)")} AS avg_wattage,
       COUNT(*) FILTER (WHERE is_anomaly = 1) AS anomaly_count
FROM ({VALID_LINES_SQL}) GROUP BY 1, 2, 3
"""

ANOMALY_BY_WEEK_STREAM_SQL = f"""
SELECT CAST(isoyear(timestamp) AS INTEGER) AS iso_year, CAST(week(timestamp) AS INTEGER) AS iso_week,
       COUNT(*) AS total_lines, COUNT(*) FILTER (WHERE is_anomaly = 1) AS anomaly_count,
       {sql_pct("COUNT(*) FILTER (WHERE is_anomaly = 1)", "COUNT(*)")} AS anomaly_pct
FROM ({VALID_LINES_SQL}) GROUP BY 1, 2
"""

DEVICE_TOTALS_SQL = f"""
SELECT device_id, COUNT(*) AS valid_lines, COUNT(*) FILTER (WHERE is_anomaly = 0) AS clean_lines,
       CAST(SUM(CASE WHEN is_anomaly = 0 THEN {KWH} END) AS DOUBLE) AS clean_kwh,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts, MAX(landed_at) AS last_landed_at
FROM ({VALID_LINES_SQL}) GROUP BY 1
"""

DAILY_ENERGY_WATERMARK_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
files AS (
  SELECT file_name, MAX(landed_at) AS landed_at FROM reading_lines GROUP BY 1
),
file_max AS (
  SELECT f.file_name, f.landed_at, MAX(v.timestamp) AS max_ts
  FROM files f LEFT JOIN v USING (file_name) GROUP BY 1, 2
),
marks AS (
  SELECT file_name,
         MAX(max_ts) OVER (ORDER BY landed_at, file_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR AS watermark
  FROM file_max
)
SELECT v.device_id, CAST(v.timestamp AS DATE) AS date, COUNT(*) AS line_count,
       CAST(SUM({KWH.replace("wattage", "v.wattage")}) AS DOUBLE) AS daily_kwh
FROM v JOIN marks m USING (file_name)
WHERE v.is_anomaly = 0 AND (m.watermark IS NULL OR v.timestamp >= m.watermark)
GROUP BY 1, 2
"""

HIGH_LOAD_ALERTS_SQL = f"""
WITH f AS (
  SELECT device_id, timestamp, wattage, CASE WHEN wattage > 800 THEN 1 ELSE 0 END AS over_thresh
  FROM ({VALID_LINES_SQL}) WHERE is_anomaly = 0
), g AS (
  SELECT *, SUM(1 - over_thresh) OVER (PARTITION BY device_id ORDER BY timestamp
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM f
)
SELECT device_id, MIN(timestamp) AS window_start, MAX(timestamp) AS window_end,
       COUNT(*) AS line_count, MAX(wattage) AS max_wattage
FROM g WHERE over_thresh = 1 GROUP BY device_id, grp HAVING COUNT(*) >= 3
"""
