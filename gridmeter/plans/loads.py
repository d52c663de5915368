"""Load jobs: landed CSV lines and readings into the readings tables.

Each job takes DataFrames and output folders; the ``*_job`` functions at
the bottom run them over a folder of meter tables, writing under the
session's checkpoint folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from gridmeter import schemas
from gridmeter.functions.sqltext import DOW, HOUR, ISO_WEEK, KWH
from gridmeter.operators.corrections import bill_corrections
from gridmeter.operators.enrich import enrich
from gridmeter.operators.simulate import simulated_readings
from gridmeter.operators.summary import table_counts
from gridmeter.session import run_location
from gridmeter.sources import lines as landed
from gridmeter.sources import releases, sinks, tables
from gridmeter.sources.lines import VALID_LINES_SQL, VALIDATED_LINES_SQL


class LoadRejected(RuntimeError):
    """A strict load found invalid input and wrote nothing."""


# Full refresh of enriched readings


def full_refresh(readings: DataFrame, path: str, slot_hours: float = 1) -> DataFrame:
    """Replace the readings table with the enriched rows; returns the table."""
    sinks.table_refresh(enrich(readings, slot_hours), path, schemas.ENRICHED_READINGS)
    return readings.sparkSession.read.schema(schemas.ENRICHED_READINGS).parquet(path)


def batch_append(table_path: str, batch: DataFrame) -> DataFrame:
    """Append a batch bound by column name (absent is_anomaly = 0); returns the table."""
    sinks.table_append(batch, table_path, schemas.READINGS)
    return batch.sparkSession.read.schema(schemas.READINGS).parquet(table_path)


# Landed lines with a quarantine


def _load_counts(readings: DataFrame, quarantine: DataFrame) -> DataFrame:
    good = readings.groupBy(
        F.lit("readings").alias("target"), F.lit(None).cast("string").alias("reason")
    ).agg(F.count(F.lit(1)).cast("long").alias("line_count"))
    bad = quarantine.groupBy(F.lit("quarantine").alias("target"), F.col("reason")).agg(
        F.count(F.lit(1)).cast("long").alias("line_count")
    )
    return good.unionByName(bad)


def load_with_quarantine(lines: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Valid lines to readings, invalid ones with a reason to quarantine (both replaced).

    Returns the line count per (target, reason), read back from the tables.
    """
    with sinks.stored(landed.validated_lines(lines), "validated_lines") as validated:
        good, bad = landed.valid_readings(validated), landed.quarantined_lines(validated)
        good.write.mode("overwrite").parquet(readings_path)
        bad.write.mode("overwrite").parquet(quarantine_path)
    # With a declared schema a table without any rows can be read as well.
    read = lines.sparkSession.read
    return _load_counts(read.schema(good.schema).parquet(readings_path), read.schema(bad.schema).parquet(quarantine_path))


# Loads that replace all three tables at once

#: The tables of a full load: schema, and the measure that a control total adds up.
LOADED_TABLES = {
    "readings": (schemas.ENRICHED_READINGS, "kwh"),
    "tariff_rates": (schemas.TARIFFS, "rate_pence_per_kwh"),
    "devices": (schemas.DEVICES, "occupants"),
}


def loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """``readings``, ``tariff_rates`` or ``devices`` as the last finished load into ``out_dir`` left it."""
    return releases.read_table(spark, out_dir, name, LOADED_TABLES[name][0])


def loaded_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``table_name, row_count, control_total`` of the three tables as a reader finds them now."""

    def totals(name: str, measure: str) -> DataFrame:
        total = F.coalesce(F.sum(measure), F.lit(0)).cast("double").alias("control_total")
        found = loaded_table(spark, out_dir, name).agg(F.count(F.lit(1)).alias("row_count"), total)
        return found.select(F.lit(name).alias("table_name"), "row_count", "control_total")

    return reduce(DataFrame.unionByName, [totals(name, measure) for name, (_, measure) in LOADED_TABLES.items()])


def atomic_refresh(readings: DataFrame, tariffs: DataFrame, devices: DataFrame, out_dir: str) -> None:
    """Replace the readings (enriched), tariff and device tables under ``out_dir`` together.

    Readers find the tables of one finished load.  A load that stops part way
    changes nothing for them.
    """
    frames = {"readings": enrich(readings), "tariff_rates": tariffs, "devices": devices}
    conformed = {name: tables.conform(df, LOADED_TABLES[name][0]) for name, df in frames.items()}
    releases.replace_tables(readings.sparkSession, out_dir, conformed)


def full_load(lines: DataFrame, tariffs: DataFrame, devices: DataFrame, out_dir: str) -> DataFrame:
    """Validate everything, then replace the readings, tariff and device tables together.

    Fails with :class:`LoadRejected`, before anything is replaced, when any
    line is invalid, a tariff field is null or a device id occurs twice.
    Returns the row count of each table.
    """
    spark = lines.sparkSession
    repeated_ids = devices.groupBy("device_id").count().where("count > 1")
    null_tariff = tariffs.where(F.greatest(*[F.col(c).isNull() for c in schemas.TARIFFS.fieldNames()]))
    with sinks.stored(landed.validated_lines(lines), "validated_lines") as validated:
        found = {
            "invalid lines": validated.where("reason is not null"),
            "repeated device_id in devices": repeated_ids,
            "null tariff fields": null_tariff,
        }
        problems = [problem for problem, rows in found.items() if not rows.isEmpty()]
        if problems:
            raise LoadRejected("load refused: " + ", ".join(problems))
        frames = {"readings": landed.valid_readings(validated), "tariff_rates": tariffs, "devices": devices}
        releases.replace_tables(spark, out_dir, {name: tables.conform(df, LOADED_TABLES[name][0]) for name, df in frames.items()})
    return table_counts({name: loaded_table(spark, out_dir, name) for name in LOADED_TABLES})


# Incremental load of new export files

LOADED_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("valid_lines", LongType()),
        StructField("invalid_lines", LongType()),
        StructField("batch_id", StringType()),
    ]
)


def _loaded_log(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/loaded_files"
    if sinks.path_exists(spark, path):
        return spark.read.schema(LOADED_FILES).parquet(path)
    return sinks.empty_frame(spark, LOADED_FILES)


def incremental_load(lines: DataFrame, table_dir: str, max_files: int | None = None) -> DataFrame:
    """Append the valid lines of export files not loaded yet; quarantine the rest.

    Data of one run goes to a new ``batch_id`` partition, and the run ends
    by recording its file names with that batch id in ``loaded_files``.
    Readers (:func:`committed_table`) keep only rows whose (file, batch) is
    recorded, so a run that stops part way leaves nothing visible and the
    next run loads those files again: every file is loaded exactly once.
    ``max_files`` loads at most that many new files, oldest first.
    Returns the record of loaded files.
    """
    spark = lines.sparkSession
    table_dir = table_dir.rstrip("/")
    log = _loaded_log(spark, table_dir)
    pending = lines.join(log.select("file_name"), "file_name", "left_anti")
    if max_files is not None:
        first = (
            pending.groupBy("file_name")
            .agg(F.max("landed_at").alias("landed_at"))
            .orderBy("landed_at", "file_name")
            .limit(max_files)
            .select("file_name")
        )
        pending = pending.join(first, "file_name", "left_semi")
    batch_id = uuid.uuid4().hex
    with sinks.stored(landed.validated_lines(pending).withColumn("batch_id", F.lit(batch_id)), "validated_lines") as validated:
        landed.valid_readings(validated).withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(f"{table_dir}/readings")
        landed.quarantined_lines(validated).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "append"
        ).partitionBy("batch_id").parquet(f"{table_dir}/quarantine")
        record = validated.groupBy("file_name").agg(
            F.max("landed_at").alias("landed_at"),
            F.count_if(F.col("reason").isNull()).cast("long").alias("valid_lines"),
            F.count_if(F.col("reason").isNotNull()).cast("long").alias("invalid_lines"),
            F.lit(batch_id).alias("batch_id"),
        )
        record.write.mode("append").parquet(f"{table_dir}/loaded_files")
    return _loaded_log(spark, table_dir).drop("batch_id")


def committed_table(spark: SparkSession, table_dir: str, name: str = "readings") -> DataFrame:
    """Rows of ``readings`` or ``quarantine`` from recorded (file, batch) loads only."""
    table_dir = table_dir.rstrip("/")
    log = _loaded_log(spark, table_dir).select("file_name", "batch_id")
    path = f"{table_dir}/{name}"
    if not sinks.path_exists(spark, path):
        return None
    # The declared columns make a table readable that has no rows yet.
    parsed = landed.validated_lines(sinks.empty_frame(spark, schemas.READING_LINES))
    rows = {"readings": landed.valid_readings, "quarantine": landed.quarantined_lines}[name](parsed)
    data = spark.read.schema(rows.withColumn("batch_id", F.lit("")).schema).parquet(path)
    return data.join(log, ["file_name", "batch_id"], "left_semi").drop("batch_id")


# Keyed merge of landed lines

KEYED_COLUMNS = [
    "device_id",
    "timestamp",
    "voltage",
    "current",
    "wattage",
    "is_anomaly",
    "file_name",
    "line_no",
    "landed_at",
]


def _keyed_lines(lines: DataFrame) -> DataFrame:
    validated = landed.validated_lines(lines)
    return validated.where(F.col("reason").isNull()).select(*KEYED_COLUMNS)


#: What makes one line of a key win over another.
LANDING_ORDER = ("landed_at", "file_name", "line_no")
#: Files written for each day that a merge touches, at most.
FILES_A_DAY = 8


KEYED_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("voltage", schemas.READINGS["voltage"].dataType),
        StructField("current", schemas.READINGS["current"].dataType),
        StructField("wattage", schemas.READINGS["wattage"].dataType),
        StructField("is_anomaly", schemas.READINGS["is_anomaly"].dataType),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)


def key_merge(table_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert one batch of landed lines into the keyed readings table.

    The table is kept by calendar day, and only days with new lines are read and
    written again.  Each key keeps its line landed last, then that of the greatest
    file name and line number.  Picking the latest line is associative and
    idempotent, so the table does not depend on batch sizes, and re-applying a
    batch after a restart changes nothing.
    """
    spark = batch.sparkSession
    day = F.date_format("timestamp", "yyyy-MM-dd").alias("day")
    with sinks.stored(_keyed_lines(batch), "keyed_lines") as incoming:
        # One row for each calendar day.
        days = [r["day"] for r in incoming.select(day).distinct().collect()]
        current = releases.read_table(spark, table_dir, "readings", KEYED_SCHEMA, days)
        slot = F.pmod(F.xxhash64("device_id"), F.lit(FILES_A_DAY)).alias("slot")
        rows = current.unionByName(incoming).select(day, slot, *KEYED_COLUMNS).repartition("day", "slot")
        values = F.struct(*[c for c in KEYED_COLUMNS if c not in ("device_id", "timestamp")])
        latest = rows.groupBy("day", "slot", "device_id", "timestamp").agg(F.max_by(values, F.struct(*LANDING_ORDER)).alias("line"))
        releases.replace_parts(spark, table_dir, "readings", latest.select("day", "device_id", "timestamp", "line.*"), "day", days)
    return keyed_table(spark, table_dir)


def keyed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed readings table as the last finished merge left it."""
    return releases.read_table(spark, table_dir, "readings", KEYED_SCHEMA)


# Jobs over a folder of meter tables


def readings_full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a readings table with the enriched readings."""
    return full_refresh(tables.readings(spark, data_dir), run_location(spark, "readings_full_refresh") + "/readings")


def readings_load_with_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_location(spark, "readings_load_with_quarantine")
    return load_with_quarantine(
        tables.reading_lines(spark, data_dir), f"{base}/readings", f"{base}/quarantine"
    )


def readings_full_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_location(spark, "readings_full_load")
    return full_load(
        tables.reading_lines(spark, data_dir),
        tables.tariffs(spark, data_dir),
        tables.devices(spark, data_dir),
        base,
    )


def readings_incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all export files, then rerun: the rerun finds no new file."""
    base = run_location(spark, "readings_incremental_load")
    lines = tables.reading_lines(spark, data_dir)
    incremental_load(lines, base)
    return incremental_load(lines, base)


def readings_key_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_location(spark, "readings_key_merge")
    return key_merge(base, tables.reading_lines(spark, data_dir))


def bill_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_corrections(tables.reading_lines(spark, data_dir), tables.tariffs(spark, data_dir))


def resent_line_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.resent_line_repair(tables.reading_lines(spark, data_dir))


def readings_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings to CSV and read the files back with the readings schema."""
    path = run_location(spark, "readings_csv_export")
    sinks.csv_export(tables.readings(spark, data_dir), path)
    return tables.csv_ingest(spark, path)


def simulated_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write half a year of made-up readings for the registered meters as sorted CSV files, and read them."""
    path = run_location(spark, "simulated_readings")
    sinks.write_csv(simulated_readings(tables.devices(spark, data_dir)), path)
    return tables.csv_ingest(spark, path)


def readings_month_partitioned_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_location(spark, "readings_month_partitioned_write")
    sinks.write_month_partitioned(tables.readings(spark, data_dir), path)
    return spark.read.parquet(path)


def parse_reading_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.parse_reading_lines(tables.reading_lines(spark, data_dir))


def late_reading_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.late_reading_report(tables.reading_lines(spark, data_dir))


def resent_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.resent_file_report(tables.reading_lines(spark, data_dir))


# The same results stated in plain SQL (DuckDB dialect) over the meter tables,
# used by the test suite as an independent check.

_ENRICHED = f"""
SELECT timestamp, device_id, voltage, current, wattage, is_anomaly,
       {HOUR} AS hour_of_day, {DOW} AS day_of_week, {ISO_WEEK} AS iso_week, CAST({KWH} AS DOUBLE) AS kwh
FROM meter_readings
"""

READINGS_FULL_REFRESH_SQL = _ENRICHED

READINGS_MONTH_PARTITIONED_WRITE_SQL = f"""
SELECT *, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM ({_ENRICHED})
"""

READINGS_CSV_EXPORT_SQL = """
SELECT date_trunc('second', timestamp) AS timestamp, device_id, voltage, current, wattage, is_anomaly
FROM meter_readings
"""

STACKED_READINGS_SQL = """
SELECT timestamp, device_id, voltage, current, wattage, is_anomaly FROM meter_readings
UNION ALL
SELECT timestamp, device_id, voltage, current, wattage, is_anomaly FROM meter_readings
"""

READINGS_LOAD_WITH_QUARANTINE_SQL = f"""
SELECT CASE WHEN reason IS NULL THEN 'readings' ELSE 'quarantine' END AS target, reason,
       COUNT(*) AS line_count
FROM ({VALIDATED_LINES_SQL}) GROUP BY 1, 2
"""

READINGS_INCREMENTAL_LOAD_SQL = f"""
SELECT file_name, MAX(landed_at) AS landed_at,
       COUNT(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines
FROM ({VALIDATED_LINES_SQL}) GROUP BY 1
"""

READINGS_KEY_MERGE_SQL = f"""
SELECT device_id, timestamp, voltage, current, wattage, is_anomaly, file_name, line_no, landed_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY device_id, timestamp
                               ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
  FROM ({VALID_LINES_SQL})
) WHERE rn = 1
"""
