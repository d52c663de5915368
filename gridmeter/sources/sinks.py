"""Table writers: full refresh, append by name, CSV export, partitioned writes,
and versioned tables for merges.

Tables are Parquet folders.  A merge cannot overwrite the folder it reads,
so merged tables are kept as numbered versions ``v=<n>`` under one folder;
Spark's job-commit marker ``_SUCCESS`` says a version is complete, and
readers take the newest complete one.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmeter import schemas
from gridmeter.functions import calendar as cal
from gridmeter.operators.enrich import enrich
from gridmeter.session import run_location
from gridmeter.sources.tables import conform

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def table_refresh(df: DataFrame, path: str, schema: StructType) -> None:
    """Replace the table at ``path`` with ``df`` in the fixed schema."""
    conform(df, schema).write.mode("overwrite").parquet(path)


def table_append(df: DataFrame, path: str, schema: StructType = schemas.READINGS) -> None:
    """Append rows bound by column name; an absent is_anomaly becomes 0."""
    conform(df, schema, {"is_anomaly": 0}).write.mode("append").parquet(path)


def csv_export(readings: DataFrame, path: str) -> None:
    """Headed CSV files sorted by timestamp, then device_id, across files.

    The sort is a range-partitioned ``orderBy``, so file k holds keys below
    those of file k+1.  Timestamps are cut to the second before sorting,
    text keeps its spaces and nulls are empty fields; doubles are written in their shortest round-trip form.
    """
    fraction = F.expr("make_dt_interval(0, 0, 0, extract(SECOND FROM timestamp) % 1)")
    out = conform(readings, schemas.READINGS).withColumn("timestamp", F.col("timestamp") - fraction)
    write_csv(out.orderBy("timestamp", "device_id"), path)


def write_csv(readings: DataFrame, path: str) -> None:
    """Headed CSV files of readings that are in order already and timed to the second, written as they come."""
    (
        readings.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_month_partitioned(readings: DataFrame, path: str, slot_hours: float = 1) -> None:
    """Enriched readings in one folder per calendar month, sorted by meter and time.

    A range partitioning on (month, device_id, timestamp) spreads even one
    busy meter over many tasks; each task's rows are sorted so every file
    is ordered by device_id, then timestamp.
    """
    enriched = enrich(readings, slot_hours).withColumn("month", cal.month_start("timestamp"))
    (
        enriched.repartitionByRange("month", "device_id", "timestamp")
        .sortWithinPartitions("month", "device_id", "timestamp")
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str, prefix: str = "v=") -> list[int]:
    """Numbers of the complete versions under ``table_dir``, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def version_path(table_dir: str, version: int, prefix: str = "v=") -> str:
    return f"{table_dir.rstrip('/')}/{prefix}{version}"


def read_latest(spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None):
    """The newest complete version (older than ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(table_dir, versions[-1]))


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write one version; rewriting the same number replaces it."""
    df.write.mode("overwrite").parquet(version_path(table_dir, version))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


@contextmanager
def stored(df: DataFrame, job: str):
    """``df`` written once to the shared checkpoint folder, for as long as the block runs.

    A load that writes several tables from it reads the same rows each time, even
    if more arrive in the source meanwhile or an executor is lost.
    """
    spark = df.sparkSession
    place = run_location(spark, job)
    df.write.parquet(place)
    try:
        yield spark.read.schema(df.schema).parquet(place)
    finally:
        fs, path = _fs(spark, place)
        fs.delete(path, True)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def latest_by_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """For each key, the row with the greatest ``order`` value."""
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
