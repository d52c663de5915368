"""Readers for the meter tables and the lookup builders.

Tables are Parquet folders or files named after the table inside a data
folder.  Every reader selects its columns by name and casts them to the
declared schema, so a file with extra or reordered columns still binds
correctly and the rest of the library can rely on the types.
"""

from __future__ import annotations

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridmeter import schemas


#: An empty CSV field is read as this and so as null, which keeps it apart from quoted empty text.
CSV_NULL = "\0"
#: Files whose headers are read at the same time.
HEADER_READERS = 16


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Select the schema's columns by name, cast to its types.

    A column missing from ``df`` takes its value from ``defaults`` when one
    is given there, and is an error otherwise.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"input has no column {field.name!r}")
    return df.select(cols)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed interval readings (``meter_readings``)."""
    return read_table(spark, data_dir, "meter_readings", schemas.READINGS)


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meter register (``devices``)."""
    return read_table(spark, data_dir, "devices", schemas.DEVICES)


def tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-use bands (``tariff_rates``)."""
    return read_table(spark, data_dir, "tariff_rates", schemas.TARIFFS)


def other_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Another supplier's time-of-use bands (``tariff_rates_alt``)."""
    return read_table(spark, data_dir, "tariff_rates_alt", schemas.TARIFFS)


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines as landed, all values as text (``reading_lines``)."""
    return read_table(spark, data_dir, "reading_lines", schemas.READING_LINES)


def tariff_table(spark: SparkSession, rows) -> DataFrame:
    """The tariff lookup built from literal rows."""
    return spark.createDataFrame(rows, schemas.TARIFFS)


def device_table(spark: SparkSession, source) -> DataFrame:
    """The device dimension from literal rows or an existing DataFrame."""
    if isinstance(source, DataFrame):
        return conform(source, schemas.DEVICES)
    return spark.createDataFrame(source, schemas.DEVICES)


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Read headed reading CSV files in one pass, binding each file's columns by its own header.

    All fields are read as text and then cast, and files may order their
    columns differently.  Timestamps are wall-clock text such as
    ``2024-01-05 15:00:00``; text that is not a valid time becomes null.
    A file without ``is_anomaly`` gets the flag 0 for every row.  A header that
    lacks another column is an error that names the file.

    Quoted fields may hold line breaks, so each file is read by one task.
    Files with equal headers are read together by Spark's own parser.
    """
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, header in _csv_headers(spark, path).items():
        missing = set(schemas.READING_COLUMNS) - {"is_anomaly"} - set(header)
        if missing:
            raise ValueError(f"{file} has no column {', '.join(sorted(missing))} in its header")
        alike.setdefault(header, []).append(file)
    if not alike:
        return spark.createDataFrame([], schemas.READINGS)
    return reduce(DataFrame.unionAll, [_csv_readings(spark, path, header, files if len(alike) > 1 else None) for header, files in alike.items()])


def _csv_readings(spark: SparkSession, path: str, header: tuple[str, ...], files: list[str] | None) -> DataFrame:
    """Readings of the CSV files under ``path`` that have this header (None: all of them)."""
    names = [name if name in schemas.READING_COLUMNS and header.index(name) == i else f"_{i}" for i, name in enumerate(header)]
    text = StructType([StructField(name, StringType()) for name in names])
    rows = spark.read.schema(text).options(header=True, multiLine=True, nullValue=CSV_NULL).csv(path)
    if files is not None:
        rows = rows.where(F.col("_metadata.file_path").isin(files))
    found = {"is_anomaly": F.lit("0")} | {name: F.col(name) for name in schemas.READING_COLUMNS if name in names}
    return rows.select([found[f.name].try_cast(f.dataType).alias(f.name) for f in schemas.READINGS.fields])


def _csv_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """The column names of each CSV file under ``path``; only the first line of a file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(url: str) -> tuple[str, tuple[str, ...]]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(url))
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = jvm.java.io.BufferedReader(text)
        try:
            first = next(filter(None, csv.reader(iter(lines.readLine, None))), ())
        finally:
            lines.close()
        return file.toString(), tuple(name.strip("\ufeff ") for name in first)

    with ThreadPoolExecutor(HEADER_READERS) as pool:
        return {file: names for file, names in pool.map(header, spark.read.text(path).inputFiles()) if names}


def csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV table with its columns bound by name; quoted empty text stays apart from null."""
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"', nullValue=CSV_NULL).csv(path)
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def sql_query(spark: SparkSession, sql: str, named: dict[str, DataFrame]) -> DataFrame:
    """Run a Spark SQL query (named subqueries included) over DataFrames under the given names.

    The names hold inside the query only; the caller's own views stay as they are.
    """
    views = {name: f"query_input_{uuid.uuid4().hex}" for name in named}
    for name, view in views.items():
        named[name].createTempView(view)
    try:
        inputs = ", ".join(f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items())
        return spark.sql(f"WITH {inputs} SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
