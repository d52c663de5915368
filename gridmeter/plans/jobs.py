"""Composite jobs: the four reports, the four dashboard data sets, and a full run.

The report and dashboard jobs return a dict of lazy DataFrames, one per
report, so a caller can write or show each.  Their ``*_job`` forms stack
the results into one long table (report name and each row as JSON), which
runs all of them as one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.operators import anomalies, billing, profiles, runs
from gridmeter.operators.enrich import enrich
from gridmeter.operators.quality import constraint_check
from gridmeter.operators.summary import table_counts
from gridmeter.plans.loads import LOADED_TABLES, LoadRejected, committed_table, incremental_load, loaded_table, loaded_totals
from gridmeter.session import run_location
from gridmeter.sources import releases, tables


def analytics_reports(readings: DataFrame, tariffs: DataFrame, devices: DataFrame) -> dict[str, DataFrame]:
    """Hourly peak, the 20 longest high-load runs, weekly anomaly rate and cost per meter."""
    return {
        "peak_by_hour": profiles.peak_by_hour(readings),
        "high_consumption": runs.high_consumption(readings),
        "anomaly_by_week": anomalies.anomaly_by_week(readings),
        "cost_by_device": billing.cost_by_device(readings, tariffs, devices),
    }


def dashboard_datasets(readings: DataFrame, tariffs: DataFrame, devices: DataFrame, weeks=None) -> dict[str, DataFrame]:
    """Load curve, weekly anomaly matrix, cumulative energy and device comparison."""
    return {
        "load_curve": profiles.load_curve(readings),
        "anomaly_matrix": anomalies.anomaly_matrix(readings, weeks),
        "cumulative_energy": profiles.cumulative_energy(readings),
        "device_comparison": billing.device_comparison(readings, tariffs, devices),
    }


def stacked(results: dict[str, DataFrame]) -> DataFrame:
    """One table of (report, row_json) over several results."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def analytics_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked(
        analytics_reports(
            tables.readings(spark, data_dir), tables.tariffs(spark, data_dir), tables.devices(spark, data_dir)
        )
    )


def dashboard_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked(
        dashboard_datasets(
            tables.readings(spark, data_dir), tables.tariffs(spark, data_dir), tables.devices(spark, data_dir)
        )
    )


#: The column that a report's control total adds up; the anomaly matrix adds up all its weeks.
CONTROL_COLUMNS = {
    "peak_by_hour": "reading_count",
    "high_consumption": "consecutive_hours",
    "anomaly_by_week": "anomaly_count",
    "cost_by_device": "total_cost_gbp",
    "load_curve": "avg_wattage",
    "cumulative_energy": "daily_kwh",
    "device_comparison": "total_kwh",
}


def publish(spark: SparkSession, results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every report to a table of its own under ``out_dir``, replacing an earlier one.

    Returns ``report_name, row_count, control_total`` as counted in the written tables.
    """
    written = []
    for name, df in results.items():
        place = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(place)
        measures = [CONTROL_COLUMNS[name]] if name in CONTROL_COLUMNS else [c for c in df.columns if c != "device_id"]
        total = sum((F.coalesce(F.sum(c), F.lit(0)).cast("double") for c in measures), F.lit(0.0))
        counted = spark.read.schema(df.schema).parquet(place).agg(F.count(F.lit(1)).alias("row_count"), total.alias("control_total"))
        written.append(counted.select(F.lit(name).alias("report_name"), "row_count", "control_total"))
    return reduce(DataFrame.unionByName, written)


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports and the four dashboard data sets, each left behind as a table."""
    inputs = tables.readings(spark, data_dir), tables.tariffs(spark, data_dir), tables.devices(spark, data_dir)
    return publish(spark, {**analytics_reports(*inputs), **dashboard_datasets(*inputs)}, run_location(spark, "publish_reports"))


#: Clean energy by household size; a meter registered with two sizes counts in both.
ENERGY_BY_HOUSEHOLD_SIZE = """
WITH energy AS (SELECT device_id, sum(kwh) AS kwh FROM readings WHERE is_anomaly = 0 GROUP BY device_id),
     households AS (SELECT DISTINCT device_id, occupants FROM devices)
SELECT occupants, count(*) AS device_count, sum(kwh) AS total_kwh
FROM energy JOIN households USING (device_id)
GROUP BY occupants
"""


def sql_report(spark: SparkSession, data_dir: str, sql: str = ENERGY_BY_HOUSEHOLD_SIZE) -> DataFrame:
    """Answer an SQL query over the tables ``readings`` (enriched), ``tariff_rates`` and ``devices``."""
    named = {
        "readings": enrich(tables.readings(spark, data_dir)),
        "tariff_rates": tables.tariffs(spark, data_dir),
        "devices": tables.devices(spark, data_dir),
    }
    return tables.sql_query(spark, sql, named)


def report_run(
    spark: SparkSession,
    lines: DataFrame,
    tariffs: DataFrame,
    devices: DataFrame,
    work_dir: str,
    reuse_load: bool = False,
) -> DataFrame:
    """Load landed lines, then run the reports and the dashboard data sets.

    The load is incremental into ``work_dir``: with ``reuse_load`` an
    earlier load is used as it is; otherwise files not yet loaded are
    added first.  Every result is left as a table under
    ``work_dir/reports``.  Returns, per report, its written row count.
    """
    if not reuse_load:
        incremental_load(lines, work_dir)
    loaded = committed_table(spark, work_dir, "readings")
    readings = loaded.select("timestamp", "device_id", "voltage", "current", "wattage", "is_anomaly")
    results = {**analytics_reports(readings, tariffs, devices), **dashboard_datasets(readings, tariffs, devices)}
    return publish(spark, results, f"{work_dir.rstrip('/')}/reports").select(F.col("report_name").alias("report"), "row_count")


def report_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first run that loads, then a second that reuses the load."""
    work = run_location(spark, "report_run")
    lines = tables.reading_lines(spark, data_dir)
    t, d = tables.tariffs(spark, data_dir), tables.devices(spark, data_dir)
    report_run(spark, lines, t, d, work)
    return report_run(spark, lines, t, d, work, reuse_load=True)


def csv_full_refresh(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    tariffs: DataFrame,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Full refresh from headed reading CSV files to the three checked tables.

    Reads the CSV by header name, refuses (``LoadRejected``) on a null in
    any reading column or a repeated device id, then replaces the enriched
    readings, tariff and device tables under ``out_dir`` and returns their
    row counts.  Without ``devices`` the device table is left as it is.
    """
    readings = tables.csv_ingest(spark, csv_path)
    checks = constraint_check(readings, schemas.READING_COLUMNS).unionByName(
        constraint_check(tariffs, schemas.TARIFFS.fieldNames())
    )
    if devices is not None:
        checks = checks.unionByName(constraint_check(devices, ["device_id"], ["device_id"]))
    failed = [r["rule"] for r in checks.where(F.col("violations") > 0).collect()]
    if failed:
        raise LoadRejected("load refused: " + ", ".join(sorted(set(failed))))
    frames = {"readings": enrich(readings), "tariff_rates": tariffs} | ({"devices": devices} if devices is not None else {})
    releases.replace_tables(spark, out_dir, {name: tables.conform(df, LOADED_TABLES[name][0]) for name, df in frames.items()})
    return table_counts({name: loaded_table(spark, out_dir, name) for name in frames})


def csv_refresh_with_rejects(spark: SparkSession, readings_csv: str, tariffs_csv: str, devices_csv: str, out_dir: str) -> DataFrame:
    """Replace the three tables from CSV files at once and keep refused rows in a table ``rejects``.

    A reading is refused unless all its fields are filled, and so is every
    register row of a meter whose rows differ.  Repeated register rows are
    taken once.  Returns, per table, its rows, its refused rows and a control
    total, as counted in the written tables.
    """
    readings = tables.csv_ingest(spark, readings_csv)
    filled = F.lit(True)
    for field in schemas.READINGS.fields:
        filled = filled & F.col(field.name).isNotNull()
        if field.dataType.typeName() == "double":
            filled = filled & ~F.isnan(field.name)
    # Text is parsed once: this pass writes the good readings and sets the refused ones apart.
    schema = LOADED_TABLES["readings"][0]
    checked = tables.conform(enrich(readings), schema).withColumn("refused", ~filled)
    good, bad = releases.write_split(spark, out_dir, checked, "refused")
    refused_readings = releases.read_folder(spark, out_dir, bad, schema)

    columns = schemas.DEVICES.fieldNames()
    rows = tables.csv_table(spark, devices_csv, schemas.DEVICES).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    meters = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("variants"), F.first(F.struct(*columns)).alias("row"))
    unclear = meters.where("variants > 1").select(F.col("device_id").alias("unclear_id"))
    refused_rows = rows.join(unclear, F.col("device_id").eqNullSafe(F.col("unclear_id")), "left_semi")

    def refused(df: DataFrame, table: str, names: list[str], occurrences) -> DataFrame:
        row = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
        return df.select(F.lit(table).alias("table_name"), row.alias("row_json"), occurrences.cast("long").alias("occurrences"))

    rejects = refused(refused_readings, "readings", schemas.READING_COLUMNS, F.lit(1))
    rejects = rejects.unionByName(refused(refused_rows, "devices", columns, F.col("occurrences")))
    frames = {
        "tariff_rates": tables.csv_table(spark, tariffs_csv, schemas.TARIFFS),
        "devices": meters.where("variants = 1").select("row.*"),
    }
    frames = {name: tables.conform(df, LOADED_TABLES[name][0]) for name, df in frames.items()}
    releases.replace_tables(spark, out_dir, {**frames, "rejects": rejects}, {"readings": good})
    kept = releases.read_table(spark, out_dir, "rejects", rejects.schema).groupBy("table_name").agg(F.sum("occurrences").alias("refused"))
    return loaded_totals(spark, out_dir).join(kept, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("refused", F.lit(0)).cast("long").alias("rejected_count"), "control_total"
    )
