"""Monthly bills as they were issued, against what they come to once all lines are in."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.functions.energy import kwh_exact, rate_exact, rounded_gbp
from gridmeter.functions.numeric import UNITS
from gridmeter.functions.sqltext import HOUR, KWH, MONTH, RATE, sql_rounded_gbp
from gridmeter.operators.billing import band_hours
from gridmeter.sources.lines import VALID_LINES_SQL, validated_lines


def bill_corrections(lines: DataFrame, tariffs: DataFrame, issue_delay: timedelta = timedelta(days=1)) -> DataFrame:
    """What each meter's monthly bill must be corrected by for late and resent lines.

    A month's bill is issued ``issue_delay`` after the month ends, from the valid
    lines landed before that instant.  Of several lines for one meter and time, the
    one landed last counts, then that of the greatest file name and line number.
    Both states of a reading come from one aggregation over the lines.  Only
    readings that the meter did not flag cost anything; a month with flagged
    readings alone has a bill of 0.

    Returns ``device_id, month, issued_cost_gbp, final_cost_gbp, correction_gbp``
    for every meter, registered or not, and month with a reading.
    """
    month = cal.month_start("timestamp")
    issued_at = F.add_months(month, 1).cast("timestamp_ntz") + F.lit(issue_delay)
    landed = F.struct("landed_at", "file_name", "line_no")
    energy = F.when(F.col("is_anomaly") == 0, kwh_exact("wattage")).otherwise(F.lit(0).cast(UNITS))
    valid = validated_lines(lines).where("reason is null")
    valid = valid.select("device_id", "timestamp", energy.alias("kwh"), landed.alias("landed"), (F.col("landed_at") < issued_at).alias("in_time"))
    readings = valid.groupBy("device_id", "timestamp").agg(
        F.max_by("kwh", "landed").alias("final"),
        F.max_by("kwh", F.when(F.col("in_time"), F.col("landed"))).alias("issued"),
    )
    hours = readings.groupBy("device_id", month.alias("month"), cal.hour_of_day("timestamp").alias("hour_of_day"))
    hours = hours.agg(F.sum("final").alias("final"), F.sum("issued").alias("issued"))
    # At most 24 rows: an hour in several bands is paid for in each.
    rates = band_hours(tariffs).groupBy("hour_of_day").agg(F.sum(rate_exact()).cast(UNITS).alias("rate"))
    priced = hours.join(F.broadcast(rates), "hour_of_day", "left")
    bills = priced.groupBy("device_id", "month").agg(
        *[F.coalesce(F.sum(F.col(state) * F.col("rate")), F.lit(0)).alias(state) for state in ("issued", "final")]
    )
    return bills.select(
        "device_id",
        "month",
        rounded_gbp(F.col("issued")).alias("issued_cost_gbp"),
        rounded_gbp(F.col("final")).alias("final_cost_gbp"),
        rounded_gbp(F.col("final") - F.col("issued")).alias("correction_gbp"),
    )


# The same result stated in plain SQL (DuckDB dialect), used by the test suite.
BILL_CORRECTIONS_SQL = f"""
WITH valid AS (
  SELECT *, {MONTH} AS month, landed_at < date_trunc('month', timestamp) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS in_time
  FROM ({VALID_LINES_SQL})
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY device_id, timestamp ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS place,
         ROW_NUMBER() OVER (PARTITION BY device_id, timestamp, in_time ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS place_in_time
  FROM valid
),
rates AS (
  SELECT hour, SUM({RATE}) AS rate
  FROM range(24) h(hour) JOIN tariff_rates ON hour >= start_hour AND hour < end_hour GROUP BY hour
),
costs AS (
  SELECT device_id, month, place, in_time, place_in_time,
         CASE WHEN is_anomaly = 0 THEN COALESCE({KWH} * rate, 0) ELSE 0 END AS pence
  FROM ranked LEFT JOIN rates ON rates.hour = {HOUR}
),
bills AS (
  SELECT device_id, month, COALESCE(SUM(pence) FILTER (WHERE in_time AND place_in_time = 1), 0) AS issued,
         SUM(pence) FILTER (WHERE place = 1) AS final
  FROM costs GROUP BY 1, 2
)
SELECT device_id, month, {sql_rounded_gbp("issued")} AS issued_cost_gbp, {sql_rounded_gbp("final")} AS final_cost_gbp,
       {sql_rounded_gbp("final - issued")} AS correction_gbp
FROM bills
"""
