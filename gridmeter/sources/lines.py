"""Parsing and validation of landed CSV lines.

Landed lines keep every field as text.  Parsing is strict and total: a
field that does not have the expected form becomes null instead of
failing the job, and validation names the first field that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.functions.energy import kwh

# Unicode white space as Python's str.strip() sees it, in Java regex syntax.
WHITE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# yyyy-MM-dd, a space or T, HH:mm:ss and an optional fraction of up to 6 digits.
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# A plain decimal number: optional sign, digits, optional point and digits.
NUMBER_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Reasons in the order the rules are checked.
REASONS = ["bad_timestamp", "bad_device_id", "bad_voltage", "bad_current", "bad_wattage", "bad_flag"]


def unicode_trim(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def parse_timestamp(text: Column | str) -> Column:
    """Wall-clock time to the microsecond, or null when the text has another form."""
    t = unicode_trim(text)
    return F.when(t.rlike(TIMESTAMP_FORM), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_device_id(text: Column | str) -> Column:
    """The id trimmed of Unicode white space; null when empty."""
    t = unicode_trim(text)
    return F.when(t != "", t)


def parse_number(text: Column | str) -> Column:
    """A plain decimal number as a double; null for NaN, '-', '1,234.5' and other text."""
    t = unicode_trim(text)
    return F.when(t.rlike(NUMBER_FORM), t.try_cast("double"))


def parse_flag(text: Column | str) -> Column:
    """0 or 1 when the trimmed text is exactly '0' or '1', else null."""
    t = unicode_trim(text)
    return F.when(t == "0", F.lit(0)).when(t == "1", F.lit(1)).cast("int")


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Typed readings from landed lines, one row per line, fields bound by name."""
    return lines.select(
        "file_name",
        "line_no",
        parse_timestamp("timestamp").alias("timestamp"),
        parse_device_id("device_id").alias("device_id"),
        parse_number("voltage").alias("voltage"),
        parse_number("current").alias("current"),
        parse_number("wattage").alias("wattage"),
        parse_flag("is_anomaly").alias("is_anomaly"),
    )


def validated_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with landing metadata and ``reason``, null for a valid line.

    ``reason`` names the first failing rule, in the order of REASONS.
    """
    parsed = lines.select(
        "file_name",
        "line_no",
        "landed_at",
        F.col("timestamp").alias("raw_timestamp"),
        F.col("device_id").alias("raw_device_id"),
        F.col("voltage").alias("raw_voltage"),
        F.col("current").alias("raw_current"),
        F.col("wattage").alias("raw_wattage"),
        F.col("is_anomaly").alias("raw_is_anomaly"),
        parse_timestamp("timestamp").alias("timestamp"),
        parse_device_id("device_id").alias("device_id"),
        parse_number("voltage").alias("voltage"),
        parse_number("current").alias("current"),
        parse_number("wattage").alias("wattage"),
        parse_flag("is_anomaly").alias("is_anomaly"),
    )
    checks = ["timestamp", "device_id", "voltage", "current", "wattage", "is_anomaly"]
    reason = F.lit(None).cast("string")
    for col, name in reversed(list(zip(checks, REASONS))):
        reason = F.when(F.col(col).isNull(), F.lit(name)).otherwise(reason)
    return parsed.withColumn("reason", reason)


VALID_COLUMNS = [
    "file_name",
    "line_no",
    "timestamp",
    "device_id",
    "voltage",
    "current",
    "wattage",
    "is_anomaly",
    "hour_of_day",
    "day_of_week",
    "iso_week",
    "kwh",
]

QUARANTINE_COLUMNS = [
    "file_name",
    "line_no",
    "landed_at",
    "raw_timestamp",
    "raw_device_id",
    "raw_voltage",
    "raw_current",
    "raw_wattage",
    "raw_is_anomaly",
    "reason",
]


def valid_readings(validated: DataFrame) -> DataFrame:
    """Valid lines as enriched readings with their file_name and line_no."""
    ok = validated.where(F.col("reason").isNull())
    return ok.select(
        "file_name",
        "line_no",
        "timestamp",
        "device_id",
        "voltage",
        "current",
        "wattage",
        "is_anomaly",
        cal.hour_of_day("timestamp").alias("hour_of_day"),
        cal.day_of_week("timestamp").alias("day_of_week"),
        cal.iso_week("timestamp").alias("iso_week"),
        kwh("wattage").alias("kwh"),
    )


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """Invalid lines with their raw fields and the reason."""
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def late_reading_report(lines: DataFrame, max_delay_hours: float = 48) -> DataFrame:
    """Per export file: lines, lines with a reading time, and lines that landed late."""
    ts = parse_timestamp("timestamp")
    delay_us = cal.epoch_micros("landed_at") - cal.epoch_micros(ts)
    limit = F.lit(int(round(max_delay_hours * 3_600_000_000)))
    return lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(ts).cast("long").alias("timed_lines"),
        F.count_if(delay_us > limit).cast("long").alias("late_lines"),
        (F.max(delay_us).cast("double") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def resent_line_repair(lines: DataFrame) -> DataFrame:
    """The best version of every line from an export file and its resent copy.

    Each field comes from the latest copy in which it can be parsed.
    ``conflicts`` counts the fields for which copies give different values.
    """
    fields = ["timestamp", "device_id", "voltage", "current", "wattage", "is_anomaly"]
    parse = [parse_timestamp, parse_device_id, *[parse_number] * 3, parse_flag]
    original = F.regexp_replace("file_name", r"_resend\.csv\z", ".csv")
    parsed = lines.select(original.alias("original"), "line_no", "landed_at", "file_name", *[p(f).alias(f) for p, f in zip(parse, fields)])
    latest = [F.max(F.when(F.col(f).isNotNull(), F.struct("landed_at", "file_name", f)))[f].alias(f) for f in fields]
    differ = sum((F.coalesce(F.min(f) != F.max(f), F.lit(False)).cast("int") for f in fields), F.lit(0))
    best = parsed.groupBy("original", "line_no").agg(*latest, F.count(F.lit(1)).alias("copies"), differ.alias("conflicts"))
    return best.withColumnRenamed("original", "file_name")


def resent_file_report(lines: DataFrame) -> DataFrame:
    """Export files whose lines repeat an earlier file's lines exactly.

    Each file gets an order-free fingerprint of its lines (count and two
    XOR-folded 64-bit hashes), so families are found with one aggregation
    and no comparison of file pairs.  Every reported copy is then checked
    line by line against its original, so a hash collision cannot produce
    a false match.
    """
    content = ["line_no", "timestamp", "device_id", "voltage", "current", "wattage", "is_anomaly"]
    marked = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in content]
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in content])
    h1 = F.xxhash64(*marked, nulls)
    h2 = F.xxhash64(F.lit(1), nulls, *marked)
    files = lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.bit_xor(h1).alias("_h1"),
        F.bit_xor(h2).alias("_h2"),
    )
    family = ["line_count", "_h1", "_h2"]
    first = files.groupBy(*family).agg(
        F.min(F.struct("landed_at", "file_name")).alias("_orig"),
        F.count(F.lit(1)).alias("_members"),
    ).where(F.col("_members") > 1)
    copies = files.join(first, family, "inner").where(F.col("file_name") != F.col("_orig.file_name"))
    copies = copies.select(
        "file_name",
        F.col("_orig.file_name").alias("original_file"),
        "landed_at",
        F.col("_orig.landed_at").alias("original_landed_at"),
        "line_count",
    )
    # Line-by-line check: every line of the copy has an equal line in its original.
    cand = copies.select("file_name", "original_file")
    mine = cand.join(lines.select("file_name", *content), "file_name", "inner")
    theirs = lines.select(
        F.col("file_name").alias("_o_file"), *[F.col(c).alias(f"_o_{c}") for c in content]
    ).join(cand.select(F.col("original_file").alias("_o_file")).distinct(), "_o_file", "inner")
    cond = [mine["original_file"] == theirs["_o_file"]] + [
        mine[c].eqNullSafe(theirs[f"_o_{c}"]) for c in content
    ]
    matched = mine.join(theirs, cond, "inner").groupBy(mine["file_name"]).agg(
        F.count(F.lit(1)).alias("_matched")
    )
    return (
        copies.join(matched, "file_name", "inner")
        .where(F.col("_matched") == F.col("line_count"))
        .select("file_name", "original_file", "landed_at", "original_landed_at", "line_count")
    )


# The same parsing stated in plain SQL (DuckDB dialect, RE2 regular
# expressions) over reading_lines, used by the test suite as an independent check.
_WS = r"[\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]"


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts_sql(col: str) -> str:
    t = _trim_sql(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
        f"(\\.[0-9]{{1,6}})?') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)"
    )


def _num_sql(col: str) -> str:
    t = _trim_sql(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def _dev_sql(col: str) -> str:
    return f"NULLIF({_trim_sql(col)}, '')"


def _flag_sql(col: str) -> str:
    t = _trim_sql(col)
    return f"(CASE WHEN {t} = '0' THEN 0 WHEN {t} = '1' THEN 1 END)"


PARSED_LINES_SQL = f"""
SELECT file_name, line_no, landed_at,
       {_ts_sql("timestamp")} AS timestamp, {_dev_sql("device_id")} AS device_id,
       {_num_sql("voltage")} AS voltage, {_num_sql("current")} AS current,
       {_num_sql("wattage")} AS wattage, CAST({_flag_sql("is_anomaly")} AS INTEGER) AS is_anomaly
FROM reading_lines
"""

PARSE_READING_LINES_SQL = f"""
SELECT file_name, line_no, timestamp, device_id, voltage, current, wattage, is_anomaly
FROM ({PARSED_LINES_SQL})
"""

VALIDATED_LINES_SQL = f"""
SELECT *, CASE WHEN timestamp IS NULL THEN 'bad_timestamp' WHEN device_id IS NULL THEN 'bad_device_id'
               WHEN voltage IS NULL THEN 'bad_voltage' WHEN current IS NULL THEN 'bad_current'
               WHEN wattage IS NULL THEN 'bad_wattage' WHEN is_anomaly IS NULL THEN 'bad_flag' END AS reason
FROM ({PARSED_LINES_SQL})
"""

VALID_LINES_SQL = f"SELECT * FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NULL"

LATE_READING_REPORT_SQL = f"""
SELECT file_name, MAX(landed_at) AS landed_at, COUNT(*) AS lines, COUNT(timestamp) AS timed_lines,
       COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(timestamp) > 172800000000) AS late_lines,
       MAX(epoch_us(landed_at) - epoch_us(timestamp)) / 3600000000.0 AS max_delay_hours
FROM ({PARSED_LINES_SQL}) GROUP BY 1
"""

RESENT_FILE_REPORT_SQL = """
WITH f AS (
  SELECT file_name, MAX(landed_at) AS landed_at, COUNT(*) AS line_count,
         list_sort(list(struct_pack(a := line_no, b := timestamp, c := device_id, d := voltage,
                                    e := current, g := wattage, h := is_anomaly))) AS content
  FROM reading_lines GROUP BY 1
), ranked AS (
  SELECT *, FIRST_VALUE(file_name) OVER w AS original_file,
         FIRST_VALUE(landed_at) OVER w AS original_landed_at
  FROM f
  WINDOW w AS (PARTITION BY content ORDER BY landed_at, file_name
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT file_name, original_file, landed_at, original_landed_at, line_count
FROM ranked WHERE file_name <> original_file
"""
