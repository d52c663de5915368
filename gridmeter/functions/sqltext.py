"""Building blocks for the DuckDB SQL that states what each report returns.

The reports carry a plain-SQL statement of their result, used by the test
suite to check the Spark plans against an independent engine.  These
helpers spell out the exact-decimal conventions once: measures cast to
DECIMAL before summing, ratios rounded half away from zero with integer
arithmetic, and only the final values turned into DOUBLE.
"""

from __future__ import annotations

W = "TRY_CAST(wattage AS DECIMAL(24,6))"
KWH = f"ROUND({W} * 0.001, 6)"
RATE = "TRY_CAST(rate_pence_per_kwh AS DECIMAL(12,6))"
HOUR = "CAST(hour(timestamp) AS INTEGER)"
DOW = "CAST(isodow(timestamp) - 1 AS INTEGER)"
ISO_WEEK = "CAST(week(timestamp) AS INTEGER)"
ISO_YEAR = "CAST(isoyear(timestamp) AS INTEGER)"
DATE = "CAST(timestamp AS DATE)"
MONTH = "CAST(date_trunc('month', timestamp) AS DATE)"
DAY_TYPE = "CASE WHEN isodow(timestamp) >= 6 THEN 'Weekend' ELSE 'Weekday' END"
CLEAN = "is_anomaly = 0"


def sql_ratio(num: str, den: str, digits: int) -> str:
    """round(num / den, digits) half away from zero; num exact with scale <= 6."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    p = 10**digits
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(SIGN({n}) * ((2 * ABS({n}) * {p} + {d} * 1000000) "
        f"// (2 * {d} * 1000000)) AS DOUBLE) / {p}.0 END)"
    )


def sql_quotient(num: str, den: str, digits: int) -> str:
    """round(num / den, digits) half away from zero; both exact with scale <= 6."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    p = 10**digits
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(SIGN({n}) * SIGN({d}) * ((2 * ABS({n}) * {p} + ABS({d})) "
        f"// (2 * ABS({d}))) AS DOUBLE) / {p}.0 END)"
    )


def sql_pct(part: str, whole: str) -> str:
    return sql_ratio(f"CAST({part} AS HUGEINT) * 100", whole, 2)


def sql_round(exact_expr: str, digits: int) -> str:
    """Round an exact decimal half away from zero, as DOUBLE."""
    return f"CAST(ROUND({exact_expr}, {digits}) AS DOUBLE)"


def sql_round_double(expr: str, digits: int) -> str:
    """Round a stored double on its shortest decimal form."""
    return sql_round(f"TRY_CAST({expr} AS DECIMAL(24,6))", digits)


def sql_mean(total: str, count: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN CAST({total} AS DOUBLE) / CAST({count} AS DOUBLE) END)"


def sql_gbp(pence: str) -> str:
    return f"(CAST({pence} AS DOUBLE) / 100.0)"


def sql_rounded_gbp(pence: str) -> str:
    return f"(CAST(ROUND({pence}, 0) AS DOUBLE) / 100.0)"


BAND_JOIN = (
    "JOIN tariff_rates t ON CAST(hour(r.timestamp) AS INTEGER) >= t.start_hour "
    "AND CAST(hour(r.timestamp) AS INTEGER) < t.end_hour"
)
PAIRS = "(SELECT DISTINCT device_id, property_type FROM devices)"
