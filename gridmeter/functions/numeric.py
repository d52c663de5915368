"""Exact arithmetic and rounding on Spark columns.

Reports round sums and means half away from zero on the exact decimal
value of the stored numbers.  Summing doubles would make the last digit
depend on the order in which partitions are combined.  Instead every
measure is turned into an integer count of billionths (of a watt, volt, kWh
or penny).  Where ``rint(x * 1e9)`` gives back the stored value, that count is
used; other values go through a wide decimal.  The counts are summed as
integer-valued decimals, which never overflow, and rounding is done with exact
integer division, once per group.  Only the final value becomes a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Counts are in billionths.
BILLION = 10**9
# An exact count of billionths, as summed.
UNITS = DecimalType(28, 0)
# Wide integer type for sums of products and ratio numerators.
WIDE = DecimalType(38, 0)
# Below this magnitude a double holds every count of billionths exactly.
LONG_LIMIT = 4.5e6


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_count(c: Column | str) -> tuple[Column, Column]:
    """Whether a stored double is a small whole count of billionths, and that count as a long."""
    x = col_of(c)
    count = F.rint(x * F.lit(float(BILLION)))
    return (F.abs(x) < F.lit(LONG_LIMIT)) & (count / F.lit(float(BILLION)) == x), count.cast("long")


def exact(c: Column | str) -> Column:
    """Billionths of a stored double as an integer decimal, ready to be summed; null for NaN and infinity."""
    same, count = short_count(c)
    wide = (col_of(c).try_cast(DecimalType(27, 9)) * F.lit(BILLION)).cast(UNITS)
    return F.when(same, count.cast(UNITS)).otherwise(wide)


def exact_div(a: Column, b: Column) -> Column:
    """Integral part of a / b, exact on integers and decimals (Spark's ``div``)."""
    return F.call_function("div", a, b)


def to_double(units: Column, unit: int = BILLION) -> Column:
    """An exact count of units as a double: count / unit, rounded once."""
    return units.cast("double") / F.lit(float(unit))


def round_ratio(num: Column, den: Column, digits: int, unit: int = BILLION) -> Column:
    """round((num / unit) / den, digits), half away from zero, as a double.

    ``num`` is an exact count of ``unit``-ths and ``den`` a positive count.
    With a = |num| * 10**digits the rounded magnitude is
    (2a + den * unit) div (2 * den * unit), computed exactly; the result is
    that integer over 10**digits, which double division rounds correctly.
    Null when den is null or not positive.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE) * F.lit(Decimal(unit))
    magnitude = exact_div(F.abs(n) * F.lit(2 * 10**digits) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed.cast("double") / F.lit(float(10**digits)))


def round_exact(units: Column, digits: int, unit: int = BILLION) -> Column:
    """Round an exact count of ``unit``-ths to ``digits`` decimals, half away from zero."""
    return round_ratio(units, F.lit(1), digits, unit)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole for counts, rounded half away from zero on the exact value."""
    return round_ratio(part.cast(WIDE) * F.lit(100), whole, digits, unit=1)


def mean_double(total: Column, count: Column, unit: int = BILLION) -> Column:
    """Unrounded mean from an exact sum: the sum as a double over the count.

    Independent of how partitions were combined.  Null for an empty group.
    """
    return F.when(count > 0, to_double(total, unit) / count.cast("double"))
