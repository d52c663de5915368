"""Energy and price expressions on exact counts of billionths.

Energies are counted in billionths of a kWh and prices in billionths of a penny
per kWh, so an energy times a price is a count of 1e-18 pence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gridmeter.functions.numeric import BILLION, UNITS, WIDE, col_of, exact, exact_div, round_exact, short_count, to_double

# Units of a kWh count times a price count: 1e-18 pence; pounds are 100 pence.
PENCE_UNIT = BILLION * BILLION
GBP_UNIT = PENCE_UNIT * 100
# Watts to the thousandth.
WATTS = DecimalType(28, 3)


def kwh_exact(wattage: Column | str = "wattage", slot_hours: float = 1) -> Column:
    """Energy of one reading, round(wattage * slot_hours / 1000, 6), as a count of billionths of a kWh.

    Half away from zero on the exact value; null when wattage is null.
    """
    if slot_hours == 1:
        return _hourly_kwh(col_of(wattage))
    w, half = exact(wattage).cast(WIDE) * F.lit(int(round(slot_hours * 10**6))), 10**12 // 2
    magnitude = exact_div(F.abs(w) + F.lit(half), F.lit(10**12)).cast(UNITS) * F.lit(1000)
    return F.when(w < 0, -magnitude).otherwise(magnitude).cast(UNITS)


def _hourly_kwh(watts: Column) -> Column:
    """Energy of one hour, in whole-number arithmetic for ordinary wattages and in decimals for all others."""
    short, count = short_count(watts)
    magnitude = exact_div(F.abs(count) + F.lit(500_000), F.lit(1_000_000)) * F.lit(1000)
    # A millionth of a kWh is a thousandth of a watt for an hour.  A double has at most 17 digits that count.
    small = F.round(watts.try_cast(DecimalType(38, 30)), 3).cast(WATTS)
    large = F.round(watts.try_cast(DecimalType(38, 12)), 3).cast(WATTS)
    other = F.when(F.abs(watts) < F.lit(1e6), small).otherwise(large)
    return F.when(short, F.when(count < 0, -magnitude).otherwise(magnitude).cast(UNITS)).otherwise((other * F.lit(10**6)).cast(UNITS))


def kwh(wattage: Column | str = "wattage", slot_hours: float = 1) -> Column:
    """kWh of one reading as a double."""
    return to_double(kwh_exact(wattage, slot_hours))


def rate_exact(rate: Column | str = "rate_pence_per_kwh") -> Column:
    """Billionths of a penny per kWh."""
    return exact(col_of(rate))


def pence_to_gbp(pence: Column) -> Column:
    """Unrounded pounds from an exact count of 1e-18 pence."""
    return to_double(pence, GBP_UNIT)


def rounded_gbp(pence: Column) -> Column:
    """Pounds to two decimals, half away from zero on the exact pence total."""
    return round_exact(pence, 2, GBP_UNIT)


def pence_double(pence: Column) -> Column:
    """Unrounded pence from an exact count of 1e-18 pence."""
    return to_double(pence, PENCE_UNIT)
