"""Column functions for formatting measures for display. All values are rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when


def _format_scaled_number(
    value: Column, decimals: int, power_of_ten: int = 0
) -> Column:
    """Format a value scaled by a power of ten, rounding before scaling to avoid floating-point error."""
    rounded = F.round(value, decimals + power_of_ten).try_cast("decimal(32,6)")
    factor = 10 ** abs(power_of_ten)
    scaled = rounded * factor if power_of_ten >= 0 else rounded / factor
    return scaled.cast(f"decimal(38,{decimals})").cast("string")


def as_percent(value: Column, decimals: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. 0.813 -> '81.3%'."""
    return concat(_format_scaled_number(value, decimals, 2), lit("%"))


def as_days(value: Column) -> Column:
    """Format a number of days to one decimal place, e.g. 4.46 -> '4.5'."""
    return _format_scaled_number(value, 1)


def as_turns(value: Column) -> Column:
    """Format inventory turns, e.g. 2.349 -> '2.35x'."""
    return concat(_format_scaled_number(value, 2), lit("x"))


def as_dollars(value: Column) -> Column:
    """Format a dollar amount in millions ('$12.4M'), or in thousands ('$315K') if under one million."""
    millions = concat(_format_scaled_number(value, 1, -6), lit("M"))
    thousands = concat(_format_scaled_number(value, 0, -3), lit("K"))
    return concat(
        lit("$"), when(F.abs(value) >= 1_000_000, millions).otherwise(thousands)
    )
