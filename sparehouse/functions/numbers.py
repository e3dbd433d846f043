"""Column functions for parsing quantities, monetary amounts and percentages, plus safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    try_divide,
    try_multiply,
    upper,
    when,
)

from sparehouse.functions.text import map_value, matches, or_else

INTEGER = "[+-]?[0-9]{1,12}"
NUMBER = INTEGER + r"(?:\.[0-9]+)?"

PRICE_TYPE = "decimal(14,2)"
AMOUNT_TYPE = "decimal(28,2)"
# Fits any parseable number, with enough headroom to multiply or divide by 100 without rounding.
HIGH_PRECISION_TYPE = "decimal(30,18)"

# Multipliers for the suffixes used in abbreviated damage estimates.
MAGNITUDES = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}


def read_int(text: Column | str) -> Column:
    """Parse an integer of at most 12 digits."""
    trimmed_text = trim(text)
    return when(matches(trimmed_text, INTEGER), trimmed_text.try_cast("bigint"))


def read_number(text: Column | str, as_type: str = HIGH_PRECISION_TYPE) -> Column:
    """Parse a plain decimal number as `as_type`, rounding half away from zero."""
    trimmed_text = trim(text)
    return when(matches(trimmed_text, NUMBER), trimmed_text.try_cast(as_type))


def read_integer_part(text: Column | str) -> Column:
    """Parse a plain decimal number and truncate it to an integer."""
    trimmed_text = trim(text)
    return when(
        matches(trimmed_text, NUMBER),
        substring_index(trimmed_text, ".", 1).try_cast("bigint"),
    )


def read_money(text: Column | str) -> Column:
    """Parse a dollar amount such as '$1,234.5' to two decimal places."""
    return read_number(translate(text, "$,", ""), PRICE_TYPE)


def read_days(text: Column | str) -> Column:
    """Parse '18', '18.5' or '18 days' as whole days. Values of 10,000 or more become null."""
    days = read_integer_part(regexp_replace(trim(text), r" days?\z", ""))
    return when(days < 10_000, days.try_cast("int"))


def read_days_or_weeks(text: Column) -> Column:
    """Parse a duration such as '21' or '3 wks' as whole days."""
    weeks = read_int(regexp_extract(trim(text), "^[0-9]+", 0))
    return when(upper(text).contains("WK"), weeks * 7).otherwise(
        read_integer_part(text)
    )


def _read_percent_value(text: Column) -> Column:
    return read_number(regexp_replace(text, r"%\z", ""))


def read_percentage(text: Column) -> Column:
    """Parse a value as percentage points, e.g. '+40%', '40' or the fraction '0.4' -> 40."""
    number = _read_percent_value(text)
    return when(~text.endswith("%") & (F.abs(number) < 1), number * 100).otherwise(
        number
    )


def read_service_level(text: Column) -> Column:
    """Parse a service level as a fraction, e.g. '93%', '93' or '0.93' -> 0.930. Null if outside [0.5, 1]."""
    number = _read_percent_value(text)
    level = when(text.endswith("%") | (number > 1), number / 100).otherwise(number)
    return when((level * 2 >= 1) & (level <= 1), level.try_cast("decimal(4,3)"))


def read_damage(text: Column) -> Column:
    """Parse a damage estimate such as '25.00K' or '1.5M' as a dollar amount."""
    estimate = trim(text)
    number = read_number(
        regexp_replace(estimate, rf"[{''.join(MAGNITUDES)}]\z", ""), "decimal(27,15)"
    )
    return (
        number * or_else(map_value(substring(estimate, -1, 1), MAGNITUDES), 1)
    ).try_cast(AMOUNT_TYPE)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Multiply quantity by price and cast the result to `AMOUNT_TYPE`."""
    return try_multiply(quantity, price).try_cast(AMOUNT_TYPE)


def total_amount(amount: Column | str) -> Column:
    """Sum monetary amounts, returning zero if there are no non-null values."""
    return or_else(F.sum(amount), 0).try_cast(AMOUNT_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is zero."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def share_true(flag: Column) -> Column:
    """Aggregate a boolean column to the fraction of non-null values that are true."""
    return safe_divide(count_if(flag), count(flag))


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers and round down, using decimal arithmetic to avoid floating-point error."""
    return floor(
        try_divide(numerator.cast("decimal(22,0)"), lit(denominator))
    ).try_cast("bigint")


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers and round up."""
    return -floor_div(-numerator, denominator)


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
