"""Column functions for parsing dates and timestamps from user-entered and source system formats."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_add,
    dayofmonth,
    lit,
    make_date,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    trim,
    trunc,
    try_to_date,
    unix_seconds,
    upper,
    when,
)

from sparehouse.functions.text import matches, or_else, evaluate_once
from sparehouse.vocabulary import UNKNOWN_KEY

YEAR = "[12][0-9]{3}"
ISO_DAY = YEAR + "-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

SPREADSHEET_EPOCH = date(1899, 12, 30)

# (regex, Spark datetime pattern) pairs for manually entered dates.
DATE_FORMATS = (
    (YEAR + "[0-9]{4}", "yyyyMMdd"),
    ("[0-9]{1,2}/[0-9]{1,2}/" + YEAR, "M/d/yyyy"),
    ("[0-9]{1,2}-[A-Z]{3}-" + YEAR, "d-MMM-yyyy"),
    (YEAR + "-[0-9]{2}", "yyyy-MM"),
    ("[A-Z]{3} " + YEAR, "MMM yyyy"),
    ("[A-Z]{4,9} " + YEAR, "MMMM yyyy"),
    ("[A-Z]{3}-[0-9]{2}", "MMM-yy"),
)
# In these formats, two-digit years 50-99 map to 1950-1999.
SHORT_YEAR_FORMATS = (
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "M/d/yy"),
    ("[0-9]{1,2}-[A-Z]{3}-[0-9]{2}", "d-MMM-yy"),
)


def read_iso_date(text: Column) -> Column:
    """Parse a strict ISO date such as '2026-03-14'."""
    return when(matches(text, ISO_DAY), text.try_cast("date"))


def leading_iso_date(text: Column) -> Column:
    """Parse the ISO date at the start of a string, ignoring any trailing text."""
    return regexp_extract(text, "^" + ISO_DAY, 0).try_cast("date")


def read_date(text: Column | str) -> Column:
    """Parse a date in any supported format, or return null. Months and quarters resolve to their first day.

    Nearly all dates are ISO. The fallback formats are parsed inside a lambda to exclude them from Spark's
    codegen; otherwise the generated code is too large for the JVM to compile.
    """
    trimmed_text = trim(text)
    return coalesce(
        read_iso_date(trimmed_text),
        evaluate_once(upper(trimmed_text), _parse_any_date_format),
    )


def _parse_any_date_format(typed: Column) -> Column:
    parsed = when(typed.rlike("^" + ISO_DAY), substring(typed, 1, 10).try_cast("date"))
    for regex, pattern in DATE_FORMATS:
        parsed = parsed.when(matches(typed, regex), try_to_date(typed, pattern))
    century_offset = when(typed.rlike(r"[5-9].\z"), -1200).otherwise(0)
    for regex, pattern in SHORT_YEAR_FORMATS:
        parsed = parsed.when(
            matches(typed, regex),
            add_months(try_to_date(typed, pattern), century_offset),
        )
    serial_date = date_add(lit(SPREADSHEET_EPOCH), typed.try_cast("int"))
    months_before_quarter = substring(typed, 2, 1).try_cast("int") * 3 - 3
    quarter_start = add_months(
        substring(typed, 4, 4).try_cast("date"), months_before_quarter
    )
    return parsed.when(matches(typed, "[0-9]{5}"), serial_date).when(
        matches(typed, "Q[1-4] " + YEAR), quarter_start
    )


def read_timestamp(text: Column | str) -> Column:
    """A time written like '2026-03-14 09:30:00'; any other readable date is taken at midnight."""
    trimmed_text = trim(text)
    has_time = matches(trimmed_text, f"{ISO_DAY} {TIME_OF_DAY}")
    return when(has_time, trimmed_text.try_cast("timestamp_ntz")).otherwise(
        read_date(text).cast("timestamp_ntz")
    )


def read_storm_time(text: Column) -> Column:
    """Parse a storm event timestamp such as '19-JAN-25 10:55:00', assuming a year in 2000-2099."""
    event_date = try_to_date(substring_index(text, " ", 1), "dd-MMM-yy")
    timestamp = concat(event_date.cast("string"), substring(text, -9, 9)).try_cast(
        "timestamp_ntz"
    )
    return when(
        matches(text, "[0-9]{2}-[A-Za-z]{3}-[0-9]{2} " + TIME_OF_DAY), timestamp
    )


def read_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset to a UTC `timestamp_ntz`, regardless of the session time zone."""
    epoch_seconds = unix_seconds(text.try_cast("timestamp"))
    timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return when(
        matches(text, f"{ISO_DAY}T{TIME_OF_DAY}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})"),
        timestamp,
    )


def next_named_month(text: Column, start: Column) -> Column:
    """Resolve a month name such as 'August' to its first occurrence in or after the month of `start`."""
    month_year_text = concat(trim(text), lit(" "), F.year(start))
    month = coalesce(
        try_to_date(month_year_text, "MMMM yyyy"),
        try_to_date(month_year_text, "MMM yyyy"),
    )
    return when(month < month_of(start), add_months(month, 12)).otherwise(month)


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp to a YYYYMMDD key. Null maps to `UNKNOWN_KEY`."""
    return or_else(
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col),
        UNKNOWN_KEY,
    )


def date_from_key(column: str) -> Column:
    """Convert a YYYYMMDD key column to a date. `UNKNOWN_KEY` maps to null."""
    key = col(column)
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    return when(key != UNKNOWN_KEY, make_date(year, month, key % 100))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_of(date_col: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(date_col, "week")


def month_start_from_key(column: str) -> Column:
    """Convert a YYYYMMDD key column to the first day of its month. `UNKNOWN_KEY` maps to null."""
    return month_of(date_from_key(column))
