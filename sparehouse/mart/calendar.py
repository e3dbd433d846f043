"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    dayofmonth,
    get,
    greatest,
    last_day,
    lit,
    month,
    quarter,
    to_date,
    when,
    year,
)

from sparehouse.clean.sales import sales_lines
from sparehouse.functions.dates import date_key, month_of, week_of
from sparehouse.operators.dimensions import BEGINNING_OF_TIME, with_unknown_member
from sparehouse.operators.frames import alias_columns
from sparehouse.plans.project import Period, Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import SPARK, table
from sparehouse.vocabulary import UNKNOWN_LABEL

CALENDAR_PERIOD = Period(date(2018, 1, 1), date(2027, 12, 31))

MONDAY, THURSDAY, SATURDAY = 1, 4, 6

# The dealer's fixed holidays as MM-dd. They are not shifted when they fall on a weekend.
FIXED_HOLIDAYS = ("01-01", "07-04", "12-24", "12-25")
# (weekday, window start, window end): last Monday of May, first Monday of September, fourth Thursday of November.
FLOATING_HOLIDAYS = (
    (MONDAY, "05-25", "05-31"),
    (MONDAY, "09-01", "09-07"),
    (THURSDAY, "11-22", "11-28"),
)

# Three months each, starting in December.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]
CONSTRUCTION_MONTHS = (4, 10)

# Default values for the Unknown member, by column type.
UNKNOWN_DATE_DEFAULTS = {
    "date": BEGINNING_OF_TIME,
    "int": 0,
    "boolean": False,
    "string": UNKNOWN_LABEL,
}


def _is_holiday(day: Column, weekday: Column) -> Column:
    month_day = date_format(day, "MM-dd")
    floating_matches = [
        (weekday == dow) & month_day.between(start, end)
        for dow, start, end in FLOATING_HOLIDAYS
    ]
    return greatest(month_day.isin(*FIXED_HOLIDAYS), *floating_matches)


def calendar_key(day: Column | str) -> Column:
    """Return the date dimension key, or the Unknown key if the date is null or outside `CALENDAR_PERIOD`."""
    return date_key(
        when(
            to_date(day).between(CALENDAR_PERIOD.first, CALENDAR_PERIOD.last),
            to_date(day),
        )
    )


@table(SPARK)
def calendar(spark: SparkSession) -> DataFrame:
    """Generate one row per calendar day, plus the Unknown member."""
    days = spark.range(
        0, (CALENDAR_PERIOD.last - CALENDAR_PERIOD.first).days + 1, numPartitions=1
    )
    day = date_add(lit(CALENDAR_PERIOD.first), col("id").cast("int"))
    weekday = F.weekday(day) + 1
    is_holiday = _is_holiday(day, weekday)
    columns = alias_columns(
        date_key=date_key(day),
        calendar_date=day,
        day_of_week=weekday,
        week_start_date=week_of(day),
        is_holiday=is_holiday,
        is_business_day=(weekday < SATURDAY) & ~is_holiday,
        is_month_end=day == last_day(day),
        year_month=date_format(day, "yyyy-MM"),
        year_quarter=date_format(day, "yyyy-'Q'Q"),
        season=get(lit(SEASONS), (month(day) % 12 / 3).cast("int")),
        is_construction_season=month(day).between(*CONSTRUCTION_MONTHS),
        day_of_month=dayofmonth(day),
        day_name=date_format(day, "EEEE"),
        is_weekend=weekday >= SATURDAY,
        month_number=month(day),
        month_name=date_format(day, "MMMM"),
        month_start_date=month_of(day),
        month_end_date=last_day(day),
        quarter_number=quarter(day),
        year=year(day),
    )
    dates = days.select(*columns)
    return with_unknown_member(
        dates,
        "date_key",
        {name: UNKNOWN_DATE_DEFAULTS[dtype] for name, dtype in dates.dtypes},
    )


@table(calendar, sales_lines, stored_as="mart/dim_date", key=["date_key"])
def date_dimension(days: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the daily sales line count to the calendar."""
    counts = sales.groupBy(calendar_key("order_timestamp").alias("date_key")).agg(
        count("*").alias("sales_lines")
    )
    return days.join(counts, "date_key", "left").fillna({"sales_lines": 0})


def dim_date(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return the date dimension with business days, seasons and sales counts. Out-of-range dates count as Unknown."""
    return (
        Run(spark, project)
        .get(date_dimension)
        .select(
            "date_key",
            "calendar_date",
            "day_of_week",
            "week_start_date",
            "is_holiday",
            "is_business_day",
            "is_month_end",
            "year_month",
            "year_quarter",
            "season",
            "is_construction_season",
            "sales_lines",
        )
    )
