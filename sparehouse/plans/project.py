"""Job configuration: data locations, report date and reporting period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sparehouse.vocabulary import UNKNOWN_KEY

# The last closed trading day. It is not read from the system clock, so runs are reproducible.
DEFAULT_REPORT_DATE = date(2026, 9, 30)

LAYERS = ("raw", "quality", "clean", "mart")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the date's month, shifted by `month_offset` months (which may be negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def to_date_key(day: date) -> int:
    """Convert a date to its YYYYMMDD key."""
    return day.year * 10_000 + day.month * 100 + day.day


def month_column(date_key_col: str) -> str:
    """Return the name of the YYYYMM partition column that corresponds to a date key column."""
    return date_key_col.replace("date_key", "month_key")


@dataclass(frozen=True)
class Period:
    """An inclusive date range. It is empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def trailing_year(cls, end_date: date) -> Period:
        """Return the period of twelve calendar months ending on `end_date`."""
        return cls(month_start(end_date, -11), end_date)

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def holds_key(self, date_key_col: str) -> Column:
        """Return a predicate for date keys in the period that can be pushed down to the table scan."""
        return col(date_key_col).between(
            to_date_key(self.first), to_date_key(self.last)
        )

    def rows_of(self, df: DataFrame, date_key_col: str) -> DataFrame:
        """Filter to rows whose date key is in the period, pruning partitions if the table is partitioned by month."""
        if (month_col := month_column(date_key_col)) in df.columns:
            in_month_range = col(month_col).between(
                to_date_key(self.first) // 100, to_date_key(self.last) // 100
            )
            df = df.where(in_month_range | (col(month_col) == UNKNOWN_KEY))
        return df.where(self.holds_key(date_key_col))

    def month_starts(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        num_months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [month_start(self.first, offset) for offset in range(num_months)]

    def month_ends(self) -> list[date]:
        """Return the month-end dates within the period."""
        end_dates = (
            month_start(month, 1) - timedelta(days=1) for month in self.month_starts()
        )
        return [day for day in end_dates if day in self]


@dataclass(frozen=True)
class Project:
    """Configuration for a job. Every job also accepts a plain `raw_dir` path in place of a project.

    raw_dir: the directory with one `<table>.parquet` per raw table.
    warehouse_dir: where jobs publish tables and logs. If unset, each job gets an empty temporary warehouse.
    stored_layers: the `LAYERS` to read from the warehouse as published by earlier jobs. All others are
        recomputed.
    report_date: the as-of date for stock positions, trailing periods and "this year".
    """

    raw_dir: str
    warehouse_dir: str | None = None
    stored_layers: tuple[str, ...] = ()
    report_date: date = DEFAULT_REPORT_DATE

    def __post_init__(self) -> None:
        if unknown_layers := set(self.stored_layers) - set(LAYERS):
            raise ValueError(
                f"{sorted(unknown_layers)} are not among the layers {LAYERS}"
            )
        if self.stored_layers and not self.warehouse_dir:
            raise ValueError("stored layers can only be read from a warehouse_dir")

    @property
    def period(self) -> Period:
        """The trailing twelve months."""
        return Period.trailing_year(self.report_date)

    @property
    def looks_back(self) -> bool:
        """Whether the report date precedes the last closed trading day, so later transactions must be excluded."""
        return self.report_date < DEFAULT_REPORT_DATE

    @property
    def report_time(self) -> datetime:
        """The time the report is assumed to be read: noon on the day after the report date."""
        return datetime.combine(self.report_date + timedelta(days=1), time(12))
