"""Data quality rules for external feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, datediff, lit, when

from sparehouse.clean.external import storm_events
from sparehouse.functions.numbers import read_number
from sparehouse.plans.tables import table
from sparehouse.quality.checks import MISSING, set_check, unparseable, where
from sparehouse.quality.rules import (
    COMPLETENESS,
    FLAG,
    LOW,
    MEDIUM,
    QUARANTINE,
    VALIDITY,
    Rule,
    Source,
)
from sparehouse.sources import feeds

SYSTEM = "External"

# Freshness thresholds: the maximum age of a series' latest observation on its retrieval date.
MAX_WEEKLY_AGE_DAYS = 21
MAX_OTHER_AGE_DAYS = 75


@table(feeds.observations)
def checked_observations(observations: DataFrame) -> DataFrame:
    """Add an `observation_key` built from the dataset name and the raw date."""
    return observations.withColumn(
        "observation_key", concat("dataset", lit("|"), "raw_date")
    )


@table(feeds.latest_alerts)
def checked_alerts(alerts: DataFrame) -> DataFrame:
    """Rename `event` to `raw_event`, the value reported in alert issues."""
    return alerts.withColumnRenamed("event", "raw_event")


@table(storm_events)
def checked_storms(events: DataFrame) -> DataFrame:
    """Add `raw_duration`, the time range reported in storm event issues."""
    return events.withColumn(
        "raw_duration", concat_ws(" to ", "begin_datetime", "end_datetime")
    )


@set_check()
def _find_stale_series(observations: DataFrame) -> DataFrame:
    series = observations.groupBy("dataset", "frequency", "retrieved_at").agg(
        F.max("date").alias("latest")
    )
    max_age_days = when(col("frequency") == "Weekly", MAX_WEEKLY_AGE_DAYS).otherwise(
        MAX_OTHER_AGE_DAYS
    )
    stale = series.where(datediff("retrieved_at", "latest") > max_age_days)
    return stale.selectExpr("dataset AS record_key", "string(latest) AS raw_date")


INDICATORS = Source(
    code="X-EI",
    system=SYSTEM,
    table_name="economic_indicators",
    rows=checked_observations,
    key=["observation_key"],
    locators=[],
    rules=[
        Rule(
            "X-EI-01",
            "Observation without a number",
            "value",
            VALIDITY,
            MEDIUM,
            QUARANTINE,
            MISSING | unparseable(read_number),
        ),
        Rule(
            "X-EI-02",
            "Series has had no recent observation",
            "date",
            COMPLETENESS,
            LOW,
            FLAG,
            _find_stale_series,
        ),
    ],
)

ALERTS = Source(
    code="X-WA",
    system=SYSTEM,
    table_name="weather_alerts",
    rows=checked_alerts,
    key=["id"],
    locators=[],
    rules=[
        Rule(
            "X-WA-01",
            "Alert is only a test",
            "event",
            VALIDITY,
            LOW,
            QUARANTINE,
            where("is_test"),
        ),
    ],
)

STORMS = Source(
    code="X-SE",
    system=SYSTEM,
    table_name="storm_events",
    rows=checked_storms,
    key=["event_id"],
    locators=[],
    rules=[
        Rule(
            "X-SE-01",
            "Storm's end lies before its start",
            "duration",
            VALIDITY,
            LOW,
            FLAG,
            where("begin_datetime > end_datetime"),
        ),
    ],
)

SOURCES = (INDICATORS, ALERTS, STORMS)
