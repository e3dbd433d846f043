"""Parse external feeds into typed tables: economic series, diesel prices, storms and weather alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    localtimestamp,
    substring_index,
    translate,
    upper,
)

from sparehouse.clean.quarantine import define_quarantine_table
from sparehouse.functions.dates import read_storm_time, read_utc_time
from sparehouse.functions.numbers import read_damage, read_int, read_number
from sparehouse.functions.text import (
    capitalize_words,
    map_value,
    or_else,
    read_state,
    without_formula,
)
from sparehouse.operators.duplicates import first_per_group, drop_null_keys
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.repairs import get_accepted_rows, flag_rejected_rows
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import Table, table
from sparehouse.plans.threads import map_concurrently
from sparehouse.sources import feeds
from sparehouse.vocabulary import TERRITORY

FETCH_LOG = "audit/fetch_log"

NATIONAL_REGION = "National"
NATIONAL_DIESEL_SERIES = "NATDIESEL"

# Zone type codes used in storm reports.
ZONE_TYPES = {"C": "County", "Z": "Forecast Zone", "M": "Marine"}


def _deduplicate_by_date(records: DataFrame, value_type: str) -> DataFrame:
    valid_rows = drop_null_keys(
        records.withColumn("value", read_number("raw_value", value_type)),
        ["date", "value"],
    )
    return first_per_group(valid_rows, ["dataset", "date"], "position")


@table(
    feeds.observations,
    keep=True,
    stored_as="clean/clean_economic_indicators",
    key=["series_id", "observation_date"],
)
def economic_indicators(observations: DataFrame) -> DataFrame:
    """Return one value per series and date, with the series metadata."""
    return _deduplicate_by_date(observations, "decimal(18,4)").selectExpr(
        "dataset AS series_id",
        "date AS observation_date",
        "value",
        *feeds.SERIES_FIELDS,
        "retrieved_at",
    )


@table(
    feeds.fuel_quotes,
    economic_indicators,
    keep=True,
    stored_as="clean/clean_fuel_prices",
    key=["region", "week_of"],
)
def fuel_prices(quotes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one diesel price per region and week, falling back to the economic feed for a missing national series."""
    price_type = "decimal(18,3)"
    regional = _deduplicate_by_date(quotes, price_type).selectExpr(
        "dataset AS region", "date", "value", "'fuel' AS source"
    )
    national = indicators.where(col("series_id") == NATIONAL_DIESEL_SERIES).select(
        lit(NATIONAL_REGION).alias("region"),
        "observation_date",
        col("value").cast(price_type),
        lit("indicator"),
    )
    national_quote_count = (
        regional.where(col("region") == NATIONAL_REGION).agg(count("*")).scalar()
    )
    prices = regional.union(national.where(national_quote_count == 0))
    region_code = translate(upper(substring_index("region", " (", 1)), " ", "_")
    output_cols = alias_columns(
        week_of="date",
        series_id=concat(lit("DIESEL_"), region_code),
        price_usd_per_gal="value",
    )
    return prices.select("region", *output_cols, "source")


def _total_casualties(casualty_type: str) -> Column:
    return or_else(
        read_int(f"{casualty_type}_direct") + read_int(f"{casualty_type}_indirect"), 0
    )


@table(
    feeds.storm_records,
    keep=True,
    stored_as="clean/clean_storm_events",
    key=["event_id"],
)
def storm_events(records: DataFrame) -> DataFrame:
    """Return one row per storm event in the dealer's territory."""
    parsed = records.withColumns(
        {"event_id": read_int("event_id"), "state": read_state(col("state"))}
    )
    territory_events = drop_null_keys(parsed, ["event_id"]).where(
        col("state").isin(*TERRITORY)
    )
    return first_per_group(
        territory_events, ["event_id"], "file_path", "position"
    ).select(
        "event_id",
        *alias_columns(
            episode_id=read_int("episode_id"),
            state_code="state",
            county_or_zone=capitalize_words(col("cz_name")),
            zone_type=map_value("cz_type", ZONE_TYPES),
            event_type="event_type",
            begin_datetime=read_storm_time(col("begin_date_time")),
            end_datetime=read_storm_time(col("end_date_time")),
            injuries=_total_casualties("injuries"),
            deaths=_total_casualties("deaths"),
            property_damage_usd=read_damage(col("damage_property")),
            crop_damage_usd=read_damage(col("damage_crops")),
            magnitude=read_number("magnitude", "decimal(14,2)"),
        ),
    )


@table(feeds.latest_alerts)
def screened_alerts(alerts: DataFrame) -> DataFrame:
    """Flag test alerts as rejected."""
    return flag_rejected_rows(alerts, col("id"), {"X-WA-01": col("is_test")})


@table(
    screened_alerts,
    stored_as="clean/clean_weather_alerts",
    key=["alert_id", "state_code"],
)
def weather_alerts(screened: DataFrame) -> DataFrame:
    """Return one row per accepted alert and state, with UTC times and text sanitized against formula injection."""
    text_cols = ("event", "severity", "urgency", "headline", "area_desc")
    return (
        get_accepted_rows(screened)
        .withColumnRenamed("areaDesc", "area_desc")
        .select(
            *alias_columns(alert_id="id", state_code="dataset"),
            *[without_formula(col(name)).alias(name) for name in text_cols],
            *[
                read_utc_time(col(field)).alias(f"{field}_utc")
                for field in ("effective", "expires")
            ],
        )
    )


alert_quarantine = define_quarantine_table(weather_alerts, screened_alerts)


def clean_economic_indicators(spark: SparkSession, project: Project | str) -> DataFrame:
    """Parse the latest response for each economic series into one typed row per date."""
    return Run(spark, project).publish(economic_indicators)[0]


def clean_fuel_prices(spark: SparkSession, project: Project | str) -> DataFrame:
    """Parse the latest response for each fuel region into weekly diesel prices."""
    return Run(spark, project).publish(fuel_prices)[0]


def clean_storm_events(spark: SparkSession, project: Project | str) -> DataFrame:
    """Parse the latest storm reports into typed events for the states in the dealer's territory."""
    return Run(spark, project).publish(storm_events)[0]


def clean_weather_alerts(spark: SparkSession, project: Project | str) -> DataFrame:
    """Keep the latest version of each polled alert and quarantine test messages."""
    return Run(spark, project).publish(weather_alerts, alert_quarantine)[0]


def ingest_external_feeds(spark: SparkSession, project: Project | str) -> DataFrame:
    """Refresh the four external feed tables from the landed responses and log each file's outcome.

    An empty feed has most likely failed, so its existing table is not overwritten. Alerts are the
    exception, since an empty alert response is valid.
    """
    run = Run(spark, project)

    def refresh(target: Table) -> None:
        rows = run.get(target)
        allow_empty = target in (weather_alerts, alert_quarantine)
        # Exclude fallback national prices from the economic feed, which would mask a fuel feed failure.
        feed_rows = rows.where("source = 'fuel'") if target is fuel_prices else rows
        if (
            allow_empty
            or not run.warehouse.tags(target.stored_as)
            or not feed_rows.isEmpty()
        ):
            run.warehouse.replace(target.stored_as, rows)

    map_concurrently(
        spark,
        refresh,
        [
            economic_indicators,
            fuel_prices,
            storm_events,
            weather_alerts,
            alert_quarantine,
        ],
    )
    outcomes = run.get(feeds.feed_outcomes).withColumn("logged_at", localtimestamp())
    return run.warehouse.append(FETCH_LOG, outcomes).drop("logged_at")
