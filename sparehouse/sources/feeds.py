"""Parse landed responses from external feeds and select the current version of each dataset.

Each feed's files are parsed once, with an explicit schema, into one row per file. The `items` array
is null if a file cannot be parsed, so a malformed file never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    struct,
    upper,
    when,
    xxhash64,
)

from sparehouse.functions.csv_text import drop_header, csv_fields, csv_records
from sparehouse.functions.dates import read_iso_date
from sparehouse.functions.text import or_else, present
from sparehouse.operators.duplicates import last_per_group
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.plans.tables import table
from sparehouse.sources import raw

FILE_COLUMNS = ("file_path", "feed", "dataset", "retrieved_at")

SERIES_FIELDS = ("series_name", "category", "geography", "frequency", "units")
ALERT_FIELDS = (
    "id",
    "event",
    "severity",
    "urgency",
    "headline",
    "areaDesc",
    "effective",
    "expires",
)
STORM_FIELDS = (
    "EVENT_ID",
    "EPISODE_ID",
    "STATE",
    "CZ_NAME",
    "CZ_TYPE",
    "EVENT_TYPE",
    "BEGIN_DATE_TIME",
    "END_DATE_TIME",
    "INJURIES_DIRECT",
    "INJURIES_INDIRECT",
    "DEATHS_DIRECT",
    "DEATHS_INDIRECT",
    "DAMAGE_PROPERTY",
    "DAMAGE_CROPS",
    "MAGNITUDE",
)

# A storm file's name encodes the year it covers and the date the edition was compiled.
STORM_FILE_PATTERN = r"_d([0-9]{4})_c([0-9]{8})\.csv\z"
FIRST_STORM_YEAR = 2023


def _build_string_schema(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def _parse_json_files(files: DataFrame, feed: str, schema: str) -> DataFrame:
    """Parse each of a feed's files into `body`, which is null unless the entire content is valid JSON.

    Spark keeps partial results on a parse error and ignores text after the first value. To detect both, the content
    is wrapped in an array followed by a sentinel, which is the second element only if the content is a single
    well-formed value. The sentinel is a hash of the content, so the content cannot spoof it.
    """
    sentinel = xxhash64("content").cast("string")
    wrapped = concat(lit("["), "content", lit(', {"seal": "'), sentinel, lit('"}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = from_json(wrapped, f"array<struct<{schema}, seal string>>", strict_options)
    parsed = files.where(col("feed") == feed).select(
        *FILE_COLUMNS, *alias_columns(parsed=values, seal=sentinel)
    )
    return parsed.selectExpr(
        *FILE_COLUMNS, "if(get(parsed, 1).seal = seal, parsed[0], NULL) AS body"
    )


def _explode_items(files: DataFrame, parse_expr: Column) -> DataFrame:
    """Explode `items` into one row per element, with its `position` and the `item` `parse_expr` derives from `text`."""
    elements = files.select("*", posexplode("items").alias("position", "text"))
    return elements.withColumn("item", parse_expr).drop("items", "text")


@table(raw.landed_files, keep=True)
def indicator_files(files: DataFrame) -> DataFrame:
    """Parse the economic indicator files, including their series metadata."""
    parsed = _parse_json_files(
        files,
        "indicator",
        f"{_build_string_schema(*SERIES_FIELDS)}, observations array<string>",
    )
    return (
        parsed.select(*FILE_COLUMNS, "body.*")
        .drop("seal")
        .withColumnRenamed("observations", "items")
    )


@table(raw.landed_files, keep=True)
def fuel_files(files: DataFrame) -> DataFrame:
    """Parse the regional diesel price files."""
    parsed = _parse_json_files(files, "fuel", "response struct<data array<string>>")
    return parsed.selectExpr(*FILE_COLUMNS, "body.response.data AS items")


@table(raw.landed_files, keep=True)
def alert_files(files: DataFrame) -> DataFrame:
    """Parse the active weather alert files, one per poll."""
    parsed = _parse_json_files(files, "alert", "features array<string>")
    return parsed.selectExpr(*FILE_COLUMNS, "body.features AS items")


@table(raw.landed_files, keep=True)
def storm_files(files: DataFrame) -> DataFrame:
    """Parse all editions of the yearly storm reports."""
    parsed = files.where("feed = 'storm'").select(
        *FILE_COLUMNS, csv_records("content").alias("records")
    )
    with_metadata = parsed.withColumns(
        {
            "header": csv_fields(get("records", 0)),
            "year": regexp_extract("file_path", STORM_FILE_PATTERN, 1).try_cast("int"),
            "edition": regexp_extract("file_path", STORM_FILE_PATTERN, 2),
        }
    )
    is_readable = array_contains("header", "EVENT_ID") & isnotnull("year")
    return with_metadata.withColumn(
        "items", when(is_readable, drop_header(col("records")))
    ).drop("records")


def _get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest readable file per dataset. Each file is a full snapshot that supersedes earlier ones."""
    return last_per_group(
        files.where("items IS NOT NULL"), ["dataset"], "retrieved_at", "file_path"
    )


def _get_latest_editions(files: DataFrame) -> DataFrame:
    recent = files.where(f"items IS NOT NULL AND year >= {FIRST_STORM_YEAR}")
    return last_per_group(recent, ["dataset", "year"], "edition", "file_path")


def _filter_readable_files(files: DataFrame) -> DataFrame:
    return files.where("items IS NOT NULL")


@table(indicator_files, fuel_files, storm_files, alert_files)
def feed_outcomes(
    indicators: DataFrame, fuel: DataFrame, storms: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return every feed file with its record count and status: 'ok' (in use), 'skipped' or 'failed'."""
    feed_selectors = (
        (indicators, _get_latest_files),
        (fuel, _get_latest_files),
        (storms, _get_latest_editions),
        (alerts, _filter_readable_files),
    )
    with_counts = [
        (files.withColumn("items", array_size("items")), selector)
        for files, selector in feed_selectors
    ]
    used_files = union_all(
        selector(files).selectExpr("file_path", "true AS is_used")
        for files, selector in with_counts
    )
    all_files = union_all(
        files.select(*FILE_COLUMNS, "items") for files, _ in with_counts
    )
    status = (
        when(isnull("items"), "failed").when(col("is_used"), "ok").otherwise("skipped")
    )
    outcome_columns = alias_columns(
        status=status, records=or_else("items", 0).cast("bigint")
    )
    return all_files.join(used_files, "file_path", "left").select(
        *FILE_COLUMNS, *outcome_columns
    )


def _extract_dated_values(files: DataFrame, date_field: str) -> DataFrame:
    elements = _explode_items(
        _get_latest_files(files),
        from_json("text", _build_string_schema(date_field, "value")),
    )
    raw_date = col(f"item.{date_field}")
    columns = alias_columns(
        raw_date=present(raw_date),
        date=read_iso_date(raw_date),
        raw_value=present("item.value"),
    )
    return elements.select("*", *columns).drop("item")


@table(indicator_files)
def observations(files: DataFrame) -> DataFrame:
    """Return all observations in the current economic indicator files, including unparseable observations."""
    return _extract_dated_values(files, "date")


@table(fuel_files)
def fuel_quotes(files: DataFrame) -> DataFrame:
    """Return all weekly prices in the current fuel files, including unparseable prices."""
    return _extract_dated_values(files, "period")


@table(storm_files)
def storm_records(files: DataFrame) -> DataFrame:
    """Return the latest storm editions' records as strings, resolving fields by name from each file's header."""
    field_positions = struct(
        *[
            array_position("header", name).cast("int").alias(name)
            for name in STORM_FIELDS
        ]
    )
    records = _explode_items(
        _get_latest_editions(files).withColumn("header", field_positions),
        csv_fields("text"),
    )
    fields = [
        present(get("item", col("header")[name] - 1)).alias(name.lower())
        for name in STORM_FIELDS
    ]
    return records.select("file_path", "position", *fields)


@table(alert_files)
def latest_alerts(files: DataFrame) -> DataFrame:
    """Deduplicate alerts by ID and state (`dataset`), keeping the most recently polled record."""
    features = _explode_items(
        files,
        from_json("text", f"properties struct<{_build_string_schema(*ALERT_FIELDS)}>"),
    )
    alerts = features.select(
        "dataset", "retrieved_at", "file_path", "position", "item.properties.*"
    )
    sort_keys = ("retrieved_at", "file_path", -col("position"))
    latest = last_per_group(alerts.where("id != ''"), ["id", "dataset"], *sort_keys)
    return latest.withColumn("is_test", or_else(upper("event").contains("TEST"), False))
