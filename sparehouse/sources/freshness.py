"""Check the freshness of each source against its expected refresh interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, hour, lit, max_by, struct, when

from sparehouse.functions.text import map_value, or_else
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, WAREHOUSE, table
from sparehouse.sources import feeds, raw
from sparehouse.sources.delivered_files import (
    ARRIVAL_ORDER,
    with_status_and_drift,
    inspect_new_files,
    infer_table_layouts,
)
from sparehouse.sources.load_log import LOAD_LOG_TABLE
from sparehouse.sources.warehouse import Warehouse

RAW_TABLES = {layout.name: extract for layout, extract in raw.EXTRACTS.items()} | {
    "planner_sheets": raw.planner_sheets
}

# Expected refresh interval per feed or raw table; unlisted sources are refreshed daily.
EXPECTED_INTERVAL_HOURS = {
    "alert": 1,
    "planner_sheets": 168,
    "indicator": 720,
    "fuel": 720,
    "storm": 720,
}
DEFAULT_INTERVAL_HOURS = 24
# A source is overdue after this many refresh intervals without a successful load.
OVERDUE_INTERVALS = 2


@table(raw.landed_files, WAREHOUSE, keep=True)
def extract_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate the CSV files from the branch systems without loading them."""
    return inspect_new_files(
        files.where("feed = 'extract'"), warehouse.read_if_present(LOAD_LOG_TABLE)
    )


@table(*RAW_TABLES.values())
def table_loads(*tables: DataFrame) -> DataFrame:
    """Return the latest load timestamp of each non-empty raw table."""
    named_tables = zip(RAW_TABLES, tables, strict=True)
    load_times = union_all(
        df.selectExpr(f"'{name}' AS dataset", "loaded_at") for name, df in named_tables
    )
    latest = load_times.groupBy("dataset").agg(F.max("loaded_at").alias("last_success"))
    return latest.selectExpr(
        "'table' AS feed", "dataset", "'ok' AS latest_status", "last_success"
    )


@table(extract_files, feeds.feed_outcomes, table_loads, PROJECT)
def freshness(
    extracts: DataFrame, fetches: DataFrame, tables: DataFrame, project: Project
) -> DataFrame:
    """Return each dataset's latest status and the hour boundaries crossed from its last success to the report time."""
    outcomes = (with_status_and_drift(extracts, infer_table_layouts(extracts)), fetches)
    files = union_all(
        df.select("feed", "dataset", *ARRIVAL_ORDER, "status") for df in outcomes
    )
    success_time = when(col("status") != "failed", col("retrieved_at"))
    aggregations = alias_columns(
        latest_status=max_by("status", struct(*ARRIVAL_ORDER)),
        last_success=F.max(success_time),
    )
    datasets = files.groupBy("feed", "dataset").agg(*aggregations).union(tables)

    as_of = project.report_time
    age_hours = (
        datediff(lit(as_of.date()), "last_success").cast("bigint") * 24
        + as_of.hour
        - hour("last_success")
    )
    expected_hours = or_else(
        map_value(expr("if(feed = 'table', dataset, feed)"), EXPECTED_INTERVAL_HOURS),
        DEFAULT_INTERVAL_HOURS,
    )
    is_overdue = or_else(age_hours >= OVERDUE_INTERVALS * expected_hours, True)
    return datasets.select(
        "*",
        *alias_columns(
            hours_since_load=age_hours,
            expected_hours=expected_hours,
            is_overdue=is_overdue,
        ),
    )


def data_freshness(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return the time of each dataset's last successful delivery and whether the dataset is overdue."""
    return Run(spark, project).get(freshness)
