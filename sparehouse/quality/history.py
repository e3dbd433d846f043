"""Data quality trends for the supplier master across loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    dense_rank,
    explode,
    lag,
    lit,
    to_date,
)

from sparehouse.clean.suppliers import suppliers_over_time
from sparehouse.operators.duplicates import last_per_group
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.quality.master_rules import SUPPLIERS
from sparehouse.quality.rules import find_issues
from sparehouse.sources import staging

HISTORY_TABLE = "quality/supplier_history"
VALIDITY_COLUMNS = ("load_day", "next_load_day")


def dq_run_history(spark: SparkSession, project: Project | str) -> DataFrame:
    """Apply the supplier rules to the supplier master as of each load and return the trend.

    New or changed counts (e.g. after a second load on the same day) are appended to the history table with
    a `checked_at` timestamp. The history retains every version; the trend uses the latest for each day.
    """
    run = Run(spark, project)
    staged, versions = run.get_all(staging.suppliers, suppliers_over_time)
    issues = find_issues(
        replace(SUPPLIERS, locators=VALIDITY_COLUMNS),
        SUPPLIERS.active_rules,
        versions,
        run.get,
    )
    daily_counts = _counts_by_day(
        staged.select(to_date("loaded_at").alias("load_day")).distinct(),
        versions,
        issues,
    )
    existing = run.warehouse.read_if_present(HISTORY_TABLE)
    updates = (
        daily_counts
        if existing is None
        else daily_counts.join(
            _get_latest_results(existing), daily_counts.columns, "left_anti"
        )
    )
    run.warehouse.append(
        HISTORY_TABLE, updates.withColumn("checked_at", current_timestamp())
    )
    return _trend(_get_latest_results(run.warehouse.read(HISTORY_TABLE)))


def _get_latest_results(history: DataFrame) -> DataFrame:
    return last_per_group(history, ["load_day", "rule_id"], "checked_at")


def _counts_by_day(
    load_days: DataFrame, versions: DataFrame, issues: DataFrame
) -> DataFrame:
    """Count records and issues as running totals (+1 on `load_day`, -1 on `next_load_day`), so each is checked once."""

    def sum_daily_deltas(df: DataFrame, metric: str, *group_columns: str) -> DataFrame:
        deltas = df.selectExpr(
            *group_columns,
            "stack(2, load_day, 1, next_load_day, -1) AS (load_day, step)",
        )
        return (
            deltas.where("load_day IS NOT NULL")
            .groupBy("load_day", *group_columns)
            .agg(F.sum("step").alias(metric))
        )

    rule_ids = explode(lit([rule.id for rule in SUPPLIERS.active_rules]))
    evaluated = union_all(
        [load_days, sum_daily_deltas(versions, "records_evaluated")]
    ).withColumn("rule_id", rule_ids)
    deltas = union_all(
        [evaluated, sum_daily_deltas(issues, "records_failed", "rule_id")]
    ).fillna(0)
    running_window = Window.partitionBy("rule_id").orderBy("load_day")
    running_totals = {
        metric: F.sum(metric).over(running_window)
        for metric in ("records_evaluated", "records_failed")
    }
    return deltas.withColumns(running_totals).distinct()


def _trend(history: DataFrame) -> DataFrame:
    """Compute run-over-run failure trends. The windows are small, as `history` has one row per load day and rule."""
    previous_failed = lag("records_failed").over(
        Window.partitionBy("rule_id").orderBy("load_day")
    )
    return history.select(
        *alias_columns(
            run_no=dense_rank().over(Window.orderBy("load_day")),
            rule_id="rule_id",
            run_date="load_day",
        ),
        "records_evaluated",
        "records_failed",
        (col("records_failed") - previous_failed).alias("change_from_previous"),
        F.sum("records_failed")
        .over(Window.partitionBy("load_day"))
        .alias("issues_found"),
    )
