"""Monitoring tables in the mart: data quality rules, rule results and load history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sparehouse.mart.calendar import calendar_key
from sparehouse.operators.constraints import assert_condition
from sparehouse.operators.dimensions import upsert
from sparehouse.quality.catalogue import CATALOGUE_TABLE
from sparehouse.quality.runs import RESULTS_TABLE, read_quality_runs
from sparehouse.sources.load_log import LOAD_LOG_TABLE, LOAD_STATUSES, read_load_history
from sparehouse.sources.warehouse import Warehouse
from sparehouse.vocabulary import UNKNOWN_ID, UNKNOWN_KEY, UNKNOWN_LABEL

RULE_DIMENSION = "mart/dim_quality_rule"
RESULT_FACT = "mart/fact_quality_results"
LOAD_FACT = "mart/fact_data_loads"

UNKNOWN_RULE = {
    "rule_id": UNKNOWN_ID,
    **dict.fromkeys(("rule_name", "dq_dimension", "severity"), UNKNOWN_LABEL),
}


def load_monitoring_tables(warehouse: Warehouse) -> None:
    """Refresh the monitoring tables from the data quality and load logs available in the warehouse."""
    if warehouse.tags(CATALOGUE_TABLE):
        existing = warehouse.read_if_present(RULE_DIMENSION)
        merged = upsert(
            existing,
            warehouse.read(CATALOGUE_TABLE),
            ["rule_id"],
            "rule_key",
            UNKNOWN_RULE,
        )
        rules = warehouse.replace(RULE_DIMENSION, merged)
        if warehouse.tags(RESULTS_TABLE):
            warehouse.replace(RESULT_FACT, _build_rule_results(warehouse, rules))
    if warehouse.tags(LOAD_LOG_TABLE):
        loads = read_load_history(warehouse).withColumn(
            "load_date_key", calendar_key("logged_at")
        )
        has_valid_status = col("status").isin(*LOAD_STATUSES)
        warehouse.replace(
            LOAD_FACT,
            loads,
            check=lambda df: assert_condition(df, has_valid_status, LOAD_FACT),
        )


def _build_rule_results(warehouse: Warehouse, rules: DataFrame) -> DataFrame:
    """Return one row per finished run and rule, excluding rules that could not be evaluated."""
    finished_runs = read_quality_runs(warehouse).where("status != 'running'")
    runs = finished_runs.select(
        "run_id", "started_at", calendar_key("started_at").alias("run_date_key")
    )
    results = (
        warehouse.read(RESULTS_TABLE)
        .where("status = 'ok'")
        .drop("status", "error")
        .join(runs, "run_id")
    )
    return results.join(rules.select("rule_id", "rule_key"), "rule_id", "left").fillna(
        {"rule_key": UNKNOWN_KEY}
    )
