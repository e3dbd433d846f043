"""The registry of all data quality rules and the catalogue table that stores their metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, least, lit

from sparehouse.operators.constraints import assert_condition
from sparehouse.operators.frames import literal_frame
from sparehouse.quality import document_rules, feed_rules, master_rules, sheet_rules
from sparehouse.quality.rules import ACTIONS, DIMENSIONS, SEVERITIES, Source
from sparehouse.sources.warehouse import Warehouse

SOURCES = (
    *master_rules.SOURCES,
    *document_rules.SOURCES,
    *sheet_rules.SOURCES,
    *feed_rules.SOURCES,
)

CATALOGUE_TABLE = "quality/rules"
CATALOGUE_SCHEMA = (
    "rule_id string, rule_name string, source string, source_system string, source_table string, "
    "column_name string, dq_dimension string, severity string, action string, is_active boolean"
)


def describe_rules(
    spark: SparkSession, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return one row of metadata per rule, excluding the check itself."""
    rows = [
        (rule.id, rule.name, source.code, source.system, source.table_name)
        + (rule.column, rule.dimension, rule.severity, rule.action, rule.is_active)
        for source in sources
        for rule in source.rules
    ]
    return literal_frame(spark, rows, CATALOGUE_SCHEMA)


def assert_known_labels(rules: DataFrame) -> None:
    """Raise if any rule has a dimension, severity or action that the reports do not support."""
    allowed = {"dq_dimension": DIMENSIONS, "severity": SEVERITIES, "action": ACTIONS}
    is_known = [
        isnotnull(column) & col(column).isin(*labels)
        for column, labels in allowed.items()
    ]
    assert_condition(rules, least(*is_known), CATALOGUE_TABLE)


def upsert_catalogue(warehouse: Warehouse, sources: Sequence[Source]) -> DataFrame:
    """Upsert the current rules. Removed rules are kept as inactive because historical results reference them."""
    rules = describe_rules(warehouse.spark, sources)
    existing = warehouse.read_if_present(CATALOGUE_TABLE)
    if existing is not None:
        rules = rules.unionByName(
            existing.join(rules, "rule_id", "left_anti").withColumn(
                "is_active", lit(False)
            )
        )
    return warehouse.replace(
        CATALOGUE_TABLE, rules.coalesce(1), check=assert_known_labels
    )
