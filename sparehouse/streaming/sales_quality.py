"""Streaming data quality checks for sales lines, with a scorecard per order date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sparehouse.functions.dates import date_key
from sparehouse.functions.numbers import safe_divide
from sparehouse.operators.frames import alias_columns
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import working_tables
from sparehouse.quality.document_rules import SALES
from sparehouse.quality.rules import find_issues
from sparehouse.sources import layouts
from sparehouse.streaming.batches import Inbox, LiveTable, process_available_batches

SCORECARD_TABLE = "live/sales_quality"
ISSUES_TABLE = "live/sales_issues"
ISSUE_SCHEMA = "rule_id string, row_no bigint, order_date_key int, record_key string, failed_value string"
SCHEMA = "order_date_key int, rows_checked bigint, rows_failed bigint, issues bigint"

# These rules compare a sales line with all others, so only the nightly run can apply them.
FULL_TABLE_RULE_IDS = ("E-SO-01", "E-SO-11")


def update_sales_quality(run: Run, sales: Inbox) -> DataFrame:
    """Validate new rows against the catalogue's sales rules and return the daily scorecard."""
    scorecard = LiveTable(run.warehouse, SCORECARD_TABLE, ["order_date_key"], SCHEMA)
    issues_table = LiveTable(
        run.warehouse, ISSUES_TABLE, ["row_no", "rule_id"], ISSUE_SCHEMA
    )
    source = replace(SALES, locators=["row_no", "order_date_key"])
    rules = [rule for rule in SALES.active_rules if rule.id not in FULL_TABLE_RULE_IDS]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with working_tables(run.spark, "issues") as materialize:
            issues = materialize(find_issues(source, rules, batch, run.get))
            failure_metrics = alias_columns(
                rows_checked=lit(0), rows_failed=lit(1), issues=count("*")
            )
            failure_counts = (
                issues.groupBy("order_date_key", "row_no")
                .agg(*failure_metrics)
                .drop("row_no")
            )
            counts = failure_counts.union(
                batch.selectExpr("order_date_key", "1", "0", "0")
            )
            issues_table.upsert(issues, batch_id)
            scorecard.accumulate(
                counts, batch_id, rows_checked=F.sum, rows_failed=F.sum, issues=F.sum
            )

    sales_stream = sales.stream(run.spark, layouts.SALES).drop(
        "part_description", "raw_part_description"
    )
    process_available_batches(
        sales_stream.withColumn("order_date_key", date_key("order_timestamp")),
        run.warehouse,
        SCORECARD_TABLE,
        process_batch,
    )
    return scorecard.rows().withColumn(
        "dq_score", 1 - safe_divide("rows_failed", "rows_checked")
    )
