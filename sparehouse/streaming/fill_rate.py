"""Weekly demand and fill rate per branch, updated incrementally as demand records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.sales import ORDER_LINE_KEY
from sparehouse.functions.dates import week_of
from sparehouse.functions.numbers import safe_divide
from sparehouse.functions.text import or_else
from sparehouse.operators.duplicates import drop_null_keys
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import resolve
from sparehouse.plans.run import Run
from sparehouse.sources import layouts
from sparehouse.streaming.batches import (
    Inbox,
    LiveTable,
    process_available_batches,
    filter_first_occurrences,
    with_first_seen_markers,
)

WEEKLY_FILL_RATE_TABLE = "live/weekly_fill_rate"
SCHEMA = (
    "branch_id string, week_start date, demand_lines bigint, units_demanded bigint, "
    "units_lost bigint, filled_lines bigint"
)


def update_weekly_fill_rate(run: Run, demand: Inbox) -> DataFrame:
    """Aggregate each order line's first demand record by demand week, including late arrivals, and return all weeks."""
    weekly_table = LiveTable(
        run.warehouse, WEEKLY_FILL_RATE_TABLE, ["branch_id", "week_start"], SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved_df = resolve(
            filter_first_occurrences(batch_df), "branch_id", run.get(branch_survivors)
        )
        metrics = {
            "demand_lines": lit(1),
            "units_demanded": col("qty_demanded"),
            "units_lost": or_else("qty_lost_sale", 0),
            "filled_lines": expr("int(qty_filled_from_stock <=> qty_demanded)"),
        }
        valid_df = drop_null_keys(
            resolved_df, ["branch_id", "demand_date", "qty_demanded"]
        )
        increments_df = valid_df.select(
            "branch_id", *alias_columns(week_start=week_of("demand_date"), **metrics)
        )
        weekly_table.accumulate(
            increments_df, batch_id, **dict.fromkeys(metrics, F.sum)
        )

    quantity_columns = ("qty_demanded", "qty_filled_from_stock", "qty_lost_sale")
    stream_df = demand.stream(run.spark, layouts.DEMAND)
    projected_df = stream_df.select(
        "row_no", *ORDER_LINE_KEY, "branch_id", "demand_date", *quantity_columns
    )
    process_available_batches(
        with_first_seen_markers(projected_df, ORDER_LINE_KEY),
        run.warehouse,
        WEEKLY_FILL_RATE_TABLE,
        process_batch,
    )
    return (
        weekly_table.rows()
        .withColumn("line_fill_rate", safe_divide("filled_lines", "demand_lines"))
        .drop("filled_lines")
    )
