"""Update all live tables in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparehouse.operators.frames import row_counts
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.threads import run_concurrently
from sparehouse.sources import layouts
from sparehouse.streaming import (
    fill_rate,
    order_progress,
    sales_quality,
    stock_balances,
)
from sparehouse.streaming.batches import Inbox


def update_live_tables(
    spark: SparkSession, project: Project | str, inbox_dir: str
) -> DataFrame:
    """Ingest new files from `<inbox_dir>/<raw table>/` and return the row count of each live table."""
    run = Run(spark, project)
    sales, demand, orders, receipts, postings = (
        Inbox(f"{inbox_dir}/{layout.name}") for layout in layouts.DOCUMENTS
    )
    updates = {
        stock_balances.BALANCES_TABLE: lambda: stock_balances.update_stock_balances(
            run, postings
        ),
        sales_quality.SCORECARD_TABLE: lambda: sales_quality.update_sales_quality(
            run, sales
        ),
        fill_rate.WEEKLY_FILL_RATE_TABLE: lambda: fill_rate.update_weekly_fill_rate(
            run, demand
        ),
        order_progress.PROGRESS_TABLE: lambda: order_progress.update_order_progress(
            run, orders, receipts
        ),
    }
    return row_counts(
        dict(zip(updates, run_concurrently(spark, *updates.values()))),
        "live_table",
        "row_count",
    )
