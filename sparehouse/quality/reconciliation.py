"""Reconciliation of the statuses recorded in the ERP against its recorded quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, to_date, when

from sparehouse.clean.sales import ORDER_LINE_KEY, demand_lines, sales_lines
from sparehouse.functions.text import map_value
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run

# Maps each demand fill status to the expected sales line status.
LINE_STATUSES = {
    "Filled": "Invoiced",
    "Lost Sale": "Cancelled",
    "Backorder Filled": "Invoiced",
    "Backorder Open": "Backordered",
    "Partial - Balance Lost": "Invoiced - Balance Cancelled",
}


def fill_status() -> Column:
    """Derive a demand line's fill status from its quantities."""
    return (
        when(expr("qty_filled_from_stock = qty_demanded"), "Filled")
        .when(expr("qty_lost_sale = qty_demanded"), "Lost Sale")
        .when(
            expr("qty_backordered > 0 AND qty_backordered = qty_backorder_filled"),
            "Backorder Filled",
        )
        .when(expr("qty_backordered > qty_backorder_filled"), "Backorder Open")
        .otherwise("Partial - Balance Lost")
    )


def invoice_date(line_status: Column) -> Column:
    """Derive the invoice date for the given line status, or null if the line is not invoiced."""
    order_date = to_date("order_timestamp")
    fully_invoiced_date = when(
        line_status == "Invoiced", coalesce("last_fill_date", order_date)
    )
    return fully_invoiced_date.when(
        line_status == "Invoiced - Balance Cancelled", order_date
    )


def reconcile_fill_status(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return order lines whose recorded fill or line status differs from the one derived from their quantities."""
    demand, sales = Run(spark, project).get_all(demand_lines, sales_lines)
    order_lines = demand.join(
        sales.select(*ORDER_LINE_KEY, "line_status", "order_timestamp"), ORDER_LINE_KEY
    )
    line_status = map_value(fill_status(), LINE_STATUSES)
    derived = order_lines.select(
        *ORDER_LINE_KEY,
        "fill_status",
        fill_status().alias("derived_fill_status"),
        "line_status",
        line_status.alias("derived_line_status"),
        invoice_date(line_status).alias("derived_invoice_date"),
    )
    return derived.where(
        "NOT (fill_status <=> derived_fill_status AND line_status <=> derived_line_status)"
    )
