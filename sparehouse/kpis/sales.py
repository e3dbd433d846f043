"""Customer service, revenue and margin KPIs computed from sales order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)

from sparehouse.clean.parts import parts
from sparehouse.clean.sales import ORDER_LINE_KEY, demand_lines, sales_lines
from sparehouse.functions.dates import date_from_key, month_start_from_key
from sparehouse.functions.numbers import (
    safe_divide,
    share_true,
    total_amount,
    line_amount,
)
from sparehouse.functions.ratings import Limits
from sparehouse.functions.text import or_else
from sparehouse.mart.facts import fulfilment, ordered_lines
from sparehouse.mart.star import SALES_FACT, read_stored_fact
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.vocabulary import UNKNOWN_LABEL

BACKORDER_AGE_THRESHOLDS = Limits(green=3, amber=7)


def service_measures(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute line, order and unit fill rates, lost sales value and the average age of filled backorders."""
    order_aggs = alias_columns(
        lines=count("*"),
        filled_lines=count_if("is_filled_from_stock"),
        units=F.sum("qty_ordered"),
        filled_units=F.sum("qty_filled_from_stock"),
        ordered=F.sum("extended_price_usd"),
        lost=F.sum("lost_sale_value_usd"),
        backorders=count("backorder_days"),
        days_waited=F.sum("backorder_days"),
    )
    measures = alias_columns(
        order_lines=F.sum("lines"),
        line_fill_rate=safe_divide(F.sum("filled_lines"), F.sum("lines")),
        order_fill_rate=share_true(col("filled_lines") == col("lines")),
        unit_fill_rate=safe_divide(F.sum("filled_units"), F.sum("units")),
        ordered_usd=total_amount("ordered"),
        lost_sales_usd=total_amount("lost"),
        backorder_age_days=safe_divide(F.sum("days_waited"), F.sum("backorders")),
    )
    return (
        lines.groupBy(*group_cols, "sales_order_id")
        .agg(*order_aggs)
        .groupBy(*group_cols)
        .agg(*measures)
    )


@table(ordered_lines, parts)
def costed_sales(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Enrich sales lines with the part category and current unit cost."""
    part_costs = catalogue.selectExpr(
        "part_id", "part_category", "unit_cost_usd AS current_cost"
    )
    return lookup(lines, part_costs, "part_id").fillna({"part_category": UNKNOWN_LABEL})


def margin_measures(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ordered and shipped revenue, and gross margin at current cost to reflect replacement cost."""
    totals = alias_columns(
        revenue_usd=total_amount("extended_price_usd"),
        shipped_revenue_usd=total_amount("shipped_value_usd"),
        cost_usd=total_amount(line_amount("qty_ordered", "current_cost")),
    )
    return (
        lines.groupBy(*group_cols)
        .agg(*totals)
        .withColumn("gross_margin", 1 - safe_divide("cost_usd", "revenue_usd"))
    )


def service_kpis_monthly(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compute customer service KPIs by branch and month."""
    lines = (
        Run(spark, project)
        .get(fulfilment)
        .withColumn("month", month_start_from_key("order_date_key"))
    )
    return service_measures(lines, ["branch_id", "month"]).drop("ordered_usd")


def fulfilment_by_channel(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compute fill rates, cancellations, and open and late backorders by order channel and month.

    Reads the stored sales fact table. Statuses are used as recorded, even if they conflict with the quantities.
    """
    lines = read_stored_fact(Run(spark, project), SALES_FACT).fillna(
        {"order_channel": UNKNOWN_LABEL}
    )
    backordered_qty = F.sum("qty_backordered")
    filled_qty = F.sum(or_else("qty_backorder_filled", 0))
    measures = alias_columns(
        order_lines=count("*"),
        line_fill_rate=share_true(col("is_filled_from_stock")),
        cancelled_lines=count_if(col("line_status") == "Cancelled"),
        open_backorder_lines=count_if(col("fill_status") == "Backorder Open"),
        lines_without_demand=count_if(isnull("demand_id")),
        backordered_qty=backordered_qty,
        backorder_filled_qty=filled_qty,
        backorder_fill_rate=safe_divide(filled_qty, backordered_qty),
        late_backorder_lines=count_if(
            (col("qty_backordered") > 0)
            & (col("last_fill_date") > date_from_key("requested_date_key"))
        ),
    )
    return lines.groupBy(
        "order_channel", month_start_from_key("order_date_key").alias("month")
    ).agg(*measures)


def open_backorder_aging(spark: SparkSession, project: Project | str) -> DataFrame:
    """Summarize open backorders and their age by branch as of the report date.

    The backorder age KPI covers only filled backorders, so it misses the longest waits.
    A backorder whose last fill is after the report date is treated as open.
    """
    run = Run(spark, project)
    demand, sales = run.get_all(demand_lines, sales_lines)
    report_date = lit(run.project.report_date)
    filled_qty = when(col("last_fill_date") > report_date, 0).otherwise(
        or_else("qty_backorder_filled", 0)
    )
    open_qty = col("qty_backordered") - filled_qty
    age_days = datediff(report_date, "demand_date")
    open_backorders = demand.where((open_qty > 0) & (age_days >= 0))
    priced_backorders = lookup(
        open_backorders,
        sales.select(*ORDER_LINE_KEY, "customer_id", "unit_price_usd"),
        ORDER_LINE_KEY,
    )
    measures = alias_columns(
        open_lines=count("*"),
        waiting_customers=count_distinct("customer_id"),
        open_qty=F.sum(open_qty),
        open_value_usd=total_amount(line_amount(open_qty, "unit_price_usd")),
        avg_age_days=avg(age_days),
        oldest_days=F.max(age_days),
        status=BACKORDER_AGE_THRESHOLDS.status(avg(age_days)),
    )
    return priced_backorders.groupBy("branch_id").agg(*measures)


def revenue_margin_monthly(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compute revenue and gross margin by branch, part category and month."""
    lines = (
        Run(spark, project)
        .get(costed_sales)
        .withColumn("month", month_start_from_key("order_date_key"))
    )
    return margin_measures(lines, ["branch_id", "part_category", "month"])
