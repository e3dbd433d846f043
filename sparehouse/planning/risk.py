"""Supply risk: stockouts within the lead time, revenue at risk and purchase orders to expedite."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, greatest, lit, when

from sparehouse.clean import parts, planner_files, suppliers
from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.clean.receipts import PURCHASE_LINE_KEY
from sparehouse.functions.dates import date_from_key
from sparehouse.functions.numbers import ceil_div, floor_div, safe_divide
from sparehouse.functions.text import or_else
from sparehouse.mart import facts
from sparehouse.mart.stock import RECENT_DAYS, current_positions
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup, matched
from sparehouse.plans.project import Project, to_date_key
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, RUN, Table, table
from sparehouse.vocabulary import UNKNOWN_KEY, UNKNOWN_LABEL


@table(parts.parts, suppliers.suppliers)
def part_lead_times(catalogue: DataFrame, firms: DataFrame) -> DataFrame:
    """Return the primary supplier's lead time for each part, excluding parts without one."""
    lead_times_df = firms.where("lead_time_days IS NOT NULL").select(
        "supplier_id", "lead_time_days"
    )
    return matched(
        catalogue, lead_times_df, {"supplier_id": "primary_supplier_id"}
    ).select("part_id", "lead_time_days")


def _as_of_report_date(orders: Table) -> Table:
    """Return a table of purchase lines as of the report date, excluding later orders and reversing later receipts."""

    def build_snapshot(lines: DataFrame, run: Run) -> DataFrame:
        if not run.project.looks_back:
            return lines
        report_date_key = to_date_key(run.project.report_date)
        later_receipts = (
            run.get(facts.deliveries)
            .where(col("receipt_date_key") > report_date_key)
            .groupBy(PURCHASE_LINE_KEY)
        )
        placed_df = lines.where(col("po_date_key") <= report_date_key)
        joined_df = placed_df.join(
            later_receipts.agg(F.sum("qty_received").alias("later_qty")),
            PURCHASE_LINE_KEY,
            "left",
        )
        open_qty = expr("qty_ordered - qty_received + later_qty")
        was_open = (col("later_qty") > 0) & (open_qty > 0)
        status = when(
            col("qty_received") > col("later_qty"), "Partially Received"
        ).otherwise("Open")
        as_of_cols = {"qty_open": open_qty, "line_status": status}
        return joined_df.withColumns(
            {
                name: when(was_open, as_of_cols[name]).otherwise(col(name))
                for name in as_of_cols
            }
        )

    return Table(build_snapshot, (orders, RUN))


def _filter_open_purchase_lines(orders: DataFrame) -> DataFrame:
    """Filter to open purchase lines with a known promised date, and add the `promised_date` column."""
    open_df = orders.where(
        f"line_status != 'Closed' AND promised_date_key != {UNKNOWN_KEY}"
    )
    return open_df.withColumn("promised_date", date_from_key("promised_date_key"))


@table(
    current_positions,
    part_lead_times,
    _as_of_report_date(facts.order_progress),
    PROJECT,
)
def supply_outlook(
    positions: DataFrame, lead_times: DataFrame, orders: DataFrame, project: Project
) -> DataFrame:
    """Estimate supply, demand and shortage over the lead time for each item that has one."""
    is_due = datediff("promised_date", lit(project.report_date)) <= col(
        "lead_time_days"
    )
    due_df = matched(_filter_open_purchase_lines(orders), lead_times, "part_id").where(
        is_due
    )
    inbound_df = due_df.groupBy(*STOCK_ITEM_KEY).agg(
        F.sum("qty_open").alias("arriving_qty")
    )
    items_df = matched(
        positions.join(inbound_df, STOCK_ITEM_KEY, "left"), lead_times, "part_id"
    )
    supply = col("on_hand_qty") + col("in_transit_qty") + or_else("arriving_qty", 0)
    demand_days = col("demand_90d") * col("lead_time_days")
    return items_df.withColumns(
        {
            "supply_qty": supply,
            "lead_demand_qty": demand_days / RECENT_DAYS,
            "shortage_qty": greatest(
                ceil_div(demand_days, RECENT_DAYS) - supply, lit(0)
            ),
        }
    )


@table(facts.fulfilment, parts.parts, PROJECT, keep=True)
def shortage_costs(
    lines: DataFrame, catalogue: DataFrame, project: Project
) -> DataFrame:
    """Compute each part's average price and its criticality's lost sale rate over the trailing twelve months."""
    aggs = alias_columns(
        revenue=F.sum("extended_price_usd"),
        units=F.sum("qty_ordered"),
        lost=F.sum("qty_lost_sale"),
        short=expr("sum(qty_lost_sale + qty_backordered)"),
    )
    sales_df = (
        project.period.rows_of(lines, "order_date_key").groupBy("part_id").agg(*aggs)
    )
    criticality_df = catalogue.select(
        "part_id", or_else("criticality", UNKNOWN_LABEL).alias("criticality")
    )
    part_sales_df = criticality_df.join(sales_df, "part_id", "left")
    rates_df = part_sales_df.groupBy("criticality").agg(
        safe_divide(F.sum("lost"), F.sum("short")).alias("lost_sale_rate")
    )
    prices_df = part_sales_df.select(
        "part_id", "criticality", safe_divide("revenue", "units").alias("avg_price_usd")
    )
    return lookup(prices_df, rates_df, "criticality")


def unmet_demand(demand: Column, supply: Column) -> Column:
    """Return demand in excess of supply. Negative supply counts as zero to avoid double-counting stock already owed."""
    return greatest(demand - greatest(supply, lit(0)), lit(0.0))


def lost_revenue(unmet_qty: Column) -> Column:
    """Return the expected revenue lost on unmet demand. Requires the columns of `shortage_costs`."""
    return or_else(unmet_qty * col("avg_price_usd") * col("lost_sale_rate"), 0.0)


def _with_critical_flag(df: DataFrame, critical_parts_df: DataFrame) -> DataFrame:
    flagged_df = lookup(
        df,
        critical_parts_df.selectExpr("part_id", "true AS is_critical_part"),
        "part_id",
    )
    return flagged_df.fillna({"is_critical_part": False})


def stock_at_risk(spark: SparkSession, project: Project | str) -> DataFrame:
    """List the items that will stock out within their supplier's lead time at the recent demand rate."""
    outlook_df, critical_parts_df = Run(spark, project).get_all(
        supply_outlook, planner_files.critical_parts
    )
    shortages_df = outlook_df.where("shortage_qty > 0")
    at_risk_df = shortages_df.select(
        *STOCK_ITEM_KEY,
        "lead_time_days",
        "supply_qty",
        "lead_demand_qty",
        "shortage_qty",
    )
    return _with_critical_flag(at_risk_df, critical_parts_df)


@table(supply_outlook, shortage_costs)
def endangered_revenue(outlook: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute unmet demand and expected lost revenue for each item at risk."""
    unmet_qty = unmet_demand(col("lead_demand_qty"), col("supply_qty"))
    shortages_df = outlook.where("shortage_qty > 0").select(
        *STOCK_ITEM_KEY, unmet_qty.alias("unmet_qty")
    )
    expected_loss = lost_revenue(col("unmet_qty")).alias("revenue_at_risk_usd")
    priced_df = lookup(shortages_df, costs, "part_id")
    return priced_df.select(
        *STOCK_ITEM_KEY,
        "criticality",
        "unmet_qty",
        "avg_price_usd",
        "lost_sale_rate",
        expected_loss,
    )


@table(_as_of_report_date(facts.purchase_fact), current_positions, PROJECT)
def endangered_orders(
    orders: DataFrame, positions: DataFrame, project: Project
) -> DataFrame:
    """Return open purchase lines that are overdue or due after the projected stockout, with the reason in `risk`."""
    report_date = project.report_date
    days_of_supply = floor_div(
        greatest("on_hand_qty", lit(0)) * RECENT_DAYS, col("demand_90d")
    )
    stockout_date = when(
        days_of_supply <= (date.max - report_date).days,
        date_add(lit(report_date), days_of_supply.try_cast("int")),
    )
    stockouts_df = positions.where("demand_90d > 0").select(
        *STOCK_ITEM_KEY, stockout_date.alias("stockout_date")
    )
    promised_date = col("promised_date")
    risk = when(promised_date < report_date, "overdue").when(
        col("stockout_date") < promised_date, "stockout_first"
    )
    lines_df = lookup(
        _filter_open_purchase_lines(orders), stockouts_df, STOCK_ITEM_KEY
    ).select(
        *PURCHASE_LINE_KEY,
        *STOCK_ITEM_KEY,
        "supplier_id",
        "qty_open",
        "promised_date",
        "stockout_date",
        risk.alias("risk"),
    )
    return lines_df.where("risk IS NOT NULL")


def revenue_at_risk(spark: SparkSession, project: Project | str) -> DataFrame:
    """Estimate the sales that each item at risk will lose while it is out of stock."""
    return Run(spark, project).get(endangered_revenue)


def purchase_orders_at_risk(spark: SparkSession, project: Project | str) -> DataFrame:
    """List the open purchase lines that are overdue or due after the branch's projected stockout date."""
    return _with_critical_flag(
        *Run(spark, project).get_all(endangered_orders, planner_files.critical_parts)
    )
