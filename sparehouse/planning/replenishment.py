"""Replenishment planning: supplier orders and inter-branch transfers of excess stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    when,
)

from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.functions.numbers import ceil_div, floor_div, line_amount
from sparehouse.functions.text import or_else
from sparehouse.mart.stock import RECENT_DAYS, current_positions
from sparehouse.operators.frames import alias_columns
from sparehouse.planning.risk import supply_outlook
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table

# Days of demand covered by one order lot, keyed by exclusive unit cost limit. Costlier parts use the default.
LOT_DAYS_BY_COST_LIMIT = {200: 30, 2_000: 21}
DEFAULT_LOT_DAYS = 10


def replenishment_orders(spark: SparkSession, project: Project | str) -> DataFrame:
    """For each item at or below its reorder point, propose the fewest whole lots needed to exceed it."""
    low_stock_df = (
        Run(spark, project).get(current_positions).where("is_below_reorder_point")
    )
    cost_bands = [
        when(col("unit_cost_usd") < limit, days)
        for limit, days in LOT_DAYS_BY_COST_LIMIT.items()
    ]
    lot_days = coalesce(*cost_bands, lit(DEFAULT_LOT_DAYS))
    lot_qty = greatest(ceil_div(col("demand_90d") * lot_days, RECENT_DAYS), lit(1))
    order_qty = (
        floor_div(expr("reorder_point_qty - position_qty"), col("lot_qty")) + 1
    ) * col("lot_qty")
    order_cols = alias_columns(
        order_qty=order_qty,
        order_type=when(col("backorder_qty") > 0, "Emergency").otherwise("Stock"),
        order_value_usd=line_amount(order_qty, "unit_cost_usd"),
    )
    lot_sized_df = low_stock_df.withColumn("lot_qty", lot_qty).withColumnRenamed(
        "primary_supplier_id", "supplier_id"
    )
    return lot_sized_df.select(
        *STOCK_ITEM_KEY,
        "supplier_id",
        "position_qty",
        "reorder_point_qty",
        "lot_qty",
        *order_cols,
    )


@table(current_positions, supply_outlook, keep=True)
def imbalances(positions: DataFrame, outlook: DataFrame) -> DataFrame:
    """Return donor items with their excess quantity and receiving items with their need. No item is both."""
    items_df = positions.join(
        outlook.select(*STOCK_ITEM_KEY, "shortage_qty"), STOCK_ITEM_KEY, "left"
    )
    need_qty = col("backorder_qty") + or_else("shortage_qty", 0)
    imbalance_cols = alias_columns(
        is_donor=need_qty <= 0,
        qty=when(need_qty > 0, need_qty).otherwise(col("excess_qty")),
    )
    return items_df.select(*STOCK_ITEM_KEY, "unit_cost_usd", *imbalance_cols).where(
        "qty > 0"
    )


@table(
    imbalances,
    stored_as="planning/transfer_moves",
    key=["part_id", "donor_branch_id", "receiving_branch_id"],
)
def moves(items: DataFrame) -> DataFrame:
    """Allocate inter-branch transfers, matching the largest excess to the largest need first.

    Running totals of excess and need are computed per part. Each interval between consecutive totals is one
    transfer, which yields fewer transfers than branches and avoids a cross join of donors and receivers.
    """
    running_total_window = Window.partitionBy("part_id", "is_donor").orderBy(
        desc("qty"), "branch_id"
    )
    cumulative_df = items.repartition("part_id").withColumn(
        "reach", F.sum("qty").over(running_total_window)
    )
    interval_window = Window.partitionBy("part_id").orderBy(desc("reach"))

    def forward_fill_branch_id(condition: Column) -> Column:
        return last(when(condition, col("branch_id")), ignorenulls=True).over(
            interval_window
        )

    transfer_cols = alias_columns(
        donor_branch_id=forward_fill_branch_id(col("is_donor")),
        receiving_branch_id=forward_fill_branch_id(~col("is_donor")),
        move_qty=col("reach") - lead("reach", default=0).over(interval_window),
    )
    transfers_df = cumulative_df.select(
        "part_id", "unit_cost_usd", *transfer_cols
    ).where(
        "move_qty > 0 AND donor_branch_id IS NOT NULL AND receiving_branch_id IS NOT NULL"
    )
    return transfers_df.withColumn(
        "move_value_usd", line_amount("move_qty", or_else("unit_cost_usd", 0))
    ).drop("unit_cost_usd")


def transfer_moves(spark: SparkSession, project: Project | str) -> DataFrame:
    """Publish and return the transfers that cover shortages and backorders from other branches' excess."""
    return Run(spark, project).publish(moves)[0]


def excess_stock_actions(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return each overstocked item's transfer quantity and a recommended action for the remaining surplus."""
    positions_df, transfers_df = Run(spark, project).get_all(current_positions, moves)
    by_donor = transfers_df.groupBy(
        col("donor_branch_id").alias("branch_id"), "part_id"
    )
    outbound_df = by_donor.agg(F.sum("move_qty").alias("transfer_qty"))
    excess_df = (
        positions_df.where("excess_qty > 0")
        .join(outbound_df, STOCK_ITEM_KEY, "left")
        .fillna({"transfer_qty": 0})
    )
    surplus = col("excess_qty") - col("transfer_qty")
    action = (
        when(surplus == 0, "transfer")
        .when(col("on_order_qty") > 0, "cancel open orders")
        .when(col("is_non_moving"), "return or write off")
        .otherwise("sell down")
    )
    action_cols = alias_columns(
        surplus_qty=surplus,
        surplus_value_usd=line_amount(surplus, or_else("unit_cost_usd", 0)),
        action=action,
        cancel_qty=least(surplus, "on_order_qty"),
    )
    return excess_df.select(
        *STOCK_ITEM_KEY, "excess_qty", "on_order_qty", "transfer_qty", *action_cols
    )


@table(imbalances)
def opportunities(items: DataFrame) -> DataFrame:
    """Aggregate excess and need for each part that is overstocked at some branches and short at others."""
    excess_qty, need_qty = (
        expr(f"sum(if({condition}, qty, 0))")
        for condition in ("is_donor", "NOT is_donor")
    )
    aggs = alias_columns(
        donor_branches=count_if("is_donor"),
        receiving_branches=count_if(~col("is_donor")),
        excess_qty=excess_qty,
        need_qty=need_qty,
        movable_qty=least(excess_qty, need_qty),
        opportunity_usd=line_amount(
            least(excess_qty, need_qty), or_else(F.max("unit_cost_usd"), 0)
        ),
    )
    return items.groupBy("part_id").agg(*aggs).where("movable_qty > 0")


def transfer_opportunities(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return the transferable quantity and its value per part, and publish the `moves` table."""
    run = Run(spark, project)
    run.publish(moves)
    return run.get(opportunities)
