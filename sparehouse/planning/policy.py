"""Inventory policy: default settings per part, and the stock targets derived from them and from demand."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    sqrt,
)

from sparehouse.clean import parts, sales
from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.clean.planner_files import POLICY_KEY, inventory_policy
from sparehouse.functions.dates import week_of
from sparehouse.functions.numbers import safe_divide, line_amount
from sparehouse.functions.text import map_value, or_else
from sparehouse.operators.duplicates import drop_null_keys
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup, matched
from sparehouse.planning.risk import part_lead_times
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, table


class StockingPolicy(NamedTuple):
    """Default stocking parameters for a part category."""

    service_bonus: Decimal
    review_cycle_days: int
    min_days_of_supply: int
    max_days_of_supply: int


# Fast movers are cheap to stock and reviewed often; major components are expensive and reviewed less often.
FAST_MOVING_POLICY = StockingPolicy(Decimal("0.02"), 7, 10, 45)
STANDARD_POLICY = StockingPolicy(Decimal("0.00"), 14, 5, 60)
MAJOR_COMPONENT_POLICY = StockingPolicy(Decimal("-0.03"), 30, 0, 90)
CATEGORY_POLICIES = {
    **dict.fromkeys(
        ("Filtration", "Lubricants", "Fasteners", "Wear Steel"), FAST_MOVING_POLICY
    ),
    **dict.fromkeys(("Driveline", "Wheels", "Running Gear"), MAJOR_COMPONENT_POLICY),
}

BASE_SERVICE_LEVELS = {
    "High": Decimal("0.97"),
    "Medium": Decimal("0.93"),
    "Low": Decimal("0.88"),
}
MAX_SERVICE_LEVEL = Decimal("0.97")
SERVICE_LEVEL_TYPE = "decimal(4,3)"

# The planners' safety factors (z-scores) by service level in percent, with a default for unlisted levels.
SAFETY_FACTORS = {97: 1.88, 95: 1.65, 93: 1.48, 90: 1.28, 88: 1.17, 85: 1.04}
DEFAULT_SAFETY_FACTOR = 1.5

MIN_ACTIVE_WEEKS = 3


@table(parts.parts)
def default_policies(catalogue: DataFrame) -> DataFrame:
    """Return the default policy for each part with a non-null category and criticality."""

    def get_category_setting(setting: str) -> Column:
        overrides = {
            category: getattr(policy, setting)
            for category, policy in CATEGORY_POLICIES.items()
        }
        return or_else(
            map_value("part_category", overrides), getattr(STANDARD_POLICY, setting)
        )

    service_level = map_value(
        "criticality", BASE_SERVICE_LEVELS
    ) + get_category_setting("service_bonus")
    day_cols = {
        name: get_category_setting(name)
        for name in ("review_cycle_days", "min_days_of_supply", "max_days_of_supply")
    }
    policy_cols = alias_columns(
        service_level_target=least(service_level, lit(MAX_SERVICE_LEVEL)).cast(
            SERVICE_LEVEL_TYPE
        ),
        **day_cols,
    )
    return drop_null_keys(catalogue, POLICY_KEY).select(
        "part_id", *POLICY_KEY, "unit_cost_usd", *policy_cols
    )


@table(sales.demand_lines, PROJECT, keep=True)
def weekly_demand(demand: DataFrame, project: Project) -> DataFrame:
    """Aggregate demand by item and week, from the start of the trailing twelve months onward."""
    recent_df = demand.where(col("demand_date") >= project.period.first)
    return recent_df.groupBy(*STOCK_ITEM_KEY, week_of("demand_date").alias("week")).agg(
        F.sum("qty_demanded").alias("qty")
    )


@table(weekly_demand)
def demand_statistics(weekly: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each item's weekly demand over all trading weeks.

    Weeks without demand count as zero. They affect neither the sum nor the sum of squares, so they need no rows.
    """
    qty = col("qty").cast("decimal(18,0)")
    aggs = alias_columns(
        active_weeks=count("*"), total_qty=F.sum("qty"), squares=F.sum(qty * qty)
    )
    totals_df = (
        weekly.groupBy(*STOCK_ITEM_KEY)
        .agg(*aggs)
        .withColumn("weeks", weekly.agg(count_distinct("week")).scalar())
    )
    total_qty = col("total_qty").cast("decimal(18,0)")
    stddev = safe_divide(
        sqrt(col("weeks") * col("squares") - total_qty * total_qty), "weeks"
    )
    stat_cols = alias_columns(
        mean_weekly=safe_divide(total_qty, "weeks"), sd_weekly=stddev
    )
    return totals_df.select(*STOCK_ITEM_KEY, "active_weeks", "total_qty", *stat_cols)


def _ceil_with_tolerance(quantity: Column) -> Column:
    """Round up to an integer, ignoring floating-point error beyond nine decimal places."""
    return ceil(F.round(quantity, 9))


def policy_defaults(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return each part's default policy and the gap between the planners' service level and the default."""
    defaults_df, policy_df = Run(spark, project).get_all(
        default_policies, inventory_policy
    )
    joined_df = lookup(
        defaults_df,
        policy_df.selectExpr(*POLICY_KEY, "service_level_target AS planned"),
        POLICY_KEY,
    )
    gap = expr("planned - service_level_target").cast(SERVICE_LEVEL_TYPE)
    return joined_df.withColumn("service_level_gap", gap).drop(
        *POLICY_KEY, "unit_cost_usd", "planned"
    )


def recommend_safety_stock(
    spark: SparkSession, project: Project | str, max_items: int = 1_500
) -> DataFrame:
    """Compute safety stock, reorder point and maximum quantity for the top items by annual demand value."""
    stats_df, defaults_df, lead_times_df = Run(spark, project).get_all(
        demand_statistics, default_policies, part_lead_times
    )
    active_df = stats_df.where(col("active_weeks") >= MIN_ACTIVE_WEEKS)
    eligible_df = matched(
        active_df,
        drop_null_keys(defaults_df, ["unit_cost_usd"]).join(lead_times_df, "part_id"),
        "part_id",
    )
    valued_df = eligible_df.withColumn(
        "annual_value_usd", line_amount("total_qty", "unit_cost_usd")
    )
    top_items_df = valued_df.orderBy(desc("annual_value_usd"), *STOCK_ITEM_KEY).limit(
        max_items
    )

    mean = col("mean_weekly")
    stddev = col("sd_weekly")
    lead_weeks = greatest("lead_time_days", lit(1)) / 7
    review_weeks = col("review_cycle_days") / 7
    safety_factor = or_else(
        map_value((col("service_level_target") * 100).cast("int"), SAFETY_FACTORS),
        DEFAULT_SAFETY_FACTOR,
    )
    safety_stock = greatest(
        _ceil_with_tolerance(safety_factor * stddev * sqrt(lead_weeks + review_weeks)),
        lit(1),
    )
    reorder_point = _ceil_with_tolerance(mean * lead_weeks + safety_stock)
    max_qty = greatest(
        _ceil_with_tolerance(reorder_point + 2 * mean * review_weeks), reorder_point + 1
    )
    target_cols = alias_columns(
        safety_stock_qty=safety_stock, reorder_point_qty=reorder_point, max_qty=max_qty
    )
    return top_items_df.select(
        *STOCK_ITEM_KEY, "annual_value_usd", "mean_weekly", "sd_weekly", *target_cols
    )
