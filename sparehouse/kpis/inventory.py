"""Inventory KPIs: stock value, turns, days of supply and record accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    last_day,
    lit,
    month,
    when,
    year,
)

from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.clean.parts import parts
from sparehouse.clean.planner_files import POLICY_KEY, inventory_policy
from sparehouse.functions.dates import month_start_from_key
from sparehouse.functions.numbers import (
    AMOUNT_TYPE,
    safe_divide,
    share_true,
    total_amount,
    line_amount,
)
from sparehouse.functions.ratings import Limits
from sparehouse.functions.text import or_else
from sparehouse.mart import facts, stock
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.operators.ordered import ranked_values, value_at
from sparehouse.plans.project import Period, Project, to_date_key
from sparehouse.plans.run import Run
from sparehouse.vocabulary import UNKNOWN_KEY, UNKNOWN_LABEL

# Days of supply: the default target range for parts without a policy, and the range outside which a part is red.
DEFAULT_SUPPLY_RANGE = (30, 90)
TOLERABLE_SUPPLY_RANGE = (15, 180)

COUNT_ACCURACY_THRESHOLDS = Limits(green=0.97, amber=0.93)


def stock_over_period(run: Run, period: Period) -> DataFrame:
    """Compute each item's closing stock, COGS and summed month-end quantity for the period.

    A posting contributes to every month-end balance on or after its date. Weighting it by the number of
    those month ends avoids building a separate snapshot for each one.
    """
    events, items, available_period, postings = run.get_all(
        stock.shelf_events, stock.stocked_items, stock.stock_period, facts.posting_fact
    )
    month_ends = [day for day in period.month_ends() if day in available_period]
    weight_sql = " + ".join(
        ["0", *(f"int(day_key <= {to_date_key(day)})" for day in month_ends)]
    )
    month_end_qty = expr(f"sum(on_hand * ({weight_sql}))")
    snapshot = stock.compute_snapshot_as_of(
        period.last, events, items, available_period, month_end_qty=month_end_qty
    )
    on_hand = snapshot.drop(
        "on_order_qty",
        "in_transit_qty",
        "backorder_qty",
        "position_qty",
        "is_below_reorder_point",
    )
    postings_by_item = period.rows_of(postings, "txn_date_key").groupBy(*STOCK_ITEM_KEY)
    item_cogs = postings_by_item.agg(F.sum("cogs_value_usd").alias("cogs"))
    return on_hand.join(item_cogs, STOCK_ITEM_KEY, "left").withColumn(
        "month_ends", lit(len(month_ends))
    )


def _stock_measures() -> dict[str, Column]:
    """Return aggregate expressions for a single-day stock snapshot. Excess is valued only where `max_qty` is set."""
    stock_value = total_amount("on_hand_value_usd")
    return {
        "stocked_parts": count("*"),
        "stockout_rate": share_true(col("is_stockout")),
        "inventory_value_usd": stock_value,
        "excess_parts": count_if(col("excess_qty") > 0),
        "excess_value_usd": total_amount(
            when(isnotnull("max_qty"), col("excess_value_usd"))
        ),
        "non_moving_share": safe_divide(
            total_amount(when(col("is_non_moving"), col("on_hand_value_usd"))),
            stock_value,
        ),
    }


def inventory_measures(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate `stock_over_period` rows into stock value, stockout rate, excess, non-moving share and turns."""
    stock_value = total_amount("on_hand_value_usd")
    cogs = total_amount("cogs")
    avg_stock_value = safe_divide(
        total_amount(line_amount("month_end_qty", "unit_cost_usd")), F.max("month_ends")
    )
    turns = {
        "cogs_usd": cogs,
        "turns_ending": safe_divide(cogs, stock_value),
        "turns_average": safe_divide(cogs, avg_stock_value),
    }
    return (
        items.groupBy(*group_cols)
        .agg(*alias_columns(**_stock_measures(), **turns))
        .drop("excess_parts")
    )


def inventory_kpis(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compute inventory KPIs by branch and part category, as of the report date and over the trailing year."""
    run = Run(spark, project)
    items = stock_over_period(run, run.project.period).fillna(
        {"part_category": UNKNOWN_LABEL}
    )
    return inventory_measures(items, ["branch_id", "part_category"])


def inventory_kpis_monthly(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compute month-end inventory KPIs by branch and part category.

    COGS and turns use a trailing 12-month window. Shorter histories are not annualized.
    """
    spans, postings, catalogue = Run(spark, project).get_all(
        stock.stock_spans, facts.posting_fact, parts
    )
    group_cols = ["branch_id", "part_category"]
    null_defaults = {"part_category": UNKNOWN_LABEL}
    month_end_stock = (
        stock.split_spans_by_month(spans)
        .where("last_day = last_day(month)")
        .fillna(null_defaults)
    )
    stock_levels = month_end_stock.groupBy(*group_cols, "month").agg(
        *alias_columns(**_stock_measures())
    )

    dated_postings = postings.where(f"txn_date_key != {UNKNOWN_KEY}").withColumn(
        "month", month_start_from_key("txn_date_key")
    )
    item_cogs = dated_postings.groupBy(*STOCK_ITEM_KEY, "month").agg(
        F.sum("cogs_value_usd").alias("cogs")
    )
    cogs_with_category = lookup(
        item_cogs, catalogue.select("part_id", "part_category"), "part_id"
    ).fillna(null_defaults)
    monthly_cogs = cogs_with_category.groupBy(*group_cols, "month").agg(
        F.sum("cogs").alias("cogs")
    )

    window = (
        Window.partitionBy(group_cols)
        .orderBy(year("month") * 12 + month("month"))
        .rangeBetween(-11, 0)
    )
    months_covered = count("stocked_parts").over(window)
    cogs = or_else(F.sum("cogs").over(window), 0).try_cast(AMOUNT_TYPE)
    trailing_measures = alias_columns(
        months_covered=months_covered.cast("int"),
        cogs_usd=cogs,
        turns_average=safe_divide(
            cogs, safe_divide(F.sum("inventory_value_usd").over(window), months_covered)
        ),
    )
    monthly = stock_levels.join(monthly_cogs, [*group_cols, "month"], "full")
    trend = monthly.select(
        last_day("month").alias("month_end"),
        *group_cols,
        *_stock_measures(),
        *trailing_measures,
    )
    return trend.where("stocked_parts IS NOT NULL")


def days_of_supply_bands(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compute median days of supply and green/amber/red part counts against policy, by branch and month end."""
    spans, policy = Run(spark, project).get_all(stock.stock_spans, inventory_policy)
    policy_ranges = policy.select(
        *POLICY_KEY, "min_days_of_supply", "max_days_of_supply"
    )
    default_min, default_max = DEFAULT_SUPPLY_RANGE
    days = col("days_of_supply")
    is_green = days.between(
        or_else("min_days_of_supply", default_min),
        or_else("max_days_of_supply", default_max),
    )
    is_red = ~is_green & ~days.between(*TOLERABLE_SUPPLY_RANGE)

    group_cols = ["snapshot_date", "branch_id"]
    monthly_spans = stock.split_spans_by_month(
        lookup(spans.where(days.isNotNull()), policy_ranges, POLICY_KEY)
    )
    month_end_stock = monthly_spans.where(
        "last_day = last_day(month)"
    ).withColumnRenamed("last_day", "snapshot_date")
    count_aggs = alias_columns(
        parts=count("*"), green=count_if(is_green), red=count_if(is_red)
    )
    ranked = ranked_values(
        month_end_stock.groupBy(*group_cols, days).agg(*count_aggs),
        group_cols,
        "days_of_supply",
        "parts",
    )
    median_low, median_high = (
        value_at("days_of_supply", expr(f"(group_size + {offset}) div 2"))
        for offset in (1, 2)
    )
    measures = alias_columns(
        parts_with_demand=F.sum("parts"),
        median_days=((median_low + median_high) / 2).cast("double"),
        green_parts=F.sum("green"),
        amber_parts=expr("sum(parts - green - red)"),
        red_parts=F.sum("red"),
    )
    return ranked.groupBy(*group_cols).agg(*measures)


def inventory_record_accuracy(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compute the share of cycle counts that matched the system quantity, by branch and month."""
    postings = Run(spark, project).get(facts.posting_fact)
    adjustments = postings.where(
        f"txn_type = 'Cycle Count Adjustment' AND txn_date_key != {UNKNOWN_KEY}"
    )
    cycle_count_aggs = alias_columns(
        is_accurate=bool_and(col("qty") == 0), adjusted=F.sum(F.abs("value_usd"))
    )
    cycle_counts = adjustments.groupBy(*STOCK_ITEM_KEY, "txn_date_key").agg(
        *cycle_count_aggs
    )
    accuracy = share_true(col("is_accurate"))
    measures = alias_columns(
        counts=count("*"),
        accurate_counts=count_if("is_accurate"),
        accuracy=accuracy,
        adjusted_value_usd=total_amount("adjusted"),
        status=COUNT_ACCURACY_THRESHOLDS.status(accuracy),
    )
    return cycle_counts.groupBy(
        "branch_id", month_start_from_key("txn_date_key").alias("month")
    ).agg(*measures)
