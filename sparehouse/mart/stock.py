"""Rebuild stock positions from inventory events.

Most parts do not move on most days, so all aggregation runs on the sparse events and produces spans:
date ranges over which an item's position is constant. Only the final step explodes the spans into one
row per day, and those rows are never shuffled or sorted.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    month,
    nullif,
    sequence,
    try_divide,
    when,
    year,
)

from sparehouse.clean import parts, planner_files
from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.functions.dates import date_from_key, month_of
from sparehouse.functions.numbers import line_amount
from sparehouse.functions.text import or_else
from sparehouse.mart import facts
from sparehouse.mart.calendar import CALENDAR_PERIOD
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.operators.joins import lookup, matched
from sparehouse.plans.project import Period, Project, month_start
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, table
from sparehouse.vocabulary import UNKNOWN_ID, UNKNOWN_KEY

BALANCE_COLUMNS = ("on_hand", "on_order", "in_transit", "backorder")
MOVEMENT_COLUMNS = (*BALANCE_COLUMNS, "demand")
TARGET_COLUMNS = ("safety_stock_qty", "reorder_point_qty", "max_qty")

SPAN_KEY = (*STOCK_ITEM_KEY, "first_day")

RECENT_DAYS = 90
# Maps each rolling demand column to its window length in days.
DEMAND_WINDOWS = {"demand_90d": RECENT_DAYS, "demand_365d": 365}
RUNNING_TOTAL_COLUMNS = (*BALANCE_COLUMNS, *DEMAND_WINDOWS)
# When `max_qty` is not set, stock above this multiple of recent demand counts as excess.
EXCESS_COVER = 2

# A task keeps one file open per month, so this must stay below the session's concurrent writer limit.
MONTHS_PER_TASK = 6

SNAPSHOT_MONTH_COLUMN = "snapshot_month_key"
SNAPSHOT_COLUMNS = (
    "snapshot_date",
    *STOCK_ITEM_KEY,
    *(f"{balance}_qty" for balance in BALANCE_COLUMNS),
    "position_qty",
    "on_hand_value_usd",
    "demand_qty",
    "demand_90d",
    "days_of_supply",
    *TARGET_COLUMNS,
    "excess_qty",
    "excess_value_usd",
    "is_stockout",
    "is_below_reorder_point",
    "is_non_moving",
)


def _to_stock_events(df: DataFrame, date_key_col: str, **delta_exprs: str) -> DataFrame:
    """Convert fact rows with a known branch, part and date to stock events, using SQL expressions for the deltas."""
    valid_df = df.where(
        f"{date_key_col} != {UNKNOWN_KEY} AND branch_id != '{UNKNOWN_ID}' AND part_id != '{UNKNOWN_ID}'"
    )
    delta_cols = [
        f"bigint({delta_exprs.get(name, '0')}) AS {name}" for name in MOVEMENT_COLUMNS
    ]
    return valid_df.selectExpr(
        *STOCK_ITEM_KEY, f"{date_key_col} AS day_key", *delta_cols
    )


def _get_transfer_departures(postings: DataFrame) -> DataFrame:
    """Return transfers by destination branch and departure date. A transfer appears only once it has arrived.

    Both legs are aggregated before the join, limiting fan-out to branches times days per transfer and part.
    """
    join_keys = ["reference_id", "part_id"]
    valid_df = postings.where(
        f"txn_date_key != {UNKNOWN_KEY} AND branch_id != '{UNKNOWN_ID}'"
    )
    inbound_df = (
        valid_df.where("txn_type = 'Transfer In'")
        .groupBy(*join_keys, "branch_id")
        .agg(F.sum("qty").alias("qty"))
    )
    outbound_df = (
        valid_df.where("txn_type = 'Transfer Out'")
        .groupBy(*join_keys, "txn_date_key")
        .agg(count("*").alias("legs"))
    )
    return matched(outbound_df, inbound_df, join_keys)


@table(facts.posting_fact, facts.order_progress, facts.deliveries, facts.fulfilment)
def stock_events(
    postings: DataFrame, orders: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Union all dated changes to on-hand, on-order, in-transit, backorder and demand quantities."""
    posted_df = _to_stock_events(
        postings,
        "txn_date_key",
        on_hand="qty",
        in_transit="if(txn_type = 'Transfer In', -qty, 0)",
        backorder="if(txn_type = 'Goods Issue - Backorder', qty, 0)",
    )
    shipped_df = _to_stock_events(
        _get_transfer_departures(postings), "txn_date_key", in_transit="qty * legs"
    )
    ordered_df = _to_stock_events(orders, "po_date_key", on_order="qty_ordered")
    received_df = _to_stock_events(
        receipts, "receipt_date_key", on_order="-qty_received"
    )
    sold_df = _to_stock_events(
        sales, "order_date_key", backorder="qty_backordered", demand="qty_ordered"
    )
    return union_all([posted_df, shipped_df, ordered_df, received_df, sold_df])


@table(stock_events)
def daily_movements(events: DataFrame) -> DataFrame:
    """Sum events per item and `day`. This limits downstream skew, as even a busy item has at most one row per day."""
    totals_df = events.groupBy(*STOCK_ITEM_KEY, "day_key").agg(
        *[F.sum(name).alias(name) for name in MOVEMENT_COLUMNS]
    )
    return totals_df.withColumn("day", date_from_key("day_key"))


@table(facts.posting_fact, facts.ordered_lines)
def shelf_events(postings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return only on-hand and demand events, for reports that do not need the other balances."""
    posted_df = _to_stock_events(postings, "txn_date_key", on_hand="qty")
    return posted_df.union(
        _to_stock_events(sales, "order_date_key", demand="qty_ordered")
    )


@table(facts.posting_fact)
def stock_period(postings: DataFrame) -> Period:
    """Return the period from the first to the last posting date, clipped to the calendar period."""
    posting_date = date_from_key("txn_date_key")
    min_date, max_date = postings.agg(F.min(posting_date), F.max(posting_date)).first()
    if min_date is None:
        return Period(CALENDAR_PERIOD.last, CALENDAR_PERIOD.first)
    return Period(
        max(min_date, CALENDAR_PERIOD.first), min(max_date, CALENDAR_PERIOD.last)
    )


@table(facts.posting_fact, parts.parts, planner_files.stock_targets, keep=True)
def stocked_items(
    postings: DataFrame, catalogue: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the distinct branch and part pairs in the postings, with part attributes and stock targets."""
    items_df = postings.select(*STOCK_ITEM_KEY).distinct()
    with_targets_df = items_df.join(
        targets.select(*STOCK_ITEM_KEY, *TARGET_COLUMNS, "effective_date"),
        STOCK_ITEM_KEY,
        "left",
    )
    part_details_df = catalogue.select(
        "part_id",
        "unit_cost_usd",
        "part_category",
        "criticality",
        "primary_supplier_id",
    )
    return lookup(with_targets_df, part_details_df, "part_id")


def days_of_supply(on_hand: Column, recent_demand: Column) -> Column:
    """Compute days of supply at recent demand, rounded half away from zero to one decimal; null without demand.

    Decimal division is slow, so it is used only where integer arithmetic could overflow.
    """
    rounding_offset = when(on_hand < 0, -F.abs(recent_demand)).otherwise(
        F.abs(recent_demand)
    )
    tenths = call_function(
        "div",
        on_hand * (20 * RECENT_DAYS) + rounding_offset,
        nullif(2 * recent_demand, lit(0)),
    )
    decimal_quotient = try_divide(
        on_hand.cast("decimal(19,0)") * RECENT_DAYS, recent_demand.cast("decimal(19,0)")
    )
    is_overflow_safe = on_hand.between(-(10**12), 10**12) & recent_demand.between(
        -(10**12), 10**12
    )
    rounded = (tenths.cast("decimal(18,0)") * expr("0.1BD")).cast("decimal(20,1)")
    return when(is_overflow_safe, rounded).otherwise(
        decimal_quotient.try_cast("decimal(20,1)")
    )


def _add_stock_metrics(totals_df: DataFrame, day: Column) -> DataFrame:
    """Derive inventory position, value, days of supply, excess and status flags from the running totals on `day`."""
    balances_df = totals_df.withColumns(
        {
            "on_hand_qty": col("on_hand"),
            # Receipts can exceed the ordered quantity, so clamp outstanding balances at zero.
            **{
                f"{name}_qty": expr(f"greatest({name}, 0)")
                for name in BALANCE_COLUMNS[1:]
            },
            **{
                name: when(day >= col("effective_date"), col(name))
                for name in TARGET_COLUMNS
            },
        }
    )
    on_hand = col("on_hand_qty")
    recent_demand = col("demand_90d")
    unit_cost = or_else("unit_cost_usd", 0)
    position = expr("on_hand_qty + on_order_qty + in_transit_qty - backorder_qty")
    excess = greatest(
        on_hand
        - coalesce("max_qty", when(recent_demand > 0, EXCESS_COVER * recent_demand)),
        lit(0),
    )
    return balances_df.drop(*BALANCE_COLUMNS, "effective_date").withColumns(
        {
            "position_qty": position,
            "on_hand_value_usd": line_amount(on_hand, unit_cost),
            "days_of_supply": days_of_supply(on_hand, recent_demand),
            "excess_qty": excess,
            "excess_value_usd": line_amount(excess, unit_cost),
            "is_stockout": on_hand <= 0,
            "is_below_reorder_point": or_else(
                position <= col("reorder_point_qty"), False
            ),
            "is_non_moving": col("demand_365d") == 0,
        }
    )


def compute_snapshot_as_of(
    day: date, events: DataFrame, items: DataFrame, known: Period, **extra_aggs: Column
) -> DataFrame:
    """Compute the snapshot for one day in a single aggregation. `extra_aggs` adds aggregates of each item's events."""
    events_to_date_df = events.where(Period(known.first, day).holds_key("day_key"))
    aggs = {name: F.sum(name) for name in BALANCE_COLUMNS} | extra_aggs
    for name, window_days in DEMAND_WINDOWS.items():
        window = Period(day - timedelta(days=window_days - 1), day)
        aggs[name] = F.sum(when(window.holds_key("day_key"), col("demand")))
    totals_df = events_to_date_df.groupBy(*STOCK_ITEM_KEY).agg(*alias_columns(**aggs))
    item_totals_df = items.where(lit(day in known)).join(
        totals_df, STOCK_ITEM_KEY, "left"
    )
    return _add_stock_metrics(item_totals_df.fillna(0, list(aggs)), lit(day))


@table(stock_events, stocked_items, stock_period, PROJECT, keep=True)
def current_positions(
    events: DataFrame, items: DataFrame, known: Period, project: Project
) -> DataFrame:
    """Return each stocked item's position as of the report date."""
    return compute_snapshot_as_of(project.report_date, events, items, known)


def _estimate_num_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count. Spark would pick too few for rows that are exploded later."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _change(day: str, **delta_exprs: str) -> str:
    """Build a SQL struct of the deltas for one day. Unspecified deltas default to zero."""
    fields = [
        f"{delta_exprs.get(name, '0L')} AS {name}"
        for name in (*RUNNING_TOTAL_COLUMNS, "demand")
    ]
    return f"struct({day} AS first_day, {', '.join(fields)})"


def _daily_changes(movements: DataFrame, items: DataFrame, known: Period) -> DataFrame:
    """Return one row per item and span start date, with the delta for each running total.

    Rolling sums are computed as running totals by subtracting demand when it leaves the window.
    Zero-delta rows also start spans on the first day of the period and when targets take effect.
    """
    same_day_delta = _change(
        "day",
        **{name: name for name in MOVEMENT_COLUMNS},
        **dict.fromkeys(DEMAND_WINDOWS, "demand"),
    )
    expiry_deltas = ", ".join(
        _change(f"day + {window_days}", **{name: "-demand"})
        for name, window_days in DEMAND_WINDOWS.items()
    )
    deltas_expr = f"inline(if(demand = 0, array({same_day_delta}), array({same_day_delta}, {expiry_deltas})))"
    in_period_df = movements.where(known.holds_key("day_key")).select(
        *STOCK_ITEM_KEY, "day", *MOVEMENT_COLUMNS
    )
    period_start = f"DATE '{known.first}'"
    start_dates_expr = (
        f"explode(array({period_start}, greatest(effective_date, {period_start})))"
    )
    daily_df = in_period_df.union(
        items.selectExpr(
            *STOCK_ITEM_KEY,
            start_dates_expr,
            *[f"0L AS {name}" for name in MOVEMENT_COLUMNS],
        )
    )
    deltas_df = daily_df.repartition(
        _estimate_num_partitions(daily_df), *STOCK_ITEM_KEY
    ).selectExpr(*STOCK_ITEM_KEY, deltas_expr)
    aggs = alias_columns(
        **{name: F.sum(name) for name in RUNNING_TOTAL_COLUMNS},
        demand_qty=F.sum("demand"),
    )
    return (
        deltas_df.where(col("first_day") <= known.last)
        .groupBy(*STOCK_ITEM_KEY, "first_day")
        .agg(*aggs)
    )


@table(
    daily_movements,
    stocked_items,
    stock_period,
    keep=True,
    stored_as="mart/inventory_spans",
    key=SPAN_KEY,
)
def stock_spans(movements: DataFrame, items: DataFrame, known: Period) -> DataFrame:
    """Return one row per item and date range (`first_day` to `last_day`) over which its position is constant.

    `demand_qty` applies to the first day only; the remaining days of a span have no demand.
    """
    item_window = Window.partitionBy(*STOCK_ITEM_KEY).orderBy("first_day")
    running_totals = {
        name: F.sum(name).over(item_window.rowsBetween(Window.unboundedPreceding, 0))
        for name in RUNNING_TOTAL_COLUMNS
    }
    last_day = or_else(date_sub(lead("first_day").over(item_window), 1), known.last)
    spans_df = _daily_changes(movements, items, known).withColumns(
        {**running_totals, "last_day": last_day}
    )
    return _add_stock_metrics(spans_df.join(items, STOCK_ITEM_KEY), col("first_day"))


def _clip_spans(spans: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """Clip spans to an inclusive date range. Every span must overlap the range."""
    return spans.withColumns(
        {
            "demand_qty": when(
                col("first_day") >= start_date, col("demand_qty")
            ).otherwise(0),
            "first_day": greatest("first_day", start_date),
            "last_day": least("last_day", end_date),
        }
    )


def split_spans_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add a `month` column."""
    # Use integer offsets: a date sequence would convert each date to a session-time-zone timestamp and back.
    month_diff = expr(
        "(year(last_day) - year(first_day)) * 12 + month(last_day) - month(first_day)"
    )
    offsets_df = spans.withColumn("month", explode(sequence(lit(0), month_diff)))
    monthly_df = offsets_df.withColumn(
        "month", add_months(month_of("first_day"), "month")
    )
    return _clip_spans(monthly_df, col("month"), F.last_day("month"))


def _split_spans_into_chunks(spans: DataFrame) -> DataFrame:
    """Split spans into chunks of `MONTHS_PER_TASK` months. Each is a separate scan, so no task mixes chunks."""
    min_date, max_date = spans.agg(F.min("first_day"), F.max("last_day")).first()
    if min_date is None:
        return spans

    def build_chunk(start_date: date) -> DataFrame:
        end_date = month_start(start_date, MONTHS_PER_TASK) - timedelta(days=1)
        overlapping_df = spans.where(
            (col("first_day") <= end_date) & (col("last_day") >= start_date)
        )
        return _clip_spans(overlapping_df, lit(start_date), lit(end_date))

    return union_all(
        map(build_chunk, Period(min_date, max_date).month_starts()[::MONTHS_PER_TASK])
    )


def explode_spans_to_days(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode spans into one snapshot row per day, including `extra_cols` and the month partition column.

    Each task outputs only a few months. `spans` is scanned several times, so it should be materialized.
    """
    monthly_df = split_spans_by_month(_split_spans_into_chunks(spans)).withColumn(
        SNAPSHOT_MONTH_COLUMN, year("month") * 100 + month("month")
    )
    offsets_df = monthly_df.withColumn(
        "elapsed", explode(sequence(lit(0), datediff("last_day", "first_day")))
    )
    daily_df = offsets_df.withColumns(
        {
            "snapshot_date": date_add("first_day", "elapsed"),
            "demand_qty": expr("if(elapsed = 0, demand_qty, 0)"),
        }
    )
    return daily_df.select(*SNAPSHOT_COLUMNS, *extra_cols, SNAPSHOT_MONTH_COLUMN)


@table(
    stock_spans,
    stored_as="stock/inventory_snapshot_daily",
    partition_by=SNAPSHOT_MONTH_COLUMN,
)
def snapshot(spans: DataFrame) -> DataFrame:
    """Return one row per stocked item and day, by business key. The mart load stores it with surrogate keys."""
    return explode_spans_to_days(spans)


def inventory_daily_movements(spark: SparkSession, project: Project | str) -> DataFrame:
    """Aggregate postings, orders, receipts, transfers and sales into net changes per branch, part and day."""
    delta_cols = [f"{name} AS {name}_change" for name in BALANCE_COLUMNS]
    movements_df = Run(spark, project).get(daily_movements)
    return movements_df.selectExpr(
        *STOCK_ITEM_KEY, "day AS movement_date", *delta_cols, "demand AS demand_qty"
    )


def inventory_snapshot_daily(spark: SparkSession, project: Project | str) -> DataFrame:
    """Rebuild and publish daily stock balances per branch and part, with days of supply and excess stock."""
    return Run(spark, project).publish(snapshot)[0].drop(SNAPSHOT_MONTH_COLUMN)
