"""Stockout episodes by branch and part, with their sales impact and open purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    when,
)

from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.functions.dates import date_from_key, month_of
from sparehouse.functions.numbers import AMOUNT_TYPE, total_amount
from sparehouse.functions.text import or_else
from sparehouse.mart import facts, stock
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.operators.joins import matched
from sparehouse.plans.project import Period, Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.vocabulary import UNKNOWN_ID

EPISODE_KEY = [*STOCK_ITEM_KEY, "start_date"]
ORDER_COUNT_COLUMNS = ("open_po_lines", "overdue_po_lines")


@table(stock.stock_spans, stock.stock_period, keep=True)
def episodes(spans: DataFrame, known: Period) -> DataFrame:
    """Merge consecutive stockout spans into episodes (gaps and islands) without expanding them to daily rows."""
    window = Window.partitionBy(*STOCK_ITEM_KEY).orderBy("first_day")
    is_contiguous = or_else(
        datediff("first_day", lag("last_day").over(window)) == 1, False
    )
    stockout_spans = spans.where("is_stockout").withColumn(
        "opening", when(~is_contiguous, col("first_day"))
    )
    by_episode = stockout_spans.withColumn(
        "start_date", F.max("opening").over(window)
    ).groupBy(EPISODE_KEY)
    end_date = F.max("last_day")
    return by_episode.agg(
        *alias_columns(
            end_date=end_date,
            days_out=datediff(end_date, "start_date") + 1,
            is_ongoing=end_date == known.last,
        )
    )


@table(episodes, facts.fulfilment)
def episode_sales(spells: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate lost sales and backorders per episode. The join key includes the month to limit fan-out."""
    months = sequence(
        month_of("start_date"), month_of("end_date"), expr("INTERVAL 1 MONTH")
    )
    episode_months = spells.select(
        *EPISODE_KEY, "end_date", explode(months).alias("month")
    )
    shortage_lines = lines.where(
        "qty_lost_sale != 0 OR qty_backordered != 0"
    ).withColumn("day", date_from_key("order_date_key"))
    candidate_lines = matched(
        shortage_lines.withColumn("month", month_of("day")),
        episode_months,
        [*STOCK_ITEM_KEY, "month"],
    )
    is_affected = expr(
        f"(qty_lost_sale > 0 OR qty_backordered > 0) AND customer_id != '{UNKNOWN_ID}'"
    )
    measures = alias_columns(
        lost_qty=F.sum("qty_lost_sale"),
        backordered_qty=F.sum("qty_backordered"),
        lost_sales_usd=total_amount("lost_sale_value_usd"),
        customers_affected=count_distinct(when(is_affected, col("customer_id"))),
    )
    return (
        candidate_lines.where("day BETWEEN start_date AND end_date")
        .groupBy(EPISODE_KEY)
        .agg(*measures)
    )


@table(episodes, facts.order_progress)
def episode_orders(spells: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the open and overdue purchase order lines at the start of each episode.

    Each line emits +1 on the first day it counts as open or overdue, and -1 on the day it closes. A running
    total over the daily deltas gives the counts without joining lines to episodes.
    """
    po_date, promised_date, receipt_date = (
        date_from_key(f"{prefix}_date_key")
        for prefix in ("po", "promised", "last_receipt")
    )
    is_closed = col("line_status") == "Closed"
    overdue_after = when(
        po_date.isNotNull() & promised_date.isNotNull(),
        greatest(po_date, promised_date),
    )
    events = [spells.select(*EPISODE_KEY)]
    for count_col, active_after in zip(
        ORDER_COUNT_COLUMNS, (po_date, overdue_after), strict=True
    ):
        eligible_lines = lines.where(
            active_after.isNotNull() & (~is_closed | (receipt_date > active_after))
        )
        events.append(
            eligible_lines.select(
                *STOCK_ITEM_KEY,
                *alias_columns(
                    start_date=date_add(active_after, 1), **{count_col: lit(1)}
                ),
            )
        )
        events.append(
            eligible_lines.where(is_closed).select(
                *STOCK_ITEM_KEY,
                *alias_columns(start_date=receipt_date, **{count_col: lit(-1)}),
            )
        )
    daily_deltas = (
        union_all(events)
        .groupBy(EPISODE_KEY)
        .agg(*[F.sum(count_col).alias(count_col) for count_col in ORDER_COUNT_COLUMNS])
    )
    window = Window.partitionBy(*STOCK_ITEM_KEY).orderBy("start_date")
    return daily_deltas.withColumns(
        {count_col: F.sum(count_col).over(window) for count_col in ORDER_COUNT_COLUMNS}
    )


def stockout_episodes(spark: SparkSession, project: Project | str) -> DataFrame:
    """List every stockout episode with its sales impact and the purchase order lines open at its start."""
    stockouts, sales, orders = Run(spark, project).get_all(
        episodes, episode_sales, episode_orders
    )
    count_cols = [
        "lost_qty",
        "backordered_qty",
        "customers_affected",
        *ORDER_COUNT_COLUMNS,
    ]
    enriched = (
        stockouts.join(sales, EPISODE_KEY, "left")
        .join(orders, EPISODE_KEY, "left")
        .fillna(0, count_cols)
    )
    return enriched.withColumn(
        "lost_sales_usd", or_else("lost_sales_usd", 0).cast(AMOUNT_TYPE)
    )
