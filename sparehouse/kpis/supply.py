"""Supplier delivery performance and branch replenishment KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    stddev_samp,
    when,
)

from sparehouse.clean.planner_files import supplier_exceptions
from sparehouse.functions.dates import month_start_from_key
from sparehouse.functions.numbers import ceil_div, safe_divide, share_true, total_amount
from sparehouse.functions.ratings import Limits, worst_status
from sparehouse.mart import facts
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.ordered import ranked_values, value_at
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, table
from sparehouse.vocabulary import UNKNOWN_KEY

ON_TIME_THRESHOLDS = Limits(green=0.95, amber=0.85)
LEAD_TIME_RATIO_THRESHOLDS = Limits(green=1.0, amber=1.2)
REJECTION_THRESHOLDS = Limits(green=0.005, amber=0.01)

ALL_SUPPLIERS = "(all)"
PERCENTILES = (50, 90, 99)


def _with_month(df: DataFrame, date_key_col: str) -> DataFrame:
    return df.where(col(date_key_col) != UNKNOWN_KEY).withColumn(
        "month", month_start_from_key(date_key_col)
    )


def _lead_time_deviation() -> Column:
    return col("actual_lead_time_days") - col("planned_lead_time_days")


def delivery_measures(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate on-time rate and lead time over purchase order lines. Both metrics exclude open lines."""
    measures = alias_columns(
        po_lines=count("*"),
        on_time_rate=share_true(col("is_on_time")),
        avg_lead_days=avg("actual_lead_time_days"),
        lead_stddev_days=stddev_samp("actual_lead_time_days"),
        lead_gap_days=avg(_lead_time_deviation()),
    )
    return lines.groupBy(*group_cols).agg(*measures)


def rejection_measures(receipts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the share of received units that were rejected."""
    return receipts.groupBy(*group_cols).agg(
        safe_divide(F.sum("qty_rejected"), F.sum("qty_received")).alias(
            "rejection_rate"
        )
    )


def replenishment_measures(
    lines: DataFrame, postings: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the emergency share of purchase order lines and the inter-branch transfer share of replenishments."""
    purchases = lines.selectExpr(
        *group_cols,
        "true AS is_purchase",
        "po_number AS document",
        "order_type = 'Emergency' AS urgent",
    )
    inbound_transfers = postings.where("txn_type = 'Transfer In'")
    documents = (
        purchases.union(
            inbound_transfers.selectExpr(*group_cols, "false", "reference_id", "false")
        )
        .groupBy(*group_cols, "is_purchase", "document")
        .agg(
            *alias_columns(
                lines=count_if("is_purchase"), urgent_lines=count_if("urgent")
            )
        )
    )
    order_count = count_if("is_purchase")
    transfer_count = expr("count_if(NOT is_purchase AND document IS NOT NULL)")
    measures = alias_columns(
        po_lines=F.sum("lines"),
        purchase_orders=order_count,
        emergency_rate=safe_divide(F.sum("urgent_lines"), F.sum("lines")),
        transfers=transfer_count,
        transfer_share=safe_divide(transfer_count, transfer_count + order_count),
    )
    return documents.groupBy(*group_cols).agg(*measures)


def supplier_kpis_monthly(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return on-time rate, lead time and lead time variability by supplier and order month."""
    lines = Run(spark, project).get(facts.purchase_fact)
    return delivery_measures(
        _with_month(lines, "po_date_key"), ["supplier_id", "month"]
    )


def replenishment_mix_monthly(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return the emergency order rate and inter-branch transfer share by branch and month."""
    lines, postings = Run(spark, project).get_all(
        facts.order_progress, facts.posting_fact
    )
    monthly_dfs = _with_month(lines, "po_date_key"), _with_month(
        postings, "txn_date_key"
    )
    return replenishment_measures(*monthly_dfs, ["branch_id", "month"])


@table(facts.purchase_fact, facts.receipt_fact, supplier_exceptions, PROJECT)
def supplier_ratings(
    lines: DataFrame, receipts: DataFrame, exceptions: DataFrame, project: Project
) -> DataFrame:
    """Compute each supplier's spend, on-time rate, lead time ratio, rejection rate, open exceptions and status."""
    is_in_period = project.period.holds_key("po_date_key")
    is_comparable = is_in_period & _lead_time_deviation().isNotNull()
    actual_days, planned_days = (
        F.sum(when(is_comparable, col(f"{kind}_lead_time_days")))
        for kind in ("actual", "planned")
    )
    period_measures = alias_columns(
        spend_usd=total_amount(when(is_in_period, col("line_value_usd"))),
        on_time_rate=share_true(when(is_in_period, col("is_on_time"))),
        lead_time_ratio=safe_divide(actual_days, planned_days),
    )
    exception_counts = (
        exceptions.where("status = 'Open'")
        .groupBy("supplier_id")
        .agg(count("*").alias("open_exceptions"))
    )
    supplier_measures = (
        lines.groupBy("supplier_id")
        .agg(*period_measures)
        .join(rejection_measures(receipts, ["supplier_id"]), "supplier_id", "full")
        .join(exception_counts, "supplier_id", "left")
        .fillna(0, ["spend_usd", "open_exceptions"])
    )
    levels = (
        ON_TIME_THRESHOLDS.level(col("on_time_rate")),
        LEAD_TIME_RATIO_THRESHOLDS.level(col("lead_time_ratio")),
        REJECTION_THRESHOLDS.level(col("rejection_rate")),
    )
    return supplier_measures.withColumn("status", worst_status(*levels))


def lead_time_percentiles(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return the p50, p90 and p99 of actual lead times, per supplier and overall.

    Lead times are whole days, so a histogram gives exact percentiles and is cheaper than a quantile sketch.
    """
    closed_lines = (
        Run(spark, project)
        .get(facts.purchase_fact)
        .where("actual_lead_time_days IS NOT NULL")
    )
    group_key = explode(array("supplier_id", lit(ALL_SUPPLIERS)))
    lead_times = closed_lines.select(
        *alias_columns(supplier_id=group_key, days="actual_lead_time_days")
    )
    histogram = lead_times.groupBy("supplier_id", "days").count()
    percentiles = {
        f"p{p}_days": value_at("days", ceil_div(col("group_size") * p, 100))
        for p in PERCENTILES
    }
    ranked = ranked_values(histogram, ["supplier_id"], "days", "count")
    return ranked.groupBy("supplier_id").agg(
        *alias_columns(closed_lines=F.sum("count"), **percentiles)
    )


def supplier_scorecard(spark: SparkSession, project: Project | str) -> DataFrame:
    """Rate each supplier on the last twelve months' orders and all-time rejections. Status is the worst rating."""
    return Run(spark, project).get(supplier_ratings)
