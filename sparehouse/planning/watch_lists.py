"""Data-driven proposals for the planners' manually maintained lists: supplier exceptions and critical parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    percent_rank,
    row_number,
    trunc,
    when,
)

from sparehouse.clean import parts, purchases, sales
from sparehouse.functions.numbers import share_true
from sparehouse.functions.text import or_else
from sparehouse.mart.dimensions import classified_parts
from sparehouse.operators.duplicates import most_frequent, drop_null_keys
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.plans.project import Project, month_start
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table

MIN_LINES_PER_QUARTER = 20
POOR_ON_TIME_RATE = 0.75
SEVERE_ON_TIME_RATE = 0.6

MINING_FAMILIES = ["Surface Mining", "Deep Mining"]
# Downtime is most expensive in these families, so their parts always get top priority.
PRIORITY_FAMILIES = [*MINING_FAMILIES, "Standby Power"]
PRIORITY_PERCENTILE = 0.7
# A mining part with demand at fewer branches than this is critical only in the mining region.
WIDESPREAD_BRANCH_THRESHOLD = 6


def supplier_exception_spans(spark: SparkSession, project: Project | str) -> DataFrame:
    """Find each supplier's spans of consecutive quarters with a poor on-time delivery rate.

    A span is open if it extends into the report date's quarter or the previous one.
    """
    run = Run(spark, project)
    lines_df, parts_df = run.get_all(purchases.purchase_lines, parts.parts)
    closed_df = drop_null_keys(
        lines_df.where("line_status = 'Closed'"), ["supplier_id", "po_date"]
    )
    on_time_aggs = alias_columns(
        lines=count("*"),
        rate=share_true(expr("coalesce(last_receipt_date <= promised_date, false)")),
    )
    quarterly_df = closed_df.groupBy(
        "supplier_id", trunc("po_date", "quarter").alias("quarter")
    ).agg(*on_time_aggs)
    poor_quarters_df = quarterly_df.where(
        (col("lines") >= MIN_LINES_PER_QUARTER) & (col("rate") < POOR_ON_TIME_RATE)
    )

    # Gaps and islands: subtracting the row number in quarters maps consecutive quarters to the same anchor date.
    anchor = add_months(
        "quarter",
        -3 * row_number().over(Window.partitionBy("supplier_id").orderBy("quarter")),
    )
    span_aggs = alias_columns(
        start_date=F.min("quarter"),
        expected_resolution=add_months(F.max("quarter"), 3),
        quarters=count("*").cast("int"),
        on_time_rate=avg("rate"),
    )
    spans_df = (
        poor_quarters_df.withColumn("anchor", anchor)
        .groupBy("supplier_id", "anchor")
        .agg(*span_aggs)
        .drop("anchor")
    )

    previous_quarter = trunc(lit(month_start(run.project.report_date, -3)), "quarter")
    classification_cols = alias_columns(
        impact=when(
            F.round("on_time_rate", 12) < SEVERE_ON_TIME_RATE, "High"
        ).otherwise("Medium"),
        status=when(col("expected_resolution") <= previous_quarter, "Closed").otherwise(
            "Open"
        ),
        impacted_category=or_else("main_category", "Mixed"),
    )
    categories_df = most_frequent(
        parts_df, ["primary_supplier_id"], "part_category", "main_category"
    )
    return lookup(
        spans_df, categories_df, {"primary_supplier_id": "supplier_id"}
    ).select(*spans_df.columns, *classification_cols)


@table(sales.demand_lines, classified_parts, keep=True)
def scarce_parts(demand: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return high-criticality parts with any past shortage, with units short and the number of branches with demand."""
    branch_shortages_df = demand.groupBy("part_id", "branch_id").agg(
        expr("sum(qty_lost_sale + qty_backordered) AS short")
    )
    shortages_df = branch_shortages_df.groupBy("part_id").agg(
        *alias_columns(units_short=F.sum("short"), branches=count("*"))
    )
    high_criticality_df = catalogue.where("criticality = 'High'").select(
        "part_id", "product_family_name"
    )
    return high_criticality_df.join(shortages_df.where("units_short > 0"), "part_id")


def rank_critical_parts(
    spark: SparkSession,
    project: Project | str,
    overall_limit: int = 110,
    mining_limit: int = 30,
) -> DataFrame:
    """Propose the critical parts list: the top high-criticality parts by units short, overall and within mining."""
    candidates_df = Run(spark, project).get(scarce_parts)
    is_mining = col("product_family_name").isin(MINING_FAMILIES)
    sort_cols = (desc("units_short"), "part_id")
    top_mining_df = (
        candidates_df.where(is_mining).orderBy(*sort_cols).limit(mining_limit)
    )
    selected_df = (
        candidates_df.orderBy(*sort_cols)
        .limit(overall_limit)
        .union(top_mining_df)
        .distinct()
    )

    # A value exceeds an interpolated percentile if and only if its percent rank does.
    is_above_percentile = (
        percent_rank().over(Window.orderBy("units_short")) > PRIORITY_PERCENTILE
    )
    classification_cols = alias_columns(
        priority=when(
            col("product_family_name").isin(PRIORITY_FAMILIES) | is_above_percentile,
            "P1",
        ).otherwise("P2"),
        scope=when(
            is_mining & (col("branches") < WIDESPREAD_BRANCH_THRESHOLD), "Southwest"
        ).otherwise("ALL"),
    )
    return selected_df.select("*", *classification_cols)
