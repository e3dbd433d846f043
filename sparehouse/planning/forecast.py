"""Twelve-month moving average forecast, planner overrides and forecast accuracy metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from sparehouse.clean import parts, planner_files, sales
from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.functions.dates import month_of
from sparehouse.functions.numbers import safe_divide
from sparehouse.functions.text import or_else
from sparehouse.mart.dimensions import classified_parts
from sparehouse.operators.frames import conform_to_schema, alias_columns, union_all
from sparehouse.operators.joins import lookup
from sparehouse.plans.project import Project, month_start
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, table
from sparehouse.sources.warehouse import Warehouse
from sparehouse.vocabulary import UNKNOWN_LABEL

AVERAGED_MONTHS = 12

# Maps each override scope level to the part attribute it matches on.
OVERRIDE_SCOPES = {
    "Part Category": "part_category",
    "Product Category": "product_category_name",
    "Product Family": "product_family_name",
}

FORECAST_FACT = "mart/fact_forecast"
FORECAST_SCHEMA = (
    "forecast_month date, branch_id string, part_id string, statistical_qty double, override_pct decimal(6,2), "
    "final_qty double, forecast_version string, model_name string"
)


def publish_forecast(
    warehouse: Warehouse, df: DataFrame, model_name: str, version: str
) -> DataFrame:
    """Write a forecast, overwriting only the given model and version."""
    versioned = df.withColumns(
        {"forecast_version": lit(version), "model_name": lit(model_name)}
    )
    return warehouse.replace_part(
        FORECAST_FACT,
        conform_to_schema(versioned, FORECAST_SCHEMA),
        f"{model_name}-{version}",
    )


@table(sales.demand_lines, keep=True)
def monthly_demand(demand: DataFrame) -> DataFrame:
    """Aggregate demand quantity and line count by item and month."""
    agg_exprs = alias_columns(qty=F.sum("qty_demanded"), lines=count("*"))
    return demand.groupBy(*STOCK_ITEM_KEY, month_of("demand_date").alias("month")).agg(
        *agg_exprs
    )


@table(monthly_demand, classified_parts, planner_files.forecast_overrides, PROJECT)
def adjusted_forecast(
    monthly: DataFrame, catalogue: DataFrame, overrides: DataFrame, project: Project
) -> DataFrame:
    """Forecast each of the last twelve months and the next month from its trailing average, then apply overrides."""

    def compute_trailing_average(month: Column) -> Column:
        in_window = col("month").between(
            add_months(month, -AVERAGED_MONTHS), add_months(month, -1)
        )
        average = F.sum(when(in_window, col("qty"))) / AVERAGED_MONTHS
        return struct(*alias_columns(forecast_month=month, statistical_qty=average))

    months = [*project.period.month_starts(), month_start(project.report_date, 1)]
    items = monthly.groupBy(*STOCK_ITEM_KEY).agg(
        array(*[compute_trailing_average(lit(m)) for m in months]).alias("averages")
    )
    scopes = catalogue.select("part_id", *OVERRIDE_SCOPES.values()).fillna(
        {"part_category": UNKNOWN_LABEL}
    )
    forecast = (
        lookup(items, scopes, "part_id")
        .select("*", inline("averages"))
        .where("statistical_qty IS NOT NULL")
    )
    final_qty = col("statistical_qty") * (
        1 + or_else(col("override_pct").cast("double"), 0.0) / 100
    )
    adjusted = _with_latest_override(forecast, overrides)
    return adjusted.select(
        "forecast_month",
        *STOCK_ITEM_KEY,
        "statistical_qty",
        "override_pct",
        final_qty.alias("final_qty"),
    )


def _with_latest_override(forecast: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add `override_pct` from the latest matching approved override. Overrides are not cumulative."""
    precedence = struct(
        isnull("override_id"), -col("override_id"), "source_cell", "adjustment_pct"
    )
    group_cols = (
        "branch_id",
        month_of("forecast_month").alias("forecast_month"),
        "scope_value",
    )
    latest_by_scope = {
        f"by_{attribute}": F.min(when(col("scope_level") == level, precedence))
        for level, attribute in OVERRIDE_SCOPES.items()
    }
    latest_overrides = (
        overrides.where("approval_status = 'Approved'")
        .groupBy(*group_cols)
        .agg(*alias_columns(**latest_by_scope))
    )
    for attribute in OVERRIDE_SCOPES.values():
        join_keys = {
            "branch_id": "branch_id",
            "forecast_month": "forecast_month",
            "scope_value": attribute,
        }
        forecast = lookup(
            forecast, latest_overrides.select(*join_keys, f"by_{attribute}"), join_keys
        )
    return forecast.withColumn(
        "override_pct", least(*latest_by_scope)["adjustment_pct"]
    )


def forecast_with_overrides(spark: SparkSession, project: Project | str) -> DataFrame:
    """Publish the monthly forecast per branch and part, before and after the planners' approved overrides."""
    run = Run(spark, project)
    version = f"{month_start(run.project.report_date, 1):%Y-%m}"
    published = publish_forecast(
        run.warehouse, run.get(adjusted_forecast), "trailing_average", version
    )
    return published.drop("forecast_version", "model_name")


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def forecast_accuracy(spark: SparkSession, project: Project | str) -> DataFrame:
    """Compare the last twelve months' forecasts with actual demand, reporting WMAPE, bias and override value added."""
    run = Run(spark, project)
    forecast, monthly, catalogue = run.get_all(
        adjusted_forecast, monthly_demand, parts.parts
    )
    period = run.project.period
    combined = union_all(
        [forecast.withColumnRenamed("forecast_month", "month"), monthly]
    )
    sums = {
        name: or_else(F.sum(name), 0)
        for name in ("qty", "statistical_qty", "final_qty")
    }
    item_months = (
        combined.where(col("month").between(period.first, period.last))
        .groupBy("month", *STOCK_ITEM_KEY)
        .agg(*alias_columns(**sums, overrides=count("override_pct")))
    )
    actual = F.sum("qty")
    wmape, statistical_wmape = (
        safe_divide(expr(f"sum(abs(qty - {name}))"), actual)
        for name in ("final_qty", "statistical_qty")
    )
    measures = alias_columns(
        actual_qty=actual,
        forecast_qty=F.sum("final_qty"),
        wmape=wmape,
        statistical_wmape=statistical_wmape,
        bias=_zero_if_negligible(safe_divide(F.sum("final_qty") - actual, actual)),
        override_value_added=_zero_if_negligible(statistical_wmape - wmape),
        overridden_cells=F.sum("overrides"),
    )
    categories = catalogue.select(
        "part_id", or_else("part_category", UNKNOWN_LABEL).alias("part_category")
    )
    return (
        lookup(item_months, categories, "part_id")
        .groupBy("month", "branch_id", "part_category")
        .agg(*measures)
    )
