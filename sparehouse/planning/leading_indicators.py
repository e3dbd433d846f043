"""Identify external time series that correlate with demand and could serve as forecast features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    stddev_pop,
    struct,
    when,
)

from sparehouse.clean import external, parts, sales
from sparehouse.functions.dates import month_of
from sparehouse.functions.numbers import safe_divide
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.operators.joins import lookup, matched
from sparehouse.plans.project import Period, Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.vocabulary import UNKNOWN_LABEL

FIRST_TRADING_DAY = date(2024, 1, 1)
SERIES_KEY = ["driver_type", "driver_id"]
MAX_LAG_MONTHS = 3
MIN_MONTHS = 12
EPSILON = 1e-9


@table(
    external.economic_indicators, external.fuel_prices, external.storm_events, keep=True
)
def monthly_series(
    indicators: DataFrame, fuel: DataFrame, storms: DataFrame
) -> DataFrame:
    """Compute monthly means of economic indicators and diesel prices, and monthly storm counts per state."""

    def aggregate_monthly(
        df: DataFrame,
        driver_type: str,
        id_col: str,
        date_col: str,
        value_col: str | None = None,
    ) -> DataFrame:
        # Scale to whole numbers before dividing, so months with equal means get exactly equal values.
        value = (
            safe_divide(F.sum(value_col) * 10_000, count("*") * 10_000)
            if value_col
            else count("*").cast("double")
        )
        group_cols = alias_columns(
            driver_type=lit(driver_type), driver_id=id_col, month=month_of(date_col)
        )
        return df.groupBy(*group_cols).agg(value.alias("value"))

    return union_all(
        [
            aggregate_monthly(
                indicators, "indicator", "series_id", "observation_date", "value"
            ),
            aggregate_monthly(fuel, "fuel", "region", "week_of", "price_usd_per_gal"),
            aggregate_monthly(storms, "storm", "state_code", "begin_datetime"),
        ]
    )


def category_demand(
    demand: DataFrame, catalogue: DataFrame, period: Period
) -> DataFrame:
    """Return monthly `qty` for each part category with demand in the period, filling missing months with zero."""
    period_demand = demand.where(col("demand_date").between(period.first, period.last))
    by_part = period_demand.groupBy(
        "part_id", month_of("demand_date").alias("month")
    ).agg(F.sum("qty_demanded").alias("qty"))
    with_category = lookup(
        by_part, catalogue.select("part_id", "part_category"), "part_id"
    ).fillna(UNKNOWN_LABEL)
    monthly_totals = with_category.groupBy("part_category", "month").agg(
        struct("month", F.sum("qty")).alias("entry")
    )
    series = monthly_totals.groupBy("part_category").agg(
        map_from_entries(collect_list("entry")).alias("sums")
    )
    category_months = series.withColumn("month", explode(lit(period.month_starts())))
    return category_months.selectExpr(
        "part_category", "month", "double(coalesce(sums[month], 0)) AS qty"
    )


def demand_drivers(
    spark: SparkSession, project: Project | str, period: Period | None = None
) -> DataFrame:
    """Correlate each part category's monthly demand with every external series at lags of zero to three months.

    The correlation is null if fewer than twelve months have a value, or if either series is constant.
    """
    run = Run(spark, project)
    period = period or Period(FIRST_TRADING_DAY, run.project.report_date)
    series, demand, catalogue = run.get_all(
        monthly_series, sales.demand_lines, parts.parts
    )
    lag_grid = (
        series.select(SERIES_KEY)
        .distinct()
        .withColumn("lag_months", explode(sequence(lit(0), lit(MAX_LAG_MONTHS))))
        .withColumn("month", explode(lit(period.month_starts())))
    )
    lagged_join_keys = {name: name for name in SERIES_KEY} | {
        "month": add_months("month", -col("lag_months"))
    }
    pairs = matched(
        lookup(lag_grid, series, lagged_join_keys),
        category_demand(demand, catalogue, period),
        "month",
    )

    value = col("value")
    qty = when(isnotnull("value"), col("qty"))
    can_correlate = (
        (count(value) >= MIN_MONTHS)
        & (F.min(value) < F.max(value))
        & (F.min(qty) < F.max(qty))
    )
    pearson = safe_divide(covar_pop(value, qty), stddev_pop(value) * stddev_pop(qty))
    correlation = when(
        can_correlate, when(F.abs(pearson) <= EPSILON, 0.0).otherwise(pearson)
    )
    measures = alias_columns(months=count(value), correlation=correlation)
    return pairs.groupBy(*SERIES_KEY, "part_category", "lag_months").agg(*measures)
