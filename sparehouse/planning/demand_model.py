"""Forecast demand as each item's smoothed share of network volume, times the seasonal network forecast.

Item-level demand is too sparse to estimate seasonality, but the pattern is clear at network level. The decay
factor for item history is selected by validating several candidates on the most recent months of history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    months_between,
    struct,
    try_divide,
    when,
)

from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.functions.text import map_value, or_else
from sparehouse.operators.frames import alias_columns
from sparehouse.planning.forecast import (
    AVERAGED_MONTHS,
    monthly_demand,
    publish_forecast,
)
from sparehouse.plans.project import Project, month_start
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize

MODEL_NAME = "seasonal_share"

# Candidate weights for a month relative to the following month; 1 means no decay.
DECAY_FACTORS = (1.0, 0.95, 0.9, 0.8, 0.7)
VALIDATION_MONTHS = 6
# Number of demand lines at which a calendar month's seasonal effect gets 50% weight.
SEASON_CREDIBILITY_LINES = 50

# Network demand line counts by age in months: 1 is the latest month of history, 2 the one before, and so on.
MonthlyVolumes = Mapping[int, int]


def forecast_volumes(volumes: MonthlyVolumes, months: int) -> list[float]:
    """Forecast monthly network demand lines from last year's level and the seasonality of all complete years."""
    full_years = 0
    while all(full_years * 12 + month in volumes for month in range(1, 13)):
        full_years += 1
    level = fmean(
        volumes.get(age, 0) for age in range(1, min(12, max(volumes, default=1)) + 1)
    )
    monthly_totals = [
        sum(volumes[year * 12 + 12 - offset] for year in range(full_years))
        for offset in range(12)
    ]
    smoothed_mean = fmean(monthly_totals) + SEASON_CREDIBILITY_LINES
    return [
        level * (monthly_totals[offset % 12] + SEASON_CREDIBILITY_LINES) / smoothed_mean
        for offset in range(months)
    ]


def _weighted_demand_share(
    volumes: MonthlyVolumes, decay: float, held_out_months: int = 0
) -> Column:
    """Build an aggregate for an item's units per network demand line, exponentially weighted towards recent months."""
    exposure = sum(
        lines * decay**age for age, lines in volumes.items() if age > held_out_months
    )
    weighted_qty = F.sum(
        when(col("age") > held_out_months, col("qty") * F.pow(lit(decay), "age"))
    )
    return greatest(try_divide(weighted_qty, lit(float(exposure))), lit(0.0))


def select_best_decay_factor(history: DataFrame, volumes: MonthlyVolumes) -> float:
    """Return the decay factor with the lowest squared error on the held-out validation months."""
    validation_volumes = {
        age: float(volumes.get(age, 0)) for age in range(1, VALIDATION_MONTHS + 1)
    }
    shares = {
        f"share_{index}": _weighted_demand_share(volumes, decay, VALIDATION_MONTHS)
        for index, decay in enumerate(DECAY_FACTORS)
    }
    dot_product = or_else(F.sum(col("qty") * map_value("age", validation_volumes)), 0.0)
    items = history.groupBy(*STOCK_ITEM_KEY).agg(
        *alias_columns(overlap=dot_product, **shares)
    )
    # The squared error omits the squared actual demand term, which is the same for every decay factor.
    sum_of_squares = sum(lines**2 for lines in validation_volumes.values())
    errors = [
        or_else(
            F.sum(col(name) * (col(name) * sum_of_squares - 2 * col("overlap"))), 0.0
        )
        for name in shares
    ]
    scores = items.agg(*errors).first()
    return DECAY_FACTORS[scores.index(min(scores))]


def _predict_demand(
    demand_with_age: DataFrame, volumes: MonthlyVolumes, decay: float, months: Sequence
) -> DataFrame:
    def sum_qty_where(condition: Column) -> Column:
        return or_else(F.sum(when(condition, col("qty"))), 0)

    age = col("age")
    share = _weighted_demand_share(volumes, decay)
    baseline = sum_qty_where(age.between(1, AVERAGED_MONTHS)) / AVERAGED_MONTHS
    monthly_forecasts = [
        struct(
            *alias_columns(forecast_month=lit(month), forecast_qty=share * volume),
            *alias_columns(
                baseline_qty=baseline, actual_qty=sum_qty_where(age == -offset)
            ),
        )
        for offset, (month, volume) in enumerate(
            zip(months, forecast_volumes(volumes, len(months)), strict=True)
        )
    ]
    items = demand_with_age.groupBy(*STOCK_ITEM_KEY).agg(
        *alias_columns(cells=array(*monthly_forecasts), has_history=F.max(age) > 0)
    )
    return items.where("has_history").select(*STOCK_ITEM_KEY, inline("cells"))


def demand_forecast_model(
    spark: SparkSession,
    project: Project | str,
    months: int = 6,
    held_out_months: int = 6,
) -> DataFrame:
    """Fit the demand model and publish a forecast per item for the `months` after the training history.

    The history ends `held_out_months` before the report date, so the forecast can be compared with actual demand
    and a twelve-month average baseline. Set `held_out_months` to 0 to forecast future months.
    """
    run = Run(spark, project)
    origin = month_start(run.project.report_date, 1 - held_out_months)
    demand_with_age = run.get(monthly_demand).withColumn(
        "age", months_between(lit(origin), "month").cast("int")
    )
    history = demand_with_age.where("age > 0")
    volumes = dict(history.groupBy("age").sum("lines").collect())
    horizon = [month_start(origin, offset) for offset in range(months)]
    forecast = materialize(
        _predict_demand(
            demand_with_age,
            volumes,
            select_best_decay_factor(history, volumes),
            horizon,
        ),
        "forecast",
    )
    quantities = dict.fromkeys(("statistical_qty", "final_qty"), col("forecast_qty"))
    publish_forecast(
        run.warehouse, forecast.withColumns(quantities), MODEL_NAME, f"{origin:%Y-%m}"
    )
    return forecast
