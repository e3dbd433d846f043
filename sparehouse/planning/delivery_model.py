"""Predict the probability that a purchase line arrives late.

The model is a logistic regression on the supplier's long-run late rate, its late rate in the previous quarter and
order urgency. Training features use only earlier quarters, matching the history available at scoring time.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    exp,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log,
)

from sparehouse.clean.receipts import PURCHASE_LINE_KEY
from sparehouse.functions.dates import date_from_key
from sparehouse.functions.text import or_else
from sparehouse.mart.facts import purchase_fact
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.plans.project import Project, to_date_key, month_start
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize

QUARTER_DAYS = 91
# Number of lines at which a supplier's observed late rate and the prior get equal weight.
CREDIBILITY_LINES = 20
# L2 regularization strength as a pseudo-count of lines, so coefficients shrink more when the history is short.
PRIOR_LINES = 10


def _smoothed_late_rate(
    late_count: Column | str, line_count: Column | str, prior: Column
) -> Column:
    return (or_else(late_count, 0) + CREDIBILITY_LINES * prior) / (
        or_else(line_count, 0) + CREDIBILITY_LINES
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _long_run_late_rate(base_rate: float) -> Column:
    return _smoothed_late_rate("late_ever", "lines_ever", lit(base_rate))


def _predictors(base_rate: float) -> list[Column]:
    long_run_rate = _long_run_late_rate(base_rate)
    recent_rate = _smoothed_late_rate("late_lately", "lines_lately", long_run_rate)
    return [
        _log_odds(long_run_rate),
        _log_odds(recent_rate) - _log_odds(long_run_rate),
        col("is_emergency").cast("double"),
    ]


def _features(base_rate: float) -> Column:
    return array_to_vector(array(*_predictors(base_rate))).alias("features")


def _build_training_set(delivery_counts: DataFrame, base_rate: float) -> DataFrame:
    """Build two weighted examples (late and on time) per input row, using supplier history from earlier quarters."""
    supplier_window = Window.partitionBy("supplier_id").orderBy("quarter")
    windows = {
        "ever": supplier_window.rangeBetween(Window.unboundedPreceding, -1),
        "lately": supplier_window.rangeBetween(-1, -1),
    }
    history_cols = {
        f"{count}_{suffix}": F.sum(count).over(window)
        for suffix, window in windows.items()
        for count in ("late", "lines")
    }
    outcomes = expr("stack(2, 1D, late, 0D, lines - late) AS (label, weight)")
    return (
        delivery_counts.withColumns(history_cols)
        .select(_features(base_rate), outcomes)
        .where("weight > 0")
    )


def late_delivery_model(
    spark: SparkSession, project: Project | str, scored_months: int = 6
) -> DataFrame:
    """Score the lines ordered in the last `scored_months`, training only on deliveries completed before then."""
    run = Run(spark, project)
    cutoff = month_start(run.project.report_date, 1 - scored_months)
    lines = run.get(purchase_fact).withColumn(
        "is_emergency", col("order_type") == "Emergency"
    )

    before_cutoff = [
        col(date_col).between(0, to_date_key(cutoff) - 1)
        for date_col in ("po_date_key", "last_receipt_date_key")
    ]
    quarter = floor(
        datediff(date_from_key("po_date_key"), lit(cutoff)) / QUARTER_DAYS
    ).alias("quarter")
    grouped = lines.where(least(*before_cutoff, isnotnull("is_on_time"))).groupBy(
        "supplier_id", quarter, "is_emergency"
    )
    delivery_counts = materialize(
        grouped.agg(
            *alias_columns(lines=F.count("*"), late=count_if(~col("is_on_time")))
        ),
        "deliveries",
    )
    late_count, line_count = delivery_counts.agg(
        or_else(F.sum("late"), 0), or_else(F.sum("lines"), 0)
    ).first()
    base_rate = (late_count + 0.5) / (line_count + 1)

    supplier_history = delivery_counts.groupBy("supplier_id").agg(
        *[F.sum(count).alias(f"{count}_ever") for count in ("late", "lines")],
        *[
            expr(f"sum(if(quarter = -1, {count}, 0)) AS {count}_lately")
            for count in ("late", "lines")
        ],
    )
    new_lines = lookup(
        lines.where(col("po_date_key") >= to_date_key(cutoff)),
        supplier_history,
        "supplier_id",
    )
    if late_count in (0, line_count):
        # Fitting requires both classes, so fall back to the smoothed long-run rate.
        scored = new_lines.withColumn(
            "late_probability", _long_run_late_rate(base_rate)
        )
    else:
        estimator = LogisticRegression(
            weightCol="weight", regParam=PRIOR_LINES / line_count, tol=1e-4
        )
        model = estimator.fit(_build_training_set(delivery_counts, base_rate))
        # Score manually: `model.transform` would send the training summary and its SparkSession to the
        # executors, and the session cannot be serialized once any of its jobs has used an Observation.
        terms = zip(
            model.coefficients.toArray().tolist(), _predictors(base_rate), strict=True
        )
        log_odds = sum(
            (coefficient * feature for coefficient, feature in terms),
            lit(model.intercept),
        )
        scored = new_lines.withColumn("late_probability", 1 / (1 + exp(-log_odds)))
    return scored.select(
        *PURCHASE_LINE_KEY,
        "supplier_id",
        "late_probability",
        (~col("is_on_time")).alias("was_late"),
    )
