"""Tests for the ML models on holdout months, and for the scenarios against their baseline reports."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, when

from sparehouse import Project, Run
from sparehouse.clean.sales import demand_lines
from sparehouse.kpis.headline import kpi_report
from sparehouse.mart.facts import purchase_fact
from sparehouse.operators.frames import literal_frame
from sparehouse.planning.delivery_model import PRIOR_LINES, late_delivery_model
from sparehouse.planning.demand_model import demand_forecast_model, forecast_volumes
from sparehouse.planning.scenarios import scenario_planning


@pytest.fixture(scope="module")
def history(spark, data_dir) -> Run:
    return Run(spark, str(data_dir / "sf0.1"))


def stored_as(warehouse, table, df) -> Project:
    warehouse.replace(table.stored_as, df)
    return Project("unused", warehouse.root, (table.layer,))


def test_demand_model_beats_baseline_without_data_leakage(spark, history, warehouse):
    def run_forecast(demand_df):
        forecast_df = demand_forecast_model(
            spark, stored_as(warehouse, demand_lines, demand_df)
        )
        return (
            forecast_df.orderBy("branch_id", "part_id", "forecast_month")
            .toArrow()
            .to_pandas()
        )

    demand_df = history.get(demand_lines)
    forecast = run_forecast(demand_df)
    sse = {
        column: ((forecast[column] - forecast.actual_qty) ** 2).sum()
        for column in ("forecast_qty", "baseline_qty")
    }
    assert sse["forecast_qty"] < 0.95 * sse["baseline_qty"]
    assert forecast.forecast_qty.sum() == pytest.approx(
        forecast.actual_qty.sum(), rel=0.1
    )
    assert (forecast.forecast_qty >= 0).all()

    forecast_without_holdout = run_forecast(
        demand_df.where("demand_date < '2026-04-01'")
    )
    assert list(forecast_without_holdout.forecast_qty) == pytest.approx(
        list(forecast.forecast_qty)
    )


def test_seasonality_requires_full_year_of_history():
    assert forecast_volumes({1: 30, 2: 10}, 2) == [20, 20]
    seasonal_volumes = {months_ago: 10_000 for months_ago in range(1, 12)} | {
        12: 22_000,
        300: 1,
    }
    assert forecast_volumes(seasonal_volumes, 2) == pytest.approx(
        [22_000, 10_000], rel=0.01
    )


def test_delivery_model_beats_base_rate_without_label_leakage(
    spark, history, warehouse
):
    def score_purchases(purchases_df):
        scored_df = late_delivery_model(
            spark, stored_as(warehouse, purchase_fact, purchases_df)
        )
        return scored_df.orderBy("po_number", "po_line").toArrow().to_pandas()

    purchases_df = history.get(purchase_fact)
    is_training_row = expr(
        "po_date_key BETWEEN 0 AND 20260331 AND last_receipt_date_key BETWEEN 0 AND 20260331"
    )
    late_rate = (
        purchases_df.where(is_training_row)
        .selectExpr("avg(int(NOT is_on_time))")
        .first()[0]
    )
    scores = score_purchases(purchases_df)
    labeled = scores.dropna().astype({"was_late": float})
    assert ((labeled.late_probability - labeled.was_late) ** 2).mean() < 0.95 * (
        (late_rate - labeled.was_late) ** 2
    ).mean()
    assert scores.late_probability.between(0, 1).all()
    assert len(scores) == purchases_df.where("po_date_key >= 20260401").count()

    masked_label_scores = score_purchases(
        purchases_df.withColumn("is_on_time", when(is_training_row, col("is_on_time")))
    )
    assert list(masked_label_scores.late_probability) == pytest.approx(
        list(scores.late_probability)
    )


@pytest.mark.parametrize("size", [30, 199, 201])
def test_the_delivery_model_is_fitted_however_short_the_history(spark, warehouse, size):
    # Synthetic purchase order lines for a single supplier, where only emergency orders are late.
    train_rows = [
        (
            f"P{n}",
            1,
            "S1",
            "Emergency" if n % 2 else "Stock",
            20260105,
            20260120,
            not n % 2,
        )
        for n in range(size)
    ]
    test_rows = [
        (order_type, 1, "S1", order_type, 20260501, -1, None)
        for order_type in ("Emergency", "Stock")
    ]
    schema = (
        "po_number string, po_line long, supplier_id string, order_type string, po_date_key int, "
        "last_receipt_date_key int, is_on_time boolean"
    )
    scored_df = late_delivery_model(
        spark,
        stored_as(
            warehouse,
            purchase_fact,
            literal_frame(spark, train_rows + test_rows, schema),
        ),
    )
    probs = dict(scored_df.select("po_number", "late_probability").collect())
    # At the optimum, the residual balances the regularization penalty on the coefficient (the log odds ratio).
    log_odds_ratio = math.log(
        probs["Emergency"]
        / (1 - probs["Emergency"])
        * (1 - probs["Stock"])
        / probs["Stock"]
    )
    assert [probs["Stock"], 1 - probs["Emergency"]] == pytest.approx(
        [PRIOR_LINES / size * log_odds_ratio] * 2, abs=0.003
    )


def test_delivery_model_scores_in_session_with_observed_metrics(spark, warehouse):
    spark.range(1).observe(Observation(), count("*")).collect()
    test_the_delivery_model_is_fitted_however_short_the_history(spark, warehouse, 30)
