"""Tests for the stock spans used to build the daily snapshot. All quantities are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql.functions import col

from sparehouse import Run
from sparehouse.mart import stock
from sparehouse.operators.frames import literal_frame
from tests.raw_data import create_raw_folder
from tests.shuffles import count_shuffles_with_column
from tests.test_worked_example import TABLES


def test_days_of_supply_rounds_half_away_from_zero_at_any_magnitude(spark):
    magnitudes = (0, 1, 3, 7, 40, 200, 1800, 1801, 10**12, 10**12 + 1, 10**16)
    quantities = [sign * magnitude for magnitude in magnitudes for sign in (1, -1)]
    df = literal_frame(
        spark, product(quantities, quantities), "on_hand bigint, recent bigint"
    )
    for on_hand, demand, days in df.select(
        "*", stock.days_of_supply(col("on_hand"), col("recent"))
    ).collect():
        assert days == (
            (Decimal(on_hand) * 90 / demand).quantize(Decimal("0.1"), ROUND_HALF_UP)
            if demand
            else None
        )


def test_splits_span_by_month_without_duplicating_demand(spark):
    schema = "first_day date, last_day date, demand_qty bigint"
    span_df = literal_frame(spark, [(date(2023, 12, 31), date(2024, 2, 1), 5)], schema)
    assert sorted(map(tuple, stock.split_spans_by_month(span_df).collect())) == [
        (date(2023, 12, 31), date(2023, 12, 31), 5, date(2023, 12, 1)),
        (date(2024, 1, 1), date(2024, 1, 31), 0, date(2024, 1, 1)),
        (date(2024, 2, 1), date(2024, 2, 1), 0, date(2024, 2, 1)),
    ]


def test_demand_is_shuffled_before_adding_window_expiry_events(spark, tmp_path):
    inputs = Run(spark, create_raw_folder(tmp_path, **TABLES)).get_all(
        *stock.stock_spans.inputs
    )
    assert count_shuffles_with_column(stock.stock_spans(*inputs), "demand_365d") == 0
