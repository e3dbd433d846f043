"""Tests for fact table surrogate key lookups and monthly partitioning, using the synthetic dealer dataset."""

from __future__ import annotations

from sparehouse import Run
from sparehouse.mart.star import SALES_FACT
from sparehouse.operators import joins
from sparehouse.plans.scratch import materialize
from tests.raw_data import create_raw_folder
from tests.shuffles import get_shuffle_columns
from tests.test_operators import rows_of
from tests.test_worked_example import TABLES


def test_fact_is_shuffled_once_before_surrogate_key_lookup(
    spark, tmp_path, monkeypatch
):
    sales_df, *dim_dfs = map(
        materialize,
        Run(spark, create_raw_folder(tmp_path, **TABLES)).get_all(*SALES_FACT.inputs),
    )
    fact_df = SALES_FACT(sales_df, *dim_dfs)
    assert get_shuffle_columns(fact_df) == [{*sales_df.columns, "order_month_key"}]

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    no_broadcast_df = SALES_FACT(sales_df, *dim_dfs)
    assert no_broadcast_df.dtypes == fact_df.dtypes
    assert rows_of(no_broadcast_df, "*") == rows_of(fact_df, "*")
