"""Tests for sales line costing. All IDs and inventory transactions are synthetic."""

from __future__ import annotations

from sparehouse import Run
from sparehouse.mart import facts
from sparehouse.operators import joins
from sparehouse.operators.frames import literal_frame
from tests.raw_data import create_raw_folder
from tests.shuffles import count_shuffles_with_column
from tests.test_operators import rows_of
from tests.test_worked_example import TABLES


def test_issue_costs_parses_references_into_exactly_matching_line_keys(spark):
    references = [
        "O-1",
        "O-1",
        "A-B-2",
        "O--3",
        "O--0",
        "O-04",
        "O-+5",
        "O- 6",
        "O-",
        "7",
        "O-" + "9" * 30,
        None,
    ]
    goods_issues = [
        ("Goods Issue", "SO", reference, cost)
        for cost, reference in enumerate(references)
    ]
    schema = (
        "txn_type string, reference_type string, reference_id string, unit_cost_usd int"
    )
    transactions_df = literal_frame(spark, goods_issues, schema)
    expected = [("A-B", 2, 2), ("O", -3, 3), ("O", 1, 1), ("O-", 0, 4), ("O-", 3, 3)]
    assert sorted(map(tuple, facts.issue_costs(transactions_df).collect())) == expected


def test_sales_lines_are_shuffled_once_regardless_of_master_table_size(
    spark, tmp_path, monkeypatch
):
    inputs = Run(spark, create_raw_folder(tmp_path, **TABLES)).get_all(
        *facts.sales_fact.inputs
    )
    broadcast_df = facts.sales_fact(*inputs)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    no_broadcast_df = facts.sales_fact(*inputs)
    assert [
        count_shuffles_with_column(df, "order_channel")
        for df in (broadcast_df, no_broadcast_df)
    ] == [1, 1]
    assert rows_of(no_broadcast_df, "*") == rows_of(broadcast_df, "*")
