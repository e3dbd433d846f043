"""Tests for cleaning and exploding wide rows without shuffling them. All rows and injected errors are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, spark_partition_id

from sparehouse import Run
from sparehouse.clean import ledger, parts, sales
from sparehouse.mart import stock
from sparehouse.operators import duplicates, joins
from sparehouse.operators.frames import literal_frame
from sparehouse.plans.scratch import materialize
from tests.raw_data import create_raw_folder
from tests.shuffles import get_shuffle_columns, count_shuffles_with_column
from tests.test_operators import rows_of
from tests.test_worked_example import TABLES, rows


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_large_table_dedup_matches_dedup_by_key(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rng = random.Random(4)
    records = [
        (n, rng.choice([None, "hot", f"O{n}", f"O{n // 2}"]), rng.choice([None, 1, 1]))
        for n in range(300)
    ]
    df = literal_frame(
        spark, [*records, (None, "unnumbered", 1)], "row_no bigint, id string, line int"
    )
    deduped_df = duplicates.deduplicate_large_table(df, ["id", "line"])
    assert rows_of(deduped_df, "*") == rows_of(
        duplicates.deduplicate_by_key(df, ["id", "line"]), "*"
    )


def test_rows_sharing_any_key_appear_once_in_duplicate_candidates(spark):
    df = literal_frame(
        spark,
        [(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, None), (5, None)],
        "id int, name string",
    )
    unique_df, candidates_df = duplicates.split_duplicate_candidates(
        df, ["id"], ["name"]
    )
    assert rows_of(unique_df, "*") == [(3, "c")]
    assert rows_of(candidates_df, "*") == [
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize(
    ("limit", "shuffles"), [(0, 1), (1_000, 0), (joins.BROADCAST_BYTES, 0)]
)
def test_resolves_part_ids_at_any_broadcast_threshold(
    spark, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    id_mappings = [(f"P{n}", f"P{n}", f"101-{1000 + n}") for n in range(50)] + [
        ("OLD", "P1", "102-1000")
    ]
    crosswalk_df = literal_frame(
        spark, id_mappings, "source_part_id string, part_id string, part_number string"
    )
    part_keys = [
        ("P2", None),
        ("OLD", None),
        ("X", "101-1003"),
        (None, "101-1004"),
        ("X", None),
        (None, None),
    ]
    line_rows = [(line, *part_key) for line, part_key in enumerate(part_keys)]
    lines_df = materialize(
        literal_frame(spark, line_rows, "line int, part_id string, part_number string")
    )
    resolved_df = parts.resolve_parts_in_place(lines_df, lines_df, crosswalk_df)
    assert rows_of(resolved_df, "*") == list(
        enumerate(["P2", "P1", "P3", "P4", None, None])
    )
    assert count_shuffles_with_column(resolved_df, "line") == shuffles


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_uses_most_frequent_customer_name_at_any_broadcast_threshold(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    orders = (
        "O1,K1,Ulm",
        "O2,K1,Ulm",
        "O3,K1,ULM",
        "O4,K1,",
        "O5,K2,Aal",
        "O6,,Ulm",
        "O7,K3,",
    )
    raw_dir = create_raw_folder(
        tmp_path,
        sales_orders=rows(
            "sales_order_id customer_id customer_name", *orders, so_line="1"
        ),
    )
    sales_df = Run(spark, raw_dir).get(sales.sales_records).orderBy("sales_order_id")
    assert [row.customer_name for row in sales_df.collect()] == ["Ulm"] * 4 + [
        "Aal",
        None,
        None,
    ]


def test_id_lookups_do_not_shuffle_documents(spark, tmp_path):
    run = Run(spark, create_raw_folder(tmp_path, **TABLES))
    payload_columns = {
        sales.sales_records: "line_status",
        sales.demand_records: "fill_status",
        ledger.posting_records: "qty",
    }
    for transform, column in payload_columns.items():
        staged_df, branch_ids_df, *other_inputs = run.get_all(*transform.inputs)
        assert (
            count_shuffles_with_column(
                transform(staged_df, broadcast(branch_ids_df), *other_inputs), column
            )
            == 0
        )


def test_snapshot_explodes_without_shuffle_and_limits_months_per_task(spark, tmp_path):
    spans_df = Run(spark, create_raw_folder(tmp_path, **TABLES)).get(stock.stock_spans)
    daily_df = stock.explode_spans_to_days(spans_df)
    assert get_shuffle_columns(daily_df) == []
    month_counts_df = daily_df.groupBy(spark_partition_id()).agg(
        count_distinct(stock.SNAPSHOT_MONTH_COLUMN).alias("months")
    )
    assert month_counts_df.agg(F.max("months")).first()[0] < int(
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
    expected = [
        (
            span.part_id,
            span.first_day + timedelta(day_offset),
            span.on_hand_qty,
            0 if day_offset else span.demand_qty,
        )
        for span in spans_df.collect()
        for day_offset in range((span.last_day - span.first_day).days + 1)
    ]
    assert rows_of(
        daily_df, "part_id", "snapshot_date", "on_hand_qty", "demand_qty"
    ) == sorted(expected, key=str)
    assert daily_df.where(
        f"{stock.SNAPSHOT_MONTH_COLUMN} != year(snapshot_date) * 100 + month(snapshot_date)"
    ).isEmpty()
