"""Check that live tables match the reference SQL regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparehouse import Project, Run
from sparehouse.plans.plain_sql import build_query
from sparehouse.sources import layouts
from sparehouse.streaming import (
    batches,
    fill_rate,
    order_progress,
    sales_quality,
    stock_balances,
)
from sparehouse.streaming.batches import Inbox, LiveTable
from sparehouse.streaming.live import update_live_tables
from tests.comparison import assert_same_rows, run_sql
from tests.raw_data import create_corrupted_copy, write_table

STREAMS = {
    "live_stock_balances": (
        stock_balances.update_stock_balances,
        ["inventory_transactions"],
    ),
    "live_sales_quality": (sales_quality.update_sales_quality, ["sales_orders"]),
    "live_weekly_fill_rate": (
        fill_rate.update_weekly_fill_rate,
        ["demand_transactions"],
    ),
    "live_order_progress": (
        order_progress.update_order_progress,
        ["purchase_orders", "goods_receipts"],
    ),
}


def write_inbox_file(inbox_dir, table_name, file_index, rows):
    path = inbox_dir / table_name / f"{file_index}.parquet"
    write_table(path, table_name, rows)
    os.utime(path, (1_000 + file_index, 1_000 + file_index))


@pytest.mark.parametrize("name", STREAMS)
def test_crash_after_upsert_does_not_double_count(
    spark, data_dir, warehouse, tmp_path, monkeypatch, name
):
    update, tables = STREAMS[name]
    raw_dir = create_corrupted_copy(data_dir / "sf0.001", tmp_path / "raw", seed=5)
    # The second table has a larger first batch, so some receipts arrive before their purchase orders.
    for table, split_points in zip(tables, ([0, 0.1, 0.6, 1], [0, 0.7, 0.9, 1])):
        rows = pq.read_table(f"{raw_dir}/{table}.parquet").sort_by("row_no").to_pylist()
        for file_index, (start, end) in enumerate(zip(split_points, split_points[1:])):
            write_inbox_file(
                tmp_path,
                table,
                file_index,
                rows[int(start * len(rows)) : int(end * len(rows))],
            )
    inboxes = [Inbox(str(tmp_path / table), files_per_batch=1) for table in tables]
    run = Run(spark, Project(raw_dir, warehouse.root))
    original_upsert = LiveTable.upsert

    def upsert_then_crash(table, updates_df, batch_id):
        original_upsert(table, updates_df, batch_id)
        if batch_id == 1:
            raise ConnectionError("made-up crash")

    monkeypatch.setattr(batches, "PIECES_PER_MERGE", 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(LiveTable, "upsert", upsert_then_crash)
        update(run, *inboxes)
    assert_same_rows(update(run, *inboxes), run_sql(build_query(name), raw_dir))
    assert not list(
        Path(warehouse.root).rglob("*.delta")
    ), "state must not be kept on the heap"


def test_compaction_limits_segment_count_and_rewrites_only_recent_segments():
    assert batches.get_active_segment_ids(8 * 8 + 8 + 2) == [73, 72, 71, 63]
    assert (
        max(
            len(batches.get_active_segment_ids(batch_count))
            for batch_count in range(8**5)
        )
        == 5 * 7
    )
    assert set(batches.get_active_segment_ids(71)) - set(
        batches.get_active_segment_ids(72)
    ) == set(range(64, 71))


def test_late_arriving_receipt_deduplicates_earlier_receipt(
    spark, data_dir, warehouse, tmp_path
):
    project = Project(str(data_dir / "sf0.001"), warehouse.root)
    for layout in layouts.DOCUMENTS:
        (tmp_path / layout.name).mkdir()
    progress = LiveTable(
        warehouse,
        order_progress.PROGRESS_TABLE,
        ["po_number", "po_line"],
        order_progress.SCHEMA,
    )
    po_line_key = {"po_number": "40", "po_line": "1"}
    receipt = {**po_line_key, "gr_line": "1", "qty_accepted": "4"}

    def update_and_get_progress():
        row_counts = dict(update_live_tables(spark, project, str(tmp_path)).collect())
        assert (
            row_counts[order_progress.PROGRESS_TABLE],
            row_counts[stock_balances.BALANCES_TABLE],
        ) == (1, 0)
        return tuple(
            progress.rows().select("receipts", "qty_received", "line_status").first()
        )

    write_inbox_file(
        tmp_path, "purchase_orders", 0, [{**po_line_key, "qty_ordered": "5"}]
    )
    write_inbox_file(
        tmp_path,
        "goods_receipts",
        0,
        [{**receipt, "row_no": 1, "gr_number": "59", "qty_rejected": "1"}],
    )
    assert update_and_get_progress() == (1, 5, "Closed")
    write_inbox_file(
        tmp_path,
        "goods_receipts",
        1,
        [{**receipt, "row_no": 2, "gr_number": "51", "qty_rejected": "0"}],
    )
    assert update_and_get_progress() == (1, 4, "Partially Received")
