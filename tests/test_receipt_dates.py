"""Tests for receipt date recovery and purchase line master data lookups, using synthetic data."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import broadcast

from sparehouse import Run
from sparehouse.clean import purchases, receipts
from sparehouse.clean.branches import branch_survivors
from tests.raw_data import create_raw_folder
from tests.shuffles import count_shuffles_with_column
from tests.test_operators import rows_of
from tests.test_worked_example import TABLES, rows


def test_ledger_lookup_applies_only_to_missing_or_invalid_receipt_dates(
    spark, tmp_path
):
    receipt_rows = (
        "G1,2026-03-05",
        "G2,",
        "G3,2026-02-01",
        "G4,2026-03-05",
        "G1,2026-03-06",
    )
    postings = (
        "T1,G1,2026-03-11",
        "T2,G2,2026-03-12",
        "T3,G3,2026-03-13",
        "T4,G3,2026-03-14",
    )
    raw_dir = create_raw_folder(
        tmp_path,
        purchase_orders=rows("po_number po_line po_date", "U1,1,2026-03-01"),
        goods_receipts=rows(
            "gr_number receipt_date",
            *receipt_rows,
            gr_line="1",
            po_number="U1",
            po_line="1",
        ),
        inventory_transactions=rows(
            "txn_id reference_id txn_timestamp", *postings, reference_type="GR"
        ),
    )
    receipts_df, lines_df = Run(spark, raw_dir).get_all(
        receipts.placed_receipts, receipts.receipt_lines
    )
    recovered_dates = [("G2", date(2026, 3, 12)), ("G3", date(2026, 3, 13))]
    assert rows_of(lines_df, "gr_number", "receipt_date") == [
        ("G1", date(2026, 3, 5)),
        *recovered_dates,
    ]
    assert (
        rows_of(
            receipts_df.where("posting_date IS NOT NULL"), "gr_number", "posting_date"
        )
        == recovered_dates
    )


def test_master_data_lookups_do_not_reshuffle_purchase_lines(spark, tmp_path):
    run = Run(spark, create_raw_folder(tmp_path, **TABLES))
    table = purchases.purchase_lines
    inputs = dict(zip(table.inputs, run.get_all(*table.inputs), strict=True))
    inputs[branch_survivors] = broadcast(inputs[branch_survivors])
    assert count_shuffles_with_column(table(*inputs.values()), "unit_of_measure") == 0
