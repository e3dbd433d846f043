"""Tests for detecting duplicate goods receipt postings, using synthetic receipts."""

from __future__ import annotations

from sparehouse import Run
from sparehouse.clean.receipts import with_first_posting
from sparehouse.quality import document_rules
from sparehouse.quality.runs import check_sources
from tests.raw_data import create_raw_folder
from tests.test_operators import rows_of
from tests.test_worked_example import rows


def test_compares_only_duplicate_candidate_receipts(spark, tmp_path, monkeypatch):
    candidate_counts = []

    def spy_with_first_posting(receipts_df):
        candidate_counts.append(receipts_df.count())
        return with_first_posting(receipts_df)

    monkeypatch.setattr(document_rules, "with_first_posting", spy_with_first_posting)
    receipt_lines = ("G1,U1,5", "G2,U1,5", "G3,U2,4", "G4,U2,3", "G5,U3,1")
    receipts = rows(
        "gr_number po_number qty_received", *receipt_lines, gr_line="1", po_line="1"
    )
    orders = rows("po_number qty_ordered", "U1,5", "U2,5", "U3,5", po_line="1")
    run = Run(
        spark,
        create_raw_folder(tmp_path, goods_receipts=receipts, purchase_orders=orders),
    )
    issues_df = check_sources(run, [document_rules.RECEIPTS]).issues.where(
        "rule_id IN ('E-GR-01', 'E-GR-05')"
    )
    assert rows_of(issues_df, "rule_id", "record_key") == [
        ("E-GR-01", "G2-1"),
        ("E-GR-05", "G3-1"),
    ]
    assert set(candidate_counts) == {2}
