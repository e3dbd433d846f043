"""Test data repairs on a small synthetic dealer dataset. Every defect is injected, so its correct repair is known."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from sparehouse import Run
from sparehouse.clean import (
    layer,
    ledger,
    parts,
    planner_files,
    purchases,
    receipts,
    sales,
    suppliers,
)
from tests.raw_data import create_raw_folder


def records(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def dealer(spark, tmp_path_factory):
    tables = {
        "branch_master": records(
            "branch_id branch_name", ("B1", "Osk"), ("B9", "OSK Branch"), ("B2", "Vand")
        ),
        "supplier_master": records(
            "supplier_id supplier_name city lead_time_days",
            ("S1", "Tor Dist Ctr", "Elwyr", None),
            ("S2", "Torvanic Distribution Center, Inc.", " ELWYR", "9 days"),
            ("S3", "Tor Dist Ctr", "Praiv", "4"),
        ),
        "part_master": records(
            "part_id part_number part_description",
            ("P1", "412-7305", "OIL FILTER"),
            ("P2", "412-7304", "oil fltr (superseded)"),
            ("P3", "04127304", "ANYTHING"),
            ("P4", "500-0001", "PUMP (SUPERSEDED)"),
            ("P5", "500-0001", "PUMP"),
        ),
        "sales_orders": records(
            "so_line order_timestamp branch_id part_id part_number qty_ordered unit_price_usd",
            ("1", "2026-03-02 09:00:00", "osk", "P3", None, "2", "$10"),
            ("1", "2026-03-02 09:00:00", "B2", "P1", None, "99", "12"),
            ("2", "2031-01-01", None, "P0", "412 7305", "0", "0"),
            ("3", "never", "B2", "P1", None, "-5", "11"),
            sales_order_id="SO1",
        ),
        "demand_transactions": records(
            "demand_id so_line demand_date qty_demanded qty_filled_from_stock",
            ("D2", "2", "2026-03-03", "4", "9"),
            ("D3", "2", "2026-03-04", "8", "8"),
            ("D1", "1", "1900-01-01", None, "2"),
            sales_order_id="SO1",
            qty_backordered="1",
            qty_lost_sale="0",
        ),
        "purchase_orders": records(
            "po_line qty_ordered qty_received line_value_usd",
            ("1", "0", "10", "50"),
            ("1", "7", "10", "35"),
            ("2", "3", "3", "15"),
            po_number="40",
            po_date="3/1/26",
            branch_id="B1",
            part_id="P1",
            supplier_id="S2",
            unit_cost_usd="5",
            last_receipt_date="2026-03-05",
        ),
        "goods_receipts": records(
            "gr_number po_number receipt_date qty_accepted",
            ("51", "lost", None, "10"),
            ("52", "gone", "2026-03-05", "2"),
            ("59", "lost", None, "10"),
            gr_line="1",
            po_line="1",
            branch_id="B1",
            part_id="P1",
            qty_rejected="0",
        ),
        "inventory_transactions": records(
            "txn_id branch_id qty reference_type reference_id",
            ("T2", None, "-2", "SO", "so1-1"),
            ("T1", None, "10", "GR", "51"),
            ("T3", None, "1", "COUNT", "C"),
            ("T3", "B1", "1", "COUNT", "C"),
            ("T4", "B2", "5", "COUNT", "C"),
            ("T5", None, "1", "COUNT", "alone"),
            part_id="P2",
            txn_timestamp="5-Mar-26",
        ),
        "planner_sheets": records(
            "excel_row c02 c09",
            (4, "TORVANIC DIST CENTER", "Done"),
            (4, "TORVANIC DIST CENTER", "Open"),
            workbook="supplier_exceptions",
            sheet_name="Watch",
        ),
    }
    run = Run(spark, create_raw_folder(tmp_path_factory.mktemp("dealer"), **tables))
    return lambda table, columns: sorted(
        map(tuple, run.get(table).select(columns.split()).collect())
    )


def test_supplier_name_variants_are_merged_only_within_same_city(dealer):
    assert dealer(suppliers.suppliers, "source_supplier_ids lead_time_days") == [
        ("S1, S2", 9),
        ("S3", 4),
    ]


def test_sheet_rows_are_deduplicated(dealer):
    assert dealer(
        planner_files.supplier_exceptions, "source_cell supplier_id status"
    ) == [("Watch!4", "S1", "Closed")]


def test_superseded_part_duplicates_and_cycles_resolve_to_surviving_part(dealer):
    survivors = dict(dealer(parts.part_survivors, "source_part_id part_id"))
    assert survivors == {"P1": "P1", "P2": "P1", "P3": "P1", "P4": "P4", "P5": "P4"}


def test_sales_and_demand_values_are_imputed_from_each_other(dealer):
    assert dealer(
        sales.sales_lines,
        "so_line order_timestamp branch_id part_id qty_ordered extended_price_usd",
    ) == [
        (1, datetime(2026, 3, 2, 9), "B1", "P1", 2, 20),
        (2, datetime(2026, 3, 3), "B1", "P1", 4, 48),
    ]
    assert dealer(
        sales.demand_lines,
        "demand_id demand_date branch_id qty_demanded qty_filled_from_stock",
    ) == [
        ("D1", date(2026, 3, 2), "B1", 2, 2),
        ("D2", date(2026, 3, 3), "B1", 4, 3),
    ]


def test_orphan_receipt_match_requires_exactly_one_candidate_line(dealer):
    matches = dealer(receipts.orphan_matches, "gr_number candidates matched_po_line")
    assert matches == [("51", 1, 1), ("52", 2, None), ("59", 0, None)]
    assert dealer(
        purchases.purchase_lines,
        "po_line supplier_id qty_ordered promised_date line_status",
    ) == [
        (1, "S1", 10, date(2026, 3, 10), "Closed"),
        (2, "S1", 3, date(2026, 3, 10), "Open"),
    ]


def test_posting_branch_is_imputed_from_documents_and_related_postings_but_not_duplicates(
    dealer,
):
    balances = dealer(ledger.ledger, "txn_id branch_id balance_after")
    assert balances == [
        ("T1", "B1", 10),
        ("T2", "B1", 8),
        ("T3", "B2", 1),
        ("T4", "B2", 6),
    ]


def test_unrepairable_records_are_quarantined_with_first_failed_rule(dealer):
    quarantine_reasons = dict(dealer(layer.quarantine, "record_key reason_rule_id"))
    assert quarantine_reasons == {
        "SO1-3": "CLEAN-02",
        "52-1": "E-GR-04",
        "59-1": "E-GR-01",
        "T5": "CLEAN-05",
    }
