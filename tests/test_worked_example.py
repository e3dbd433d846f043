"""End-to-end tests on a synthetic dealer dataset small enough to calculate every expected value by hand.

One branch stocks three parts. P1 costs $10, sells for $20 and is purchased twice. P2 costs $100, is never sold, and is
three units above its maximum stock level. P3 costs $5, sells for $10 and goes out of stock on 2026-06-01.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from sparehouse import Period, Project, Run
from sparehouse.clean.layer import build_clean_layer
from sparehouse.kpis.headline import kpi_report
from sparehouse.kpis.inventory import inventory_kpis_monthly
from sparehouse.kpis.sales import fulfilment_by_channel, open_backorder_aging
from sparehouse.kpis.stockouts import stockout_episodes
from sparehouse.mart import star
from sparehouse.operators.constraints import ConstraintViolation
from sparehouse.planning.briefing import executive_briefing
from sparehouse.planning.risk import purchase_orders_at_risk
from sparehouse.planning.scenarios import Scenario, scenario_planning
from tests.raw_data import create_raw_folder


def rows(columns: str, *records: str, **defaults: object) -> list[dict]:
    """Parse comma-separated records into row dicts. Empty values become null."""
    parsed_records = (
        [value or None for value in record.split(",")] for record in records
    )
    return [
        defaults | dict(zip(columns.split(), record, strict=True))
        for record in parsed_records
    ]


TABLES = {
    "branch_master": rows("branch_id branch_name region", "B1,Osk,East"),
    "supplier_master": rows("supplier_id supplier_name lead_time_days", "S1,Vand,30"),
    "part_master": rows(
        "part_id part_number unit_cost_usd primary_supplier_id",
        *("P1,101-1000,10,S1", "P2,102-1000,100,", "P3,103-1000,5,S1"),
        part_category="Seals",
        criticality="High",
    ),
    "planner_sheets": rows(
        "c01 c02 c03 c04 c05",
        "Osk,102-1000,1,2,7",
        workbook="safety_stock_final",
        sheet_name="East",
        excel_row=5,
    ),
    "sales_orders": rows(
        "sales_order_id so_line order_timestamp part_id qty_ordered unit_price_usd extended_price_usd order_channel "
        "line_status requested_date",
        "O0,1,2025-01-10,P1,4,20,80,Web,Invoiced,2031-01-01",
        "O1,1,2026-06-01,P1,10,20,200,Web,Invoiced,2026-06-01",
        "O1,2,2026-06-01,P3,8,10,80,Web,Invoiced,2026-06-02",
        "O2,1,2026-09-01,P3,6,10,60,,Cancelled,2026-09-01",
        "O3,1,2026-09-02,P1,6,20,120,,Invoiced,2026-09-02",
        branch_id="B1",
        customer_id="K1",
    ),
    "demand_transactions": rows(
        "demand_id sales_order_id so_line qty_filled_from_stock qty_backordered qty_backorder_filled last_fill_date "
        "qty_lost_sale",
        *(
            "D0,O0,1,4,0,0,,0",
            "D1,O1,1,10,0,0,,0",
            "D2,O1,2,5,3,3,2026-07-05,0",
            "D3,O2,1,0,0,0,,6",
        ),
        "D4,O3,1,6,0,0,,0",
    ),
    "purchase_orders": rows(
        "po_number po_date promised_date part_id qty_ordered unit_cost_usd line_value_usd order_type",
        "U1,2026-02-01,2026-02-12,P1,10,10,100,Stock",
        "U2,2026-03-01,2026-03-12,P1,7,10,70,Stock",
        "U3,2026-05-20,2026-05-30,P3,3,5,15,Emergency",
        "U4,2026-09-05,2026-12-01,P3,9,5,45,Stock",
        po_line="1",
        branch_id="B1",
        supplier_id="S1",
    ),
    "goods_receipts": rows(
        "gr_number receipt_date po_number part_id qty_accepted qty_rejected rejection_reason",
        *(
            "G1,2026-02-11,U1,P1,10,0,",
            "G2,2026-03-20,U2,P1,6,1,Bent",
            "G3,2026-07-05,U3,P3,3,0,",
        ),
        gr_line="1",
        po_line="1",
        branch_id="B1",
        supplier_id="S1",
    ),
    "inventory_transactions": rows(
        "txn_id txn_timestamp part_id txn_type qty unit_cost_usd reference_id",
        "T01,2025-01-01,P1,Opening Balance,20,10,",
        "T02,2025-01-01,P2,Opening Balance,10,100,",
        "T03,2025-01-01,P3,Opening Balance,5,5,",
        "T04,2025-01-10,P1,Goods Issue,-4,10,",
        "T05,2026-02-11,P1,Goods Receipt,10,10,",
        "T06,2026-03-20,P1,Goods Receipt,6,10,",
        "T07,2026-06-01,P1,Goods Issue,-10,10,",
        "T08,2026-06-01,P3,Goods Issue,-5,5,",
        "T09,2026-07-05,P3,Goods Receipt,3,5,",
        "T10,2026-07-05,P3,Goods Issue - Backorder,-3,5,",
        "T11,2026-09-02,P1,Goods Issue,-6,10,",
        "T12,2026-09-30,P1,Transfer In,4,10,MOVE1",
        branch_id="B1",
    ),
}

# From October to September P1 has 16, 16, 16, 16, 26, 32, 32, 32, 22, 22, 22 and 20 at month end; P3 has 5 until May.
MEAN_STOCK_VALUE = (272 * 10 + 12 * 1000 + 8 * 25) / 12


@pytest.fixture(scope="module")
def dealer(spark, tmp_path_factory) -> Project:
    base_dir = tmp_path_factory.mktemp("dealer")
    project = Project(
        create_raw_folder(base_dir / "raw", **TABLES), str(base_dir / "warehouse")
    )
    build_clean_layer(spark, project)
    star.build_star_schema(spark, replace(project, stored_layers=("clean",)))
    return replace(project, stored_layers=("clean", "mart"))


def stored(spark, project, table_name):
    return Run(spark, project).warehouse.read(f"mart/{table_name}")


def test_headline_kpis(spark, dealer):
    assert dict(
        kpi_report(spark, dealer).select("kpi_id", "value").collect()
    ) == pytest.approx(
        {
            "SVC-01": 2 / 4,
            "SVC-02": 1 / 3,
            "SVC-03": 21 / 30,
            "SVC-04": 60,
            "SVC-05": 34,
            "SVC-06": 1 / 3,
            "INV-01": 1200,
            "INV-02": 200 / 1200,
            "INV-02b": 200 / MEAN_STOCK_VALUE,
            "INV-04": 300,
            "INV-05": 1000 / 1200,
            "SUP-01": 1 / 3,
            "SUP-02": (10 + 19 + 46) / 3,
            "SUP-03": ((15**2 + 6**2 + 21**2) / 2) ** 0.5,
            "SUP-04": 1 / 20,
            "SUP-06": 1 / 4,
            "NET-01": 1 / 5,
            "FIN-01": 460,
            "FIN-02": 1 - 230 / 460,
        }
    )


def test_demand_expires_from_trailing_windows_after_90_and_365_days(spark, dealer):
    snapshot_df = stored(spark, dealer, "inventory_snapshot_daily")
    daily_df = snapshot_df.where("part_id = 'P1'").selectExpr(
        "datediff(snapshot_date, '2025-01-10') + 1 AS day",
        "struct(demand_90d, days_of_supply, is_non_moving)",
    )
    assert dict(daily_df.where("day IN (0, 1, 90, 91, 365, 366)").collect()) == {
        0: (0, None, True),
        1: (4, 360, False),
        90: (4, 360, False),
        91: (0, None, False),
        365: (0, None, False),
        366: (0, None, True),
    }
    assert snapshot_df.count() == 3 * 638


def test_stored_facts_have_detail_columns_and_validated_calendar_keys(spark, dealer):
    def get_row(table_name, condition, *columns):
        return tuple(
            stored(spark, dealer, table_name).where(condition).select(*columns).first()
        )

    sales_cols = (
        "requested_date_key",
        "requested_calendar_key",
        "order_calendar_key",
        "order_channel",
        "demand_id",
    )
    assert get_row("fact_sales_lines", "sales_order_id = 'O0'", *sales_cols) == (
        20310101,
        -1,
        20250110,
        "Web",
        "D0",
    )
    purchase_cols = (
        "unit_cost_usd",
        "planned_lead_time_days",
        "actual_lead_time_days",
        "days_late",
        "is_on_time",
    )
    assert get_row("fact_purchase_lines", "po_number = 'U2'", *purchase_cols) == (
        10,
        30,
        19,
        8,
        False,
    )
    assert get_row(
        "fact_receipt_lines", "gr_number = 'G2'", "qty_received", "rejection_reason"
    ) == (7, "Bent")
    assert get_row(
        "fact_inventory_transactions",
        "txn_id = 'T07'",
        "balance_after",
        "cogs_value_usd",
    ) == (22, 100)
    assert get_row(
        "inventory_snapshot_daily",
        "part_id = 'P2' AND snapshot_date = '2026-09-30'",
        "is_excess",
    ) == (True,)


@pytest.mark.parametrize(
    ("name", "day"),
    [("fact_sales_lines", "order"), ("inventory_snapshot_daily", "snapshot")],
)
def test_month_filter_prunes_partitions(spark, dealer, capsys, name, day):
    june_df = Period(date(2026, 6, 1), date(2026, 6, 30)).rows_of(
        stored(spark, dealer, name), f"{day}_date_key"
    )
    june_df.explain("formatted")
    [partition_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "202606" in partition_filters
    assert june_df.count() == {"order": 2, "snapshot": 90}[day]


def test_fact_constraint_violation_preserves_existing_snapshot(
    spark, dealer, monkeypatch
):
    def fake_assert_foreign_keys(rows, parents, name):
        if name == "fact_inventory_transactions":
            raise ConstraintViolation("made-up failure")

    warehouse = Run(spark, dealer).warehouse
    table_names = ("mart/inventory_snapshot_daily", "mart/inventory_spans")
    folders_before = [warehouse.folders(name) for name in table_names]
    monkeypatch.setattr(star, "assert_foreign_keys", fake_assert_foreign_keys)
    with pytest.raises(ConstraintViolation):
        star.build_star_schema(spark, replace(dealer, stored_layers=("clean",)))
    assert [warehouse.folders(name) for name in table_names] == folders_before


def test_monthly_inventory_kpis(spark, dealer):
    kpis = {
        row.month_end: tuple(row)[3:]
        for row in inventory_kpis_monthly(spark, dealer).collect()
    }
    assert len(kpis) == 21
    assert kpis[date(2025, 1, 31)] == (
        3,
        0,
        1185,
        1,
        0,
        pytest.approx(1025 / 1185),
        1,
        40,
        pytest.approx(40 / 1185),
    )
    assert kpis[date(2026, 9, 30)][-3:] == (
        12,
        200,
        pytest.approx(200 / MEAN_STOCK_VALUE),
    )


def test_receipt_issued_on_same_day_does_not_end_stockout(spark, dealer):
    assert stockout_episodes(spark, dealer).collect() == [
        ("B1", "P3", date(2026, 6, 1), date(2026, 9, 30), 122, True, 6, 3, 60, 1, 1, 1)
    ]


def test_fulfilment_by_channel(spark, dealer):
    assert sorted(fulfilment_by_channel(spark, dealer).collect()) == [
        ("Unknown", date(2026, 9, 1), 2, 0.5, 1, 0, 0, 0, 0, None, 0),
        ("Web", date(2025, 1, 1), 1, 1, 0, 0, 0, 0, 0, None, 0),
        ("Web", date(2026, 6, 1), 2, 0.5, 0, 0, 0, 3, 3, 1, 1),
    ]


def test_reports_exclude_events_after_report_date(spark, dealer):
    as_of_june = replace(dealer, report_date=date(2026, 6, 30))
    assert open_backorder_aging(spark, dealer).isEmpty()
    assert open_backorder_aging(spark, as_of_june).collect() == [
        ("B1", 1, 1, 3, 30, 29, 29, "Red")
    ]
    risk_dfs = [
        purchase_orders_at_risk(spark, p).select("po_number", "qty_open", "risk")
        for p in (dealer, as_of_june)
    ]
    assert [df.collect() for df in risk_dfs] == [
        [("U4", 9, "stockout_first")],
        [("U3", 3, "overdue")],
    ]


def test_scenarios_count_all_items_and_distinguish_high_service_levels(spark, dealer):
    cases = [
        Scenario(name, service_shift=shift)
        for name, shift in (("99.5", 0.025), ("99.9", 0.029), ("101", 0.04))
    ]
    results = {
        row.scenario: row for row in scenario_planning(spark, dealer, cases).collect()
    }
    assert {
        (row["items"], row.items_without_lead_time) for row in results.values()
    } == {(3, 1)}
    assert [
        results[name].items_with_unreachable_target for name in ("99.9", "101")
    ] == [0, 3]
    safety_stock_ratio = (
        results["99.9"].safety_stock_usd / results["99.5"].safety_stock_usd
    )
    assert safety_stock_ratio == pytest.approx(3.0902 / 2.5758, abs=1e-3)


def test_executive_briefing(spark, dealer):
    # P3's lead time demand is 6 * 30 / 90 units at $10 each, and 6 of the 9 units short became lost sales.
    ranking_df = executive_briefing(spark, dealer).where("decision != 'fix data'")
    assert sorted(
        (*row[:3], float(row.value_usd), row.cumulative_share)
        for row in ranking_df.collect()
    ) == [
        ("expedite", "B1/P3", 1, 13.33, 1),
        ("reduce excess", "B1/P1", 2, 80, 1),
        ("reduce excess", "B1/P2", 1, 300, pytest.approx(300 / 380)),
        ("review supplier", "S1", 1, 230, 1),
    ]
    [briefing_path] = Path(dealer.warehouse_dir, "reports").glob(
        "executive-briefing-*.md"
    )
    for line in (
        "- Revenue at risk: $13",
        "- Gross margin: 50.0%",
        "2 open, with $380 of",
        "1. B1/P2: $300",
    ):
        assert line in briefing_path.read_text()
