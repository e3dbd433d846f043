"""Check that each rule passes a valid record and fails a record with only the matching defect. All data is synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import count

import pytest

from sparehouse import Run
from sparehouse.quality.catalogue import SOURCES
from sparehouse.quality.runs import check_sources
from tests.raw_data import create_raw_folder

DAY = "2026-03-02"
POLICY_CELLS = dict(
    zip(
        (f"c{index:02d}" for index in range(2, 14)),
        ["0.95", "7", "10", "30"] * 3,
        strict=True,
    )
)


def fields(text: str) -> dict[str, str | None]:
    """Parse text like 'a=1; b=' into a dict of column values. Empty values become null."""
    return {
        name: value or None
        for name, value in (pair.split("=") for pair in text.split("; ") if pair)
    }


# Table name and valid record template for each source. '#' is replaced with a number unique within the source.
# The first record of every source is valid and is numbered 100, so other records can reference it.
SOUND = {
    "M-BR": (
        "branch_master",
        f"branch_id=B#; branch_name=Osk #; region=East; state=AD; open_date={DAY}; is_active=Y",
    ),
    "M-PF": (
        "product_hierarchy",
        "record_type=family; product_family_id=F#; product_family_name=Digging #; business_segment=Building; "
        "planning_owner=Ira; is_active=Y",
    ),
    "M-PC": (
        "product_hierarchy",
        "record_type=category; product_category_id=C#; product_category_name=Diggers #; product_family_id=F100",
    ),
    "M-PR": (
        "product_hierarchy",
        "record_type=product; product_id=R#; product_name=TOR K#; product_category_id=C100; criticality=High",
    ),
    "M-SU": (
        "supplier_master",
        "supplier_id=S#; supplier_name=Vand #; supplier_tier=Tier 1; city=Osk; state=AD; lead_time_days=9; "
        "on_time_delivery_pct=90; is_active=Y",
    ),
    "M-EQ": (
        "equipment_master",
        "equipment_id=E#; serial_number=SN#; equipment_model=TOR K100; model_year=2020; service_meter_hours=5; "
        "home_branch_id=B100",
    ),
    "M-PT": (
        "part_master",
        "part_id=P#; part_number=#-1000; part_description=SEAL; part_category=Seals; criticality=Low; "
        f"unit_cost_usd=2.50; unit_of_measure=EA; primary_supplier_id=S100; created_date={DAY}; is_active=Y",
    ),
    "E-SO": (
        "sales_orders",
        f"sales_order_id=SO#; so_line=1; order_timestamp={DAY} 09:00:00; branch_id=B100; customer_id=K1; "
        "customer_name=Acme; part_id=P100; part_number=100-1000; qty_ordered=2; unit_price_usd=4; extended_price_usd=8",
    ),
    "E-DM": (
        "demand_transactions",
        f"demand_id=D#; sales_order_id=SO#; so_line=1; branch_id=B100; part_id=P100; demand_date={DAY}; "
        "qty_demanded=2; qty_filled_from_stock=2",
    ),
    "E-PO": (
        "purchase_orders",
        f"po_number=PO#; po_line=1; po_date={DAY}; supplier_id=S100; qty_ordered=5; unit_cost_usd=2.50; "
        f"promised_date={DAY}; qty_received=0; line_status=Open",
    ),
    "E-GR": (
        "goods_receipts",
        f"gr_number=G#; gr_line=1; receipt_date={DAY}; po_number=PO100; po_line=1; part_number=100-1000; "
        "qty_received=1; unit_cost_usd=#",
    ),
    "E-IT": (
        "inventory_transactions",
        f"txn_id=T#; txn_timestamp={DAY}; branch_id=B100; part_id=P100; txn_type=Goods Issue; balance_after=0",
    ),
    "B-SS": (
        "planner_sheets",
        "workbook=safety_stock_final; c01=Osk #; c02=100-1000; c03=2; c04=5; c05=9",
    ),
    "B-IP": ("planner_sheets", "workbook=inventory_policy; c01=Seals"),
    "B-SX": (
        "planner_sheets",
        f"workbook=supplier_exceptions; c02=Vand 100; c03=Late; c05={DAY}; c06={DAY}; c09=Open",
    ),
    "B-CP": (
        "planner_sheets",
        "workbook=critical_parts; c01=#-1000; c02=SEAL; c03=K100; c04=ALL",
    ),
    "S-FO": (
        "planner_sheets",
        "workbook=forecast_overrides; c01=#; c02=Plan #; c03=Osk; c06=May 2026; c07=+40%",
    ),
}

# Field overrides that make the valid record fail each rule, listed in rule order for each source.
DEFECTS = {
    "M-BR": [
        "region=",
        "region=Eastern",
        "state=Aldmere",
        "branch_name=VANDHOLM",
        "branch_name=Osk 100 Store",
        "open_date=3/2/26",
        "is_active=N",
    ],
    "M-PF": [
        "product_family_name=Digging",
        "product_family_id=",
        "business_segment=",
        "business_segment=building",
        "product_family_name=Deep Mining",
        "is_active=Yes",
        "planning_owner=",
    ],
    "M-PC": [
        "product_family_id=",
        "product_family_id=F9",
        "product_family_id=F101",
        "product_category_name=Mining Trucks",
        "product_category_name=BP",
    ],
    "M-PR": [
        "product_name=K55",
        "criticality=",
        "criticality=Hi",
        "product_category_id=C9",
        "product_name=TOR K100",
    ],
    "M-SU": [
        "supplier_name=Vand 100 Inc.",
        "lead_time_days=",
        "lead_time_days=9 days",
        "lead_time_days=0",
        "on_time_delivery_pct=100.5",
        "supplier_tier=T1",
        "state=ad",
        "is_active=N",
    ],
    "M-EQ": [
        "home_branch_id=b100",
        "serial_number=",
        "serial_number=sn7",
        "service_meter_hours=-1",
        "model_year=2028",
        "equipment_model=K100",
        "serial_number=SN100",
    ],
    "M-PT": [
        "part_number=5551000",
        "part_description=OIL FLTR",
        "part_category=",
        "criticality=",
        "unit_cost_usd=0",
        "unit_cost_usd=$2.50",
        "primary_supplier_id=S9",
        "unit_of_measure=each",
        "created_date=20260302",
        "part_number=100-1000",
        "part_description=SEAL (SUPERSEDED); primary_supplier_id=S108",
    ],
    "E-SO": [
        "",
        "branch_id=",
        "part_id=P9",
        "part_number=1001000",
        "qty_ordered=",
        "qty_ordered=0; extended_price_usd=0",
        "order_timestamp=3/2/2026",
        "order_timestamp=2026-10-02",
        "unit_price_usd=",
        "extended_price_usd=8.02",
        "customer_name=ACME",
    ],
    "E-DM": [
        "sales_order_id=SO100",
        "qty_demanded=",
        "part_id=",
        "demand_date=1900-01-01",
        "qty_filled_from_stock=3",
        "branch_id=b100",
    ],
    "E-PO": [
        "",
        "supplier_id=S9",
        "supplier_id=S101",
        "promised_date=",
        "promised_date=2026-03-01",
        "qty_ordered=0",
        "unit_cost_usd=$2.50",
        "line_status=Closed",
        "qty_received=1",
    ],
    "E-GR": [
        "unit_cost_usd=100",
        "receipt_date=",
        "receipt_date=2026-03-01",
        "po_number=PO9",
        "qty_received=6",
        "part_number=",
    ],
    "E-IT": [
        "",
        "balance_after=-1",
        "branch_id=",
        "txn_type=GI",
        "txn_timestamp=2-Mar-26",
        "part_id=",
    ],
    "B-SS": [
        "c03=two",
        "c03=",
        "c03=6",
        "c05=4",
        "c02=1001000",
        "c02=999-9999",
        "c01=OSK 100",
        "c08=check",
    ],
    "B-IP": ["c01=Pumps", "c03=TBD", "c06=95", "c12=31"],
    "B-SX": [
        "c02=VAND 100",
        "c02=Vand 100 / Vand 102",
        "c05=March 2026",
        "c06=asap",
        "c09=Done",
    ],
    "B-CP": [
        "c01=100-1000 / 102-1000",
        "c01=9991000",
        "c02=Seal",
        "c03=K100, K101",
        "c04=SW only",
        "c01=100-1000",
    ],
    "S-FO": ["c03=", "c07=101", "c02=PLAN 100", "c06=May"],
}

DUPLICATE_RULE_IDS = ("E-SO-01", "E-PO-01", "E-IT-01")
# A cell listing two suppliers also fails the exact match on supplier name.
EXPECTED_EXTRA_FAILURES = {"B-SX-02": {"B-SX-01"}}
FEED_DEFECTS = {
    "X-EI-01": "GAP|2026-09-02",
    "X-EI-02": "OLD",
    "X-WA-01": "drill",
    "X-SE-01": "2",
}


def landed_files() -> list[dict]:
    def build_series_json(*observations):
        return json.dumps(
            {
                "observations": [
                    {"date": day, "value": value} for day, value in observations
                ]
            }
        )

    alerts = [
        {"properties": {"id": "gale", "event": "Gale"}},
        {"properties": {"id": "drill", "event": "Test Message"}},
    ]
    early = "19-JAN-25 10:00:00"
    late = "19-JAN-25 11:00:00"
    storms_csv = f"EVENT_ID,STATE,BEGIN_DATE_TIME,END_DATE_TIME\n1,ALDMERE,{early},{late}\n2,ALDMERE,{late},{early}\n"
    files = [
        ("indicator", "SOUND", build_series_json(("2026-07-18", "1"))),
        (
            "indicator",
            "GAP",
            build_series_json(("2026-09-01", "1"), ("2026-09-02", ".")),
        ),
        ("indicator", "OLD", build_series_json(("2026-07-17", "1"))),
        ("alert", "AD", json.dumps({"features": alerts})),
        ("storm", "office_d2025_c20260101.csv", storms_csv),
    ]
    return [
        {"file_path": name, "feed": feed, "dataset": name, "content": content}
        for feed, name, content in files
    ]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Inject one defect per rule and return each defect's record ID and the failed rule IDs for each record."""
    tables = defaultdict(list)
    record_ids = {}
    row_numbers = count(1)
    for source, (table_name, template) in SOUND.items():
        for index, defect in enumerate(["", *DEFECTS[source]]):
            record = POLICY_CELLS if source == "B-IP" else {}
            record = record | {"sheet_name": "Sheet", "excel_row": 6 + index}
            record |= fields(template.replace("#", str(100 + index))) | fields(defect)
            rule_id = f"{source}-{index:02d}"
            for _ in range(2 if rule_id in DUPLICATE_RULE_IDS else 1):
                tables[table_name].append({**record, "row_no": next(row_numbers)})
                record_ids.setdefault(rule_id, tables[table_name][-1]["row_no"])
    raw_dir = create_raw_folder(
        tmp_path_factory.mktemp("planted"), landed_files=landed_files(), **tables
    )
    failures_by_record = defaultdict(set)
    for issue in check_sources(Run(spark, raw_dir)).issues.collect():
        failures_by_record[issue.row_no or issue.record_key].add(issue.rule_id)
    return record_ids | FEED_DEFECTS, failures_by_record


@pytest.mark.parametrize(
    "rule_id", [rule.id for source in SOURCES for rule in source.rules]
)
def test_defect_fails_only_expected_rules(planted, rule_id):
    record_ids, failures_by_record = planted
    assert failures_by_record[record_ids[rule_id]] == {
        rule_id
    } | EXPECTED_EXTRA_FAILURES.get(rule_id, set())


def test_valid_records_pass_all_rules(planted):
    record_ids, failures_by_record = planted
    assert set(failures_by_record) == {
        key for rule_id, key in record_ids.items() if not rule_id.endswith("-00")
    }
