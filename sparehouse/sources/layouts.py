"""Raw table layouts: columns, business keys and per-column parsers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from sparehouse import vocabulary as words
from sparehouse.functions.dates import read_date, read_iso_date, read_timestamp
from sparehouse.functions.numbers import read_days, read_int, read_money, read_number
from sparehouse.functions.text import (
    folded,
    present,
    read_code,
    read_id,
    read_name,
    read_region,
    read_state,
    trimmed,
)

ColumnParser = Callable[[Column], Column]

# The ERP writes placeholders such as 1900-01-01 when the demand date is missing.
FIRST_REAL_DEMAND_YEAR = 2000


@dataclass(frozen=True, eq=False)
class RawTableLayout:
    """The layout of a raw table: `row_no` (arrival order), the string columns, then `loaded_at`."""

    name: str
    key: tuple[str, ...]
    readers: Mapping[str, ColumnParser]

    @property
    def schema(self) -> str:
        """The explicit DDL schema, which avoids schema inference on read."""
        return ", ".join(
            [
                "row_no bigint",
                *(f"{name} string" for name in self.readers),
                "loaded_at timestamp_ntz",
            ]
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse every column, using null for invalid values, and keep the original text in `raw_<column>`."""
        return df.select(*self._typed_columns)

    @cached_property
    def _typed_columns(self) -> list[Column]:
        parsed_columns = [
            parser(col(name)).alias(name) for name, parser in self.readers.items()
        ]
        raw_columns = [present(name).alias(f"raw_{name}") for name in self.readers]
        return [col("row_no"), col("loaded_at"), *parsed_columns, *raw_columns]


def _make_code_parser(codes: words.CodeList) -> ColumnParser:
    return partial(read_code, codes=codes)


def _make_name_parser(spellings: words.CodeList) -> ColumnParser:
    return partial(read_name, spellings=spellings)


def _read_demand_date(text: Column) -> Column:
    return when(text >= str(FIRST_REAL_DEMAND_YEAR), read_iso_date(text))


BRANCHES = RawTableLayout(
    "branch_master",
    key=("branch_id",),
    readers={
        "branch_id": read_id,
        "branch_name": present,
        "region": read_region,
        "state": read_state,
        "branch_type": present,
        "open_date": read_date,
        "is_active": _make_code_parser(words.YES_NO),
    },
)

# Families, categories and machine models share one table; each has its own key.
HIERARCHY = RawTableLayout(
    "product_hierarchy",
    key=(),
    readers={
        "record_type": present,
        "product_family_id": read_id,
        "product_family_name": _make_name_parser(words.FAMILY_SPELLINGS),
        "product_family_code": present,
        "business_segment": _make_code_parser(words.SEGMENTS),
        "planning_owner": present,
        "is_active": _make_code_parser(words.YES_NO),
        "product_category_id": read_id,
        "product_category_name": _make_name_parser(words.PRODUCT_CATEGORY_SPELLINGS),
        "product_id": read_id,
        "product_name": present,
        "criticality": _make_code_parser(words.CRITICALITIES),
        "lifecycle_status": present,
    },
)

SUPPLIERS = RawTableLayout(
    "supplier_master",
    key=("supplier_id",),
    readers={
        "supplier_id": read_id,
        "supplier_name": trimmed,
        "supplier_tier": _make_code_parser(words.SUPPLIER_TIERS),
        "supplier_type": present,
        "city": present,
        "state": read_state,
        "lead_time_days": read_days,
        "on_time_delivery_pct": read_number,
        "payment_terms": present,
        "is_active": _make_code_parser(words.YES_NO),
    },
)

PARTS = RawTableLayout(
    "part_master",
    key=("part_id",),
    readers={
        "part_id": read_id,
        "part_number": present,
        "part_description": present,
        "part_category": _make_name_parser(words.PART_CATEGORY_SPELLINGS),
        "criticality": _make_code_parser(words.CRITICALITIES),
        "unit_cost_usd": read_money,
        "unit_of_measure": _make_name_parser(words.UNIT_SPELLINGS),
        "primary_supplier_id": read_id,
        "primary_product_id": read_id,
        "reman_available": _make_code_parser(words.YES_NO),
        "created_date": read_date,
        "is_active": _make_code_parser(words.YES_NO),
    },
)

EQUIPMENT = RawTableLayout(
    "equipment_master",
    key=("equipment_id",),
    readers={
        "equipment_id": read_id,
        "serial_number": folded,
        "equipment_model": present,
        "product_id": read_id,
        "product_category_id": read_id,
        "model_year": read_int,
        "service_meter_hours": read_int,
        "home_branch_id": read_id,
        "ownership": present,
    },
)

SALES = RawTableLayout(
    "sales_orders",
    key=("sales_order_id", "so_line"),
    readers={
        "sales_order_id": read_id,
        "so_line": read_int,
        "order_timestamp": read_timestamp,
        "branch_id": read_id,
        "customer_id": read_id,
        "customer_name": trimmed,
        "order_channel": present,
        "equipment_serial": folded,
        "part_id": read_id,
        "part_number": present,
        "part_description": present,
        "qty_ordered": read_int,
        "unit_price_usd": read_money,
        "extended_price_usd": read_money,
        "requested_date": read_iso_date,
        "qty_shipped": read_int,
        "line_status": present,
        "invoice_date": read_iso_date,
    },
)

DEMAND = RawTableLayout(
    "demand_transactions",
    key=("demand_id",),
    readers={
        "demand_id": read_id,
        "sales_order_id": read_id,
        "so_line": read_int,
        "branch_id": read_id,
        "part_id": read_id,
        "demand_date": _read_demand_date,
        "demand_source": present,
        "qty_demanded": read_int,
        "qty_filled_from_stock": read_int,
        "qty_backordered": read_int,
        "qty_backorder_filled": read_int,
        "last_fill_date": read_iso_date,
        "qty_lost_sale": read_int,
        "fill_status": present,
    },
)

PURCHASES = RawTableLayout(
    "purchase_orders",
    key=("po_number", "po_line"),
    readers={
        "po_number": read_id,
        "po_line": read_int,
        "po_date": read_date,
        "branch_id": read_id,
        "supplier_id": read_id,
        "part_id": read_id,
        "part_number": present,
        "qty_ordered": read_int,
        "unit_of_measure": present,
        "unit_cost_usd": read_money,
        "line_value_usd": read_money,
        "order_type": _make_code_parser(words.ORDER_TYPES),
        "promised_date": read_date,
        "qty_received": read_int,
        "last_receipt_date": read_date,
        "line_status": _make_code_parser(words.PURCHASE_STATUSES),
    },
)

RECEIPTS = RawTableLayout(
    "goods_receipts",
    key=("gr_number", "gr_line"),
    readers={
        "gr_number": read_id,
        "gr_line": read_int,
        "receipt_date": read_iso_date,
        "po_number": read_id,
        "po_line": read_int,
        "branch_id": read_id,
        "supplier_id": read_id,
        "part_id": read_id,
        "part_number": present,
        "qty_received": read_int,
        "qty_accepted": read_int,
        "qty_rejected": read_int,
        "unit_cost_usd": read_money,
        "rejection_reason": present,
    },
)

POSTINGS = RawTableLayout(
    "inventory_transactions",
    key=("txn_id",),
    readers={
        "txn_id": read_id,
        "txn_timestamp": read_timestamp,
        "branch_id": read_id,
        "part_id": read_id,
        "part_number": present,
        "txn_type": _make_code_parser(words.POSTING_TYPES),
        "qty": read_int,
        "unit_of_measure": present,
        "reference_type": _make_code_parser(words.DOCUMENT_TYPES),
        "reference_id": read_id,
        "balance_after": read_int,
        "unit_cost_usd": read_money,
    },
)

MASTERS = (BRANCHES, HIERARCHY, SUPPLIERS, PARTS, EQUIPMENT)
DOCUMENTS = (SALES, DEMAND, PURCHASES, RECEIPTS, POSTINGS)

CELL_COLUMNS = tuple(f"c{number:02d}" for number in range(1, 16))

SHEETS_SCHEMA = (
    "row_no bigint, workbook string, sheet_name string, excel_row bigint, row_fill_color string, "
    + "".join(f"{cell} string, " for cell in CELL_COLUMNS)
    + "loaded_at timestamp_ntz"
)

LANDED_FILES_SCHEMA = "file_path string, feed string, dataset string, retrieved_at timestamp_ntz, content string"
