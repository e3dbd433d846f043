"""Data quality rules for ERP documents: sales, demand, purchase orders, receipts and stock postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, year

from sparehouse.clean.receipts import (
    DELIVERY_SUMMARY_COLUMNS,
    PURCHASE_LINE_KEY,
    RECEIPT_LINE_KEY,
    with_first_posting,
)
from sparehouse.clean.sales import ORDER_LINE_KEY
from sparehouse.clean.suppliers import current_suppliers
from sparehouse.functions.dates import leading_iso_date
from sparehouse.functions.numbers import read_number
from sparehouse.functions.text import composite_key
from sparehouse.operators.duplicates import (
    composite_key_or_null,
    split_duplicate_candidates,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import matched
from sparehouse.plans.tables import table
from sparehouse.quality.checks import (
    MISSING,
    INVALID_PART_NUMBER,
    NOT_ISO_DATE,
    RowCheck,
    duplicate_entity,
    references_flagged_record,
    minority_spelling,
    non_standard_code,
    duplicate_key,
    set_check,
    unknown,
    unknown_case_sensitive,
    unparseable,
    where,
)
from sparehouse.quality.rules import (
    COMPLETENESS,
    CONSISTENCY,
    FIX,
    FLAG,
    HIGH,
    INTEGRITY,
    LOW,
    MEDIUM,
    QUARANTINE,
    UNIQUENESS,
    VALIDITY,
    Rule,
    Source,
)
from sparehouse.sources import staging
from sparehouse.sources.layouts import FIRST_REAL_DEMAND_YEAR
from sparehouse.vocabulary import POSTING_TYPES

SYSTEM = "ERP"

IS_ISO = RowCheck(lambda raw: leading_iso_date(raw).isNotNull())


def _has_total_mismatch(raw_total: Column) -> Column:
    price = read_number("raw_unit_price_usd", "decimal(24,12)")
    expected = col("qty_ordered").cast("decimal(12,0)") * price
    return F.abs(read_number(raw_total, "decimal(24,12)") - expected) > expr("0.01")


@table(current_suppliers)
def duplicate_suppliers(current: DataFrame) -> DataFrame:
    """Return suppliers that are merged into a different surviving id."""
    return current.where("survivor_id != supplier_id")


@set_check()
def _find_duplicate_receipts(rows: DataFrame) -> DataFrame:
    _, candidates = split_duplicate_candidates(rows, DELIVERY_SUMMARY_COLUMNS)
    duplicates = with_first_posting(candidates).where("is_posted_again")
    return duplicates.withColumn(
        "related_key", composite_key("first_gr_number", "gr_line")
    )


@set_check(staging.purchases)
def _find_receipts_before_order(rows: DataFrame, orders: DataFrame) -> DataFrame:
    order_dates = orders.groupBy(*PURCHASE_LINE_KEY).agg(
        F.min(leading_iso_date(col("raw_po_date"))).alias("po_date")
    )
    return matched(rows, order_dates, PURCHASE_LINE_KEY).where("receipt_date < po_date")


@set_check(staging.purchases)
def _find_over_receipts(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """For each over-delivered line, return the largest receipt and any that alone exceeds the ordered quantity."""
    unique, candidates = split_duplicate_candidates(rows, DELIVERY_SUMMARY_COLUMNS)
    deduplicated = unique.union(
        with_first_posting(candidates).where("NOT is_posted_again").select(rows.columns)
    )
    received = deduplicated.groupBy(*PURCHASE_LINE_KEY).agg(
        *alias_columns(total=F.sum("qty_received"), largest=F.max("qty_received"))
    )
    ordered = orders.groupBy(*PURCHASE_LINE_KEY).agg(
        F.max("qty_ordered").alias("ordered")
    )
    over_delivered = received.join(ordered, PURCHASE_LINE_KEY).where(
        "ordered > 0 AND total > ordered"
    )
    return matched(deduplicated, over_delivered, PURCHASE_LINE_KEY).where(
        "qty_received > ordered OR qty_received = largest"
    )


SALES = Source(
    code="E-SO",
    system=SYSTEM,
    table_name="sales_orders",
    rows=staging.sales,
    key=ORDER_LINE_KEY,
    rules=[
        Rule(
            "E-SO-01",
            "Sales line was sent more than once",
            "sales_order_id",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_key(ORDER_LINE_KEY),
        ),
        Rule(
            "E-SO-02",
            "Sale without a branch",
            "branch_id",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "E-SO-03",
            "Sold part does not exist",
            "part_id",
            INTEGRITY,
            HIGH,
            FIX,
            unknown("part_id", staging.parts),
        ),
        Rule(
            "E-SO-04",
            "Sold part's number is malformed",
            "part_number",
            VALIDITY,
            LOW,
            FIX,
            MISSING | INVALID_PART_NUMBER,
        ),
        Rule(
            "E-SO-05",
            "Sale without a quantity",
            "qty_ordered",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "E-SO-06",
            "Sold quantity is not positive",
            "qty_ordered",
            VALIDITY,
            HIGH,
            FIX,
            where("qty_ordered <= 0"),
        ),
        Rule(
            "E-SO-07",
            "Order time is not in ISO form",
            "order_timestamp",
            VALIDITY,
            LOW,
            FIX,
            MISSING | NOT_ISO_DATE,
        ),
        Rule(
            "E-SO-08",
            "Order is dated after it was loaded",
            "order_timestamp",
            VALIDITY,
            HIGH,
            FIX,
            IS_ISO & where("order_timestamp > loaded_at"),
        ),
        Rule(
            "E-SO-09",
            "Sale without a positive price",
            "unit_price_usd",
            VALIDITY,
            MEDIUM,
            FLAG,
            MISSING | RowCheck(lambda raw: read_number(raw) <= 0),
        ),
        Rule(
            "E-SO-10",
            "Line total is not quantity times price",
            "extended_price_usd",
            CONSISTENCY,
            MEDIUM,
            FIX,
            RowCheck(_has_total_mismatch),
        ),
        Rule(
            "E-SO-11",
            "Customer's name is not spelled as usual",
            "customer_name",
            CONSISTENCY,
            LOW,
            FIX,
            minority_spelling("customer_id", "customer_name"),
        ),
    ],
)

DEMAND = Source(
    code="E-DM",
    system=SYSTEM,
    table_name="demand_transactions",
    rows=staging.demand,
    key=["demand_id"],
    rules=[
        Rule(
            "E-DM-01",
            "Order line has a second demand record",
            "sales_order_id",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_entity(
                "demand_id", lambda: composite_key_or_null(*ORDER_LINE_KEY)
            ),
        ),
        Rule(
            "E-DM-02",
            "Demand without a quantity",
            "qty_demanded",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "E-DM-03",
            "Demanded part does not exist",
            "part_id",
            INTEGRITY,
            HIGH,
            FIX,
            unknown("part_id", staging.parts),
        ),
        Rule(
            "E-DM-04",
            "Demand without a real date",
            "demand_date",
            VALIDITY,
            HIGH,
            FIX,
            MISSING
            | NOT_ISO_DATE
            | RowCheck(
                lambda raw: year(leading_iso_date(raw)) < FIRST_REAL_DEMAND_YEAR
            ),
        ),
        Rule(
            "E-DM-05",
            "More was filled than demanded",
            "qty_filled_from_stock",
            VALIDITY,
            MEDIUM,
            FIX,
            where("qty_filled_from_stock > qty_demanded"),
        ),
        Rule(
            "E-DM-06",
            "Demand's branch is not a branch id",
            "branch_id",
            INTEGRITY,
            HIGH,
            FIX,
            unknown_case_sensitive("branch_id", staging.branches, "branch_id"),
        ),
    ],
)

PURCHASES = Source(
    code="E-PO",
    system=SYSTEM,
    table_name="purchase_orders",
    rows=staging.purchases,
    key=PURCHASE_LINE_KEY,
    rules=[
        Rule(
            "E-PO-01",
            "Purchase line was sent more than once",
            "po_number",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_key(PURCHASE_LINE_KEY),
        ),
        Rule(
            "E-PO-02",
            "Order's supplier does not exist",
            "supplier_id",
            INTEGRITY,
            HIGH,
            FLAG,
            unknown("supplier_id", staging.suppliers),
        ),
        Rule(
            "E-PO-03",
            "Order went to a supplier's duplicate id",
            "supplier_id",
            INTEGRITY,
            MEDIUM,
            FIX,
            references_flagged_record("supplier_id", duplicate_suppliers),
        ),
        Rule(
            "E-PO-04",
            "Order without a promised date",
            "promised_date",
            COMPLETENESS,
            MEDIUM,
            FLAG,
            MISSING,
        ),
        Rule(
            "E-PO-05",
            "Delivery is promised before the order",
            "promised_date",
            VALIDITY,
            MEDIUM,
            FLAG,
            RowCheck(
                lambda raw: leading_iso_date(raw) < leading_iso_date(col("raw_po_date"))
            ),
        ),
        Rule(
            "E-PO-06",
            "Ordered quantity is not positive",
            "qty_ordered",
            VALIDITY,
            HIGH,
            FIX,
            where("qty_ordered <= 0"),
        ),
        Rule(
            "E-PO-07",
            "Order's cost is not a plain number",
            "unit_cost_usd",
            VALIDITY,
            MEDIUM,
            FIX,
            unparseable(read_number),
        ),
        Rule(
            "E-PO-08",
            "Line is closed with units outstanding",
            "line_status",
            CONSISTENCY,
            MEDIUM,
            FIX,
            where("line_status = 'Closed' AND qty_received < qty_ordered"),
        ),
        Rule(
            "E-PO-09",
            "Line has receipts but no receipt date",
            "last_receipt_date",
            COMPLETENESS,
            MEDIUM,
            FIX,
            MISSING & where("qty_received > 0"),
        ),
    ],
)

RECEIPTS = Source(
    code="E-GR",
    system=SYSTEM,
    table_name="goods_receipts",
    rows=staging.receipts,
    key=RECEIPT_LINE_KEY,
    rules=[
        Rule(
            "E-GR-01",
            "Delivery was posted again",
            "gr_number",
            UNIQUENESS,
            HIGH,
            QUARANTINE,
            _find_duplicate_receipts,
        ),
        Rule(
            "E-GR-02",
            "Receipt without a date",
            "receipt_date",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "E-GR-03",
            "Receipt is older than its order",
            "receipt_date",
            VALIDITY,
            HIGH,
            FIX,
            _find_receipts_before_order,
        ),
        Rule(
            "E-GR-04",
            "Receipt's order does not exist",
            "po_number",
            INTEGRITY,
            HIGH,
            FIX,
            unknown("po_number", staging.purchases),
        ),
        Rule(
            "E-GR-05",
            "More was received than ordered",
            "qty_received",
            VALIDITY,
            MEDIUM,
            FLAG,
            _find_over_receipts,
        ),
        Rule(
            "E-GR-06",
            "Received part's number is malformed",
            "part_number",
            VALIDITY,
            LOW,
            FIX,
            MISSING | INVALID_PART_NUMBER,
        ),
    ],
)

POSTINGS = Source(
    code="E-IT",
    system=SYSTEM,
    table_name="inventory_transactions",
    rows=staging.postings,
    key=["txn_id"],
    rules=[
        Rule(
            "E-IT-01",
            "Posting was sent more than once",
            "txn_id",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_key(["txn_id"]),
        ),
        Rule(
            "E-IT-02",
            "Reported balance is below zero",
            "balance_after",
            VALIDITY,
            HIGH,
            FIX,
            where("balance_after < 0"),
        ),
        Rule(
            "E-IT-03",
            "Posting without a branch",
            "branch_id",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "E-IT-04",
            "Posting type is not a standard one",
            "txn_type",
            CONSISTENCY,
            LOW,
            FIX,
            MISSING | non_standard_code(POSTING_TYPES),
        ),
        Rule(
            "E-IT-05",
            "Posting time is not in ISO form",
            "txn_timestamp",
            VALIDITY,
            LOW,
            FIX,
            MISSING | NOT_ISO_DATE,
        ),
        Rule(
            "E-IT-06",
            "Posting without a part",
            "part_id",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
    ],
)

SOURCES = (SALES, DEMAND, PURCHASES, RECEIPTS, POSTINGS)
