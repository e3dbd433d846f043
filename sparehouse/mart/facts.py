"""The four transactional fact tables, keyed by business keys. The mart load adds surrogate keys to these rows.

The sales, purchase and receipt facts are built in stages, so reports that need only the first stage
do not depend on demand records, costs, equipment or supplier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    substring_index,
    when,
)

from sparehouse.clean import equipment, ledger, parts, purchases, receipts, sales
from sparehouse.clean.receipts import PURCHASE_LINE_KEY, RECEIPT_LINE_KEY
from sparehouse.clean.sales import ORDER_LINE_KEY
from sparehouse.functions.dates import date_key, date_from_key
from sparehouse.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, line_amount
from sparehouse.functions.text import composite_key, map_value, or_else
from sparehouse.mart.dimensions import (
    COST_OF_GOODS_CATEGORIES,
    POSTING_KINDS,
    supplier_versions,
)
from sparehouse.operators.dimensions import valid_on
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup, lookup_by_key
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.vocabulary import UNKNOWN_ID, UNKNOWN_LABEL

POSTING_CATEGORIES = {name: category for name, (category, _) in POSTING_KINDS.items()}

# Detail columns stored in the fact tables for analysts to filter on, but dropped from the `fact_*` job output.
DEMAND_DETAILS = ("demand_id", "fill_status", "qty_backorder_filled", "last_fill_date")
SALES_DETAILS = ("order_channel", "line_status", *DEMAND_DETAILS)
PURCHASE_DETAILS = ("unit_cost_usd",)
RECEIPT_DETAILS = ("rejection_reason",)
POSTING_DETAILS = ("txn_timestamp", "reference_type", "balance_after")


@table(sales.sales_lines, stored_as="mart/fact_sales_lines")
def ordered_lines(lines: DataFrame) -> DataFrame:
    """Return sales lines with their ordered and shipped quantities and values."""
    unit_price = or_else("unit_price_usd", 0).cast(PRICE_TYPE)
    qty_shipped = or_else("qty_shipped", 0)
    measures = alias_columns(
        order_date_key=date_key("order_timestamp"),
        requested_date_key=date_key("requested_date"),
        invoice_date_key=date_key("invoice_date"),
        customer_id=or_else("customer_id", UNKNOWN_ID),
        qty_shipped=qty_shipped,
        unit_price_usd=unit_price,
        extended_price_usd=or_else("extended_price_usd", 0).cast(AMOUNT_TYPE),
        shipped_value_usd=line_amount(qty_shipped, unit_price),
    )
    attributes = (
        "branch_id",
        "part_id",
        "equipment_serial",
        "order_channel",
        "line_status",
    )
    return lines.select(*ORDER_LINE_KEY, *attributes, "qty_ordered", *measures)


@table(ordered_lines, sales.demand_lines, stored_as="mart/fact_sales_lines")
def fulfilment(lines: DataFrame, demand: DataFrame) -> DataFrame:
    """Enrich sales lines with fulfilment measures from their demand records."""
    qty_columns = ["qty_filled_from_stock", "qty_backordered", "qty_lost_sale"]
    backorder_days = expr(
        "if(qty_backordered > 0, datediff(last_fill_date, demand_date), NULL) AS backorder_days"
    )
    joined = lines.join(
        demand.select(*ORDER_LINE_KEY, *qty_columns, *DEMAND_DETAILS, backorder_days),
        ORDER_LINE_KEY,
        "left",
    )
    flagged = joined.withColumn(
        "is_filled_from_stock", expr("qty_filled_from_stock <=> qty_ordered")
    )
    return flagged.fillna(0, qty_columns).withColumn(
        "lost_sale_value_usd", line_amount("qty_lost_sale", "unit_price_usd")
    )


def issue_costs(postings: DataFrame) -> DataFrame:
    """Return the maximum issue cost per order line, parsing the line key from references such as 'SO17-2'.

    'SO17--2' is ambiguous (line 2 of 'SO17-' or line -2 of 'SO17'), so each reference is parsed both ways.
    """
    issues = postings.where(
        (map_value("txn_type", POSTING_CATEGORIES) == "Issue")
        & (col("reference_type") == "SO")
    )
    suffix = substring_index("reference_id", "-", -1)
    line_numbers = array(
        suffix.try_cast("bigint"), concat(lit("-"), suffix).try_cast("bigint")
    )
    order_id = expr(
        "left(reference_id, length(reference_id) - length(string(so_line)) - 1)"
    )
    candidates = issues.withColumn("so_line", explode(line_numbers)).withColumn(
        "sales_order_id", order_id
    )
    lines = candidates.where(composite_key(*ORDER_LINE_KEY) == col("reference_id"))
    return lines.groupBy(*ORDER_LINE_KEY).agg(
        F.max("unit_cost_usd").alias("issue_cost")
    )


@table(
    fulfilment,
    ordered_lines,
    ledger.postings,
    parts.parts,
    equipment.known_machines,
    stored_as="mart/fact_sales_lines",
)
def sales_fact(
    lines: DataFrame,
    ordered: DataFrame,
    postings: DataFrame,
    catalogue: DataFrame,
    machines: DataFrame,
) -> DataFrame:
    """Enrich sales lines with their equipment id and unit cost at issue time, falling back to the current cost.

    Every join uses the order line key, like the demand join, so the wide rows are shuffled only once.
    """
    current_costs = catalogue.selectExpr("part_id", "unit_cost_usd AS current_cost")
    equipment_ids = machines.select("serial_number", "equipment_id")
    with_costs = lookup_by_key(
        lines.join(issue_costs(postings), ORDER_LINE_KEY, "left"),
        ordered,
        ORDER_LINE_KEY,
        current_costs,
        "part_id",
    )
    enriched = lookup_by_key(
        with_costs,
        ordered,
        ORDER_LINE_KEY,
        equipment_ids,
        {"serial_number": "equipment_serial"},
    )
    unit_cost = coalesce("issue_cost", "current_cost")
    return enriched.select(
        *ORDER_LINE_KEY,
        "order_date_key",
        "requested_date_key",
        "invoice_date_key",
        "branch_id",
        "customer_id",
        "part_id",
        or_else("equipment_id", UNKNOWN_ID).alias("equipment_id"),
        "qty_ordered",
        "qty_filled_from_stock",
        "qty_backordered",
        "qty_lost_sale",
        "qty_shipped",
        "unit_price_usd",
        unit_cost.alias("unit_cost_usd"),
        "extended_price_usd",
        "shipped_value_usd",
        line_amount("qty_shipped", unit_cost).alias("cost_value_usd"),
        "lost_sale_value_usd",
        "backorder_days",
        "is_filled_from_stock",
        *SALES_DETAILS,
    )


def _with_supplier_version(
    df: DataFrame, versions: DataFrame, date_key_column: str
) -> DataFrame:
    """Join the supplier version valid on each row's date. Unmatched rows map to the Unknown supplier."""
    terms = versions.select("supplier_id", "valid_from", "valid_to", "lead_time_days")
    joined = lookup(
        df, terms, "supplier_id", where=valid_on(date_from_key(date_key_column))
    )
    supplier_id = when(isnotnull("valid_from"), col("supplier_id")).otherwise(
        UNKNOWN_ID
    )
    return joined.withColumn("supplier_id", supplier_id).withColumnsRenamed(
        {
            "valid_from": "supplier_valid_from",
            "lead_time_days": "planned_lead_time_days",
        }
    )


@table(purchases.purchase_lines, stored_as="mart/fact_purchase_lines")
def order_progress(lines: DataFrame) -> DataFrame:
    """Compute each purchase line's open quantity and, for closed lines, the actual lead time and days late."""
    is_closed = col("line_status") == "Closed"
    days_late = when(is_closed, datediff("last_receipt_date", "promised_date"))
    measures = alias_columns(
        **{
            f"{column}_key": date_key(column)
            for column in ("po_date", "promised_date", "last_receipt_date")
        },
        branch_id=or_else("branch_id", UNKNOWN_ID),
        part_id=or_else("part_id", UNKNOWN_ID),
        order_type=or_else("order_type", UNKNOWN_LABEL),
        qty_ordered=or_else("qty_ordered", 0),
        qty_open=expr("greatest(qty_ordered - qty_received, 0)"),
        line_value_usd=or_else("line_value_usd", 0).cast(AMOUNT_TYPE),
        actual_lead_time_days=when(is_closed, datediff("last_receipt_date", "po_date")),
        days_late=days_late,
        is_on_time=when(
            is_closed & isnotnull("promised_date"), or_else(days_late <= 0, False)
        ),
    )
    return lines.select(
        *PURCHASE_LINE_KEY,
        "supplier_id",
        "line_status",
        "qty_received",
        *PURCHASE_DETAILS,
        *measures,
    )


@table(order_progress, supplier_versions, stored_as="mart/fact_purchase_lines")
def purchase_fact(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join purchase lines to the supplier version valid on the order date."""
    return _with_supplier_version(lines, versions, "po_date_key").select(
        *PURCHASE_LINE_KEY,
        "po_date_key",
        "promised_date_key",
        "last_receipt_date_key",
        "branch_id",
        "supplier_id",
        "supplier_valid_from",
        "part_id",
        "order_type",
        "line_status",
        "qty_ordered",
        "qty_received",
        "qty_open",
        "line_value_usd",
        "planned_lead_time_days",
        "actual_lead_time_days",
        "days_late",
        "is_on_time",
        *PURCHASE_DETAILS,
    )


@table(receipts.receipt_lines, stored_as="mart/fact_receipt_lines")
def deliveries(lines: DataFrame) -> DataFrame:
    """Fill nulls in receipt lines with defaults and add the date key and received value."""
    zero_defaults = dict.fromkeys(
        ("qty_received", "qty_accepted", "qty_rejected", "unit_cost_usd"), 0
    )
    filled = lines.fillna(
        {"branch_id": UNKNOWN_ID, "part_id": UNKNOWN_ID, **zero_defaults}
    )
    return filled.withColumns(
        {
            "receipt_date_key": date_key("receipt_date"),
            "received_value_usd": line_amount("qty_received", "unit_cost_usd"),
        }
    )


@table(deliveries, supplier_versions, stored_as="mart/fact_receipt_lines")
def receipt_fact(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join receipt lines to the supplier version valid on the receipt date."""
    return _with_supplier_version(lines, versions, "receipt_date_key").select(
        *RECEIPT_LINE_KEY,
        "receipt_date_key",
        "branch_id",
        "supplier_id",
        "supplier_valid_from",
        "part_id",
        *PURCHASE_LINE_KEY,
        "qty_received",
        "qty_accepted",
        "qty_rejected",
        "unit_cost_usd",
        "received_value_usd",
        *RECEIPT_DETAILS,
    )


@table(ledger.postings, stored_as="mart/fact_inventory_transactions")
def posting_fact(postings: DataFrame) -> DataFrame:
    """Compute each stock posting's signed value. Issues increase the cost of goods sold and returns reduce it."""
    return _add_posting_values(postings)


@table(ledger.ledger, stored_as="mart/fact_inventory_transactions")
def detailed_posting_fact(postings: DataFrame) -> DataFrame:
    """Build the posting fact with its detail columns, which requires computing running balances."""
    return _add_posting_values(postings, *POSTING_DETAILS)


def _add_posting_values(postings: DataFrame, *detail_columns: str) -> DataFrame:
    category = or_else(map_value("txn_type", POSTING_CATEGORIES), UNKNOWN_LABEL)
    unit_cost = or_else("unit_cost_usd", 0).cast(PRICE_TYPE)
    qty_sold = when(category.isin(*COST_OF_GOODS_CATEGORIES), -col("qty")).otherwise(0)
    return postings.select(
        "txn_id",
        date_key("txn_timestamp").alias("txn_date_key"),
        "branch_id",
        "part_id",
        or_else("txn_type", UNKNOWN_LABEL).alias("txn_type"),
        category.alias("txn_category"),
        "qty",
        unit_cost.alias("unit_cost_usd"),
        line_amount("qty", unit_cost).alias("value_usd"),
        line_amount(qty_sold, unit_cost).alias("cogs_value_usd"),
        "reference_id",
        *detail_columns,
    )


def _select_with_business_keys(fact: DataFrame) -> DataFrame:
    """Drop non-date surrogate keys so the schema is the same whether the fact was recomputed or read from the mart."""
    return fact.drop(
        *[
            name
            for name in fact.columns
            if name.endswith("_key") and not name.endswith("date_key")
        ]
    )


def fact_sales_lines(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return one row per sales line, with fulfilment measures, cost at issue time and lost sale value."""
    return _select_with_business_keys(Run(spark, project).get(sales_fact)).drop(
        *SALES_DETAILS
    )


def fact_purchase_lines(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return one row per purchase line, with open quantity, planned and actual lead time, and days late."""
    return _select_with_business_keys(Run(spark, project).get(purchase_fact)).drop(
        *PURCHASE_DETAILS
    )


def fact_receipt_lines(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return one row per receipt line, with its value and the supplier version valid on the receipt date."""
    return _select_with_business_keys(Run(spark, project).get(receipt_fact)).drop(
        *RECEIPT_DETAILS
    )


def fact_inventory_transactions(
    spark: SparkSession, project: Project | str
) -> DataFrame:
    """Return one row per stock posting, with its value and its contribution to the cost of goods sold."""
    return _select_with_business_keys(Run(spark, project).get(posting_fact)).drop(
        *POSTING_DETAILS
    )
