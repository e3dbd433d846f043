"""Clean purchase order lines and recompute received quantities from goods receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, try_divide, upper, when

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.parts import part_survivors, parts
from sparehouse.clean.receipts import PURCHASE_LINE_KEY, purchase_rows, receipt_lines
from sparehouse.clean.suppliers import supplier_survivors, suppliers
from sparehouse.functions.numbers import line_amount
from sparehouse.functions.text import or_else
from sparehouse.operators.duplicates import deduplicate_by_key
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import broadcast_if_small, lookup, resolve
from sparehouse.operators.repairs import resolve_column
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table

# OEM depots ship emergency orders overnight.
OVERNIGHT_SUPPLIER_TYPE = "OEM"


def delivery_status(is_complete: Column) -> Column:
    """Derive an order line's status from `is_complete` and its `qty_received` column."""
    return (
        when(is_complete, "Closed")
        .when(col("qty_received") > 0, "Partially Received")
        .otherwise("Open")
    )


@table(
    purchase_rows,
    receipt_lines,
    branch_survivors,
    part_survivors,
    supplier_survivors,
    parts,
    suppliers,
    keep=True,
    stored_as="clean/clean_purchase_lines",
    key=PURCHASE_LINE_KEY,
)
def purchase_lines(
    rows: DataFrame,
    receipts: DataFrame,
    branch_ids: DataFrame,
    part_ids: DataFrame,
    supplier_ids: DataFrame,
    catalogue: DataFrame,
    firms: DataFrame,
) -> DataFrame:
    """Return one row per order line, recomputing received quantity and status as the source values are unreliable."""
    aggregations = alias_columns(
        arrived=F.sum("qty_received"), arrived_on=F.max("receipt_date")
    )
    receipt_totals = receipts.groupBy(*PURCHASE_LINE_KEY).agg(*aggregations)
    lines = deduplicate_by_key(rows, PURCHASE_LINE_KEY).join(
        receipt_totals, PURCHASE_LINE_KEY, "left"
    )
    lines = resolve(lines, "branch_id", branch_ids)
    for column, crosswalk in (("supplier_id", supplier_ids), ("part_id", part_ids)):
        lines = resolve_column(lines, rows, column, crosswalk)

    implied_quantity = F.round(try_divide("line_value_usd", "unit_cost_usd")).try_cast(
        "bigint"
    )
    primary_suppliers = broadcast_if_small(
        catalogue.select("part_id", "primary_supplier_id")
    )
    lines = lookup(lines, primary_suppliers, "part_id").withColumns(
        {
            "supplier_id": coalesce("supplier_id", "primary_supplier_id"),
            "qty_ordered": when(col("qty_ordered") > 0, col("qty_ordered")).otherwise(
                implied_quantity
            ),
            "qty_received": or_else("arrived", 0),
            "last_receipt_date": col("arrived_on"),
        }
    )

    is_overnight = (col("order_type") == "Emergency") & upper(
        "supplier_type"
    ).startswith(OVERNIGHT_SUPPLIER_TYPE)
    default_promised_date = date_add(
        "po_date", when(is_overnight, 1).otherwise(col("lead_time_days"))
    )
    supplier_terms = broadcast_if_small(
        firms.select("supplier_id", "supplier_type", "lead_time_days")
    )
    lines = lookup(lines, supplier_terms, "supplier_id").withColumns(
        {
            "promised_date": coalesce(
                expr("if(promised_date >= po_date, promised_date, NULL)"),
                default_promised_date,
            ),
            "line_value_usd": line_amount("qty_ordered", "unit_cost_usd"),
            "line_status": delivery_status(expr("qty_received >= qty_ordered")),
        }
    )
    return lines.select(rows.columns).drop("row_no")


def clean_purchase_lines(spark: SparkSession, project: Project | str) -> DataFrame:
    """Deduplicate purchase order lines and repair their quantity, supplier, promised date and status."""
    return Run(spark, project).publish(purchase_lines)[0]
