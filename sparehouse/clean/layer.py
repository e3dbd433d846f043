"""Build and publish the full clean layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from sparehouse.clean import (
    branches,
    equipment,
    external,
    ledger,
    parts,
    planner_files,
    products,
    purchases,
    receipts,
    sales,
    suppliers,
)
from sparehouse.clean.quarantine import QUARANTINE_TABLE, get_quarantined_rows
from sparehouse.operators.frames import row_counts, union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table

CLEAN_TABLES = (
    branches.branches,
    products.families,
    products.categories,
    products.products,
    suppliers.suppliers,
    parts.parts,
    equipment.equipment,
    sales.sales_lines,
    sales.demand_lines,
    receipts.receipt_lines,
    purchases.purchase_lines,
    ledger.ledger,
    planner_files.inventory_policy,
    planner_files.stock_targets,
    planner_files.supplier_exceptions,
    planner_files.critical_parts,
    planner_files.forecast_overrides,
    external.economic_indicators,
    external.fuel_prices,
    external.storm_events,
    external.weather_alerts,
)

CROSSWALKS = (
    branches.branch_survivors,
    products.family_survivors,
    products.category_survivors,
    products.product_survivors,
    suppliers.supplier_survivors,
    parts.part_survivors,
)

# Maps each clean table that quarantines records to the table that flags them.
VALIDATION_TABLES = {
    products.families: products.screened_families,
    equipment.equipment: equipment.screened_machines,
    sales.sales_lines: sales.screened_sales,
    sales.demand_lines: sales.screened_demand,
    receipts.receipt_lines: receipts.screened_receipts,
    ledger.ledger: ledger.screened_postings,
    planner_files.stock_targets: planner_files.screened_targets,
    planner_files.supplier_exceptions: planner_files.screened_exceptions,
    planner_files.critical_parts: planner_files.screened_critical_parts,
    planner_files.forecast_overrides: planner_files.screened_overrides,
    external.weather_alerts: external.screened_alerts,
}


@table(*VALIDATION_TABLES.values(), stored_as=QUARANTINE_TABLE)
def quarantine(*screened: DataFrame) -> DataFrame:
    """Union the quarantined rows from all validation tables."""
    return union_all(
        get_quarantined_rows(rows, clean_table.name)
        for clean_table, rows in zip(VALIDATION_TABLES, screened, strict=True)
    )


def quarantine_register(spark: SparkSession, project: Project | str) -> DataFrame:
    """Publish every quarantined record with its rejection reason."""
    return Run(spark, project).publish(quarantine)[0]


def build_clean_layer(spark: SparkSession, project: Project | str) -> DataFrame:
    """Rebuild all clean tables, crosswalks and the quarantine from the raw layer, and report row counts.

    A table with duplicate keys is not published and fails the job, so `repeated_keys` is always 0 on success.
    """
    run = Run(spark, project)
    run.publish(*CLEAN_TABLES, *CROSSWALKS, suppliers.supplier_loads, quarantine)
    clean_counts = row_counts(
        {clean_table.name: run.get(clean_table) for clean_table in CLEAN_TABLES},
        "clean_table",
        "clean_rows",
    )
    quarantine_counts = (
        run.get(quarantine)
        .groupBy("clean_table")
        .agg(count("*").alias("quarantined_rows"))
    )
    report = clean_counts.join(quarantine_counts, "clean_table", "left").fillna(
        {"quarantined_rows": 0}
    )
    return report.withColumn("repeated_keys", lit(0).cast("bigint"))
