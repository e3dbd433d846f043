"""Quarantine for records rejected from the clean layer, with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sparehouse.functions.text import map_value
from sparehouse.operators.repairs import get_rejected_keys
from sparehouse.plans.tables import WAREHOUSE, Table
from sparehouse.sources.warehouse import Warehouse

QUARANTINE_TABLE = "clean/quarantine"

REASONS = {
    "M-PF-02": "The product family has no id",
    "M-EQ-07": "Another machine already has this serial number",
    "E-GR-01": "The same delivery was already posted under a lower receipt number",
    "E-GR-04": "No single purchase order line fits the receipt",
    "B-SS-06": "The stock target names a part that is not in the catalogue",
    "B-SX-02": "The exception names several suppliers at once",
    "S-FO-01": "The override names no known branch",
    "S-FO-02": "The adjustment is unreadable or beyond 100 percent",
    "S-FO-03": "The same override was submitted before",
    "X-WA-01": "The alert is only a test",
    "CLEAN-01": "The product family matches none of the approved ones",
    "CLEAN-02": "Time, branch, part or quantity of the sale could not be recovered",
    "CLEAN-03": "Date, branch, part or quantity of the demand could not be recovered",
    "CLEAN-04": "Neither the receipt nor its stock posting has a usable date",
    "CLEAN-05": "Branch, part or quantity of the posting could not be recovered",
    "CLEAN-06": "The stock target stands under no known branch",
    "CLEAN-07": "The critical part is not in the catalogue",
}


def get_quarantined_rows(screened: DataFrame, clean_table_name: str) -> DataFrame:
    """Return the rejected rows of a screened table in the quarantine table's schema."""
    reason = map_value("reason_rule_id", REASONS).alias("reason")
    return get_rejected_keys(screened).select(
        lit(clean_table_name).alias("clean_table"), "*", reason
    )


def define_quarantine_table(clean_table: Table, screened_table: Table) -> Table:
    """Define a quarantine update that replaces the rows for `clean_table` and preserves those of other tables."""

    def update_quarantine(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
        rejected = get_quarantined_rows(rows, clean_table.name)
        existing = warehouse.read_if_present(QUARANTINE_TABLE)
        return (
            rejected
            if existing is None
            else existing.where(col("clean_table") != clean_table.name).union(rejected)
        )

    return Table(
        update_quarantine, (screened_table, WAREHOUSE), stored_as=QUARANTINE_TABLE
    )
