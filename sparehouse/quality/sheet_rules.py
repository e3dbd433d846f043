"""Data quality rules for the planners' workbooks and forecast override list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from sparehouse.clean.suppliers import current_suppliers
from sparehouse.functions.names import part_number_key
from sparehouse.functions.numbers import read_int, read_number
from sparehouse.functions.text import folded, read_id
from sparehouse.operators.duplicates import composite_key_or_null, first_per_group
from sparehouse.operators.joins import matched, not_found_in
from sparehouse.plans.tables import table
from sparehouse.quality.checks import (
    MISSING,
    INVALID_PART_NUMBER,
    NOT_ISO_DATE,
    PRESENT,
    contains,
    duplicate_sheet_entry,
    non_standard_code,
    set_check,
    unknown,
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
from sparehouse.sources import sheets, staging
from sparehouse.vocabulary import CRITICAL_SCOPES, EXCEPTION_STATUSES

WORKBOOK_SYSTEM = "Business Files"
SHAREPOINT_SYSTEM = "SharePoint"

# A supplier exception that only summarizes other entries has no dates of its own.
HAS_OWN_DATES = where("issue NOT ILIKE '%combined%'")


@table(staging.parts)
def catalogue_numbers(parts: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by part number key, keeping the description of the lowest part id."""
    keyed = parts.select(
        part_number_key("part_number").alias("number_key"),
        "part_description",
        "part_id",
        "row_no",
    )
    deduplicated = first_per_group(
        keyed, ["number_key"], isnull("part_id"), "part_id", "row_no"
    )
    return deduplicated.select("number_key", "part_description")


@table(sheets.policy_entries)
def policy_cells(entries: DataFrame) -> DataFrame:
    """Unpivot the policy crosstab to one row per cell with its value type, pairing each minimum with its maximum."""
    cell_specs = [("c01", "category", "NULL")]
    for service_col, review_col, min_col, max_col in sheets.POLICY_BLOCKS.values():
        cell_specs += [(service_col, "service", "NULL"), (review_col, "days", "NULL")]
        cell_specs += [(min_col, "days", max_col), (max_col, "days", "NULL")]
    stack_args = ", ".join(
        f"'{cell}', '{value_type}', {cell}, {limit}"
        for cell, value_type, limit in cell_specs
    )
    stack_expr = (
        f"stack({len(cell_specs)}, {stack_args}) AS (cell, meaning, raw_value, most)"
    )
    cells = entries.selectExpr("row_no", "source_cell", stack_expr)
    return cells.withColumns(
        {"value": read_number("raw_value"), "most": read_number("most")}
    )


@set_check(staging.parts)
def _find_categories_without_parts(cells: DataFrame, parts: DataFrame) -> DataFrame:
    part_categories = parts.select(read_id("raw_part_category").alias("category"))
    return not_found_in(
        cells.where("meaning = 'category'"),
        part_categories,
        {"category": read_id("raw_value")},
    )


@set_check(catalogue_numbers)
def _find_description_mismatches(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    return matched(entries, catalogue, "number_key").where(
        "rtrim(raw_description) != rtrim(part_description)"
    )


@set_check()
def _find_duplicate_submissions(entries: DataFrame) -> DataFrame:
    submissions = sheets.with_first_submission(entries).withColumnRenamed(
        "first_submission", "related_key"
    )
    return submissions.where("related_key IS NOT NULL")


SAFETY_STOCK = Source(
    code="B-SS",
    system=WORKBOOK_SYSTEM,
    table_name="safety_stock_final",
    rows=sheets.safety_stock_entries,
    key=["source_cell"],
    counted=sheets.safety_stock_rows,
    rules=[
        Rule(
            "B-SS-01",
            "Safety stock is not a whole number",
            "safety_stock",
            VALIDITY,
            HIGH,
            FLAG,
            unparseable(read_int),
        ),
        Rule(
            "B-SS-02",
            "Target without a safety stock",
            "safety_stock",
            COMPLETENESS,
            HIGH,
            FLAG,
            MISSING,
        ),
        Rule(
            "B-SS-03",
            "Safety stock exceeds the reorder point",
            "safety_stock",
            VALIDITY,
            MEDIUM,
            FLAG,
            where("safety_stock > reorder_point"),
        ),
        Rule(
            "B-SS-04",
            "Maximum is under the reorder point",
            "maximum",
            VALIDITY,
            MEDIUM,
            FLAG,
            where("maximum < reorder_point"),
        ),
        Rule(
            "B-SS-05",
            "Target's part number is malformed",
            "part_number",
            VALIDITY,
            MEDIUM,
            FIX,
            INVALID_PART_NUMBER,
        ),
        Rule(
            "B-SS-06",
            "Target's part does not exist",
            "part_number",
            INTEGRITY,
            HIGH,
            QUARANTINE,
            unknown("number_key", catalogue_numbers),
        ),
        Rule(
            "B-SS-07",
            "Branch has a second target for the part",
            "part_number",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_sheet_entry(
                lambda: composite_key_or_null(
                    "sheet_name", folded("block_branch"), "number_key"
                )
            ),
        ),
        Rule(
            "B-SS-08",
            "Planner left a remark on the target",
            "remarks",
            CONSISTENCY,
            LOW,
            FLAG,
            PRESENT,
        ),
    ],
)

POLICY = Source(
    code="B-IP",
    system=WORKBOOK_SYSTEM,
    table_name="inventory_policy",
    rows=policy_cells,
    key=["source_cell"],
    counted=sheets.policy_rows,
    locators=["row_no", "cell"],
    rules=[
        Rule(
            "B-IP-01",
            "No part has the policy's category",
            "value",
            CONSISTENCY,
            MEDIUM,
            FIX,
            _find_categories_without_parts,
        ),
        Rule(
            "B-IP-02",
            "Policy cell holds no plain number",
            "value",
            VALIDITY,
            HIGH,
            FIX,
            where("meaning != 'category' AND value IS NULL"),
        ),
        Rule(
            "B-IP-03",
            "Service level is not a fraction from 0.5 to 1",
            "value",
            VALIDITY,
            HIGH,
            FIX,
            where("meaning = 'service' AND value NOT BETWEEN 0.5 AND 1"),
        ),
        Rule(
            "B-IP-04",
            "Minimum supply exceeds the maximum",
            "value",
            VALIDITY,
            HIGH,
            FLAG,
            where("value > most"),
        ),
    ],
)

EXCEPTIONS = Source(
    code="B-SX",
    system=WORKBOOK_SYSTEM,
    table_name="supplier_exceptions",
    rows=sheets.exception_entries,
    key=["source_cell"],
    counted=sheets.exception_rows,
    rules=[
        Rule(
            "B-SX-01",
            "Supplier is not named as in the master",
            "supplier",
            INTEGRITY,
            MEDIUM,
            FIX,
            unknown(
                "rtrim(raw_supplier)",
                current_suppliers,
                "if(survivor_id = supplier_id, supplier_name, NULL)",
            ),
        ),
        Rule(
            "B-SX-02",
            "One exception covers several suppliers",
            "supplier",
            VALIDITY,
            HIGH,
            QUARANTINE,
            where("names_several"),
        ),
        Rule(
            "B-SX-03",
            "Exception's start is not an ISO date",
            "start",
            VALIDITY,
            LOW,
            FIX,
            HAS_OWN_DATES & (MISSING | NOT_ISO_DATE),
        ),
        Rule(
            "B-SX-04",
            "Exception has no firm end",
            "expected_end",
            VALIDITY,
            MEDIUM,
            FLAG,
            HAS_OWN_DATES
            & (
                MISSING
                | where("raw_expected_end ILIKE ANY ('TBD', 'ASAP', '%waiting%')")
            ),
        ),
        Rule(
            "B-SX-05",
            "Exception's status is not a standard one",
            "status",
            CONSISTENCY,
            LOW,
            FIX,
            MISSING | non_standard_code(EXCEPTION_STATUSES),
        ),
    ],
)

CRITICAL_PARTS = Source(
    code="B-CP",
    system=WORKBOOK_SYSTEM,
    table_name="critical_parts",
    rows=sheets.critical_part_entries,
    key=["source_cell"],
    counted=sheets.critical_part_rows,
    rules=[
        Rule(
            "B-CP-01",
            "One cell lists several critical parts",
            "part_numbers",
            VALIDITY,
            HIGH,
            FIX,
            contains("[/,]"),
        ),
        Rule(
            "B-CP-02",
            "Critical part's number is malformed",
            "part_numbers",
            VALIDITY,
            MEDIUM,
            FIX,
            INVALID_PART_NUMBER & where("raw_part_numbers NOT LIKE '%/%'"),
        ),
        Rule(
            "B-CP-03",
            "Critical part is not described as in the catalogue",
            "description",
            CONSISTENCY,
            LOW,
            FIX,
            _find_description_mismatches,
        ),
        Rule(
            "B-CP-04",
            "One cell lists several machines",
            "machines",
            VALIDITY,
            LOW,
            FLAG,
            contains(","),
        ),
        Rule(
            "B-CP-05",
            "Scope is not a standard one",
            "scope",
            CONSISTENCY,
            MEDIUM,
            FIX,
            MISSING | non_standard_code(CRITICAL_SCOPES),
        ),
        Rule(
            "B-CP-06",
            "Part is on the critical list twice",
            "part_numbers",
            UNIQUENESS,
            MEDIUM,
            FIX,
            duplicate_sheet_entry(
                lambda: expr("if(number_key NOT LIKE '%/%', number_key, NULL)")
            ),
        ),
    ],
)

OVERRIDES = Source(
    code="S-FO",
    system=SHAREPOINT_SYSTEM,
    table_name="forecast_overrides",
    rows=sheets.override_entries,
    key=["source_cell"],
    rules=[
        Rule(
            "S-FO-01",
            "Override without a branch",
            "branch",
            COMPLETENESS,
            HIGH,
            QUARANTINE,
            MISSING,
        ),
        Rule(
            "S-FO-02",
            "Adjustment is unreadable or implausible",
            "adjustment",
            VALIDITY,
            HIGH,
            QUARANTINE,
            where("NOT is_plausible"),
        ),
        Rule(
            "S-FO-03",
            "Override was submitted before",
            "title",
            UNIQUENESS,
            HIGH,
            FIX,
            _find_duplicate_submissions,
        ),
        Rule(
            "S-FO-04",
            "Override's month has no year",
            "month",
            VALIDITY,
            HIGH,
            FIX,
            where("raw_month NOT RLIKE '[12][0-9]{3}'"),
        ),
    ],
)

SOURCES = (SAFETY_STOCK, POLICY, EXCEPTIONS, CRITICAL_PARTS, OVERRIDES)
