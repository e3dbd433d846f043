"""Data quality rules for master data: branches, the product hierarchy, suppliers, equipment and parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sparehouse import vocabulary as words
from sparehouse.clean.equipment import machine_rows
from sparehouse.clean.suppliers import current_suppliers
from sparehouse.functions.names import (
    branch_name_key,
    model_name_key,
    part_number_key,
    compact_name_key,
)
from sparehouse.functions.numbers import read_int, read_number
from sparehouse.operators.duplicates import with_min_by_prefix
from sparehouse.operators.joins import found_in, not_found_in
from sparehouse.plans.tables import table
from sparehouse.quality.checks import (
    ALL_UPPER_CASE,
    HAS_LOWER_CASE,
    MISSING,
    INVALID_PART_NUMBER,
    INVALID_STATE_CODE,
    NOT_ISO_DATE,
    PADDED,
    PRESENT,
    RowCheck,
    SetCheck,
    contains,
    duplicate_entity,
    references_flagged_record,
    non_standard_code,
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

SYSTEM = "Master Data"

# Minimum length for a family name to be treated as an abbreviation of another.
MIN_ABBREVIATION_LENGTH = 5

INVALID_MODEL_NAME = RowCheck(lambda raw: ~raw.rlike(f"^{words.MODEL_PREFIX} [0-9A-Z]"))


@table(staging.families)
def duplicate_families(rows: DataFrame) -> DataFrame:
    """Return families whose name duplicates or abbreviates one with a lower id, with that id as `related_key`."""
    normalized = rows.withColumn(
        "spelling", compact_name_key("raw_product_family_name")
    )
    with_min_id = with_min_by_prefix(
        normalized,
        "spelling",
        "product_family_id",
        "related_key",
        MIN_ABBREVIATION_LENGTH,
    )
    return with_min_id.where("related_key < product_family_id")


@set_check(staging.families)
def _find_dangling_family_refs(rows: DataFrame, families: DataFrame) -> DataFrame:
    return not_found_in(
        rows.where("product_family_id IS NOT NULL"), families, "product_family_id"
    )


@set_check(staging.families)
def _find_mining_family_mismatches(rows: DataFrame, families: DataFrame) -> DataFrame:
    mining_categories = rows.where("raw_product_category_name ILIKE '%mining%'")
    return found_in(
        mining_categories,
        families.where("raw_product_family_name NOT ILIKE '%mining%'"),
        "product_family_id",
    )


@set_check()
def _find_merged_suppliers(rows: DataFrame) -> DataFrame:
    return rows.where("survivor_id != supplier_id").withColumnRenamed(
        "survivor_id", "related_key"
    )


@set_check(staging.parts, staging.purchases)
def _find_inactive_suppliers_in_use(
    rows: DataFrame, parts: DataFrame, orders: DataFrame
) -> DataFrame:
    referenced_suppliers = orders.select("supplier_id").union(
        parts.select("primary_supplier_id")
    )
    return found_in(rows.where("is_active = 'N'"), referenced_suppliers, "supplier_id")


BRANCHES = Source(
    code="M-BR",
    system=SYSTEM,
    table_name="branch_master",
    rows=staging.branches,
    key=["branch_id"],
    rules=[
        Rule(
            "M-BR-01",
            "Branch without a region",
            "region",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "M-BR-02",
            "Region is not a standard one",
            "region",
            VALIDITY,
            MEDIUM,
            FIX,
            non_standard_code(words.REGIONS),
        ),
        Rule(
            "M-BR-03",
            "State is not written as its code",
            "state",
            CONSISTENCY,
            LOW,
            FIX,
            INVALID_STATE_CODE,
        ),
        Rule(
            "M-BR-04",
            "Branch name is padded, shouted or suffixed",
            "branch_name",
            CONSISTENCY,
            LOW,
            FIX,
            PADDED
            | ALL_UPPER_CASE & where("length(branch_name) > 3")
            | where("branch_name ILIKE '% branch'"),
        ),
        Rule(
            "M-BR-05",
            "Branch is listed again under another id",
            "branch_name",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_entity("branch_id", lambda: branch_name_key("branch_name")),
        ),
        Rule(
            "M-BR-06",
            "Opening date is not in ISO form",
            "open_date",
            VALIDITY,
            LOW,
            FIX,
            NOT_ISO_DATE,
        ),
        Rule(
            "M-BR-07",
            "Closed branch is still listed",
            "is_active",
            VALIDITY,
            LOW,
            FLAG,
            where("is_active = 'N'"),
        ),
    ],
)

FAMILIES = Source(
    code="M-PF",
    system=SYSTEM,
    table_name="product_hierarchy",
    rows=staging.families,
    key=["product_family_id"],
    rules=[
        Rule(
            "M-PF-01",
            "Family is listed again or abbreviated",
            "product_family_name",
            UNIQUENESS,
            HIGH,
            FIX,
            SetCheck(duplicate_families),
        ),
        Rule(
            "M-PF-02",
            "Family without an id",
            "product_family_id",
            COMPLETENESS,
            HIGH,
            QUARANTINE,
            where("product_family_id IS NULL"),
        ),
        Rule(
            "M-PF-03",
            "Family without a segment",
            "business_segment",
            COMPLETENESS,
            MEDIUM,
            FIX,
            MISSING,
        ),
        Rule(
            "M-PF-04",
            "Segment is not a standard one",
            "business_segment",
            CONSISTENCY,
            LOW,
            FIX,
            non_standard_code(words.SEGMENTS),
        ),
        Rule(
            "M-PF-05",
            "Mining family outside the Resources segment",
            "business_segment",
            VALIDITY,
            HIGH,
            FIX,
            PRESENT
            & where(
                "raw_product_family_name ILIKE '%mining%' AND NOT business_segment <=> 'Resources'"
            ),
        ),
        Rule(
            "M-PF-06",
            "Family is not plainly marked active",
            "is_active",
            VALIDITY,
            LOW,
            FLAG,
            MISSING | where("rtrim(raw_is_active) != 'Y'"),
        ),
        Rule(
            "M-PF-07",
            "Family without a planner",
            "planning_owner",
            COMPLETENESS,
            MEDIUM,
            FLAG,
            MISSING,
        ),
    ],
)

CATEGORIES = Source(
    code="M-PC",
    system=SYSTEM,
    table_name="product_hierarchy",
    rows=staging.categories,
    key=["product_category_id"],
    rules=[
        Rule(
            "M-PC-01",
            "Category without a family",
            "product_family_id",
            COMPLETENESS,
            HIGH,
            FIX,
            where("product_family_id IS NULL"),
        ),
        Rule(
            "M-PC-02",
            "Category's family does not exist",
            "product_family_id",
            INTEGRITY,
            HIGH,
            FIX,
            _find_dangling_family_refs,
        ),
        Rule(
            "M-PC-03",
            "Category's family is a duplicate",
            "product_family_id",
            INTEGRITY,
            MEDIUM,
            FIX,
            references_flagged_record("product_family_id", duplicate_families),
        ),
        Rule(
            "M-PC-04",
            "Mining category outside the mining families",
            "product_family_id",
            VALIDITY,
            HIGH,
            FIX,
            _find_mining_family_mismatches,
        ),
        Rule(
            "M-PC-05",
            "Category name is untidy or an acronym",
            "product_category_name",
            CONSISTENCY,
            LOW,
            FIX,
            PADDED
            | contains("[(]")
            | ALL_UPPER_CASE & where("length(raw_product_category_name) <= 4"),
        ),
    ],
)

PRODUCTS = Source(
    code="M-PR",
    system=SYSTEM,
    table_name="product_hierarchy",
    rows=staging.products,
    key=["product_id"],
    rules=[
        Rule(
            "M-PR-01",
            "Model name is not in the house style",
            "product_name",
            CONSISTENCY,
            MEDIUM,
            FIX,
            PADDED | INVALID_MODEL_NAME,
        ),
        Rule(
            "M-PR-02",
            "Model without a criticality",
            "criticality",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "M-PR-03",
            "Model's criticality is not a standard one",
            "criticality",
            VALIDITY,
            MEDIUM,
            FIX,
            non_standard_code(words.CRITICALITIES),
        ),
        Rule(
            "M-PR-04",
            "Model's category does not exist",
            "product_category_id",
            INTEGRITY,
            HIGH,
            FIX,
            unknown("product_category_id", staging.categories),
        ),
        Rule(
            "M-PR-05",
            "Model is listed again under another id",
            "product_name",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_entity("product_id", lambda: model_name_key("product_name")),
        ),
    ],
)

SUPPLIERS = Source(
    code="M-SU",
    system=SYSTEM,
    table_name="supplier_master",
    rows=current_suppliers,
    key=["supplier_id"],
    rules=[
        Rule(
            "M-SU-01",
            "Supplier is listed again under another id",
            "supplier_name",
            UNIQUENESS,
            HIGH,
            FIX,
            _find_merged_suppliers,
        ),
        Rule(
            "M-SU-02",
            "Supplier without a lead time",
            "lead_time_days",
            COMPLETENESS,
            HIGH,
            FIX,
            MISSING,
        ),
        Rule(
            "M-SU-03",
            "Lead time is not a whole number",
            "lead_time_days",
            VALIDITY,
            MEDIUM,
            FIX,
            unparseable(read_int),
        ),
        Rule(
            "M-SU-04",
            "Lead time is not positive",
            "lead_time_days",
            VALIDITY,
            HIGH,
            FIX,
            RowCheck(lambda raw: read_int(raw) <= 0),
        ),
        Rule(
            "M-SU-05",
            "Claimed punctuality is not a percentage",
            "on_time_delivery_pct",
            VALIDITY,
            MEDIUM,
            FIX,
            unparseable(read_number)
            | where("on_time_delivery_pct NOT BETWEEN 0 AND 100"),
        ),
        Rule(
            "M-SU-06",
            "Tier is not a standard one",
            "supplier_tier",
            CONSISTENCY,
            LOW,
            FIX,
            MISSING | non_standard_code(words.SUPPLIER_TIERS),
        ),
        Rule(
            "M-SU-07",
            "State is not written as its code",
            "state",
            CONSISTENCY,
            LOW,
            FIX,
            INVALID_STATE_CODE,
        ),
        Rule(
            "M-SU-08",
            "Parts or orders still use an inactive supplier",
            "is_active",
            INTEGRITY,
            HIGH,
            FLAG,
            _find_inactive_suppliers_in_use,
        ),
    ],
)

EQUIPMENT = Source(
    code="M-EQ",
    system=SYSTEM,
    table_name="equipment_master",
    rows=machine_rows,
    key=["equipment_id"],
    rules=[
        Rule(
            "M-EQ-01",
            "Home branch is not a branch id",
            "home_branch_id",
            INTEGRITY,
            HIGH,
            FIX,
            unknown_case_sensitive("home_branch_id", staging.branches, "branch_id"),
        ),
        Rule(
            "M-EQ-02",
            "Machine without a serial number",
            "serial_number",
            COMPLETENESS,
            HIGH,
            FLAG,
            MISSING,
        ),
        Rule(
            "M-EQ-03",
            "Serial number is padded or not in capitals",
            "serial_number",
            CONSISTENCY,
            LOW,
            FIX,
            PADDED | HAS_LOWER_CASE,
        ),
        Rule(
            "M-EQ-04",
            "Hour meter reads below zero",
            "service_meter_hours",
            VALIDITY,
            MEDIUM,
            FIX,
            where("service_meter_hours < 0"),
        ),
        Rule(
            "M-EQ-05",
            "Model year is missing or cannot be right",
            "model_year",
            VALIDITY,
            MEDIUM,
            FIX,
            where("model_year IS NULL"),
        ),
        Rule(
            "M-EQ-06",
            "Machine's model is not in the house style",
            "equipment_model",
            CONSISTENCY,
            MEDIUM,
            FIX,
            INVALID_MODEL_NAME,
        ),
        Rule(
            "M-EQ-07",
            "Two machines share a serial number",
            "serial_number",
            UNIQUENESS,
            HIGH,
            QUARANTINE,
            duplicate_entity("equipment_id", lambda: col("serial_number")),
        ),
    ],
)

PARTS = Source(
    code="M-PT",
    system=SYSTEM,
    table_name="part_master",
    rows=staging.parts,
    key=["part_id"],
    rules=[
        Rule(
            "M-PT-01",
            "Part number is malformed",
            "part_number",
            VALIDITY,
            MEDIUM,
            FIX,
            MISSING | INVALID_PART_NUMBER,
        ),
        Rule(
            "M-PT-02",
            "Description is abbreviated or untidy",
            "part_description",
            CONSISTENCY,
            LOW,
            FIX,
            HAS_LOWER_CASE | contains("|".join(["  ", *words.PART_ABBREVIATIONS])),
        ),
        Rule(
            "M-PT-03",
            "Part without a category",
            "part_category",
            COMPLETENESS,
            HIGH,
            FLAG,
            MISSING,
        ),
        Rule(
            "M-PT-04",
            "Part without a criticality",
            "criticality",
            COMPLETENESS,
            HIGH,
            FLAG,
            MISSING,
        ),
        Rule(
            "M-PT-05",
            "Part without a positive cost",
            "unit_cost_usd",
            VALIDITY,
            HIGH,
            FLAG,
            MISSING | where("unit_cost_usd <= 0"),
        ),
        Rule(
            "M-PT-06",
            "Cost is not a plain number",
            "unit_cost_usd",
            VALIDITY,
            MEDIUM,
            FIX,
            unparseable(read_number),
        ),
        Rule(
            "M-PT-07",
            "Part's supplier does not exist",
            "primary_supplier_id",
            INTEGRITY,
            HIGH,
            FLAG,
            unknown("primary_supplier_id", staging.suppliers, "supplier_id"),
        ),
        Rule(
            "M-PT-08",
            "Unit is not a standard one",
            "unit_of_measure",
            CONSISTENCY,
            LOW,
            FIX,
            MISSING | non_standard_code(words.STOCK_UNITS),
        ),
        Rule(
            "M-PT-09",
            "Creation date is not in ISO form",
            "created_date",
            VALIDITY,
            LOW,
            FIX,
            NOT_ISO_DATE,
        ),
        Rule(
            "M-PT-10",
            "Part number is listed again under another id",
            "part_number",
            UNIQUENESS,
            HIGH,
            FIX,
            duplicate_entity("part_id", lambda: part_number_key("part_number")),
        ),
        Rule(
            "M-PT-11",
            "Part is superseded yet active",
            "part_description",
            VALIDITY,
            MEDIUM,
            FLAG,
            where("part_description ILIKE '%superseded%' AND is_active = 'Y'"),
        ),
    ],
)

SOURCES = (BRANCHES, FAMILIES, CATEGORIES, PRODUCTS, SUPPLIERS, EQUIPMENT, PARTS)
