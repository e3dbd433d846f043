"""Dimension tables. Loads update and insert members but never delete them, so fact foreign keys stay valid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from sparehouse.clean import (
    branches,
    equipment,
    external,
    parts,
    planner_files,
    products,
    sales,
    suppliers,
)
from sparehouse.clean.planner_files import POLICY_KEY
from sparehouse.operators.dimensions import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    merge_scd2_history,
    upsert,
    with_unknown_member,
)
from sparehouse.operators.duplicates import first_per_group, drop_null_keys
from sparehouse.operators.frames import literal_frame, alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.plans.tables import SPARK, WAREHOUSE, Table, table
from sparehouse.sources.feeds import SERIES_FIELDS
from sparehouse.sources.warehouse import Warehouse
from sparehouse.vocabulary import UNKNOWN_ID, UNKNOWN_KEY, UNKNOWN_LABEL

# A change in any of these columns creates a new SCD Type 2 version. An address change alone does not.
TRACKED_SUPPLIER_COLUMNS = (
    "supplier_name",
    "supplier_tier",
    "supplier_type",
    "lead_time_days",
    "on_time_delivery_pct",
    "payment_terms",
    "is_active",
)

# Each posting type's category, and whether it adds stock (1), removes it (-1) or may do either (0).
POSTING_KINDS = {
    "Opening Balance": ("Opening", 1),
    "Goods Issue": ("Issue", -1),
    "Goods Issue - Backorder": ("Issue", -1),
    "Goods Receipt": ("Receipt", 1),
    "Transfer In": ("Transfer", 1),
    "Transfer Out": ("Transfer", -1),
    "Cycle Count Adjustment": ("Adjustment", 0),
    "Customer Return": ("Return", 1),
}
COST_OF_GOODS_CATEGORIES = ("Issue", "Return")
REPLENISHING_TYPES = ("Goods Receipt", "Transfer In")

UNKNOWN_POLICY = dict.fromkeys(POLICY_KEY, UNKNOWN_LABEL)
UNKNOWN_CUSTOMER = {"customer_id": UNKNOWN_ID, "customer_name": UNKNOWN_LABEL}


def _scd1_dimension(
    name: str,
    source: Table,
    surrogate_key: str,
    key: Mapping[str, str],
    **unknown_attrs: object,
) -> Table:
    """Define an SCD Type 1 dimension. `key` and `unknown_attrs` set the Unknown member's key and attributes."""
    stored_as = f"mart/{name}"

    def load(members: DataFrame, warehouse: Warehouse) -> DataFrame:
        existing = warehouse.read_if_present(stored_as)
        return upsert(
            existing, members, list(key), surrogate_key, {**key, **unknown_attrs}
        ).drop("last_action")

    return Table(load, (source, WAREHOUSE), stored_as=stored_as, key=[surrogate_key])


@table(products.products, products.categories, products.families, keep=True)
def product_members(
    models: DataFrame, categories: DataFrame, families: DataFrame
) -> DataFrame:
    """Join product models to their category and family, dropping models that are missing either."""
    categorized = models.join(
        categories.select("product_category_id", "product_category_name"),
        "product_category_id",
    )
    family_names = families.select(
        "product_family_id", "product_family_name", "business_segment"
    )
    return categorized.join(family_names, "product_family_id").drop(
        "source_product_ids"
    )


@table(parts.parts, product_members)
def classified_parts(catalogue: DataFrame, models: DataFrame) -> DataFrame:
    """Enrich each part with the product hierarchy of its primary model."""
    columns = (
        "product_name AS primary_model_name",
        "product_category_name",
        "product_family_name",
        "business_segment",
    )
    return lookup(
        catalogue,
        models.selectExpr("product_id", *columns),
        {"product_id": "primary_product_id"},
    )


@table(
    classified_parts,
    planner_files.inventory_policy,
    planner_files.critical_parts,
    keep=True,
)
def part_members(
    catalogue: DataFrame, policy: DataFrame, critical: DataFrame
) -> DataFrame:
    """Enrich classified parts with their service level target and critical-part attributes."""
    with_policy = lookup(
        catalogue, policy.select(*POLICY_KEY, "service_level_target"), POLICY_KEY
    )
    critical_attrs = critical.selectExpr(
        "part_id",
        "true AS is_critical_part",
        "priority AS critical_priority",
        "scope AS critical_scope",
    )
    return with_policy.join(critical_attrs, "part_id", "left").fillna(
        {**UNKNOWN_POLICY, "is_critical_part": False}
    )


@table(sales.sales_lines, keep=True)
def customer_members(lines: DataFrame) -> DataFrame:
    """Extract one row per customer from sales lines, using each customer's most frequent name."""
    return drop_null_keys(sales.get_canonical_customer_names(lines), ["customer_id"])


@table(external.economic_indicators, external.fuel_prices, keep=True)
def indicator_members(indicators: DataFrame, fuel: DataFrame) -> DataFrame:
    """Return one row per external series, covering economic indicators and regional diesel prices."""
    fuel_columns = alias_columns(
        series_name=concat(lit("Diesel price, "), "region"),
        category=lit("Fuel"),
        geography="region",
        frequency=lit("Weekly"),
        units=lit("USD per gallon"),
        is_fuel=lit(True),
    )
    economic = indicators.selectExpr("series_id", *SERIES_FIELDS, "false AS is_fuel")
    return first_per_group(
        economic.union(fuel.select("series_id", *fuel_columns)),
        ["series_id"],
        "is_fuel",
        "geography",
    )


branch_dimension = _scd1_dimension(
    "dim_branch",
    branches.branches,
    "branch_key",
    {"branch_id": UNKNOWN_ID},
    branch_name=UNKNOWN_LABEL,
)
product_dimension = _scd1_dimension(
    "dim_product",
    product_members,
    "product_key",
    {"product_id": UNKNOWN_ID},
    product_name=UNKNOWN_LABEL,
)
policy_dimension = _scd1_dimension(
    "dim_inventory_policy", planner_files.inventory_policy, "policy_key", UNKNOWN_POLICY
)
part_dimension = _scd1_dimension(
    "dim_part",
    part_members,
    "part_key",
    {"part_id": UNKNOWN_ID},
    part_number=UNKNOWN_ID,
    is_critical_part=False,
    **UNKNOWN_POLICY,
)
customer_dimension = _scd1_dimension(
    "dim_customer",
    customer_members,
    "customer_key",
    {"customer_id": UNKNOWN_ID},
    **UNKNOWN_CUSTOMER,
)
equipment_dimension = _scd1_dimension(
    "dim_equipment", equipment.equipment, "equipment_key", {"equipment_id": UNKNOWN_ID}
)
indicator_dimension = _scd1_dimension(
    "dim_indicator",
    indicator_members,
    "indicator_key",
    {"series_id": UNKNOWN_ID},
    series_name=UNKNOWN_LABEL,
)


@table(
    suppliers.supplier_loads,
    WAREHOUSE,
    keep=True,
    stored_as="mart/dim_supplier",
    key=["supplier_key"],
)
def supplier_dimension(loads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the SCD Type 2 supplier dimension: one row per supplier version, plus the Unknown member."""
    existing = warehouse.read_if_present(supplier_dimension.stored_as)
    incoming = loads.fillna({"supplier_tier": UNKNOWN_LABEL})
    versions = merge_scd2_history(
        existing, incoming, "supplier_id", TRACKED_SUPPLIER_COLUMNS, "supplier_key"
    )
    unknown_attrs = {"supplier_id": UNKNOWN_ID, "supplier_name": UNKNOWN_LABEL}
    unknown_validity = {
        "valid_from": BEGINNING_OF_TIME,
        "valid_to": END_OF_TIME,
        "is_current": True,
    }
    return with_unknown_member(
        versions, "supplier_key", unknown_attrs | unknown_validity
    )


@table(supplier_dimension)
def supplier_versions(dimension: DataFrame) -> DataFrame:
    """Return all supplier versions, excluding the Unknown member."""
    return dimension.where(col("supplier_key") != UNKNOWN_KEY).drop("load_day")


@table(SPARK, stored_as="mart/dim_transaction_type", key=["txn_type_key"])
def posting_type_dimension(spark: SparkSession) -> DataFrame:
    """Build the transaction type dimension: one row per stock posting type, plus the Unknown member."""
    txn_types = [
        *enumerate(POSTING_KINDS.items(), start=1),
        (UNKNOWN_KEY, (UNKNOWN_LABEL, (UNKNOWN_LABEL, 0))),
    ]
    rows = [
        (
            name,
            key,
            category,
            direction,
            category in COST_OF_GOODS_CATEGORIES,
            name in REPLENISHING_TYPES,
        )
        for key, (name, (category, direction)) in txn_types
    ]
    schema = (
        "txn_type string, txn_type_key bigint, txn_category string, "
        "direction int, is_cogs boolean, is_replenishment boolean"
    )
    return literal_frame(spark, rows, schema).coalesce(1)


def upsert_customers(extract: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert customers from a typed sales extract into the stored dimension and return it with `last_action`."""
    members = materialize(customer_members(extract), "customers")
    existing = warehouse.read_if_present(customer_dimension.stored_as)
    merged = upsert(
        existing, members, ["customer_id"], "customer_key", UNKNOWN_CUSTOMER
    )
    warehouse.replace(customer_dimension.stored_as, merged.drop("last_action"))
    return merged


def dim_part(spark: SparkSession, project: Project | str) -> DataFrame:
    """Load the part dimension, denormalized with product hierarchy, service level and criticality."""
    return (
        Run(spark, project)
        .publish(part_dimension)[0]
        .select(
            "part_id",
            "part_key",
            "part_number",
            "part_category",
            "criticality",
            "unit_cost_usd",
            "primary_supplier_id",
            "primary_model_name",
            "product_category_name",
            "product_family_name",
            "business_segment",
            "service_level_target",
            "is_critical_part",
            "critical_priority",
            "critical_scope",
        )
    )


def dim_supplier_history(spark: SparkSession, project: Project | str) -> DataFrame:
    """Load the supplier dimension and return its versions for point-in-time lookups of each order's terms."""
    return supplier_versions(Run(spark, project).publish(supplier_dimension)[0])
