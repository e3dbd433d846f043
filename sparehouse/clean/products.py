"""Clean the product hierarchy: families, categories and products (machine models)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, min_by, struct, upper, when

from sparehouse.clean.quarantine import define_quarantine_table
from sparehouse.functions.names import (
    model_name_key,
    compact_name_key,
    standard_model_name,
)
from sparehouse.functions.text import is_standard, is_yes, record_key
from sparehouse.operators.duplicates import (
    deduplicate_by_key,
    concat_sorted_ids,
    most_frequent,
    with_group_min,
)
from sparehouse.operators.frames import literal_frame, alias_columns
from sparehouse.operators.joins import lookup, resolve
from sparehouse.operators.repairs import get_accepted_rows, any_null, flag_rejected_rows
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.sources import staging
from sparehouse.vocabulary import APPROVED_FAMILIES, CRITICALITIES

APPROVED_COLUMNS = ("product_family_name", "product_family_code", "business_segment")


def _build_crosswalk(
    records: DataFrame, id_column: str, match_key: Column
) -> DataFrame:
    with_survivor = with_group_min(records, match_key, id_column, "survivor")
    return with_survivor.selectExpr(
        f"{id_column} AS source_{id_column}", f"survivor AS {id_column}"
    )


@table(staging.families, keep=True)
def screened_families(rows: DataFrame) -> DataFrame:
    """Match family records to the approved list by normalized name, flagging those with no id or no match."""
    approved = literal_frame(
        rows.sparkSession,
        APPROVED_FAMILIES,
        " string, ".join(APPROVED_COLUMNS) + " string",
    )
    join_key = compact_name_key("product_family_name").alias("spelling")
    selected = rows.select(
        "row_no", "product_family_id", "planning_owner", "is_active", join_key
    )
    records = deduplicate_by_key(selected, ["product_family_id"]).union(
        selected.where(any_null("product_family_id"))
    )
    rejection_rules = {
        "M-PF-02": any_null("product_family_id"),
        "CLEAN-01": any_null("product_family_code"),
    }
    return flag_rejected_rows(
        lookup(records, approved.select("*", join_key), "spelling"),
        record_key("product_family_id"),
        rejection_rules,
    )


@table(
    screened_families,
    stored_as="clean/clean_product_families",
    key=["product_family_id"],
)
def families(screened: DataFrame) -> DataFrame:
    """Return one record per approved family in use, with the data steward's name, code and segment."""
    aggregations = alias_columns(
        survivor=F.min("product_family_id"),
        planning_owner=F.max("planning_owner"),
        is_active=bool_or(is_yes("is_active")),
        source_family_ids=concat_sorted_ids("product_family_id"),
    )
    merged = get_accepted_rows(screened).groupBy(*APPROVED_COLUMNS).agg(*aggregations)
    return merged.selectExpr("survivor AS product_family_id", "* EXCEPT (survivor)")


family_quarantine = define_quarantine_table(families, screened_families)


@table(
    screened_families,
    stored_as="clean/family_crosswalk",
    key=["source_product_family_id"],
)
def family_survivors(screened: DataFrame) -> DataFrame:
    """Map each source id of an approved family to its survivor id."""
    return _build_crosswalk(
        get_accepted_rows(screened), "product_family_id", col("product_family_code")
    )


@table(staging.categories, keep=True)
def category_records(rows: DataFrame) -> DataFrame:
    """Deduplicate categories by id and add `survivor`, the lowest id with the same name."""
    selected = rows.select(
        "row_no", "product_category_id", "product_category_name", "product_family_id"
    )
    records = deduplicate_by_key(selected, ["product_category_id"])
    return with_group_min(
        records, upper("product_category_name"), "product_category_id", "survivor"
    )


@table(
    category_records,
    stored_as="clean/category_crosswalk",
    key=["source_product_category_id"],
)
def category_survivors(records: DataFrame) -> DataFrame:
    """Map each category id to its survivor id."""
    return records.selectExpr(
        "product_category_id AS source_product_category_id",
        "survivor AS product_category_id",
    )


@table(staging.products, keep=True)
def product_records(rows: DataFrame) -> DataFrame:
    """Deduplicate products by id and add `survivor`, the lowest id with the same model name."""
    standard_criticality = when(
        is_standard("raw_criticality", CRITICALITIES), col("criticality")
    )
    columns = (
        "product_id",
        "product_name",
        "product_category_id",
        "product_family_id",
        "criticality",
    )
    selected = rows.select(
        "row_no",
        *columns,
        "lifecycle_status",
        standard_criticality.alias("standard_criticality"),
    )
    return with_group_min(
        deduplicate_by_key(selected, ["product_id"]),
        model_name_key("product_name"),
        "product_id",
        "survivor",
    )


@table(product_records, stored_as="clean/product_crosswalk", key=["source_product_id"])
def product_survivors(records: DataFrame) -> DataFrame:
    """Map each product id to its survivor id."""
    return records.selectExpr(
        "product_id AS source_product_id", "survivor AS product_id"
    )


@table(
    category_records,
    product_records,
    family_survivors,
    keep=True,
    stored_as="clean/clean_product_categories",
    key=["product_category_id"],
)
def categories(
    records: DataFrame, models: DataFrame, family_ids: DataFrame
) -> DataFrame:
    """Merge categories by name. Prefer their models' most frequent family, as the category's own is often wrong."""
    models_with_category = resolve(
        models, "product_category_id", category_survivors(records)
    )
    resolved_models = resolve(models_with_category, "product_family_id", family_ids)
    most_frequent_family = most_frequent(
        resolved_models, ["product_category_id"], "product_family_id", "models_family"
    )
    aggregations = alias_columns(
        product_category_name=min_by("product_category_name", "product_category_id"),
        product_family_id=min_by("product_family_id", "product_category_id"),
        source_category_ids=concat_sorted_ids("product_category_id"),
    )
    merged = resolve(
        records.groupBy("survivor").agg(*aggregations), "product_family_id", family_ids
    )
    return lookup(
        merged, most_frequent_family, {"product_category_id": "survivor"}
    ).selectExpr(
        "survivor AS product_category_id",
        "product_category_name",
        "coalesce(models_family, product_family_id) AS product_family_id",
        "source_category_ids",
    )


@table(product_records, staging.equipment, category_survivors, keep=True)
def placed_products(
    records: DataFrame, machines: DataFrame, category_ids: DataFrame
) -> DataFrame:
    """Resolve each product's category to its survivor id, falling back to its machines' most frequent category."""
    machine_categories = resolve(
        machines.select("product_id", "product_category_id"),
        "product_category_id",
        category_ids,
    )
    most_frequent_category = most_frequent(
        machine_categories, ["product_id"], "product_category_id", "machines_category"
    )
    joined = lookup(
        resolve(records, "product_category_id", category_ids),
        most_frequent_category,
        "product_id",
    )
    return joined.withColumn(
        "product_category_id", coalesce("product_category_id", "machines_category")
    )


@table(
    placed_products,
    categories,
    keep=True,
    stored_as="clean/clean_products",
    key=["product_id"],
)
def products(placed: DataFrame, clean_categories: DataFrame) -> DataFrame:
    """Return one record per model, replacing a non-standard criticality with the category's most frequent one."""
    most_frequent_criticality = most_frequent(
        placed, ["product_category_id"], "standard_criticality", "usual_criticality"
    )
    category_lookup = clean_categories.select(
        "product_category_id", "product_family_id"
    ).join(most_frequent_criticality, "product_category_id", "left")
    attributes = struct(
        "product_name",
        "product_category_id",
        "criticality",
        "standard_criticality",
        "lifecycle_status",
    )
    merged = placed.groupBy("survivor").agg(
        *alias_columns(
            own=min_by(attributes, "product_id"), ids=concat_sorted_ids("product_id")
        )
    )
    return lookup(
        merged, category_lookup, {"product_category_id": "own.product_category_id"}
    ).select(
        *alias_columns(
            product_id="survivor",
            product_name=standard_model_name("own.product_name"),
            product_category_id="own.product_category_id",
            product_family_id="product_family_id",
            criticality=coalesce(
                "own.standard_criticality", "usual_criticality", "own.criticality"
            ),
            lifecycle_status="own.lifecycle_status",
            source_product_ids="ids",
        )
    )


def clean_product_families(spark: SparkSession, project: Project | str) -> DataFrame:
    """Merge product families against the approved list and quarantine unmatched records."""
    return Run(spark, project).publish(families, family_survivors, family_quarantine)[0]


def clean_product_categories(spark: SparkSession, project: Project | str) -> DataFrame:
    """Merge product categories by name and assign each to its models' most frequent family."""
    return Run(spark, project).publish(categories, category_survivors)[0]


def clean_products(spark: SparkSession, project: Project | str) -> DataFrame:
    """Merge duplicate machine models and repair their names, categories and criticality."""
    return Run(spark, project).publish(products, product_survivors)[0]
