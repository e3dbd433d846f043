"""Clean the part master and resolve duplicate and superseded part numbers to the current part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    upper,
    when,
    year,
)

from sparehouse.clean.products import product_survivors
from sparehouse.clean.suppliers import supplier_survivors
from sparehouse.functions.names import (
    PART_NUMBER,
    canonical_part_number,
    part_number_key,
    standard_part_description,
)
from sparehouse.functions.numbers import PRICE_TYPE
from sparehouse.functions.text import folded, is_yes, matches, or_else
from sparehouse.operators.duplicates import (
    deduplicate_by_key,
    most_frequent,
    with_group_min,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup, resolve
from sparehouse.operators.links import resolve_link_chains
from sparehouse.operators.repairs import correct_column
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, table
from sparehouse.sources import staging


@table(staging.parts, keep=True)
def linked_parts(rows: DataFrame) -> DataFrame:
    """Standardize each part record and add its `links_to` id, which may be a self-reference.

    A superseded part links to its successor, which has the same description and a part number that differs
    in at most the last character. Any other part links to the lowest id with the same part number.
    """
    standardized_cols = alias_columns(
        part_number=coalesce(
            canonical_part_number("part_number"), folded("part_number")
        ),
        number_key=part_number_key("part_number"),
        part_description=standard_part_description("part_description"),
        is_superseded=or_else(upper("part_description").contains("SUPERSEDED"), False),
        reman_available=is_yes("reman_available"),
        is_active=is_yes("is_active"),
    )
    passthrough_cols = (
        "part_category",
        "criticality",
        "unit_cost_usd",
        "unit_of_measure",
        "created_date",
    )
    projected = rows.select(
        "row_no",
        "part_id",
        "primary_supplier_id",
        "primary_product_id",
        *passthrough_cols,
        *standardized_cols,
    )
    records = deduplicate_by_key(projected, ["part_id"]).withColumn(
        "stem", expr("left(part_number, length(part_number) - 1)")
    )
    current_id = when(~col("is_superseded"), col("part_id"))
    successors = records.groupBy("part_description", "stem").agg(
        F.min(current_id).alias("successor"),
        bool_or("is_superseded").alias("is_needed"),
    )
    with_original_id = with_group_min(records, col("number_key"), "part_id", "original")
    linked = lookup(
        with_original_id, successors.where("is_needed"), ["part_description", "stem"]
    )
    links_to = coalesce(when(col("is_superseded"), col("successor")), "original")
    return linked.select(*projected.columns, links_to.alias("links_to"))


@table(linked_parts, stored_as="clean/part_crosswalk", key=["source_part_id"])
def part_survivors(linked: DataFrame) -> DataFrame:
    """Map each part id to its surviving id by resolving links transitively."""
    links = linked.selectExpr(
        "part_id AS source_part_id",
        "links_to AS part_id",
        "part_number",
        "part_description",
        "is_superseded",
    )
    resolved = resolve_link_chains(
        links.where("part_id != source_part_id"), "source_part_id", "part_id"
    )
    return links.where("part_id = source_part_id").union(resolved)


def build_part_number_lookup(
    crosswalk: DataFrame, id_col: str = "part_id"
) -> DataFrame:
    """Map each surviving part's well-formed `part_number` to its id, aliased as `id_col`."""
    valid_parts = crosswalk.where(
        expr("part_id = source_part_id") & matches(col("part_number"), PART_NUMBER)
    )
    return valid_parts.select("part_number", col("part_id").alias(id_col))


def resolve_part_or_number(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Resolve `part_id`, falling back to `part_number` for unknown ids, then drop `part_number`."""
    resolved_by_id = resolve(rows, "part_id", crosswalk)
    # Normalization is expensive, so resolved rows keep their raw number as the join key, which also avoids skew.
    join_key = when(isnull("part_id"), canonical_part_number("part_number")).otherwise(
        col("part_number")
    )
    joined = lookup(
        resolved_by_id,
        build_part_number_lookup(crosswalk, "numbered_part"),
        {"part_number": join_key},
    )
    return joined.withColumn("part_id", coalesce("part_id", "numbered_part")).drop(
        "part_number", "numbered_part"
    )


def resolve_parts_in_place(
    rows: DataFrame, source: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Apply `resolve_part_or_number` to a large, wide DataFrame derived from the materialized table `source`."""
    key_cols = ["part_id", "part_number"]
    id_mapping = crosswalk.select("source_part_id", *key_cols)
    return correct_column(
        rows, source, "part_id", key_cols, id_mapping, resolve_part_or_number
    ).drop("part_number")


@table(
    linked_parts,
    part_survivors,
    staging.purchases,
    supplier_survivors,
    product_survivors,
    PROJECT,
    keep=True,
    stored_as="clean/clean_parts",
    key=["part_id"],
)
def parts(
    records: DataFrame,
    part_ids: DataFrame,
    orders: DataFrame,
    supplier_ids: DataFrame,
    product_ids: DataFrame,
    project: Project,
) -> DataFrame:
    """Return one record per surviving part, with missing values imputed.

    Category and criticality default to the mode among parts with the same description. Cost defaults to
    the latest purchase cost in the report year, and supplier to the one with the most orders for the part.
    """
    unpivoted = records.unpivot(
        "part_description", ["part_category", "criticality"], "attribute", "value"
    )
    modes = most_frequent(
        unpivoted, ["part_description", "attribute"], "value", "value"
    )
    defaults = modes.groupBy("part_description").agg(
        expr("max(if(attribute = 'part_category', value, NULL)) AS usual_category"),
        expr("max(if(attribute = 'criticality', value, NULL)) AS usual_criticality"),
    )
    survivors = records.join(
        part_ids.where("part_id = source_part_id"), "part_id", "left_semi"
    )
    survivors = survivors.join(
        _summarize_purchase_history(orders, part_ids, supplier_ids, project),
        "part_id",
        "left",
    )
    survivors = resolve(survivors, "primary_supplier_id", supplier_ids, "supplier_id")
    survivors = resolve(survivors, "primary_product_id", product_ids, "product_id")
    return lookup(survivors, defaults, "part_description").selectExpr(
        "part_id",
        "part_number",
        "part_description",
        "coalesce(part_category, usual_category) AS part_category",
        "coalesce(criticality, usual_criticality) AS criticality",
        f"CAST(coalesce(abs(nullif(unit_cost_usd, 0)), last_cost) AS {PRICE_TYPE}) AS unit_cost_usd",
        "unit_of_measure",
        "coalesce(primary_supplier_id, usual_supplier) AS primary_supplier_id",
        "primary_product_id",
        "reman_available",
        "created_date",
        "is_active",
    )


def _summarize_purchase_history(
    orders: DataFrame, part_ids: DataFrame, supplier_ids: DataFrame, project: Project
) -> DataFrame:
    """Return each part's latest purchase cost in the report year and its most frequent supplier."""
    lines = orders.select(
        "row_no", "part_id", "supplier_id", "po_date", "unit_cost_usd"
    )
    lines = resolve(resolve(lines, "part_id", part_ids), "supplier_id", supplier_ids)
    has_report_year_cost = (year("po_date") == project.report_date.year) & (
        col("unit_cost_usd") > 0
    )
    purchase = when(
        has_report_year_cost, struct("po_date", -col("row_no"), "unit_cost_usd")
    )
    by_supplier = lines.groupBy("part_id", "supplier_id").agg(
        *alias_columns(orders=count("*"), latest=F.max(purchase))
    )
    sort_key = when(isnotnull("supplier_id"), struct(-col("orders"), "supplier_id"))
    agg_exprs = alias_columns(
        last_cost=F.max("latest")["unit_cost_usd"],
        usual_supplier=min_by("supplier_id", sort_key),
    )
    return by_supplier.groupBy("part_id").agg(*agg_exprs)


def part_crosswalk(spark: SparkSession, project: Project | str) -> DataFrame:
    """Map every part id to its surviving part, following any chain of duplicates and supersessions."""
    return Run(spark, project).publish(part_survivors)[0]


def clean_parts(spark: SparkSession, project: Project | str) -> DataFrame:
    """Build each part's golden record from its source row, similar parts and purchase history."""
    return Run(spark, project).publish(parts)[0]
