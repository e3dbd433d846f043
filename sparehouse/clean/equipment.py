"""Clean and deduplicate equipment to one record per machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.products import product_survivors, products
from sparehouse.clean.quarantine import define_quarantine_table
from sparehouse.operators.duplicates import deduplicate_by_key, with_group_min
from sparehouse.operators.joins import lookup, resolve
from sparehouse.operators.repairs import get_accepted_rows, flag_rejected_rows
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, table
from sparehouse.sources import staging

FIRST_MODEL_YEAR = 1990


@table(staging.equipment, PROJECT)
def machine_rows(rows: DataFrame, project: Project) -> DataFrame:
    """Return the equipment rows, nulling model years before 1990 or more than one year after the report year."""
    year = col("model_year")
    is_valid_year = year.between(FIRST_MODEL_YEAR, project.report_date.year + 1)
    return rows.withColumn("model_year", when(is_valid_year, year.try_cast("int")))


@table(machine_rows, keep=True)
def screened_machines(rows: DataFrame) -> DataFrame:
    """Deduplicate machines by id and flag those that share a serial number with a lower id as rejected."""
    attribute_cols = (
        "product_id",
        "model_year",
        "service_meter_hours",
        "home_branch_id",
        "ownership",
    )
    projected = rows.select("row_no", "equipment_id", "serial_number", *attribute_cols)
    with_min_id = with_group_min(
        projected, col("serial_number"), "equipment_id", "first_holder"
    )
    records = deduplicate_by_key(with_min_id, ["equipment_id"])
    return flag_rejected_rows(
        records, col("equipment_id"), {"M-EQ-07": expr("first_holder < equipment_id")}
    )


@table(screened_machines, product_survivors, stored_as="clean/clean_equipment")
def known_machines(screened: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return accepted machines with a resolved product id. Sufficient for lookups by serial number."""
    return resolve(get_accepted_rows(screened), "product_id", product_ids).where(
        "product_id IS NOT NULL"
    )


@table(
    known_machines,
    products,
    branch_survivors,
    keep=True,
    stored_as="clean/clean_equipment",
    key=["equipment_id"],
)
def equipment(
    machines: DataFrame, models: DataFrame, branch_ids: DataFrame
) -> DataFrame:
    """Resolve each machine's home branch and add its model name and category from the product master."""
    with_branch = resolve(machines, "home_branch_id", branch_ids, "branch_id")
    return lookup(
        with_branch,
        models.select("product_id", "product_name", "product_category_id"),
        "product_id",
    ).selectExpr(
        "equipment_id",
        "serial_number",
        "product_id",
        "product_name AS equipment_model",
        "product_category_id",
        "model_year",
        "if(service_meter_hours >= 0, service_meter_hours, NULL) AS service_meter_hours",
        "home_branch_id",
        "ownership",
    )


equipment_quarantine = define_quarantine_table(equipment, screened_machines)


def clean_equipment(spark: SparkSession, project: Project | str) -> DataFrame:
    """Deduplicate machines by serial number, standardize their models and resolve their home branches."""
    return Run(spark, project).publish(equipment, equipment_quarantine)[0]
