"""The raw layer: unmodified extracts with all source columns as strings.

Tables are read from the warehouse if the raw layer is persisted and loaded, otherwise from the project's raw folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparehouse.operators.frames import conform_to_schema
from sparehouse.plans.project import Project
from sparehouse.plans.tables import PROJECT, SPARK, Table
from sparehouse.sources import layouts
from sparehouse.sources.load_log import get_raw_table_name
from sparehouse.sources.warehouse import Warehouse

METADATA_COLUMN_RENAMES = {"_row_number": "row_no", "_loaded_at": "loaded_at"}


def _read_landed_table(
    spark: SparkSession, project: Project, dataset: str, schema: str
) -> DataFrame | None:
    if "raw" not in project.stored_layers:
        return None
    landed_df = Warehouse(spark, project.warehouse_dir).read_if_present(
        get_raw_table_name(dataset)
    )
    return (
        None
        if landed_df is None
        else conform_to_schema(
            landed_df.withColumnsRenamed(METADATA_COLUMN_RENAMES), schema
        )
    )


def _define_extract_table(name: str, schema: str) -> Table:
    def read_extract(spark: SparkSession, project: Project) -> DataFrame:
        landed_df = _read_landed_table(spark, project, name, schema)
        return (
            spark.read.schema(schema).parquet(f"{project.raw_dir}/{name}.parquet")
            if landed_df is None
            else landed_df
        )

    return Table(read_extract, (SPARK, PROJECT))


EXTRACTS = {
    layout: _define_extract_table(layout.name, layout.schema)
    for layout in layouts.MASTERS + layouts.DOCUMENTS
}

planner_sheets = _define_extract_table("planner_sheets", layouts.SHEETS_SCHEMA)
landed_files = _define_extract_table("landed_files", layouts.LANDED_FILES_SCHEMA)


def get_grid_dataset_name(workbook: str) -> str:
    """Return the dataset name for a workbook's cell grid."""
    return f"{workbook}_grid"


def define_grid_table(workbook: str) -> Table:
    """Define a table containing the sheet rows of one workbook."""

    def read_grid(spark: SparkSession, project: Project) -> DataFrame:
        landed_df = _read_landed_table(
            spark, project, get_grid_dataset_name(workbook), layouts.SHEETS_SCHEMA
        )
        return (
            planner_sheets(spark, project).where(col("workbook") == workbook)
            if landed_df is None
            else landed_df
        )

    return Table(read_grid, (SPARK, PROJECT))
