"""Load spreadsheets into raw tables, either as cell grids or with column names from the header row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, posexplode, struct

from sparehouse.functions.csv_text import column_names
from sparehouse.functions.text import or_else, present
from sparehouse.operators.duplicates import first_per_group
from sparehouse.operators.frames import literal_frame
from sparehouse.operators.joins import matched
from sparehouse.operators.ordered import forward_fill
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.plans.threads import map_concurrently
from sparehouse.sources import raw
from sparehouse.sources.layouts import CELL_COLUMNS
from sparehouse.sources.load_log import LoadRun
from sparehouse.sources.warehouse import Warehouse

MAX_COLUMNS = 10_000
SHEET_ROW_KEY = ("workbook", "sheet_name", "excel_row")


def _land_datasets(
    warehouse: Warehouse, datasets: Mapping[str, tuple[DataFrame, int]]
) -> None:
    """Write each dataset to its raw table and log the load. `datasets` maps names to (DataFrame, rows read)."""
    load_run = LoadRun(warehouse)
    row_counts = [
        ("workbook", dataset, rows_read) for dataset, (_, rows_read) in datasets.items()
    ]
    log_df = literal_frame(
        warehouse.spark,
        row_counts,
        "source_group string, dataset string, rows_read bigint",
    ).coalesce(1)
    load_run.log(log_df.selectExpr("*", "'running' AS status"))
    map_concurrently(
        warehouse.spark,
        lambda dataset: load_run.land(dataset, *datasets[dataset]),
        datasets,
    )
    load_run.log(log_df.selectExpr("*", "'ok' AS status", "rows_read AS rows_loaded"))


def land_grids(cells_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Pivot decoded cells into sheet rows, write one raw table per workbook and return all rows.

    The input may be unordered and must have `workbook`, `sheet_name`, `excel_row`, `column_number`, `value` and
    `fill_color`. Empty rows are dropped. Each row keeps the fill colour of its first cell, because
    planners use colour coding.
    """
    cell_aggs = [
        expr(
            f"max(if(column_number = {column_number} AND value != '', value, NULL)) AS {cell}"
        )
        for column_number, cell in enumerate(CELL_COLUMNS, start=1)
    ]
    fill_color_agg = expr(
        "max(if(column_number = 1, fill_color, NULL)) AS row_fill_color"
    )
    pivoted_df = (
        cells_df.where("value != '' OR column_number = 1")
        .groupBy(*SHEET_ROW_KEY)
        .agg(fill_color_agg, *cell_aggs)
    )
    non_empty_df = materialize(
        pivoted_df.where(coalesce(*CELL_COLUMNS).isNotNull()), "sheet-rows"
    )
    numbered_df = forward_fill(
        non_empty_df, ["workbook"], struct("sheet_name", "excel_row"), "record_number"
    )
    grid_df = materialize(
        numbered_df.select(
            *SHEET_ROW_KEY, "record_number", "row_fill_color", *CELL_COLUMNS
        ),
        "grid",
    )

    raw_df = grid_df.withColumnsRenamed(
        {"workbook": "_source_file", "record_number": "_row_number"}
    )
    row_counts = non_empty_df.groupBy("workbook").count().collect()
    source = col("_source_file")
    _land_datasets(
        warehouse,
        {
            raw.get_grid_dataset_name(name): (raw_df.where(source == name), count)
            for name, count in row_counts
        },
    )
    return grid_df


def promote_list_headers(
    spark: SparkSession, project: Project | str, workbook: str = "forecast_overrides"
) -> DataFrame:
    """Load a tabular workbook using each sheet's first row as its header, and return one row per cell.

    All sheets are written to one raw table with the union of their columns. The sheet name is the source file.
    """
    run = Run(spark, project)
    grid_df = run.get(raw.define_grid_table(workbook))
    raw_headers = array(
        *[
            or_else(present(cell), f"column_{number}")
            for number, cell in enumerate(CELL_COLUMNS, start=1)
        ]
    )
    header_rows_df = grid_df.where("excel_row = 1").select(
        "sheet_name", "row_no", column_names(raw_headers).alias("names")
    )
    headers_df = first_per_group(header_rows_df, ["sheet_name"], "row_no").drop(
        "row_no"
    )

    cell_values = [present(cell) for cell in CELL_COLUMNS]
    data_df = grid_df.where((col("excel_row") > 1) & coalesce(*cell_values).isNotNull())
    values_df = data_df.select(
        "sheet_name", "excel_row", "row_no", array(*cell_values).alias("values")
    )
    numbered_df = forward_fill(
        values_df, ["sheet_name"], struct("excel_row", "row_no"), "record_number"
    )
    records_df = materialize(
        matched(numbered_df, headers_df, "sheet_name"), "list-records"
    )

    positions = dict(
        headers_df.select(posexplode("names"))
        .groupBy("col")
        .min("pos")
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(positions) > MAX_COLUMNS:
        raise ValueError(
            f"{workbook} has over {MAX_COLUMNS} different headers, so its sheets are not one list"
        )
    ordered_names = sorted(positions, key=lambda name: (positions[name], name))
    select_exprs = [
        f"get(values, int(array_position(names, '{name}')) - 1) AS `{name}`"
        for name in ordered_names
    ]
    raw_df = records_df.selectExpr(
        *select_exprs, "sheet_name AS _source_file", "record_number AS _row_number"
    )
    _land_datasets(run.warehouse, {workbook: (raw_df, records_df.count())})

    unpivot_expr = f"inline(arrays_zip(sequence(1, {len(CELL_COLUMNS)}), names, values)) AS (column_number, column_name, value)"
    return records_df.selectExpr("sheet_name", "record_number", unpivot_expr)
