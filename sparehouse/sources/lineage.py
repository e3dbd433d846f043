"""Latest load status and column lineage for the raw tables, derived from the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, posexplode, struct

from sparehouse.functions.csv_text import column_names
from sparehouse.operators.duplicates import last_per_group
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import matched
from sparehouse.operators.ordered import forward_fill
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.sources.delivered_files import ARRIVAL_ORDER, load_raw_files
from sparehouse.sources.load_log import LOAD_LOG_TABLE, get_latest_loads
from sparehouse.sources.warehouse import Warehouse


def _ensure_warehouse_loaded(run: Run, group: str = "extract") -> Warehouse:
    """Return the project's warehouse, first loading the delivered files if no load has run yet."""
    if not run.warehouse.tags(LOAD_LOG_TABLE):
        load_raw_files(run.spark, run.project_with_warehouse, group)
    return run.warehouse


def latest_load_outcomes(spark: SparkSession, project: Project | str) -> DataFrame:
    """Return the latest load log entry for each dataset."""
    return get_latest_loads(_ensure_warehouse_loaded(Run(spark, project))).orderBy(
        "dataset"
    )


def raw_column_lineage(
    spark: SparkSession, project: Project | str, group: str = "extract"
) -> DataFrame:
    """Trace each raw column to its source headers and the loads that contained each header.

    `loads_without` counts the successfully loaded files that lacked the header after it first appeared. If two
    headers in a file normalise to the same column name, the first is used.
    """
    log_df = _ensure_warehouse_loaded(Run(spark, project), group).read(LOAD_LOG_TABLE)
    finished_df = log_df.where(
        (col("source_group") == group) & col("status").isin("ok", "warning", "failed")
    )
    files_df = materialize(
        last_per_group(finished_df, ["dataset", "file_path"], "logged_at"), "loads"
    )
    sort_key = struct(*ARRIVAL_ORDER)
    is_loaded = col("status") != "failed"
    datasets_df = files_df.groupBy("dataset").agg(
        *alias_columns(turns=count_if(is_loaded), latest=max_by("status", sort_key))
    )

    headers_df = (
        forward_fill(files_df.where(is_loaded), ["dataset"], sort_key, "turn")
        .withColumn("names", column_names(col("source_headers")))
        .select("*", posexplode("source_headers").alias("place", "source_header"))
        .where("array_position(names, names[place]) = place + 1")
    )
    usage_aggs = alias_columns(
        loads=count("*"),
        rows_loaded=F.sum("rows_loaded"),
        first=F.min(struct("turn", "file_path")),
        last=F.max(struct("turn", "file_path")),
    )
    header_usage_df = headers_df.groupBy(
        "dataset", expr("names[place] AS column_name"), "source_header"
    ).agg(*usage_aggs)
    return matched(header_usage_df, datasets_df, "dataset").selectExpr(
        *("dataset", "column_name", "source_header", "loads", "rows_loaded"),
        "first.file_path AS first_file",
        "last.file_path AS last_file",
        "turns - first.turn + 1 - loads AS loads_without",
        "last.turn = turns AS is_current",
        "latest AS latest_status",
    )
