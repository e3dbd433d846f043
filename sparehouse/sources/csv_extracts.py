"""Load large CSV exports into raw tables, preserving all values and the row order.

An export is a folder of files with the same header, ordered by file name. Files of any size are
parsed with the same rules, and each is split across tasks unless it is gzipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, expr, lit, when

from sparehouse.functions.csv_text import column_names, csv_fields, csv_records
from sparehouse.functions.text import or_else
from sparehouse.operators.constraints import ConstraintViolation
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.operators.joins import matched
from sparehouse.operators.ordered import running_total, slices_by_rank
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import Materializer, materialize, working_tables
from sparehouse.plans.threads import run_concurrently, map_concurrently
from sparehouse.sources.csv_blocks import (
    FILE_PATTERN,
    summarize_files,
    read_lines,
    assemble_records,
)
from sparehouse.sources.filesystem import HadoopPath
from sparehouse.sources.load_log import LoadRun, get_source_columns
from sparehouse.sources.registry import FOLDER_DELIVERIES, Delivery, filter_by_group
from sparehouse.sources.warehouse import Warehouse


def read_text_csv(
    spark: SparkSession, path: str, keep: Materializer = materialize
) -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV files as string columns, and return the records and per-file metadata.

    Records have `_source_file` and a consecutive `_row_number`, and are padded or truncated to match the header.
    The metadata includes `rows_read`, `source_headers` and the fingerprint. Raises `ConstraintViolation` if a file
    has an unclosed quote or the headers differ.
    """
    lines = read_lines(spark, path, keep)
    files = keep(_select_file_metadata(summarize_files(lines)))
    sort_key = col("file_path")
    names, rank_slices = run_concurrently(
        spark,
        lambda: _get_validated_column_names(files),
        lambda: slices_by_rank(files, sort_key),
    )
    cumulative_counts = running_total(
        files, [], sort_key, "rows_read", "last_row", rank_slices
    )
    row_offsets = cumulative_counts.selectExpr(
        "file_path", "last_row - rows_read AS rows_before"
    )
    records = assemble_records(lines.where("number > 1"))
    parsed = matched(records, row_offsets, "file_path").withColumn(
        "fields", csv_fields("record")
    )
    value_exprs = [
        f"nullif(get(fields, {index}), '') AS `{name}`"
        for index, name in enumerate(names)
    ]
    return (
        parsed.selectExpr(
            *value_exprs,
            "file_path AS _source_file",
            "rows_before + number - 1 AS _row_number",
        ),
        files,
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    error_message = when(col("ends_inside"), "it ends inside quotes").when(
        array_size(csv_records("header")) > 1, "its lines end in neither LF nor CRLF"
    )
    metadata = alias_columns(
        rows_read=expr("greatest(records - 1, 0)"),
        source_headers=csv_fields("header"),
        problem=error_message,
    )
    return files.select("file_path", "file_sha256", *metadata)


def _get_validated_column_names(files: DataFrame) -> list[str]:
    """Validate that all files are well-formed and share the same header, and return its column names."""
    names = column_names(col("source_headers"))
    error_message = concat("file_path", lit(": "), "problem")
    min_header, max_header, first_error = files.agg(
        F.min(names), F.max(names), F.min(error_message)
    ).first()
    if first_error:
        raise ConstraintViolation(f"a file is damaged, such as {first_error}")
    if min_header is None or min_header != max_header:
        raise ConstraintViolation(
            f"the files need one header, but have {min_header} and {max_header}"
        )
    return min_header


def land_exports(
    folder: str,
    warehouse: Warehouse,
    group: str | None = None,
    deliveries: Sequence[Delivery] = FOLDER_DELIVERIES,
) -> DataFrame:
    """Load the exports at `<folder>/<dataset>/` concurrently, and return the load log entries for their files.

    An export that cannot be loaded is logged as failed and leaves its table unchanged.
    """
    load_run = LoadRun(warehouse)

    def load_export(delivery: Delivery) -> DataFrame:
        path = f"{folder}/{delivery.dataset}"
        if not HadoopPath(warehouse.spark, f"{path}/{FILE_PATTERN}").has_matches():
            return load_run.log(load_run.skipped([delivery]))
        with working_tables(warehouse.spark, "csv") as keep:
            return load_run.log(_land_export(load_run, delivery, path, keep))

    return union_all(
        map_concurrently(
            warehouse.spark, load_export, filter_by_group(deliveries, group)
        )
    )


def _land_export(
    load_run: LoadRun, delivery: Delivery, path: str, keep: Materializer
) -> DataFrame:
    spark = load_run.warehouse.spark
    log_columns = alias_columns(
        source_group=lit(delivery.group),
        dataset=lit(delivery.dataset),
        file_path="_metadata.file_path",
        retrieved_at=col("modificationTime").cast("timestamp_ntz"),
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", FILE_PATTERN)
        .load(path)
    )
    running_entries = load_run.log(
        files.select(*log_columns, lit("running").alias("status"))
    )
    try:
        previous_names = set(load_run.stored_columns(delivery.dataset))
        records, file_metadata = read_text_csv(spark, path, keep)
        load_run.land(
            delivery.dataset, records, file_metadata.agg(F.sum("rows_read")).first()[0]
        )
    except Exception as error:
        return running_entries.withColumns(
            {"status": lit("failed"), "note": lit(str(error))}
        )

    names = get_source_columns(records)
    added, missing = (
        (set(names) - previous_names, previous_names - set(names))
        if previous_names
        else ((), ())
    )
    entries = running_entries.select(
        "source_group", "dataset", "file_path", "retrieved_at"
    )
    return entries.join(file_metadata, "file_path", "left").withColumns(
        {
            "status": lit("warning" if added or missing else "ok"),
            **dict.fromkeys(("rows_read", "rows_loaded"), or_else("rows_read", 0)),
            "columns": lit(names),
            "added_columns": lit(",".join(sorted(added))),
            "missing_columns": lit(",".join(sorted(missing))),
        }
    )


def load_csv_extracts(
    spark: SparkSession, project: Project | str, folder: str, group: str | None = None
) -> DataFrame:
    """Load the master data and ERP exports in a folder into the raw layer, optionally for one source group only."""
    return land_exports(folder, Run(spark, project).warehouse, group)
