"""Load the small, recurring CSV files from branch systems, tracking schema drift.

Each delivery is a full snapshot that replaces the previous one. All files are validated and logged together, in
parallel, and only the latest valid file of each dataset is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from sparehouse.functions.csv_text import (
    drop_header,
    column_names,
    csv_fields,
    csv_records,
    ends_inside_quotes,
)
from sparehouse.functions.text import map_value, present, evaluate_once
from sparehouse.operators.duplicates import last_per_group
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.operators.joins import lookup
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.plans.threads import map_concurrently
from sparehouse.sources import raw
from sparehouse.sources.load_log import LOAD_LOG_TABLE, LoadRun, get_raw_table_name
from sparehouse.sources.registry import LANDED_DELIVERIES, Delivery, filter_by_group

# Files are loaded in this order.
ARRIVAL_ORDER = ("retrieved_at", "file_path")


def collect_received_files(
    spark: SparkSession, project: Project | str, folder: str
) -> DataFrame:
    """Append the new files at `<folder>/<feed>/<dataset>/` to the landed files table, and return their metadata."""
    warehouse = Run(spark, project).warehouse
    table_name = get_raw_table_name("landed_files")
    files = spark.read.format("binaryFile").load(f"{folder}/*/*/*")
    relative_path = substring_index("path", "/", -3)
    columns = alias_columns(
        file_path=relative_path,
        feed=split(relative_path, "/")[0],
        dataset=split(relative_path, "/")[1],
        retrieved_at=col("modificationTime").cast("timestamp_ntz"),
        content=make_valid_utf8(col("content").cast("string")),
    )
    received = files.select(*columns)
    existing = warehouse.read_if_present(table_name)
    new_files = (
        received
        if existing is None
        else received.join(existing, "file_path", "left_anti")
    )
    return warehouse.append(table_name, new_files).drop("content")


def _parse_header_names() -> Column:
    return column_names(csv_fields(get("records", 0)))


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each CSV file's fingerprint, with `columns` and `rows_read` if valid or an error in `note` if not."""
    parsed = files.withColumn("records", csv_records("content"))
    error_message = (
        when(isnull("content"), "the file has no content")
        .when(array_size("records") == 0, "the file has no header")
        .when(
            ends_inside_quotes(try_element_at("records", lit(-1))),
            "the file ends inside quotes",
        )
    )
    is_valid = isnull("note")
    metadata_columns = alias_columns(
        file_sha256=sha2("content", 256),
        columns=when(is_valid, array_distinct(_parse_header_names())),
        source_headers=when(is_valid, csv_fields(get("records", 0))),
        rows_read=when(is_valid, array_size("records").cast("bigint") - 1),
    )
    return parsed.withColumn("note", error_message).select(
        "feed", "dataset", *ARRIVAL_ORDER, "note", *metadata_columns
    )


def inspect_new_files(files: DataFrame, load_log: DataFrame | None) -> DataFrame:
    """Run `inspect_files` incrementally, reusing the load log's results for files already found valid."""
    if load_log is None:
        return inspect_files(files)
    metadata_columns = ("file_sha256", "columns", "source_headers", "rows_read")
    valid_entries = load_log.where("status IN ('ok', 'warning')").select(
        *ARRIVAL_ORDER, *metadata_columns, "logged_at"
    )
    latest_entries = last_per_group(valid_entries, ARRIVAL_ORDER, "logged_at").drop(
        "logged_at"
    )
    already_inspected = files.select("feed", "dataset", *ARRIVAL_ORDER).join(
        latest_entries, list(ARRIVAL_ORDER)
    )
    # The filter on the earliest new arrival time is pushed down to the scan, so older file contents are not read.
    cutoff = (
        files.join(latest_entries, list(ARRIVAL_ORDER), "left_anti")
        .agg(F.min("retrieved_at").cast("string"))
        .first()[0]
    )
    recent = files.where(col("retrieved_at") >= lit(cutoff).cast("timestamp_ntz"))
    return union_all(
        [
            inspect_files(
                recent.join(latest_entries, list(ARRIVAL_ORDER), "left_anti")
            ),
            already_inspected,
        ]
    )


def infer_table_layouts(files: DataFrame) -> DataFrame:
    """Return each dataset's latest valid file and its `known` columns, each with the file it first appeared in."""
    file_columns = files.select(
        "dataset",
        struct(*ARRIVAL_ORDER).alias("arrival"),
        posexplode("columns").alias("place", "name"),
    )
    aggregations = alias_columns(
        first=F.min(struct("arrival", "place")), last=F.max("arrival")
    )
    column_history = file_columns.groupBy("dataset", "name").agg(*aggregations)
    known_columns = sort_array(
        collect_list(struct("first.arrival", "first.place", "name"))
    )
    return column_history.groupBy("dataset").agg(
        *alias_columns(known=known_columns, last_file=F.max("last")["file_path"])
    )


def with_status_and_drift(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add each inspected file's status and its schema drift from the combined columns of all earlier valid files."""
    is_valid = isnull("note")
    previous_columns = F.filter(
        "known", lambda column: column["arrival"] < struct(*ARRIVAL_ORDER)
    )["name"]
    expected_columns = when(
        array_size(previous_columns) > 0, previous_columns
    ).otherwise(col("columns"))
    with_layouts = lookup(
        files.withColumn("columns", when(is_valid, col("columns"))), layouts, "dataset"
    )
    with_drift = with_layouts.withColumn("expected", expected_columns).withColumns(
        {
            "added_columns": array_join(
                sort_array(array_except("columns", "expected")), ","
            ),
            "missing_columns": array_join(
                sort_array(array_except("expected", "columns")), ","
            ),
            "rows_loaded": when(is_valid, col("rows_read")),
        }
    )
    has_drifted = concat("added_columns", "missing_columns") != ""
    return with_drift.withColumn(
        "status", when(~is_valid, "failed").when(has_drifted, "warning").otherwise("ok")
    )


def _parse_records(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the files into numbered records, with `values` aligned to the table's `column_names`.

    Each file is a single value, so one task splits it into records. The records are then repartitioned
    before the more expensive field parsing.
    """

    def get_field_indexes(header: Column) -> Column:
        return transform(
            "column_names", lambda name: array_position(header, name).cast("int") - 1
        )

    def extract_values(fields: Column) -> Column:
        return transform("places", lambda index: present(get(fields, index)))

    parsed = files.withColumn("records", csv_records("content")).withColumn(
        "places", evaluate_once(_parse_header_names(), get_field_indexes)
    )
    records = parsed.select(
        *passthrough_columns,
        "places",
        posexplode(drop_header(col("records"))).alias("index", "record"),
    )
    record_columns = alias_columns(
        record_number=col("index").cast("bigint") + 1,
        values=evaluate_once(csv_fields("record"), extract_values),
    )
    return records.repartition("file_path", "index").select(
        *passthrough_columns, *record_columns
    )


def _land_file(load_run: LoadRun, files: DataFrame, last: Row) -> str | None:
    """Overwrite a dataset's table with one file. Return the error message on failure, otherwise None."""
    latest_file = files.where(col("file_path") == last.file_path).withColumn(
        "column_names", lit(last.names)
    )
    value_exprs = [
        f"values[{index}] AS `{name}`" for index, name in enumerate(last.names)
    ]
    records = _parse_records(latest_file, "file_path")
    metadata_exprs = ("file_path AS _source_file", "record_number AS _row_number")
    try:
        load_run.land(
            last.dataset,
            records.selectExpr(*value_exprs, *metadata_exprs),
            last.rows_read,
        )
    except Exception as error:
        return str(error)
    return None


def load_raw_files(
    spark: SparkSession,
    project: Project | str,
    group: str = "extract",
    deliveries: Sequence[Delivery] = LANDED_DELIVERIES,
) -> DataFrame:
    """Load one source group's files into raw tables of string columns, and return each file's load status.

    A file that cannot be loaded gets the status 'failed' and leaves its table unchanged; a file with
    schema drift gets 'warning'. Columns and files logged by earlier runs are also taken into account.
    """
    expected_deliveries = filter_by_group(deliveries, group)
    run = Run(spark, project)
    load_run = LoadRun(run.warehouse)
    load_log = run.warehouse.read_if_present(LOAD_LOG_TABLE)
    files = run.get(raw.landed_files).where(col("feed") == group)
    load_run.log(
        files.selectExpr(
            "feed AS source_group", "dataset", *ARRIVAL_ORDER, "'running' AS status"
        )
    )

    inspected = materialize(
        inspect_new_files(files, load_log).withColumnRenamed("feed", "source_group"),
        "files",
    )
    all_files = (
        inspected
        if load_log is None
        else union_all([inspected, load_log.where(col("source_group") == group)])
    )
    layouts = materialize(infer_table_layouts(all_files), "layouts")

    # Each dataset has its own table and schema, so collect one small metadata row per dataset to the driver.
    latest_file = expr(
        "max(if(file_path = last_file, struct(dataset, file_path, rows_read, known.name AS names), NULL))"
    )
    latest_by_dataset = dict(
        lookup(inspected, layouts, "dataset")
        .groupBy("dataset")
        .agg(latest_file)
        .collect()
    )
    files_to_load = [file for file in latest_by_dataset.values() if file]
    errors = map_concurrently(
        spark, lambda file: _land_file(load_run, files, file), files_to_load
    )
    if errors_by_path := {
        file.file_path: error
        for file, error in zip(files_to_load, errors, strict=True)
        if error
    }:
        inspected = inspected.withColumn(
            "note", coalesce("note", map_value("file_path", errors_by_path))
        )

    missing_deliveries = [
        delivery
        for delivery in expected_deliveries
        if delivery.dataset not in latest_by_dataset
    ]
    entries = load_run.log(
        union_all(
            [
                with_status_and_drift(inspected, layouts),
                load_run.skipped(missing_deliveries),
            ]
        )
    )
    return entries.where("file_path IS NOT NULL").select(
        "file_path",
        "dataset",
        "file_sha256",
        "status",
        "rows_loaded",
        "added_columns",
        "missing_columns",
    )


def raw_tables_after_loads(
    spark: SparkSession, project: Project | str, group: str = "extract"
) -> DataFrame:
    """Preview the raw tables that loading a group's files would produce, as one row per cell across all datasets."""
    files = Run(spark, project).get(raw.landed_files).where(col("feed") == group)
    layouts = infer_table_layouts(materialize(inspect_files(files), "files"))
    latest_files = materialize(
        layouts.selectExpr("last_file AS file_path", "known.name AS column_names"),
        "layouts",
    )
    return _parse_records(
        files.join(latest_files, "file_path"), "dataset", "file_path", "column_names"
    ).selectExpr(
        "dataset",
        "record_number",
        "inline(arrays_zip(column_names, values)) AS (column_name, value)",
        "file_path AS source_file",
    )
