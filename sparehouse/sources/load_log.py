"""Append-only audit log of raw loads, written at the start and end of each load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from sparehouse.operators.constraints import ConstraintViolation
from sparehouse.operators.duplicates import last_per_group
from sparehouse.operators.frames import conform_to_schema, literal_frame
from sparehouse.sources.registry import Delivery
from sparehouse.sources.warehouse import Warehouse, table_name

LOAD_LOG_TABLE = "audit/load_log"
LOG_SCHEMA = (
    "load_id string, source_group string, dataset string, file_path string, retrieved_at timestamp_ntz, "
    "file_sha256 string, status string, rows_read bigint, rows_loaded bigint, columns array<string>, "
    "source_headers array<string>, added_columns string, missing_columns string, note string, logged_at timestamp_ntz"
)
LOAD_STATUSES = ("running", "ok", "warning", "failed", "skipped")

# Metadata columns added to every raw table. Normalised headers cannot collide with these names.
METADATA_COLUMNS = ("_load_id", "_source_file", "_row_number", "_loaded_at")


def _now() -> Column:
    return lit(datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def get_raw_table_name(dataset: str) -> str:
    """Return the name of a dataset's raw table in the warehouse."""
    return f"raw/{table_name(dataset)}"


def get_source_columns(df: DataFrame) -> list[str]:
    """Return a raw table's column names, excluding the metadata columns."""
    return [name for name in df.columns if name not in METADATA_COLUMNS]


class LoadRun:
    """A single run of a load job. Adds load metadata, replaces raw tables and writes the audit log."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.id = uuid4().hex
        self._started_at = _now()

    def log(self, entries_df: DataFrame) -> DataFrame:
        """Append entries with any subset of the log's columns, and return them as written."""
        log_df = entries_df.withColumns({"load_id": lit(self.id), "logged_at": _now()})
        return self.warehouse.append(
            LOAD_LOG_TABLE, conform_to_schema(log_df, LOG_SCHEMA)
        )

    def skipped(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Build 'skipped' log entries for missing deliveries."""
        rows = [
            (delivery.group, delivery.dataset, "skipped", f"no files; {delivery.hint}")
            for delivery in deliveries
        ]
        schema = "source_group string, dataset string, status string, note string"
        return literal_frame(self.warehouse.spark, rows, schema)

    def stored_columns(self, dataset: str) -> list[str]:
        """Return the source columns currently in the dataset's raw table."""
        existing_df = self.warehouse.read_if_present(get_raw_table_name(dataset))
        return [] if existing_df is None else get_source_columns(existing_df)

    def land(self, dataset: str, df: DataFrame, rows_read: int) -> DataFrame:
        """Overwrite a raw table with `df`, which must include `_source_file` and `_row_number`.

        Columns found only in earlier loads are kept and filled with nulls. If the written row count differs
        from `rows_read`, raise `ConstraintViolation` and leave the table unchanged.
        """
        incoming_columns = get_source_columns(df)
        all_columns = dict.fromkeys([*self.stored_columns(dataset), *incoming_columns])
        select_exprs = [
            f"`{name}`" if name in incoming_columns else f"string(NULL) AS `{name}`"
            for name in all_columns
        ]
        with_metadata_df = df.withColumns(
            {"_load_id": lit(self.id), "_loaded_at": self._started_at}
        )

        def validate_row_count(written_df: DataFrame) -> None:
            if (rows_loaded := written_df.count()) != rows_read:
                raise ConstraintViolation(
                    f"{dataset}: {rows_read} rows were read but {rows_loaded} loaded"
                )

        output_df = with_metadata_df.selectExpr(*select_exprs, *METADATA_COLUMNS)
        return self.warehouse.replace(
            get_raw_table_name(dataset), output_df, check=validate_row_count
        )


def read_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the latest status for each load and file. Interrupted loads remain 'running'."""
    return last_per_group(
        warehouse.read(LOAD_LOG_TABLE), ["load_id", "dataset", "file_path"], "logged_at"
    )


def get_latest_loads(warehouse: Warehouse) -> DataFrame:
    """Return the latest log entry for each dataset."""
    return last_per_group(
        warehouse.read(LOAD_LOG_TABLE),
        ["dataset"],
        "logged_at",
        "retrieved_at",
        "file_path",
    )
