"""Helpers for building raw data folders in tests. All rows and injected errors are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sparehouse.sources import layouts

LOADED_AT = datetime(2026, 10, 1, 5)

SCHEMAS = {
    layout.name: layout.schema for layout in layouts.MASTERS + layouts.DOCUMENTS
} | {
    "planner_sheets": layouts.SHEETS_SCHEMA,
    "landed_files": layouts.LANDED_FILES_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Metadata columns that identify a row's source or record type and are always populated.
STRUCTURAL_COLUMNS = {
    "record_type",
    "workbook",
    "sheet_name",
    "file_path",
    "feed",
    "dataset",
}

JUNK_VALUES = [
    "",
    " ",
    "0",
    "-3",
    "+7",
    "1.005",
    "$1,234.5",
    "999999",
    "n/a",
    "Ünï\ncode",
    "2026-02-30",
    "3/4/26",
    "Q3 2025",
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write a raw table to Parquet, with defaults for `row_no` and load timestamps. Other missing columns are null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    timestamps = {"loaded_at": LOADED_AT, "retrieved_at": LOADED_AT}
    records = [
        {"row_no": row_no, **timestamps, **row}
        for row_no, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def create_raw_folder(raw_dir: Path, **tables: list[dict]) -> str:
    """Create a raw data folder from the given rows and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_table(raw_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(raw_dir)


def create_corrupted_copy(
    source_dir: Path, target_dir: Path, seed: int, error_rate: float = 0.03
) -> str:
    """Copy a raw data folder with random row order, corrupted values, duplicate rows and backdated supplier loads."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for name, rows in tables.items():
        if name not in ("planner_sheets", "landed_files"):
            max_row_no = max(row["row_no"] for row in rows)
            rows += [
                {**row, "row_no": max_row_no + n}
                for n, row in enumerate(rng.sample(rows, len(rows) // 20), start=1)
            ]
        for row in rows:
            for column, value in row.items():
                if (
                    isinstance(value, str)
                    and column not in STRUCTURAL_COLUMNS
                    and rng.random() < error_rate
                ):
                    row[column] = _corrupt_value(
                        rng, column, value, rng.choice(rows)[column]
                    )
        rng.shuffle(rows)
    for row in tables["supplier_master"][::4]:
        row["loaded_at"] -= timedelta(days=rng.randrange(400))
    return create_raw_folder(target_dir, **tables)


def _corrupt_value(
    rng: random.Random, column: str, value: str, other_row_value: str | None
) -> str | None:
    if column == "content":
        return rng.choice([None, "", value[: len(value) // 2]])
    return rng.choice(
        [
            None,
            value.lower(),
            f" {value}",
            f"{value} ",
            other_row_value,
            rng.choice(JUNK_VALUES),
        ]
    )
