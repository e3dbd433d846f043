"""Tests for file, sheet and feed ingestion. All file contents are synthetic, and several are intentionally corrupt."""

from __future__ import annotations

import csv
import gzip
import json
import random
from datetime import datetime

import pytest

from sparehouse import Project, Run
from sparehouse.clean.external import FETCH_LOG, ingest_external_feeds
from sparehouse.clean.planner_files import clean_inventory_policy
from sparehouse.operators.frames import literal_frame
from sparehouse.sources import csv_blocks, delivered_files, staging
from sparehouse.sources.csv_extracts import (
    land_exports,
    load_csv_extracts,
    read_text_csv,
)
from sparehouse.sources.delivered_files import (
    collect_received_files,
    load_raw_files,
    raw_tables_after_loads,
)
from sparehouse.sources.grids import land_grids, promote_list_headers
from sparehouse.sources.lineage import latest_load_outcomes, raw_column_lineage
from sparehouse.sources.load_log import (
    LOAD_LOG_TABLE,
    get_source_columns,
    read_load_history,
)
from sparehouse.sources.registry import Delivery
from tests.raw_data import create_raw_folder

NOTES_DELIVERIES = [Delivery("erp", "notes", "export them")]
CELL_SCHEMA = "workbook string, sheet_name string, excel_row bigint, column_number int, value string, fill_color string"


def make_landed_file(day, content, feed="extract", dataset="cycle_counts", name=None):
    path = f"{feed}/{dataset}/{name or day}"
    retrieved_at = datetime(2026, 9, day)
    return {
        "file_path": path,
        "feed": feed,
        "dataset": dataset,
        "retrieved_at": retrieved_at,
        "content": content,
    }


def write_csv(path, rows, line_end="\n", opener=open):
    path.parent.mkdir(parents=True, exist_ok=True)
    with opener(path, "wt", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


def collect_records(df):
    return [
        list(row)
        for row in df.orderBy("_row_number").select(get_source_columns(df)).collect()
    ]


def test_schema_drift_and_failures_are_tracked_across_runs(spark, warehouse, tmp_path):
    def load_files(folder, *files):
        project = Project(
            create_raw_folder(tmp_path / folder, landed_files=list(files)),
            warehouse.root,
        )
        results_df = load_raw_files(spark, project).orderBy("file_path")
        return [tuple(row)[3:] for row in results_df.collect()]

    assert load_files(
        "first",
        make_landed_file(1, "A,B\n1,2\n\n3\n"),
        make_landed_file(2, 'A,Z\n"cut'),
    ) == [
        ("ok", 2, "", ""),
        ("failed", None, None, None),
    ]
    assert collect_records(warehouse.read("raw/cycle_counts")) == [
        ["1", "2"],
        ["3", None],
    ]

    assert load_files(
        "second", make_landed_file(3, 'C,A\r\n" x,""y""\n",007,extra\r\n')
    )[0] == ("warning", 1, "c", "b")
    assert load_files("third", make_landed_file(4, None))[0][0] == "failed"
    assert collect_records(warehouse.read("raw/cycle_counts")) == [
        ["007", None, ' x,"y"\n']
    ]

    latest_statuses = dict(
        latest_load_outcomes(spark, Project("unused", warehouse.root))
        .select("dataset", "status")
        .collect()
    )
    assert latest_statuses == {
        "cycle_counts": "failed",
        "meter_readings": "skipped",
        "price_lists": "skipped",
    }
    assert warehouse.read(LOAD_LOG_TABLE).where("status = 'running'").count() == 4
    assert read_load_history(warehouse).where("status = 'running'").isEmpty()


def test_lineage_maps_columns_to_source_headers_and_logged_files_are_not_reparsed(
    spark, warehouse, tmp_path, monkeypatch
):
    files = [
        make_landed_file(1, "Qty,A\n1,2\n"),
        make_landed_file(2, '"qty "\n1\n2\n'),
        make_landed_file(3, "Qty\n"),
        make_landed_file(4, None),
    ]
    project = Project(
        create_raw_folder(tmp_path / "raw", landed_files=files), warehouse.root
    )
    first_path, second_path, third_path, _ = (file["file_path"] for file in files)
    expected = [
        ("cycle_counts", "a", "A", 1, 1, first_path, first_path, 2, False, "failed"),
        ("cycle_counts", "qty", "Qty", 2, 1, first_path, third_path, 1, True, "failed"),
        (
            "cycle_counts",
            "qty",
            "qty ",
            1,
            2,
            second_path,
            second_path,
            1,
            False,
            "failed",
        ),
    ]
    assert sorted(raw_column_lineage(spark, project).collect()) == expected

    inspected_counts = []
    inspect = delivered_files.inspect_files
    monkeypatch.setattr(
        delivered_files,
        "inspect_files",
        lambda df: inspected_counts.append(df.count()) or inspect(df),
    )
    rerun_results = sorted(load_raw_files(spark, project).collect())
    assert [row.status for row in rerun_results] == [
        "ok",
        "warning",
        "warning",
        "failed",
    ]
    assert inspected_counts == [1]
    assert sorted(raw_column_lineage(spark, project).collect()) == expected


def test_cell_view_matches_raw_tables(spark, data_dir, warehouse):
    project = Project(str(data_dir / "sf0.01"), warehouse.root)
    load_raw_files(spark, project)
    cells = {tuple(row) for row in raw_tables_after_loads(spark, project).collect()}
    tables = {
        dataset: warehouse.read(f"raw/{dataset}")
        for dataset in {cell[0] for cell in cells}
    }
    assert cells == {
        (dataset, row._row_number, column, row[column], row._source_file)
        for dataset, df in tables.items()
        for row in df.collect()
        for column in get_source_columns(df)
    }


def test_rejects_unknown_group(spark):
    with pytest.raises(ValueError, match="extract"):
        load_raw_files(spark, "unused", group="typo")


def test_exports_preserve_values_and_row_order(warehouse, tmp_path):
    values = [" padded ", "007", "NA", "null", '"', '""', 'a"b,c', "\\", "#", "ü😀"]
    values += ["x\ny", "x\r\ny", "x\ry", "z" * 70_000]
    parts = [
        [[value, str(part)] for value in values] + [[None, None]] for part in range(3)
    ]
    header = [["Free Text", "Part #"]]
    write_csv(tmp_path / "notes" / "a.csv", header + parts[0])
    write_csv(tmp_path / "notes" / "b b.csv", header + parts[1], line_end="\r\n")
    write_csv(tmp_path / "notes" / "c.csv", header)
    write_csv(tmp_path / "notes" / "d.csv.gz", header + parts[2], opener=gzip.open)
    for _ in range(2):
        entries = (
            land_exports(str(tmp_path), warehouse, deliveries=NOTES_DELIVERIES)
            .orderBy("file_path")
            .collect()
        )
        notes_df = warehouse.read("raw/notes")
        assert collect_records(notes_df) == sum(parts, [])
    assert get_source_columns(notes_df) == ["free_text", "part"]
    assert sorted(row._row_number for row in notes_df.collect()) == list(range(1, 46))
    assert [(entry.status, entry.rows_loaded) for entry in entries] == [
        ("ok", 15),
        ("ok", 15),
        ("ok", 0),
        ("ok", 15),
    ]
    assert len({entry.file_sha256 for entry in entries} - {None}) == 4
    assert entries[0].source_headers == header[0]


def test_records_row_numbers_and_checksums_are_independent_of_file_splits(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(6)
    rows = [
        [
            "".join(rng.choices('a ,"\n\r\\ü#', k=rng.randrange(9))) or None
            for _ in "xyz"
        ]
        for _ in range(900)
    ]
    rows[5][1] = "a value that spans several blocks\n\n" * 100
    for name, part, line_end in (
        ("a", rows[:400], "\n"),
        ("b", rows[400:402], "\n"),
        ("c", rows[402:], "\r\n"),
    ):
        write_csv(tmp_path / f"{name}.csv", [["x", "y", "z"], [], *part], line_end)
    rows[400:400] = [['5" hose', "two\nlines", 'a"b"c"'], ["x\ry", None, None]]
    with open(tmp_path / "a.csv", "a", newline="") as file:
        file.write('5" hose,"two\nlines",a"b"c"\r\nx\ry')

    session, checksums = spark.newSession(), []
    for block_bytes, lines_per_slice in ((10**8, 10**6), (1_000, 7)):
        monkeypatch.setattr(csv_blocks, "LINES_PER_SLICE", lines_per_slice)
        session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        records_df, files_df = read_text_csv(session, str(tmp_path))
        session.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
        assert collect_records(records_df) == rows
        assert sorted(row._row_number for row in records_df.collect()) == list(
            range(1, len(rows) + 1)
        )
        checksums.append(dict(files_df.select("file_path", "file_sha256").collect()))
    assert checksums[0] == checksums[1]


def test_mixed_line_endings_load_all_rows_and_corrupt_file_leaves_table_unchanged(
    warehouse, tmp_path
):
    (tmp_path / "notes").mkdir()
    cases = {
        b"x,y\r\n1,2\n3,4\r\n5,6\n": "ok",
        b'x,y\n1,"2\n3,4\n5,6\n': "failed",
        b"x,y\r1,2\r3,4": "failed",
    }
    for content, status in cases.items():
        (tmp_path / "notes" / "a.csv").write_bytes(content)
        assert (
            land_exports(str(tmp_path), warehouse, deliveries=NOTES_DELIVERIES)
            .first()
            .status
            == status
        )
        assert collect_records(warehouse.read("raw/notes")) == [
            ["1", "2"],
            ["3", "4"],
            ["5", "6"],
        ]


def test_handles_multiline_header_blank_lines_and_blank_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'\r\n\n"Part\n\nNo",Qty\r\n\r\n\n7,2\n')
    (tmp_path / "b.csv").write_bytes(b"\n\r\n")
    records_df, files_df = read_text_csv(spark, str(tmp_path))
    assert records_df.select("part_no", "qty", "_row_number").collect() == [
        ("7", "2", 1)
    ]
    file_metadata = (
        files_df.orderBy("file_path").select("rows_read", "source_headers").collect()
    )
    assert file_metadata == [(1, ["Part\n\nNo", "Qty"]), (0, None)]


def test_export_with_mismatched_headers_fails_and_leaves_table_unchanged(
    warehouse, tmp_path
):
    write_csv(tmp_path / "notes" / "a.csv", [["x", "y"], ["1", "2"]])
    land_exports(str(tmp_path), warehouse, deliveries=NOTES_DELIVERIES)
    write_csv(tmp_path / "notes" / "b.csv", [["y", "x"], ["4", "3"]])
    assert {
        entry.status
        for entry in land_exports(
            str(tmp_path), warehouse, deliveries=NOTES_DELIVERIES
        ).collect()
    } == {"failed"}
    assert collect_records(warehouse.read("raw/notes")) == [["1", "2"]]


def test_csv_exports_populate_raw_layer(spark, warehouse, tmp_path):
    write_csv(
        tmp_path / "branch_master" / "export.csv",
        [["Branch ID", "Branch Name"], ["b1 ", "Osk"]],
    )
    project = Project("unused", warehouse.root, stored_layers=("raw",))
    statuses = dict(
        load_csv_extracts(spark, project, str(tmp_path), "master")
        .select("dataset", "status")
        .collect()
    )
    assert (statuses["branch_master"], statuses["part_master"]) == ("ok", "skipped")
    [branch] = Run(spark, project).get(staging.branches).collect()
    assert (branch.row_no, branch.branch_id, branch.region) == (1, "B1", None)


def test_received_files_are_collected_incrementally_and_can_be_loaded(
    spark, warehouse, tmp_path
):
    project = Project("unused", warehouse.root, stored_layers=("raw",))
    inbox = tmp_path / "inbox"
    for name in ("1.csv", "2.csv"):
        write_csv(inbox / "extract" / "price_lists" / name, [["Name"], [f"ü {name}"]])
        [new_file] = collect_received_files(spark, project, str(inbox)).collect()
        assert new_file.file_path == f"extract/price_lists/{name}"
    assert load_raw_files(spark, project).count() == 2
    assert collect_records(warehouse.read("raw/price_lists")) == [["ü 2.csv"]]


def test_clean_layer_reads_landed_workbook(spark, warehouse):
    cells = [
        ("inventory_policy", "Policy", 6, col_num, value, None)
        for col_num, value in ((1, "WS"), (3, "2 wks"))
    ]
    land_grids(literal_frame(spark, cells, CELL_SCHEMA), warehouse)
    policy_df = clean_inventory_policy(
        spark, Project("unused", warehouse.root, stored_layers=("raw",))
    )
    [high_criticality_row] = policy_df.where("criticality = 'High'").collect()
    assert (
        high_criticality_row.part_category,
        high_criticality_row.review_cycle_days,
    ) == ("Wear Steel", 14)


def test_unordered_cells_are_pivoted_into_sheet_rows(spark, warehouse):
    cells = [
        ("plan", "b", 2, 3, "=SUM(A1)", "00FF00"),
        ("plan", "b", 1, 1, "", "FF9999"),
        ("plan", "Z", 7, 15, " x", None),
        ("plan", "b", 2, 1, None, "FF9999"),
    ]
    grid_df = land_grids(literal_frame(spark, cells, CELL_SCHEMA), warehouse)
    actual_df = grid_df.orderBy("record_number").select(
        "record_number", "sheet_name", "row_fill_color", "c03", "c15"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (1, "Z", None, None, " x"),
        (2, "b", "FF9999", "=SUM(A1)", None),
    ]
    assert warehouse.read("raw/plan_grid").count() == 2


def test_list_headers_are_promoted_per_sheet(spark, warehouse, tmp_path):
    rows = [
        ("one", 1, "ID", "Title"),
        ("one", 3, "1", "a"),
        ("two", 1, "Title", "ID"),
        ("two", 2, "b", "2"),
    ]
    sheets = [
        dict(
            zip(("sheet_name", "excel_row", "c01", "c02"), row),
            workbook="forecast_overrides",
        )
        for row in rows
    ]
    promote_list_headers(
        spark,
        Project(
            create_raw_folder(tmp_path / "raw", planner_sheets=sheets), warehouse.root
        ),
    )
    assert dict(
        warehouse.read("raw/forecast_overrides").select("id", "title").collect()
    ) == {"1": "a", "2": "b"}


def test_malformed_feed_files_fail_in_isolation_and_empty_feed_preserves_table(
    spark, warehouse, tmp_path
):
    series = json.dumps(
        {"observations": [{"date": "2026-01-05", "value": "3.9995"}, 7, None]}
    )
    alerts = json.dumps({"features": [{"properties": {"id": "a", "event": "=Gale"}}]})
    malformed = [
        series[:-1],
        series + "}",
        series + " x",
        series.replace('"', "'"),
        '{"observations": {}}',
        "[]",
        "",
        None,
    ]
    malformed += [
        series + ', "x": 1',
        f"{series}, {series}",
        series + "]",
        f"[{series}]",
    ]
    files = [
        make_landed_file(1, series, "indicator", "NATDIESEL"),
        make_landed_file(1, alerts, "alert", "AD"),
    ]
    files += [
        make_landed_file(2, content, "indicator", "NATDIESEL", f"bad{n}")
        for n, content in enumerate(malformed)
    ]

    results_df = ingest_external_feeds(
        spark,
        Project(create_raw_folder(tmp_path / "a", landed_files=files), warehouse.root),
    )
    assert sorted(results_df.select("status", "records").collect()) == [
        ("failed", 0)
    ] * len(malformed) + [("ok", 1), ("ok", 3)]

    ingest_external_feeds(
        spark,
        Project(
            create_raw_folder(tmp_path / "b", landed_files=files[2:]), warehouse.root
        ),
    )
    [price] = warehouse.read("clean/clean_fuel_prices").collect()
    assert (price.region, price.price_usd_per_gal, price.source) == (
        "National",
        4,
        "indicator",
    )
    assert warehouse.read("clean/clean_weather_alerts").isEmpty()
    assert warehouse.read(FETCH_LOG).count() == len(files) + len(malformed)


def test_regional_fuel_prices_are_retained_when_fuel_feed_fails(
    spark, warehouse, tmp_path
):
    national_file = make_landed_file(
        1,
        json.dumps({"observations": [{"date": "2026-01-05", "value": "4"}]}),
        "indicator",
        "NATDIESEL",
    )
    prices = json.dumps(
        {"response": {"data": [{"period": "2026-01-05", "value": "3"}]}}
    )
    for name, content in (("sound", prices), ("failed", "")):
        raw_dir = create_raw_folder(
            tmp_path / name,
            landed_files=[national_file, make_landed_file(1, content, "fuel", "Coast")],
        )
        ingest_external_feeds(spark, Project(raw_dir, warehouse.root))
        assert {
            row.region for row in warehouse.read("clean/clean_fuel_prices").collect()
        } == {"Coast", "National"}
