"""Tests for data quality run history and for reports that have no SQL equivalent."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from sparehouse import Project, Run
from sparehouse.cli import main
from sparehouse.operators.constraints import ConstraintViolation
from sparehouse.operators.frames import literal_frame
from sparehouse.quality import accuracy
from sparehouse.quality.catalogue import CATALOGUE_TABLE, SOURCES
from sparehouse.quality.checks import SetCheck, where
from sparehouse.quality.history import HISTORY_TABLE, dq_run_history
from sparehouse.quality.master_rules import BRANCHES
from sparehouse.quality.profile import raw_column_profile
from sparehouse.quality.runs import (
    ISSUES_TABLE,
    check_sources,
    dq_run_log,
    run_quality_checks,
    read_stored_results,
)
from sparehouse.quality.scorecards import dq_issue_register, dq_rule_examples
from sparehouse.quality.triage import quality_triage_report
from tests.raw_data import create_raw_folder

# Synthetic branches: the second duplicates the first, and neither has a region.
DUPLICATE_BRANCHES = [
    {"branch_id": "B1", "branch_name": "Osk"},
    {"branch_id": "B2", "branch_name": "Osk Store"},
]


@pytest.fixture(scope="module")
def checked(spark, data_dir, tmp_path_factory) -> Project:
    project = Project(
        str(data_dir / "sf0.001"), str(tmp_path_factory.mktemp("warehouse"))
    )
    run_quality_checks(spark, project)
    return replace(project, stored_layers=("quality",))


def test_rule_ids_are_unique_and_prefixed_by_source():
    ids = [(source.code, rule.id) for source in SOURCES for rule in source.rules]
    assert len(set(ids)) == len(ids) == 119
    assert all(rule_id.startswith(code) for code, rule_id in ids)


def test_rule_errors_are_isolated_and_interrupted_runs_are_ignored(
    spark, warehouse, tmp_path
):
    project = Project(
        create_raw_folder(tmp_path / "raw", branch_master=DUPLICATE_BRANCHES),
        warehouse.root,
    )
    valid_rule = BRANCHES.rules[0]

    def run_rules(*rules):
        results_df = run_quality_checks(
            spark, project, [replace(BRANCHES, rules=rules)]
        )
        return {
            row.rule_id: (row.status, row.records_failed)
            for row in results_df.collect()
        }

    def raise_interrupt(_):
        raise KeyboardInterrupt

    missing_column_rule = replace(
        valid_rule, id="M-BR-90", check=where("no_such_column > 0")
    )
    runtime_error_rule = replace(
        valid_rule, id="M-BR-91", check=where("assert_true(branch_id = 'B1') IS NULL")
    )
    inactive_rule = replace(valid_rule, id="M-BR-92", is_active=False)
    results = run_rules(
        valid_rule, missing_column_rule, runtime_error_rule, inactive_rule
    )
    assert results == {
        valid_rule.id: ("ok", 2),
        "M-BR-90": ("error", None),
        "M-BR-91": ("error", None),
    }
    assert run_rules(BRANCHES.rules[4]) == {"M-BR-05": ("ok", 1)}
    assert [
        row.rule_id
        for row in warehouse.read(CATALOGUE_TABLE).where("is_active").collect()
    ] == ["M-BR-05"]
    with pytest.raises(KeyboardInterrupt):
        run_rules(replace(valid_rule, check=SetCheck(raise_interrupt)))

    statuses = dict(dq_run_log(spark, project).select("run_id", "status").collect())
    assert statuses == {1: "failed", 2: "ok", 3: "running"}
    assert (
        main(["dq_run_log", "--raw", project.raw_dir, "--warehouse", warehouse.root])
        == 0
    )
    assert warehouse.read(ISSUES_TABLE).count() == 3
    assert [
        (row.record_key, row.related_key)
        for row in read_stored_results(warehouse).issues.collect()
    ] == [("B2", "B1")]


def test_rule_examples_can_be_filtered(spark, checked):
    examples = dq_rule_examples(
        spark, checked, source_system="ERP", severity="Low", examples=1
    ).collect()
    low_erp_rules = {"E-SO-04", "E-SO-07", "E-SO-11", "E-GR-06", "E-IT-04", "E-IT-05"}
    assert examples and {row.rule_id for row in examples} <= low_erp_rules
    assert sorted(row.rule_rank for row in examples) == list(
        range(1, len(examples) + 1)
    )
    for invalid_kwargs in ({"examples": 51}, {"rule_id": "Z-ZZ-01"}):
        with pytest.raises(ValueError):
            dq_rule_examples(spark, checked, **invalid_kwargs)


def test_triage_ranks_severe_demand_defect_above_date_format_issue_at_large_branch(
    spark, tmp_path
):
    branches = [
        {
            "branch_id": "B1",
            "branch_name": "Osk",
            "region": "East",
            "open_date": "3/2/26",
        }
    ]
    base_line = {"sales_order_id": "O1", "so_line": "1", "branch_id": "B1"}
    sales = [
        {**base_line, "unit_price_usd": "7"},
        {**base_line, "so_line": "2", "extended_price_usd": "1000000"},
    ]
    demand = [
        {
            **base_line,
            "demand_id": "D1",
            "demand_date": "1900-01-01",
            "qty_demanded": "3",
        }
    ]
    overrides = [
        {"workbook": "forecast_overrides", "sheet_name": "List", "excel_row": 2}
    ]
    tables = {
        "branch_master": branches,
        "sales_orders": sales,
        "demand_transactions": demand,
    }
    triage_df = quality_triage_report(
        spark, create_raw_folder(tmp_path, planner_sheets=overrides, **tables)
    )
    rules = {row.rule_id: row for row in triage_df.collect()}
    assert (
        rules["E-DM-04"].impact_usd,
        rules["M-BR-06"].impact_usd,
        rules["S-FO-01"].impact_usd,
    ) == (21, 10**6, None)
    assert (
        max(rules["E-DM-04"].priority, rules["S-FO-01"].priority)
        < rules["M-BR-06"].priority
    )
    assert rules["M-BR-06"].urgency == "can wait"


def test_rejects_catalogue_with_unknown_severity(spark, warehouse, tmp_path):
    project = Project(
        create_raw_folder(tmp_path / "raw", branch_master=DUPLICATE_BRANCHES),
        warehouse.root,
        ("quality",),
    )
    run_quality_checks(spark, project, [BRANCHES])
    warehouse.replace(
        CATALOGUE_TABLE, warehouse.read(CATALOGUE_TABLE).replace("Low", "Tiny")
    )
    with pytest.raises(ConstraintViolation):
        dq_issue_register(spark, project)


def test_run_history_reflects_second_supplier_load_on_same_day(
    spark, warehouse, tmp_path
):
    for size in (1, 2):
        suppliers = [{"supplier_id": f"S{number}"} for number in range(size)]
        project = Project(
            create_raw_folder(tmp_path / str(size), supplier_master=suppliers),
            warehouse.root,
        )
        [run] = dq_run_history(spark, project).where("rule_id = 'M-SU-02'").collect()
        assert (run.run_no, run.records_failed) == (1, size)
    assert warehouse.read(HISTORY_TABLE).where("rule_id = 'M-SU-02'").count() == 2


def test_supplier_run_history_is_idempotent(spark, data_dir, warehouse):
    project = Project(str(data_dir / "sf0.001"), warehouse.root)
    initial_history = sorted(dq_run_history(spark, project).collect())
    assert sorted(dq_run_history(spark, project).collect()) == initial_history
    assert warehouse.read(HISTORY_TABLE).count() == len(initial_history)


def test_profile_counts_are_exact_and_distinct_estimates_are_within_tolerance(
    spark, data_dir
):
    for row in raw_column_profile(spark, str(data_dir / "sf0.1")).collect():
        path = data_dir / "sf0.1" / f"{row.source_table}.parquet"
        values = pq.read_table(path, columns=[row.column_name])[0].to_pylist()
        non_empty = [value for value in values if value]
        assert (row.row_count, row.missing_values) == (
            len(values),
            len(values) - len(non_empty),
        )
        assert row.padded_values == sum(
            value != value.strip(" ") for value in non_empty
        )
        assert row.distinct_estimate == pytest.approx(
            len(set(non_empty)), rel=0.03, abs=2
        )


def test_duplicate_counts_as_detected_when_either_record_is_flagged(
    spark, warehouse, tmp_path
):
    branches = [
        *DUPLICATE_BRANCHES,
        {"branch_id": "B3", "region": "East", "state": "Aldmere"},
        {"branch_id": "B4", "region": "?"},
    ]
    branches[0] = {**branches[0], "region": "East"}
    findings = check_sources(
        Run(spark, create_raw_folder(tmp_path / "raw", branch_master=branches)),
        [BRANCHES],
    )
    known_defects = [
        ("M-BR", "B1", None),
        ("M-BR", "B7", None),
        ("M-BR", accuracy.WHOLE_COLUMN, "state"),
    ]
    ground_truth_df = literal_frame(
        spark, known_defects, "source string, record_key string, column_name string"
    )
    [score] = accuracy.score_detection(findings, ground_truth_df, warehouse).collect()
    assert tuple(score) == ("M-BR", 2, 1, 3, 2, 0.5, 2 / 3)


def test_builds_ground_truth_from_defect_log(spark):
    columns = (
        "source",
        "record_key",
        "sheet_name",
        "location",
        "column_name",
        "correct_value",
        "raw_value",
    )
    log = [
        ("M-BR", "B1", None, None, "region", "East", None),
        ("M-BR", "B2", None, None, "region", "East", "East"),
        ("B-SS", None, "North", "C47", "safety_stock", "4", "four"),
        ("B-SS", None, "North", "row 9", None, None, None),
        ("B-SS", None, "North", "column F", "remarks", None, None),
    ]
    ground_truth_df = accuracy.ground_truth_from_log(
        literal_frame(spark, log, " string, ".join(columns) + " string")
    )
    assert [row.record_key for row in ground_truth_df.collect()] == [
        "B1",
        "North!47",
        "North!9",
        accuracy.WHOLE_COLUMN,
    ]


def test_cell_comparison_is_type_aware(spark):
    reference_df = spark.sql(
        """VALUES (1, 2.5, DATE '2026-03-14', true, 'Osk'), (2, NULL, NULL, false, 'Vand'), (3, 1, NULL, true, 'x')
        AS t(id, price, day, flag, name)"""
    )
    rows = [
        (1, "2.50", "2026-03-14T09:30", "Y", "OSK"),
        (2, "", None, "Y", "Vand"),
        (4, None, None, None, None),
    ]
    candidate_df = literal_frame(
        spark, rows, "id int, price string, day string, flag string, name string"
    )
    scores = accuracy.compare_cells(reference_df, candidate_df, ["id"]).collect()
    assert {row.column_name: row.correct_cells for row in scores} == {
        "price": 2,
        "day": 2,
        "flag": 1,
        "name": 1,
    }
    assert {(row.cells, row.missing_keys, row.extra_keys) for row in scores} == {
        (3, 1, 1)
    }
