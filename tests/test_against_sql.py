"""Test that jobs with a SQL equivalent match its output on deliberately corrupted tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from sparehouse import Project
from sparehouse.jobs import discover_jobs
from sparehouse.plans.plain_sql import PACKAGE_ROOT, build_query
from tests.comparison import assert_same_rows, run_sql
from tests.raw_data import create_corrupted_copy

JOBS = discover_jobs()
LAYER_JOBS = {
    "quality": "run_quality_checks",
    "clean": "build_clean_layer",
    "mart": "build_star_schema",
}
JOBS_WITH_SQL = sorted(
    {path.stem for path in PACKAGE_ROOT.glob("*/sql/*.sql")}
    & set(JOBS) - set(LAYER_JOBS.values())
)


def assert_job_matches_sql(spark, project, job_name):
    result_df = JOBS[job_name](spark, project)
    if job_name == "quarantine_register":
        assert result_df.where("reason IS NULL OR reason = ''").isEmpty()
        result_df = result_df.drop("reason")
    assert_same_rows(result_df, run_sql(build_query(job_name), project.raw_dir))


def build_all_layers(spark, raw_dir, warehouse_dir) -> Project:
    """Build each layer from the previous stored layer, as in a nightly run, and check the job's output against SQL."""
    project = Project(raw_dir, str(warehouse_dir))
    for layer, job_name in LAYER_JOBS.items():
        assert_job_matches_sql(spark, project, job_name)
        project = replace(project, stored_layers=(*project.stored_layers, layer))
    return project


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory) -> Project:
    raw_dir = create_corrupted_copy(
        data_dir / "sf0.01", tmp_path_factory.mktemp("damaged"), seed=1
    )
    return build_all_layers(spark, raw_dir, tmp_path_factory.mktemp("warehouse"))


@pytest.mark.parametrize(
    "other",
    ["(1, 0.5), (1, 0.5)", "(2, 0.5)", "(1, 0.5001)", "(1, NULL)", "(NULL, 0.5)"],
)
def test_assert_same_rows_detects_mismatches(spark, tmp_path, other):
    result_df = spark.sql("SELECT 1 AS id, 0.5D AS share")
    sql = (
        "SELECT id::INT AS id, share::DOUBLE AS share FROM (VALUES {}) AS t (id, share)"
    )
    assert_same_rows(result_df, run_sql(sql.format("(1, 0.5)"), tmp_path))
    with pytest.raises(AssertionError):
        assert_same_rows(result_df, run_sql(sql.format(other), tmp_path))
