"""Tests for table publishing, idempotent reruns and the CLI."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from sparehouse import Period, Project, Run
from sparehouse.cli import main
from sparehouse.jobs import discover_jobs
from sparehouse.mart.star import DIMENSIONS, FACTS, build_star_schema
from sparehouse.operators.constraints import ConstraintViolation
from sparehouse.plans.tables import SPARK, table
from sparehouse.sources.delivered_files import load_raw_files
from sparehouse.sources.warehouse import table_name


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace("demo/numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            "demo/numbers",
            spark.range(9).where(assert_true(col("id") < 8, "disk full").isNull()),
        )
    assert warehouse.read("demo/numbers").count() == 3
    assert len(warehouse.unused_folders("demo/numbers")) == 1


def test_read_includes_only_appends_since_last_replace(spark, warehouse):
    warehouse.append("demo/log", spark.range(100), "old")
    warehouse.replace("demo/log", spark.range(1), "base")
    warehouse.append("demo/log", spark.range(2), "new")
    assert warehouse.tags("demo/log") == ["base", "new"]
    assert (
        warehouse.read("demo/log").count(),
        warehouse.read("demo/log", "new").count(),
    ) == (3, 2)


def test_replace_part_preserves_other_parts(spark, warehouse):
    for tag, row_count in (("march", 100), ("april", 1), ("march", 2)):
        warehouse.replace_part("demo/versions", spark.range(row_count), tag)
    assert warehouse.read("demo/versions").count() == 3


def test_table_name_prevents_path_traversal_and_collisions():
    names = [table_name(label) for label in ("../../etc", "a b", "A B", "a_b", "", "*")]
    assert len(set(names)) == len(names)
    assert not set("./* ") & set("".join(names))


def test_shared_input_is_built_once_and_duplicate_keys_block_publish(spark, warehouse):
    calls = []

    @table(SPARK, keep=True)
    def numbers(session):
        calls.append("numbers")
        return session.range(3)

    @table(numbers, numbers, stored_as="clean/doubled", key=["id"])
    def doubled(left_df, right_df):
        return left_df.union(right_df)

    with pytest.raises(ConstraintViolation):
        Run(spark, Project("unused", warehouse.root)).publish(doubled)
    assert calls == ["numbers"]
    assert warehouse.read_if_present("clean/doubled") is None
    assert (
        Run(spark, "unused", given={numbers: spark.range(5)}).get(doubled).count() == 10
    )


def test_trailing_year_month_boundaries():
    year = Period.trailing_year(date(2026, 2, 15))
    assert (year.first, len(year.month_starts()), year.month_ends()[-1]) == (
        date(2025, 3, 1),
        12,
        date(2026, 1, 31),
    )


def test_mart_load_is_idempotent(spark, data_dir, warehouse):
    project = Project(str(data_dir / "sf0.001"), warehouse.root)
    load_raw_files(spark, project)

    def load_mart():
        build_star_schema(spark, project)
        tables = {
            table_def.name: warehouse.read(table_def.stored_as)
            for table_def in DIMENSIONS + FACTS
        }
        return {name: sorted(map(str, df.collect())) for name, df in tables.items()}

    assert load_mart() == load_mart()
    for dimension in DIMENSIONS:
        assert (
            warehouse.read(dimension.stored_as)
            .where(f"{dimension.key[0]} = -1")
            .count()
            == 1
        )
    assert warehouse.read("mart/fact_data_loads").where("status = 'running'").isEmpty()


def test_cli_runs_job_and_writes_output(spark, data_dir, warehouse, tmp_path):
    args = [
        "--raw",
        str(data_dir / "sf0.001"),
        "--warehouse",
        warehouse.root,
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(["clean_inventory_policy", *args]) == 0
    published_df = warehouse.read("clean/clean_inventory_policy")
    assert (
        spark.read.parquet(str(tmp_path / "result")).count() == published_df.count() > 0
    )


def test_cli_exits_nonzero_when_file_load_fails(spark, data_dir):
    assert (
        main(
            ["load_raw_files", "--raw", str(data_dir / "sf0.01"), "--group", "extract"]
        )
        == 1
    )


def test_all_jobs_have_docstrings():
    assert all(job.__doc__ for job in discover_jobs().values())
