"""Execution of the rule catalogue and persistence of each run's issues and results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from sparehouse.operators.duplicates import last_per_group
from sparehouse.operators.frames import conform_to_schema, literal_frame, union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.scratch import materialize
from sparehouse.plans.threads import run_concurrently, map_concurrently
from sparehouse.quality.catalogue import (
    CATALOGUE_TABLE,
    SOURCES,
    describe_rules,
    upsert_catalogue,
)
from sparehouse.quality.issues import find_source_issues
from sparehouse.quality.rules import Rule, Source
from sparehouse.sources.warehouse import Warehouse

RUN_LOG_TABLE = "quality/runs"
ISSUES_TABLE = "quality/issues"
RESULTS_TABLE = "quality/results"

RUN_SCHEMA = (
    "run_id int, status string, started_at timestamp, finished_at timestamp, "
    "rules_run int, rules_broken int, issues_found bigint"
)
RESULT_SCHEMA = "rule_id string, source string, records_evaluated bigint, records_failed bigint, status string, error string"
ISSUE_SCHEMA = "rule_id string, row_no bigint, cell string, record_key string, related_key string, failed_value string"

IssueWriter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class QualityRunResult:
    """The output of a quality run: its `issues`, per-rule `results` and `rules` metadata."""

    issues: DataFrame
    results: DataFrame
    rules: DataFrame


@dataclass
class _SourceCheckResult:
    records: int | None = None
    issues: list[DataFrame] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)


def pass_rate(failed_col: str, evaluated_col: str) -> Column:
    """Return the fraction of records that passed, to four decimal places, or null if none were evaluated."""
    passed = (col(evaluated_col) - col(failed_col)).cast("decimal(19,0)")
    return try_divide(passed, col(evaluated_col).cast("decimal(19,0)")).try_cast(
        "decimal(8,4)"
    )


def check_sources(
    run: Run, sources: Sequence[Source] = SOURCES, writer: IssueWriter = materialize
) -> QualityRunResult:
    """Evaluate the active rules for all sources concurrently and persist their issues with `writer`."""
    active_sources = [source for source in sources if source.active_rules]
    source_results = map_concurrently(
        run.spark, lambda source: _check_source(run, source, writer), active_sources
    )
    issue_dfs = [df for source_result in source_results for df in source_result.issues]
    issues = union_all(issue_dfs or [literal_frame(run.spark, [], ISSUE_SCHEMA)])
    failure_counts = dict(issues.groupBy("rule_id").count().collect())

    def get_rule_result(rule: Rule, source_result: _SourceCheckResult) -> tuple:
        if rule.id in source_result.errors:
            return None, None, "error", source_result.errors[rule.id]
        return source_result.records, failure_counts.get(rule.id, 0), "ok", None

    rows = [
        (rule.id, source.code, *get_rule_result(rule, source_result))
        for source, source_result in zip(active_sources, source_results, strict=True)
        for rule in source.active_rules
    ]
    results = literal_frame(run.spark, rows, RESULT_SCHEMA)
    scored = results.withColumn(
        "pass_rate", pass_rate("records_failed", "records_evaluated")
    )
    return QualityRunResult(issues, scored, describe_rules(run.spark, sources))


def _check_source(run: Run, source: Source, writer: IssueWriter) -> _SourceCheckResult:
    """Evaluate a source's rules as a batch. On error, retry them individually to isolate those that raise."""
    source_result = _SourceCheckResult()

    def evaluate_rules(rules: Sequence[Rule]) -> None:
        try:
            issues = conform_to_schema(
                find_source_issues(run, source, rules), ISSUE_SCHEMA
            )
            source_result.records = run.get(source.counted or source.rows).count()
            source_result.issues.append(writer(issues))
        except Exception as error:
            if len(rules) == 1:
                source_result.errors[rules[0].id] = str(error)
                return
            for rule in rules:
                evaluate_rules([rule])

    evaluate_rules(source.active_rules)
    return source_result


def _format_run_tag(run_id: int) -> str:
    return f"run{run_id}"


def read_quality_runs(warehouse: Warehouse) -> DataFrame:
    """Return the latest log entry for each run. An interrupted run stays 'running' permanently."""
    return last_per_group(warehouse.read(RUN_LOG_TABLE), ["run_id"], "finished_at")


def dq_run_log(spark: SparkSession, project: Project | str) -> DataFrame:
    """List the quality runs with their status and totals, oldest first. Triggers an initial run if none exist."""
    run = Run(spark, project)
    if not run.warehouse.tags(RUN_LOG_TABLE):
        run_quality_checks(spark, run.project_with_warehouse)
    return read_quality_runs(run.warehouse).orderBy("run_id")


def read_stored_results(warehouse: Warehouse) -> QualityRunResult:
    """Read the stored results of the latest finished run."""
    run_id = (
        warehouse.read(RUN_LOG_TABLE)
        .where("status != 'running'")
        .agg(F.max("run_id"))
        .first()[0]
    )
    if run_id is None:
        raise FileNotFoundError(f"no quality run has finished in {warehouse.root}")
    issues, results = (
        warehouse.read(name, _format_run_tag(run_id)).drop("run_id")
        for name in (ISSUES_TABLE, RESULTS_TABLE)
    )
    return QualityRunResult(issues, results, warehouse.read(CATALOGUE_TABLE))


def get_latest_results(
    run: Run, sources: Sequence[Source] = SOURCES
) -> QualityRunResult:
    """Return results for reporting: the latest finished run if the quality layer is stored, else a new evaluation."""
    if "quality" in run.project.stored_layers:
        return read_stored_results(run.warehouse)
    return check_sources(run, sources)


def run_quality_checks(
    spark: SparkSession, project: Project | str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Evaluate every active rule against the raw layer under a new run id, and return each rule's score.

    The run's issues and results are appended to those of earlier runs. A rule that raises gets
    the status 'error' and marks the run as 'failed', but the remaining rules still run.
    """
    run = Run(spark, project)
    warehouse = run.warehouse
    run_id = len(set(warehouse.tags(RUN_LOG_TABLE))) + 1
    started_at = datetime.now(UTC)

    def log_status(
        status: str,
        finished_at: datetime | None = None,
        totals: Sequence[int | None] = (None,) * 3,
    ) -> None:
        entry = literal_frame(
            spark, [(run_id, status, started_at, finished_at, *totals)], RUN_SCHEMA
        )
        warehouse.append(RUN_LOG_TABLE, entry, _format_run_tag(run_id))

    def append_with_run_id(name: str, df: DataFrame) -> DataFrame:
        return warehouse.append(
            name, df.selectExpr(f"{run_id} AS run_id", "*"), _format_run_tag(run_id)
        ).drop("run_id")

    log_status("running")
    _, run_result = run_concurrently(
        spark,
        lambda: upsert_catalogue(warehouse, sources),
        lambda: check_sources(
            run, sources, lambda issues: append_with_run_id(ISSUES_TABLE, issues)
        ),
    )
    results = append_with_run_id(RESULTS_TABLE, run_result.results.coalesce(1))
    totals = results.selectExpr(
        "count(*)", "count_if(status = 'error') AS broken", "sum(records_failed)"
    ).first()
    log_status("failed" if totals.broken else "ok", datetime.now(UTC), totals)
    return results.select(
        "rule_id",
        "source",
        "records_evaluated",
        "records_failed",
        "pass_rate",
        "status",
    )
