"""Data quality scorecards and issue reports for the data steward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    substring,
)

from sparehouse.functions.ratings import Limits
from sparehouse.functions.text import or_else
from sparehouse.operators.frames import literal_frame, alias_columns, union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.quality.catalogue import assert_known_labels
from sparehouse.quality.rules import DIMENSIONS, HIGH
from sparehouse.quality.runs import (
    QualityRunResult,
    get_latest_results,
    pass_rate,
    run_quality_checks,
    read_stored_results,
)

SCORE_THRESHOLDS = Limits(green=0.98, amber=0.95)
HIGH_ISSUE_THRESHOLDS = Limits(green=0, amber=10)

MAX_EXAMPLES = 50
# Failed values are truncated for display only. The stored issues table keeps the full value.
MAX_DISPLAY_LENGTH = 400
OVERALL = "Overall"


def compute_table_scores(run_result: QualityRunResult) -> DataFrame:
    """Count each source's records with any issue and with high-severity issues, and compute its pass rate."""
    issues = run_result.issues.join(
        run_result.rules.select("rule_id", "source", "severity"), "rule_id"
    )
    by_record = issues.groupBy("source", "record_key").agg(
        expr("count_if(severity = 'High') AS high")
    )
    issue_aggs = alias_columns(
        records_with_issues=count("*"),
        records_with_high_issues=count_if(col("high") > 0),
        high_issues=F.sum("high"),
    )
    record_counts = run_result.results.groupBy("source").agg(
        F.max("records_evaluated").alias("records")
    )
    joined = record_counts.join(
        by_record.groupBy("source").agg(*issue_aggs), "source", "left"
    )
    totals = joined.fillna(
        0, ["records_with_issues", "records_with_high_issues", "high_issues"]
    )
    return totals.withColumn("dq_score", pass_rate("records_with_issues", "records"))


def compute_system_scores(run_result: QualityRunResult) -> DataFrame:
    """Aggregate the table-level counts by source system and compute scores and red/amber/green statuses."""
    systems = run_result.rules.select("source", "source_system").distinct()
    sum_aggs = [
        F.sum(column).alias(column)
        for column in ("records", "records_with_issues", "high_issues")
    ]
    totals = (
        compute_table_scores(run_result)
        .join(systems, "source")
        .groupBy("source_system")
        .agg(*sum_aggs)
    )
    score = pass_rate("records_with_issues", "records")
    rating_cols = alias_columns(
        dq_score=score,
        status=SCORE_THRESHOLDS.status(score),
        high_issue_status=HIGH_ISSUE_THRESHOLDS.status(col("high_issues")),
    )
    return totals.select("*", *rating_cols)


def compute_dimension_scores(run_result: QualityRunResult) -> DataFrame:
    """Compute record and issue counts, scores and statuses for each quality dimension and overall."""
    dimension_col = explode(array("dq_dimension", lit(OVERALL))).alias("dq_dimension")
    rules = run_result.results.join(run_result.rules.drop("source"), "rule_id")
    rule_dims = rules.select(
        "rule_id", "source", "severity", "records_evaluated", dimension_col
    )
    source_aggs = alias_columns(rules=count("*"), records=F.max("records_evaluated"))
    by_source = rule_dims.groupBy("dq_dimension", "source").agg(*source_aggs)
    issue_aggs = alias_columns(
        records_with_issues=lit(1), high_issues=count_if(col("severity") == HIGH)
    )
    by_record = (
        run_result.issues.join(rule_dims, "rule_id")
        .groupBy("dq_dimension", "source", "record_key")
        .agg(*issue_aggs)
    )
    all_dims = literal_frame(
        rules.sparkSession,
        [(name,) for name in (*DIMENSIONS, OVERALL)],
        "dq_dimension string",
    )
    count_cols = ("rules", "records", "records_with_issues", "high_issues")
    sum_aggs = [or_else(F.sum(column), 0).alias(column) for column in count_cols]
    score = pass_rate("records_with_issues", "records")
    rating_cols = alias_columns(
        dq_score=score,
        score_status=SCORE_THRESHOLDS.status(score),
        high_issues="high_issues",
        high_issue_status=HIGH_ISSUE_THRESHOLDS.status(col("high_issues")),
    )
    totals = (
        union_all([all_dims, by_source, by_record])
        .groupBy("dq_dimension")
        .agg(*sum_aggs)
    )
    return totals.select("dq_dimension", *count_cols[:-1], *rating_cols)


def get_failing_rules(run_result: QualityRunResult) -> DataFrame:
    """Return the result and metadata of each rule with at least one failed record."""
    return run_result.results.where("records_failed > 0").join(
        run_result.rules.drop("source"), "rule_id"
    )


def dq_table_scorecard(spark: SparkSession, project: Project | str) -> DataFrame:
    """Score each source by the fraction of its records that have no issues."""
    return compute_table_scores(get_latest_results(Run(spark, project)))


def dq_system_scorecard(spark: SparkSession, project: Project | str) -> DataFrame:
    """Rate each source system green, amber or red on its score and on its open high-severity issues."""
    return compute_system_scores(get_latest_results(Run(spark, project)))


def dq_dimension_scorecard(spark: SparkSession, project: Project | str) -> DataFrame:
    """Rate the data overall and in each quality dimension on its score and its open high-severity issues."""
    return compute_dimension_scores(get_latest_results(Run(spark, project)))


def dq_issue_matrix(spark: SparkSession, project: Project | str) -> DataFrame:
    """Count issues and failing rules by quality dimension and severity."""
    grouped = get_failing_rules(get_latest_results(Run(spark, project))).groupBy(
        "dq_dimension", "severity"
    )
    return grouped.agg(
        *alias_columns(issues=F.sum("records_failed"), failing_rules=count("*"))
    )


def _filter_failing_rules(
    run_result: QualityRunResult,
    system: str | None,
    severity: str | None,
    rule_id: str | None,
) -> DataFrame:
    """Return the failing rules that match the given filters."""
    if rule_id and run_result.rules.where(col("rule_id") == rule_id).isEmpty():
        raise ValueError(f"there is no rule {rule_id}")
    rules = get_failing_rules(run_result)
    for column, filter_value in {
        "source_system": system,
        "severity": severity,
        "rule_id": rule_id,
    }.items():
        if filter_value:
            rules = rules.where(col(column) == filter_value)
    return rules


def dq_issue_register(
    spark: SparkSession,
    project: Project | str,
    source_system: str | None = None,
    severity: str | None = None,
    rule_id: str | None = None,
) -> DataFrame:
    """List the issues of the latest finished run, each with its rule's name, system, dimension, severity and action.

    Unless the quality layer is stored, a new run is executed and persisted first.
    """
    run = Run(spark, project)
    if "quality" not in run.project.stored_layers:
        run_quality_checks(spark, run.project_with_warehouse)
    run_result = read_stored_results(run.warehouse)
    assert_known_labels(run_result.rules)
    rule_cols = (
        "rule_id",
        "rule_name",
        "source_system",
        "dq_dimension",
        "severity",
        "action",
    )
    issues = run_result.issues.join(
        _filter_failing_rules(run_result, source_system, severity, rule_id).select(
            *rule_cols
        ),
        "rule_id",
    )
    return issues.select(
        *rule_cols, "row_no", "record_key", "related_key", _truncate_failed_value()
    )


def _truncate_failed_value() -> Column:
    return substring("failed_value", 1, MAX_DISPLAY_LENGTH).alias("failed_value")


def dq_rule_examples(
    spark: SparkSession,
    project: Project | str,
    source_system: str | None = None,
    severity: str | None = None,
    rule_id: str | None = None,
    examples: int = 10,
) -> DataFrame:
    """Rank the failing rules by issue count and return up to `examples` failed records for each."""
    if not 1 <= examples <= MAX_EXAMPLES:
        raise ValueError(f"examples must be from 1 to {MAX_EXAMPLES}, not {examples}")
    run_result = get_latest_results(Run(spark, project))
    rules = _filter_failing_rules(run_result, source_system, severity, rule_id)
    rank = row_number().over(Window.orderBy(desc("records_failed"), "rule_id"))
    ranked_rules = rules.select("rule_id", rank.alias("rule_rank"), "records_failed")

    # Spark applies this limit within each input partition before the shuffle, so even a rule with a
    # billion issues shuffles only a few rows per partition.
    row_num = row_number().over(
        Window.partitionBy("rule_id").orderBy(
            "record_key", "related_key", "failed_value"
        )
    )
    example_issues = run_result.issues.withColumn("example_no", row_num).where(
        col("example_no") <= examples
    )
    output_cols = (
        "rule_id",
        "example_no",
        "rule_rank",
        "records_failed",
        "record_key",
        "related_key",
    )
    return example_issues.join(ranked_rules, "rule_id").select(
        *output_cols, _truncate_failed_value()
    )
