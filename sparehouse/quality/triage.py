"""Daily triage report for data stewards: failing data quality rules ranked by business impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    format_number,
    format_string,
    lit,
    median,
    min_by,
    row_number,
    struct,
    when,
)

from sparehouse.functions.numbers import AMOUNT_TYPE
from sparehouse.functions.text import map_value, or_else
from sparehouse.operators.frames import alias_columns
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.threads import run_concurrently
from sparehouse.quality.impact import DOLLAR_EXPOSURES, business_impact
from sparehouse.quality.rules import FIX, FLAG, HIGH, LOW, MEDIUM, QUARANTINE
from sparehouse.quality.runs import QualityRunResult, get_latest_results
from sparehouse.quality.scorecards import get_failing_rules, compute_system_scores
from sparehouse.sources.freshness import freshness

TRIAGE_TABLE = "quality/triage"
TOP_PRIORITIES = 5
URGENCIES = FIX_FIRST, FIX_NEXT, CAN_WAIT = "fix first", "fix next", "can wait"

# Fraction of a rule's dollar impact that counts as at risk. A badly formatted value on a large order
# matters less than an incorrect one, and a value repaired downstream matters less than one that is not.
SEVERITY_WEIGHTS = {HIGH: 1.0, MEDIUM: 0.2, LOW: 0.02}
ACTION_WEIGHTS = {FLAG: 1.0, QUARANTINE: 1.0, FIX: 0.5}

ADVICE_BY_ACTION = {
    FIX: "The clean layer repairs what it can; correct the source so that it stops recurring.",
    QUARANTINE: "These records are held back and missing from every figure; correct and resend them.",
    FLAG: "No automatic repair can be trusted here; have the owner of the source review the records.",
}

# The business decision affected by invalid records in each source.
DECISIONS_BY_SOURCE = {
    **dict.fromkeys(("M-SU", "B-SX"), "which suppliers need attention"),
    **dict.fromkeys(("E-PO", "E-GR", "B-CP"), "which orders to expedite"),
    **dict.fromkeys(("M-BR", "E-IT"), "what stock to move or run down"),
    **dict.fromkeys(("M-PT", "E-SO", "E-DM", "B-SS", "B-IP"), "what to reorder"),
}
DEFAULT_DECISION = "what demand to plan for"


def _format_count(count_col: str, noun: str) -> Column:
    return concat(
        format_number(count_col, 0),
        lit(f" {noun}"),
        when(col(count_col) == 1, "").otherwise("s"),
    )


def _describe_finding() -> Column:
    """Build a short description of a rule's failures, their impact and the business decision at risk."""
    amount_text = or_else(concat(lit(" worth $"), format_number("impact_usd", 0)), "")
    impact_text = concat(
        lit("The records touch "),
        _format_count("rows_touched", "row"),
        amount_text,
        lit("."),
    )
    return format_string(
        "%s: %s among %s of %s. %s At risk is the decision on %s.",
        "rule_name",
        _format_count("records_failed", "issue"),
        _format_count("records_evaluated", "record"),
        "source_table",
        or_else(impact_text, "Their reach is not measured."),
        or_else(map_value("source", DECISIONS_BY_SOURCE), DEFAULT_DECISION),
    )


def prioritize_rules(results: QualityRunResult, impact: DataFrame) -> DataFrame:
    """Rank failing rules by weighted dollar impact, with low-severity, automatically fixed rules last.

    A rule with no measured amount is not assumed to be harmless: it is ranked at the median of the measured rules of
    the same severity. If there are none, a high-severity rule ranks above all lower-severity rules.
    """
    rules = (
        get_failing_rules(results)
        .join(impact, "rule_id", "left")
        .withColumn("impact_usd", F.abs("amount"))
    )
    weight = map_value("severity", SEVERITY_WEIGHTS) * map_value(
        "action", ACTION_WEIGHTS
    )
    weighted = rules.withColumn(
        "at_stake_usd", (col("impact_usd") * weight).try_cast(AMOUNT_TYPE)
    )
    is_cosmetic = (col("action") == FIX) & (col("severity") == LOW)
    is_severe = col("severity") == HIGH
    severity_median = median("at_stake_usd").over(Window.partitionBy("severity"))
    lower_severity_max = F.max(
        when(~is_severe & ~is_cosmetic, col("at_stake_usd"))
    ).over(Window.partitionBy())
    score = coalesce(
        "at_stake_usd", severity_median, when(is_severe, lower_severity_max), lit(0)
    )
    window = Window.orderBy(
        is_cosmetic, desc("standing"), weight.desc(), desc("records_failed"), "rule_id"
    )
    urgency = (
        when(is_cosmetic, CAN_WAIT)
        .when(col("priority") <= TOP_PRIORITIES, FIX_FIRST)
        .otherwise(FIX_NEXT)
    )
    ranked = weighted.withColumn("standing", score).withColumn(
        "priority", row_number().over(window)
    )
    return ranked.select(
        "priority",
        urgency.alias("urgency"),
        *(
            "rule_id",
            "rule_name",
            "source_system",
            "source_table",
            "severity",
            "action",
        ),
        *("records_failed", "rows_touched", "impact_usd", "at_stake_usd"),
        *alias_columns(
            finding=_describe_finding(),
            recommendation=map_value("action", ADVICE_BY_ACTION),
        ),
    )


def rank_failing_rules(run: Run, results: QualityRunResult) -> DataFrame:
    """Compute the business impact of the failing rules and rank them by priority."""
    return prioritize_rules(results, business_impact(run, results, DOLLAR_EXPOSURES))


def _summarize_late_feeds(datasets: DataFrame) -> DataFrame:
    aggregations = alias_columns(
        datasets=count("*"),
        overdue=count_if("is_overdue"),
        failed=count_if(col("latest_status") == "failed"),
        stalest=min_by("dataset", struct("last_success", "dataset")),
    )
    return (
        datasets.groupBy("feed").agg(*aggregations).where("overdue > 0 OR failed > 0")
    )


def render_markdown_report(
    project: Project, rules: Sequence[Row], systems: Sequence[Row], feeds: Sequence[Row]
) -> str:
    """Render the Markdown report from one row per failing rule (sorted by priority), source system and late feed."""
    total, failed = (
        sum(system[metric] or 0 for system in systems)
        for metric in ("records", "records_with_issues")
    )
    summary = f"{failed:,} of {total:,} records fail at least one rule, and {len(rules)} rules have issues."
    if rules:
        summary += f" The most pressing is {rules[0].rule_id}: {rules[0].rule_name}."
    top_rule_by_system = {
        rule.source_system: f"{rule.rule_id} ({rule.rule_name})"
        for rule in reversed(rules)
    }
    sections = {
        "Summary": [summary],
        "Fix first": [
            f"{rule.priority}. **{rule.rule_id}**, {rule.severity}, {rule.source_system}. "
            f"{rule.finding} {rule.recommendation}"
            for rule in rules
            if rule.urgency == FIX_FIRST
        ],
        "Source systems": [
            f"- {system.source_system}: {system.status}, {system.dq_score:.1%} of records are free of issues. "
            f"Main problem: {top_rule_by_system.get(system.source_system, 'none')}."
            for system in systems
            if system.records
        ],
        "Can wait": [
            f"- {rule.rule_id} ({rule.rule_name}): {rule.records_failed:,}, tidied up by the clean layer."
            for rule in rules
            if rule.urgency == CAN_WAIT
        ],
        "Late or failed deliveries": [
            f"- {feed.feed}: of {feed.datasets:,} datasets, {feed.overdue:,} are overdue and {feed.failed:,} "
            f"failed last time. The stalest is {feed.stalest}."
            for feed in feeds
        ],
    }
    body = [
        f"## {title}\n\n" + "\n".join(lines or ["Nothing to report."])
        for title, lines in sections.items()
    ]
    return (
        "\n\n".join([f"# Data quality briefing for {project.report_date}", *body])
        + "\n"
    )


def quality_triage_report(spark: SparkSession, project: Project | str) -> DataFrame:
    """Rank the failing rules by business impact, each with a finding and a recommendation.

    Overwrites the triage table and writes a Markdown report to the warehouse's `reports` folder.
    """
    run = Run(spark, project)
    results, feeds = run_concurrently(
        spark,
        lambda: get_latest_results(run),
        lambda: _summarize_late_feeds(run.get(freshness)).collect(),
    )
    ranking, systems = run_concurrently(
        spark,
        lambda: run.warehouse.replace(TRIAGE_TABLE, rank_failing_rules(run, results)),
        lambda: compute_system_scores(results).collect(),
    )
    report = render_markdown_report(
        run.project, sorted(ranking.collect()), sorted(systems), sorted(feeds)
    )
    run.warehouse.write_report("quality-briefing", report)
    return ranking.orderBy("priority")
