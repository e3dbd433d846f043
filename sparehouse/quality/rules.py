"""The data quality rule model and the evaluation of a source's rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, when

from sparehouse.functions.text import record_key
from sparehouse.operators.frames import union_all
from sparehouse.plans.tables import Table
from sparehouse.quality.checks import RowCheck, SetCheck
from sparehouse.vocabulary import MISSING_LABEL

COMPLETENESS = "Completeness"
VALIDITY = "Validity"
CONSISTENCY = "Consistency"
UNIQUENESS = "Uniqueness"
INTEGRITY = "Integrity"
DIMENSIONS = (COMPLETENESS, VALIDITY, CONSISTENCY, UNIQUENESS, INTEGRITY)

SEVERITIES = HIGH, MEDIUM, LOW = "High", "Medium", "Low"

# How a failing record is handled: fixed or quarantined by the clean layer, or flagged for manual review.
ACTIONS = FIX, QUARANTINE, FLAG = "fix", "quarantine", "flag"


@dataclass(frozen=True)
class Rule:
    """A data quality expectation on one column. Issues report the column's raw text as `failed_value`."""

    id: str
    name: str
    column: str
    dimension: str
    severity: str
    action: str
    check: RowCheck | SetCheck
    is_active: bool = True

    def __post_init__(self) -> None:
        for value, allowed in (
            (self.dimension, DIMENSIONS),
            (self.severity, SEVERITIES),
            (self.action, ACTIONS),
        ):
            if value not in allowed:
                raise ValueError(f"rule {self.id}: {value!r} is not one of {allowed}")


@dataclass(frozen=True)
class Source:
    """A source dataset and its data quality rules.

    rows: the table that the rules are evaluated against.
    key: the columns that identify a record in an issue.
    counted: the table whose row count is the score denominator, if different from `rows`.
    locators: additional columns that give the exact location of an issue.
    """

    code: str
    system: str
    table_name: str
    rows: Table
    key: Sequence[str]
    rules: Sequence[Rule]
    counted: Table | None = None
    locators: Sequence[str] = ("row_no",)

    @property
    def active_rules(self) -> list[Rule]:
        """The rules that are enabled for evaluation."""
        return [rule for rule in self.rules if rule.is_active]


def get_rule_inputs(rules: Sequence[Rule]) -> set[Table]:
    """Return the reference tables that the rules' set checks depend on."""
    return {
        table
        for rule in rules
        if isinstance(rule.check, SetCheck)
        for table in rule.check.inputs
    }


def find_issues(
    source: Source,
    rules: Sequence[Rule],
    df: DataFrame,
    get_table: Callable[[Table], DataFrame],
) -> DataFrame:
    """Return one row per record and failed rule, using `get_table` to load reference tables.

    All row checks share one scan without a shuffle. Each set check reads and shuffles only the
    columns that it needs.
    """
    keyed = df.withColumn("record_key", record_key(*source.key))
    row_rules = [rule for rule in rules if isinstance(rule.check, RowCheck)]
    failure_dfs = [
        _get_set_check_failures(keyed, rule, get_table)
        for rule in rules
        if isinstance(rule.check, SetCheck)
    ]
    if row_rules:
        row_results = inline(array(*map(_issue_if_failed, row_rules)))
        failure_dfs.append(
            keyed.select(*source.locators, "record_key", row_results).where(
                "rule_id IS NOT NULL"
            )
        )
    return union_all(
        _select_issue_columns(failures, source.locators) for failures in failure_dfs
    )


def _issue_select_exprs(rule: Rule) -> list[str]:
    return [
        f"'{rule.id}' AS rule_id",
        f"coalesce(raw_{rule.column}, '{MISSING_LABEL}') AS failed_value",
    ]


def _issue_if_failed(rule: Rule) -> Column:
    failure_condition = rule.check.fails(col(f"raw_{rule.column}"))
    return when(
        failure_condition, expr(f"struct({', '.join(_issue_select_exprs(rule))})")
    )


def _get_set_check_failures(
    df: DataFrame, rule: Rule, get_table: Callable[[Table], DataFrame]
) -> DataFrame:
    return rule.check.find(df, *map(get_table, rule.check.inputs)).selectExpr(
        "*", *_issue_select_exprs(rule)
    )


def _select_issue_columns(failures: DataFrame, locators: Sequence[str]) -> DataFrame:
    related_key = (
        "related_key"
        if "related_key" in failures.columns
        else "string(NULL) AS related_key"
    )
    return failures.selectExpr(
        "rule_id", *locators, "record_key", related_key, "failed_value"
    )
