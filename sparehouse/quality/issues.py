"""Data quality issues by source, with one row per record and failed rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparehouse.operators.frames import union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.threads import map_concurrently
from sparehouse.quality import document_rules, feed_rules, master_rules, sheet_rules
from sparehouse.quality.rules import Rule, Source, find_issues, get_rule_inputs


def find_source_issues(
    run: Run, source: Source, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return the issues found in the run's raw data by `rules`, which defaults to the source's active rules."""
    rules = source.active_rules if rules is None else rules
    source_df, *_ = run.get_all(source.rows, *get_rule_inputs(rules))
    return find_issues(source, rules, source_df, run.get)


def _find_issues_for_sources(
    spark: SparkSession, project: Project | str, *sources: Source
) -> DataFrame:
    run = Run(spark, project)
    return union_all(
        map_concurrently(spark, lambda source: find_source_issues(run, source), sources)
    )


def dq_branch_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report branches that are incomplete, badly formatted, closed or duplicated."""
    return _find_issues_for_sources(spark, project, master_rules.BRANCHES)


def dq_product_family_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report product families that duplicate or abbreviate another, are incomplete or have the wrong segment."""
    return _find_issues_for_sources(spark, project, master_rules.FAMILIES)


def dq_product_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report categories and machine models with broken references, non-standard names or multiple ids."""
    return _find_issues_for_sources(
        spark, project, master_rules.CATEGORIES, master_rules.PRODUCTS
    )


def dq_supplier_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report suppliers whose latest record is a duplicate, has invalid terms or is inactive but still in use."""
    return _find_issues_for_sources(spark, project, master_rules.SUPPLIERS)


def dq_equipment_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report machines with an invalid serial number, branch, year, hours reading or model name."""
    return _find_issues_for_sources(spark, project, master_rules.EQUIPMENT)


def dq_part_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report parts catalogue entries that are malformed, incomplete, unpriced, duplicated or superseded."""
    return _find_issues_for_sources(spark, project, master_rules.PARTS)


def dq_sales_order_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report sales lines that are duplicated or have an invalid date, part, quantity, price or customer name."""
    return _find_issues_for_sources(spark, project, document_rules.SALES)


def dq_demand_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report demand records that are duplicated, undated or over-filled, or have broken references."""
    return _find_issues_for_sources(spark, project, document_rules.DEMAND)


def dq_purchase_order_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report purchase lines that are duplicated, have invalid terms or are inconsistent with their receipts."""
    return _find_issues_for_sources(spark, project, document_rules.PURCHASES)


def dq_goods_receipt_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report goods receipts that are duplicated or do not match a purchase order."""
    return _find_issues_for_sources(spark, project, document_rules.RECEIPTS)


def dq_inventory_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report stock postings that are duplicated, have a negative balance or lack a valid type, time, branch or part."""
    return _find_issues_for_sources(spark, project, document_rules.POSTINGS)


def dq_safety_stock_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report stock targets that are unparseable, inconsistent or duplicated, or reference an unknown part."""
    return _find_issues_for_sources(spark, project, sheet_rules.SAFETY_STOCK)


def dq_policy_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report policy crosstab cells that are blank, are out of range or reference an unused category."""
    return _find_issues_for_sources(spark, project, sheet_rules.POLICY).drop(
        "related_key"
    )


def dq_supplier_exception_issues(
    spark: SparkSession, project: Project | str
) -> DataFrame:
    """Report watch-list entries with an inexact supplier name, imprecise dates or a non-standard status."""
    return _find_issues_for_sources(spark, project, sheet_rules.EXCEPTIONS)


def dq_critical_part_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report critical part entries that have multi-value cells, differ from the catalogue or are duplicated."""
    return _find_issues_for_sources(spark, project, sheet_rules.CRITICAL_PARTS)


def dq_override_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report forecast overrides that lack a branch or year, are out of range or duplicate an earlier submission."""
    return _find_issues_for_sources(spark, project, sheet_rules.OVERRIDES)


def dq_external_issues(spark: SparkSession, project: Project | str) -> DataFrame:
    """Report empty observations, stale series, test alerts and storms that end before they start."""
    return _find_issues_for_sources(spark, project, *feed_rules.SOURCES).drop(
        "related_key"
    )
