"""Parse planner workbooks into typed tables with resolved branch, part and supplier ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    substring_index,
    upper,
    when,
)

from sparehouse.clean.branches import branch_survivors
from sparehouse.clean.ledger import STOCK_ITEM_KEY
from sparehouse.clean.parts import part_survivors, parts, build_part_number_lookup
from sparehouse.clean.quarantine import define_quarantine_table
from sparehouse.clean.suppliers import supplier_survivors
from sparehouse.functions.dates import next_named_month, read_date
from sparehouse.functions.names import (
    canonical_part_number,
    login_from_claim,
    login_from_name,
    name_key,
)
from sparehouse.functions.numbers import read_days_or_weeks, read_service_level
from sparehouse.functions.text import (
    folded,
    or_else,
    read_code,
    read_id,
    read_name,
    trimmed,
)
from sparehouse.operators.duplicates import (
    deduplicate_by_key,
    first_per_group,
    drop_null_keys,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup, resolve
from sparehouse.operators.repairs import get_accepted_rows, any_null, flag_rejected_rows
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import PROJECT, table
from sparehouse.sources import sheets
from sparehouse.vocabulary import (
    APPROVAL_STATUSES,
    CRITICAL_SCOPES,
    EXCEPTION_STATUSES,
    PART_CATEGORY_SPELLINGS,
)

POLICY_KEY = ["part_category", "criticality"]

# Red cell fill that planners use to mark the highest-priority critical parts.
PRIORITY_FILL = "FF9999"


@table(
    sheets.policy_entries,
    keep=True,
    stored_as="clean/clean_inventory_policy",
    key=POLICY_KEY,
)
def inventory_policy(entries: DataFrame) -> DataFrame:
    """Unpivot the crosstab to one row per category and criticality, nulling any minimum that exceeds its maximum."""
    blocks = [
        struct(
            *alias_columns(
                criticality=lit(criticality),
                service=service_col,
                review=review_col,
                least=min_col,
                most=max_col,
            )
        )
        for criticality, (
            service_col,
            review_col,
            min_col,
            max_col,
        ) in sheets.POLICY_BLOCKS.items()
    ]
    unpivoted = entries.select(
        read_name("c01", PART_CATEGORY_SPELLINGS).alias("part_category"),
        inline(array(*blocks)),
    )
    min_days = F.max(read_days_or_weeks(col("least")))
    max_days = F.max(read_days_or_weeks(col("most")))
    agg_exprs = alias_columns(
        service_level_target=F.max(read_service_level(col("service"))),
        review_cycle_days=F.max(read_days_or_weeks(col("review"))),
        min_days_of_supply=when(or_else(min_days <= max_days, True), min_days),
        max_days_of_supply=max_days,
    )
    return drop_null_keys(unpivoted, POLICY_KEY).groupBy(*POLICY_KEY).agg(*agg_exprs)


@table(sheets.safety_stock_entries, branch_survivors, part_survivors)
def screened_targets(
    entries: DataFrame, branch_ids: DataFrame, part_ids: DataFrame
) -> DataFrame:
    """Resolve the branch and part of each safety stock entry and flag entries missing either as rejected."""
    resolved = resolve(
        entries.withColumn("branch_id", folded("block_branch")), "branch_id", branch_ids
    )
    resolved = lookup(
        resolved,
        build_part_number_lookup(part_ids),
        {"part_number": canonical_part_number("raw_part_number")},
    )
    return flag_rejected_rows(
        resolved,
        col("source_cell"),
        {"B-SS-06": any_null("part_id"), "CLEAN-06": any_null("branch_id")},
    )


@table(
    screened_targets,
    parts,
    inventory_policy,
    PROJECT,
    keep=True,
    stored_as="clean/clean_safety_stock_targets",
    key=STOCK_ITEM_KEY,
)
def stock_targets(
    screened: DataFrame, catalogue: DataFrame, policy: DataFrame, project: Project
) -> DataFrame:
    """Return one report-year target per branch and part, nulling quantities that conflict with the reorder point."""
    entries = first_per_group(
        get_accepted_rows(screened), STOCK_ITEM_KEY, "sheet_name", "excel_row", "row_no"
    )
    with_policy_key = lookup(
        entries, catalogue.select("part_id", *POLICY_KEY), "part_id"
    )
    return lookup(with_policy_key, policy, POLICY_KEY).select(
        *STOCK_ITEM_KEY,
        *alias_columns(
            safety_stock_qty=expr(
                "if(safety_stock > reorder_point, NULL, safety_stock)"
            ),
            reorder_point_qty="reorder_point",
            max_qty=expr("if(maximum < reorder_point, NULL, maximum)"),
            service_level_target="service_level_target",
            effective_date=lit(date(project.report_date.year, 1, 1)),
            approved_by=trimmed("approver"),
            planner_comment="raw_remarks",
            source_cell="source_cell",
        ),
    )


@table(sheets.exception_entries)
def screened_exceptions(entries: DataFrame) -> DataFrame:
    """Flag exceptions that list multiple suppliers as rejected, since they cannot be attributed to a single one."""
    return flag_rejected_rows(
        entries, col("source_cell"), {"B-SX-02": col("names_several")}
    )


@table(
    screened_exceptions,
    supplier_survivors,
    stored_as="clean/clean_supplier_exceptions",
    key=["source_cell"],
)
def supplier_exceptions(screened: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Resolve each exception's supplier by matching its free-text name against all source names in the crosswalk."""
    supplier_lookup = crosswalk.groupBy("name_key").agg(
        min_by("supplier_id", "source_supplier_id").alias("supplier_id")
    )
    entries = deduplicate_by_key(get_accepted_rows(screened), ["source_cell"])
    with_supplier = lookup(
        entries, supplier_lookup, {"name_key": name_key("raw_supplier")}
    )
    supplier_names = crosswalk.select("source_supplier_id", "source_supplier_name")
    return lookup(
        with_supplier, supplier_names, {"source_supplier_id": "supplier_id"}
    ).select(
        "source_cell",
        "supplier_id",
        *alias_columns(
            supplier_name="source_supplier_name",
            issue="issue",
            impacted_category="category",
            start_date=read_date("raw_start"),
            expected_resolution=read_date("raw_expected_end"),
            impact="impact",
            status=read_code("raw_status", EXCEPTION_STATUSES),
            owner="owner",
        ),
    )


@table(sheets.critical_part_entries, part_survivors, keep=True)
def screened_critical_parts(entries: DataFrame, part_ids: DataFrame) -> DataFrame:
    """Resolve each critical part by the first part number in its cell and flag unmatched entries as rejected."""
    part_number = canonical_part_number(substring_index("raw_part_numbers", "/", 1))
    with_part = lookup(
        entries, build_part_number_lookup(part_ids), {"part_number": part_number}
    )
    return flag_rejected_rows(
        with_part, col("source_cell"), {"CLEAN-07": any_null("part_id")}
    )


@table(screened_critical_parts, stored_as="clean/clean_critical_parts", key=["part_id"])
def critical_parts(screened: DataFrame) -> DataFrame:
    """Return one row per critical part. Priority comes from the row's fill color, and a blank scope defaults to ALL."""
    return first_per_group(
        get_accepted_rows(screened), ["part_id"], "excel_row", "sheet_name", "row_no"
    ).select(
        "part_id",
        *alias_columns(
            equipment_model=trimmed(substring_index("raw_machines", ",", 1)),
            scope=read_code(or_else(trimmed("raw_scope"), "ALL"), CRITICAL_SCOPES),
            priority=when(
                upper("row_fill_color").endswith(PRIORITY_FILL), "P1"
            ).otherwise("P2"),
            reason="reason",
            added_by="added_by",
            added_date=read_date("raw_added_on"),
            source_cell="source_cell",
        ),
    )


@table(sheets.override_entries, branch_survivors, keep=True)
def screened_overrides(entries: DataFrame, branch_ids: DataFrame) -> DataFrame:
    """Resolve each override's branch and flag resubmissions, unresolved branches and implausible values as rejected."""
    source_branch_id = read_id(substring_index("raw_branch", ";#", 1))
    submissions = sheets.with_first_submission(entries)
    with_branch = resolve(
        submissions.withColumn("branch_id", source_branch_id), "branch_id", branch_ids
    )
    rejection_rules = {
        "S-FO-03": isnotnull("first_submission"),
        "S-FO-01": any_null("branch_id"),
        "S-FO-02": ~col("is_plausible"),
    }
    return flag_rejected_rows(with_branch, col("source_cell"), rejection_rules)


@table(
    screened_overrides,
    keep=True,
    stored_as="clean/clean_forecast_overrides",
    key=["source_cell"],
)
def forecast_overrides(screened: DataFrame) -> DataFrame:
    """Return accepted overrides. The source has only submitter logins, so names are looked up among the approvers."""
    by_login = screened.groupBy(login_from_name("approved_by").alias("login"))
    name_lookup = by_login.agg(F.min("approved_by").alias("submitted_by"))
    overrides = deduplicate_by_key(
        get_accepted_rows(screened), ["source_cell"]
    ).withColumn("submitted_date", read_date("raw_created"))
    month = coalesce(
        read_date("raw_month"),
        next_named_month(col("raw_month"), col("submitted_date")),
    )
    return lookup(
        overrides, name_lookup, {"login": login_from_claim("raw_login")}
    ).select(
        "source_cell",
        "override_id",
        "branch_id",
        "scope_level",
        "scope_value",
        month.alias("forecast_month"),
        col("percentage").try_cast("decimal(6,2)").alias("adjustment_pct"),
        "reason",
        "submitted_by",
        "submitted_date",
        read_code("raw_approval", APPROVAL_STATUSES).alias("approval_status"),
        "approved_by",
    )


target_quarantine = define_quarantine_table(stock_targets, screened_targets)
exception_quarantine = define_quarantine_table(supplier_exceptions, screened_exceptions)
critical_part_quarantine = define_quarantine_table(
    critical_parts, screened_critical_parts
)
override_quarantine = define_quarantine_table(forecast_overrides, screened_overrides)


def clean_inventory_policy(spark: SparkSession, project: Project | str) -> DataFrame:
    """Unpivot the policy crosstab into typed stocking rules per part category and criticality."""
    return Run(spark, project).publish(inventory_policy)[0]


def clean_safety_stock_targets(
    spark: SparkSession, project: Project | str
) -> DataFrame:
    """Read one stock target per branch and part from the final safety stock workbook."""
    return Run(spark, project).publish(stock_targets, target_quarantine)[0]


def clean_supplier_exceptions(spark: SparkSession, project: Project | str) -> DataFrame:
    """Match the buyers' free-text watch list to supplier ids and parse its dates and statuses."""
    return Run(spark, project).publish(supplier_exceptions, exception_quarantine)[0]


def clean_critical_parts(spark: SparkSession, project: Project | str) -> DataFrame:
    """Parse the color-coded list of critical parts, which must always be in stock."""
    return Run(spark, project).publish(critical_parts, critical_part_quarantine)[0]


def clean_forecast_overrides(spark: SparkSession, project: Project | str) -> DataFrame:
    """Parse the planners' forecast overrides and quarantine those that fail validation."""
    return Run(spark, project).publish(forecast_overrides, override_quarantine)[0]
