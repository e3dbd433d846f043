"""Deduplicate branches and build the crosswalk from source ids and names to surviving ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    min_by,
    sort_array,
    struct,
    when,
)

from sparehouse.functions.names import branch_name_key, standard_branch_name
from sparehouse.functions.text import is_yes
from sparehouse.operators.duplicates import (
    deduplicate_by_key,
    first_non_null,
    first_per_group,
    group_key_with_distinct_nulls,
)
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import lookup
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import table
from sparehouse.sources import staging


@table(staging.branches, keep=True)
def branch_groups(rows: DataFrame) -> DataFrame:
    """Group branches by normalized name. The lowest id is the survivor, and `own` holds its record."""
    records = deduplicate_by_key(rows, ["branch_id"])
    attributes = struct(
        "branch_name", "region", "state", "branch_type", "open_date", "is_active"
    )
    groups = records.groupBy(
        group_key_with_distinct_nulls(
            branch_name_key("branch_name"), "branch_id"
        ).alias("name_key")
    ).agg(
        *alias_columns(
            branch_id=F.min("branch_id"),
            own=min_by(attributes, "branch_id"),
            region=first_non_null("region", "branch_id"),
            state_code=first_non_null("state", "branch_id"),
            source_ids=sort_array(collect_list("branch_id")),
        )
    )
    return groups.withColumn("branch_name", standard_branch_name("own.branch_name"))


@table(branch_groups, stored_as="clean/clean_branches", key=["branch_id"])
def branches(groups: DataFrame) -> DataFrame:
    """Return the surviving branches, imputing a missing region from the state if it has exactly one region."""
    by_state = groups.groupBy(col("own.state").alias("state"))
    state_regions = by_state.agg(
        when(F.min("own.region") == F.max("own.region"), F.min("own.region")).alias(
            "state_region"
        )
    )
    return lookup(groups, state_regions, {"state": "own.state"}).select(
        "branch_id",
        "branch_name",
        coalesce("region", "state_region").alias("region"),
        "state_code",
        "own.branch_type",
        "own.open_date",
        is_yes("own.is_active").alias("is_active"),
        array_join("source_ids", ", ").alias("source_branch_ids"),
    )


@table(
    branch_groups,
    keep=True,
    stored_as="clean/branch_crosswalk",
    key=["source_branch_id"],
)
def branch_survivors(groups: DataFrame) -> DataFrame:
    """Map each source id and uppercased name to the surviving id, since source documents may use either."""
    ids = groups.selectExpr(
        "explode(source_ids) AS source_branch_id", "branch_id", "false AS is_name"
    )
    names = groups.where("branch_name IS NOT NULL").selectExpr(
        "upper(branch_name)", "branch_id", "true"
    )
    return first_per_group(
        ids.union(names), ["source_branch_id"], "is_name", "branch_id"
    )


def clean_branches(spark: SparkSession, project: Project | str) -> DataFrame:
    """Merge duplicate branches and repair their names, regions and states."""
    return Run(spark, project).publish(branches, branch_survivors)[0]
