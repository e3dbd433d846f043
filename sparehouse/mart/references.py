"""Referential integrity checks for the fact tables, since Spark does not enforce foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from sparehouse.clean import branches, parts
from sparehouse.clean.receipts import PURCHASE_LINE_KEY, RECEIPT_LINE_KEY
from sparehouse.clean.sales import ORDER_LINE_KEY
from sparehouse.mart import facts
from sparehouse.mart.calendar import calendar
from sparehouse.mart.dimensions import supplier_versions
from sparehouse.operators.constraints import assert_primary_key, profile_foreign_keys
from sparehouse.operators.frames import literal_frame, alias_columns, union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.plans.tables import Table
from sparehouse.plans.threads import map_concurrently
from sparehouse.vocabulary import UNKNOWN_ID, UNKNOWN_KEY

FACT_KEYS = {
    facts.fulfilment: ORDER_LINE_KEY,
    facts.purchase_fact: PURCHASE_LINE_KEY,
    facts.receipt_fact: RECEIPT_LINE_KEY,
    facts.posting_fact: ["txn_id"],
}
# Maps each foreign key column suffix to the parent table that holds its valid values.
PARENT_TABLES = {
    "date_key": calendar,
    "branch_id": branches.branches,
    "part_id": parts.parts,
    "supplier_id": supplier_versions,
}


def mart_reference_check(spark: SparkSession, project: Project | str) -> DataFrame:
    """Count Unknown and orphaned rows for each fact table and foreign key.

    The job fails if a fact table has duplicate or null primary keys.
    """
    run = Run(spark, project)

    def profile_fact(fact: Table) -> DataFrame:
        df, *_ = run.get_all(fact, *PARENT_TABLES.values())
        assert_primary_key(df, FACT_KEYS[fact], fact.name)
        parent_keys = {
            column: run.get(parent).select(suffix).distinct()
            for column in df.columns
            for suffix, parent in PARENT_TABLES.items()
            if column.endswith(suffix)
        }
        zero_counts = literal_frame(
            spark,
            [(column, 0) for column in parent_keys],
            "column_name string, uses bigint",
        )
        return union_all(
            [profile_foreign_keys(df, parent_keys), zero_counts]
        ).withColumn("fact_table", lit(fact.name))

    is_unknown = col("value").isin(str(UNKNOWN_KEY), UNKNOWN_ID)
    is_orphan = ~is_unknown & ~col("has_parent")
    metrics = alias_columns(
        fact_rows=F.sum("uses"),
        unknown_rows=F.sum(when(is_unknown, col("uses")).otherwise(0)),
        broken_rows=F.sum(when(is_orphan, col("uses")).otherwise(0)),
        broken_values=count_if(is_orphan),
        lowest_broken_value=F.min(when(is_orphan, col("value"))),
    )
    return (
        union_all(map_concurrently(spark, profile_fact, FACT_KEYS))
        .groupBy("fact_table", "column_name")
        .agg(*metrics)
    )
