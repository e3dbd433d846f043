"""Maintain slowly changing dimensions (SCD) without MERGE: Type 1 upserts and Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from sparehouse.functions.text import or_else
from sparehouse.operators.frames import literal_frame
from sparehouse.operators.ordered import forward_fill
from sparehouse.plans.scratch import materialize
from sparehouse.vocabulary import UNKNOWN_KEY

BEGINNING_OF_TIME = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)


def with_unknown_member(
    dimension_df: DataFrame, surrogate_key: str, unknown_values: Mapping[str, object]
) -> DataFrame:
    """Append the Unknown member that unmatched facts reference. Attributes not in `unknown_values` are null."""
    unknown_row = [
        UNKNOWN_KEY if name == surrogate_key else unknown_values.get(name)
        for name in dimension_df.columns
    ]
    return dimension_df.union(
        literal_frame(dimension_df.sparkSession, [unknown_row], dimension_df.schema)
    )


def upsert(
    target_df: DataFrame | None,
    source_df: DataFrame,
    key_cols: Sequence[str],
    surrogate_key: str,
    unknown_values: Mapping[str, object],
) -> DataFrame:
    """Apply an SCD Type 1 upsert: update existing members, insert new ones and keep those absent from the source.

    Existing surrogate keys never change, and new members get the next keys in business key (`key_cols`)
    order. `last_action` records what this load did to each row. `unknown_values` defines the Unknown
    member, which source rows cannot overwrite. New source columns are added to the schema.
    """
    attribute_cols = [name for name in source_df.columns if name not in key_cols]
    business_key = struct(*key_cols)
    incoming_df = source_df.where(
        business_key
        != struct(*[lit(unknown_values[name]).alias(name) for name in key_cols])
    )
    if target_df is None:
        members_df = forward_fill(
            incoming_df, [], business_key, surrogate_key
        ).withColumn("last_action", lit("inserted"))
    else:
        attribute_struct = struct(*attribute_cols)
        evolved_df = target_df.unionByName(source_df.limit(0), allowMissingColumns=True)
        existing_df = evolved_df.where(col(surrogate_key) != UNKNOWN_KEY).select(
            *key_cols, surrogate_key, attribute_struct.alias("old")
        )
        joined_df = existing_df.join(
            incoming_df.select(*key_cols, attribute_struct.alias("new")),
            list(key_cols),
            "full",
        )
        action = (
            when(isnull("old"), "inserted")
            .when(isnull("new"), "kept")
            .when(col("old") == col("new"), "unchanged")
            .otherwise("updated")
        )
        merged_df = joined_df.withColumns(
            {"last_action": action, "new": coalesce("new", "old")}
        )
        members_df = _assign_surrogate_keys(
            merged_df.select(*key_cols, surrogate_key, "new.*", "last_action"),
            surrogate_key,
            business_key,
        )
    dimension_df = members_df.select(
        *key_cols, surrogate_key, *attribute_cols, "last_action"
    )
    return with_unknown_member(
        dimension_df, surrogate_key, {**unknown_values, "last_action": "kept"}
    )


def merge_scd2_history(
    target_df: DataFrame | None,
    source_df: DataFrame,
    key_col: str,
    tracked_cols: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Merge any number of loads into an SCD Type 2 history in one pass.

    `source_df` has one row per member and `load_day`. A change in `tracked_cols` closes the current
    version on the previous day and opens a new one; a member's first version is valid from
    `BEGINNING_OF_TIME`. Existing versions keep their surrogate keys. Loads older than the current version
    are ignored, and a load with the same `load_day` updates it in place, so reloading is idempotent.
    """
    attribute_cols = [
        name for name in source_df.columns if name not in (key_col, "load_day")
    ]
    if target_df is None:
        history_df = source_df.withColumn(surrogate_key, lit(None).cast("bigint"))
    else:
        history_df = _union_versions_with_new_loads(
            target_df.where(col(surrogate_key) != UNKNOWN_KEY),
            source_df,
            key_col,
            surrogate_key,
        )

    # A member has at most one row per day, which bounds the size of each window partition.
    member_window = Window.partitionBy(key_col).orderBy("load_day")
    has_changed = ~struct(*tracked_cols).eqNullSafe(
        lag(struct(*tracked_cols)).over(member_window)
    )
    version_starts_df = history_df.withColumn(
        "_opens", isnotnull(surrogate_key) | has_changed
    ).where("_opens")
    next_start_date = lead("load_day").over(member_window)
    versions_df = version_starts_df.select(
        key_col,
        when(row_number().over(member_window) == 1, BEGINNING_OF_TIME)
        .otherwise(col("load_day"))
        .alias("valid_from"),
        or_else(date_sub(next_start_date, 1), END_OF_TIME).alias("valid_to"),
        next_start_date.isNull().alias("is_current"),
        surrogate_key,
        *attribute_cols,
        "load_day",
    )
    return _assign_surrogate_keys(
        versions_df, surrogate_key, struct("load_day", key_col)
    )


def valid_on(as_of_date: Column) -> Column:
    """Return a point-in-time join condition that matches the version valid on `as_of_date`."""
    return as_of_date.between(col("valid_from"), col("valid_to"))


def _union_versions_with_new_loads(
    versions_df: DataFrame, source_df: DataFrame, key_col: str, surrogate_key: str
) -> DataFrame:
    """Union existing versions with loads no older than the current version, which a same-day load replaces."""
    current_versions_df = versions_df.where("is_current").select(
        key_col, col("load_day").alias("_opened"), surrogate_key
    )
    new_loads_df = source_df.join(current_versions_df, key_col, "left").where(
        "_opened IS NULL OR load_day >= _opened"
    )
    new_loads_df = new_loads_df.withColumn(
        surrogate_key, when(expr("load_day = _opened"), col(surrogate_key))
    ).drop("_opened")
    return (
        versions_df.select(new_loads_df.columns)
        .join(new_loads_df, [key_col, "load_day"], "left_anti")
        .unionByName(new_loads_df)
    )


def _assign_surrogate_keys(
    df: DataFrame, surrogate_key: str, order_by: Column
) -> DataFrame:
    """Fill null surrogate keys sequentially in `order_by` order, starting after the highest existing key."""
    df = materialize(df, "members")
    max_key = or_else(df.agg(F.max(surrogate_key)).scalar(), 0)
    numbered_df = forward_fill(df.where(isnull(surrogate_key)), [], order_by, "_number")
    new_members_df = numbered_df.withColumn(
        surrogate_key, max_key + col("_number")
    ).drop("_number")
    return df.where(isnotnull(surrogate_key)).unionByName(new_members_df)
