"""Repair invalid rows and reject those that cannot be fixed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from sparehouse.operators.joins import is_broadcastable, lookup, resolve
from sparehouse.plans.scratch import materialize


def any_null(*columns: str) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def repair_where(
    df: DataFrame, needs_repair: Column, repair: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `repair` to the rows of a materialized table that match `needs_repair`.

    The repaired rows are materialized separately, so the valid majority is neither joined nor rewritten.
    """
    repaired = materialize(
        repair(df.where(needs_repair)).selectExpr(*df.columns), "repaired"
    )
    return df.where(~needs_repair.eqNullSafe(True)).union(repaired)


def correct_column(
    df: DataFrame,
    source: DataFrame,
    column: str,
    key_cols: Sequence[str],
    lookup_df: DataFrame,
    correct: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Update `column` from `key_cols` as `correct(df, lookup_df)` would, avoiding a shuffle of `df` if possible.

    Most values are already correct. A lookup table too large to broadcast is therefore joined to the distinct
    values of `source`, the materialized table that `df` derives from, and only the changes are joined to `df`.
    """
    if is_broadcastable(lookup_df):
        return correct(df, broadcast(lookup_df))
    original_keys = {f"_written_{name}": col(name) for name in key_cols}
    distinct_values = (
        source.select(*dict.fromkeys([*key_cols, column]))
        .distinct()
        .withColumns({**original_keys, "_old": col(column)})
    )
    changed = correct(distinct_values, lookup_df).where(
        ~col(column).eqNullSafe(col("_old"))
    )
    corrections = materialize(
        changed.select(*original_keys, col(column).alias("_new")).distinct(),
        "corrections",
    )
    keyed = corrections.select(
        struct(*[col(f"_written_{name}").alias(name) for name in key_cols]).alias(
            "_values"
        ),
        "_new",
    )
    flagged = keyed.withColumn("_is_changed", lit(True))
    joined = lookup(
        df,
        broadcast(flagged) if is_broadcastable(corrections) else flagged,
        {"_values": struct(*key_cols)},
    )
    return joined.withColumn(column, expr(f"if(_is_changed, _new, `{column}`)")).drop(
        "_new", "_is_changed"
    )


def resolve_column(
    df: DataFrame, source: DataFrame, column: str, crosswalk: DataFrame
) -> DataFrame:
    """Apply `resolve` to a large, wide DataFrame derived from the materialized table `source`."""
    id_mapping = crosswalk.select(f"source_{column}", column)
    return correct_column(
        df,
        source,
        column,
        [column],
        id_mapping,
        lambda input_df, lookup_df: resolve(input_df, column, lookup_df),
    )


def flag_rejected_rows(
    df: DataFrame, record_key: Column, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    """Flag rejected rows with the ID of the first matching rejection rule and their `record_key`."""
    reason = coalesce(
        *[when(condition, rule_id) for rule_id, condition in rejection_rules.items()]
    )
    flagged = df.withColumn("reason_rule_id", reason)
    return flagged.withColumn(
        "record_key", when(isnotnull("reason_rule_id"), record_key)
    )


def get_accepted_rows(flagged: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the rejection columns."""
    return flagged.where("reason_rule_id IS NULL").drop("reason_rule_id", "record_key")


def get_rejected_keys(flagged: DataFrame) -> DataFrame:
    """Return the record key and rule ID of each rejected row."""
    return flagged.where("reason_rule_id IS NOT NULL").select(
        "record_key", "reason_rule_id"
    )
