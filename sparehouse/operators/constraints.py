"""Validate primary key, foreign key and check constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from sparehouse.operators.frames import alias_columns, union_all


class ConstraintViolation(ValueError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


def assert_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with a sample row if `violations_df` is not empty."""
    sample_rows = violations_df.limit(1).collect()
    if sample_rows:
        raise ConstraintViolation(f"{message}, such as {sample_rows[0].asDict()}")


def assert_condition(df: DataFrame, condition: Column, table_name: str) -> None:
    """Raise if the condition is false for any row. As with a SQL CHECK constraint, a null result passes."""
    assert_no_violations(
        df.where(~condition), f"{table_name} has rows that break {condition}"
    )


def assert_primary_key(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise if the key has duplicates or contains a null."""
    has_null = " OR ".join(f"`{column}` IS NULL" for column in key_cols)
    violations_df = df.groupBy(*key_cols).count().where(f"count > 1 OR {has_null}")
    assert_no_violations(violations_df, f"{table_name} has repeated or null keys")


def profile_foreign_keys(
    df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each foreign key column's distinct values as strings, with a row count (`uses`) and `has_parent` flag.

    `parent_keys` maps each column to a single-column DataFrame of its allowed values. All columns are
    counted in one scan, and only their distinct values are joined.
    """
    key_structs = [
        struct(*alias_columns(column_name=lit(name), value=col(name).cast("string")))
        for name in parent_keys
    ]
    value_counts_df = (
        df.select(inline(array(*key_structs)))
        .groupBy("column_name", "value")
        .agg(count("*").alias("uses"))
    )
    allowed_values_df = union_all(
        parent_df.select(
            *alias_columns(
                column_name=lit(name),
                value=parent_df[0].cast("string"),
                has_parent=lit(True),
            )
        )
        for name, parent_df in parent_keys.items()
    )
    return value_counts_df.join(
        allowed_values_df, ["column_name", "value"], "left"
    ).fillna({"has_parent": False})


def assert_foreign_keys(
    df: DataFrame, parent_keys: Mapping[str, DataFrame], table_name: str
) -> None:
    """Raise if a foreign key value is null or missing from its parent table."""
    violations_df = (
        profile_foreign_keys(df, parent_keys).where("NOT has_parent").drop("has_parent")
    )
    assert_no_violations(violations_df, f"{table_name} has keys that point nowhere")
