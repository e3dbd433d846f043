"""Deduplicate to one row or value per group, using map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from sparehouse.operators.joins import is_broadcastable, lookup, matched
from sparehouse.plans.scratch import materialize

# A pair of (rows with unique keys, duplicate candidates).
DuplicateSplit = tuple[DataFrame, DataFrame]


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group, ordered by `order_by`."""
    return _select_one_per_group(
        df, group_cols, min_by(_non_key_struct(df, group_cols), struct(*order_by))
    )


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row of each group, ordered by `order_by`."""
    return _select_one_per_group(
        df, group_cols, max_by(_non_key_struct(df, group_cols), struct(*order_by))
    )


def _non_key_struct(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return expr(
        f"struct({', '.join(f'`{name}`' for name in df.columns if name not in key_cols)})"
    )


def _select_one_per_group(
    df: DataFrame, group_cols: Sequence[str], row_agg: Column
) -> DataFrame:
    aggregated_df = df.groupBy(*group_cols).agg(row_agg.alias("_row"))
    return aggregated_df.selectExpr(
        *[
            f"`{name}`" if name in group_cols else f"_row.`{name}`"
            for name in df.columns
        ]
    )


def drop_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in key_cols))


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the earliest row (lowest `row_no`) per business key, dropping rows with a null in any key column."""
    has_complete_key = " AND ".join(f"`{name}` IS NOT NULL" for name in key_cols)
    # Avoid filtering on the key directly: predicate pushdown would cause its columns to be parsed twice.
    first_row = min_by(
        _non_key_struct(df, key_cols), expr(f"if({has_complete_key}, row_no, NULL)")
    )
    return _select_one_per_group(df, key_cols, first_row).where("row_no IS NOT NULL")


def split_duplicate_candidates(
    df: DataFrame, *keys: Sequence[Column | str]
) -> DuplicateSplit:
    """Split rows into those guaranteed unique on every key and duplicate candidates, shuffling only key hashes.

    Nulls compare as equal. A hash collision only adds candidates. If there are too many duplicate keys to
    broadcast, all rows are candidates. `df` is scanned several times, so it should be materialized.
    """
    key_hashes = [
        xxhash64(lit(index), *key_cols) for index, key_cols in enumerate(keys)
    ]
    hash_counts_df = (
        df.select(explode(array(*key_hashes)).alias("_hash")).groupBy("_hash").count()
    )
    duplicate_hashes_df = materialize(
        hash_counts_df.where("count > 1").select("_hash"), "repeated-keys"
    )
    if not is_broadcastable(duplicate_hashes_df):
        return df.limit(0), df
    flagged_df = df.withColumn("_repeats", lit(False))
    for key_hash in key_hashes:
        joined_df = flagged_df.join(
            broadcast(duplicate_hashes_df), key_hash == col("_hash"), "left"
        )
        flagged_df = joined_df.withColumn(
            "_repeats", expr("_repeats OR _hash IS NOT NULL")
        ).drop("_hash")
    unique_df, candidates_df = (
        flagged_df.where(condition).drop("_repeats")
        for condition in ("NOT _repeats", "_repeats")
    )
    return unique_df, materialize(candidates_df, "repeats")


def deduplicate_known_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null key or `row_no`. Equivalent to `deduplicate_by_key` when keys are already unique."""
    return drop_null_keys(df, [*key_cols, "row_no"])


def deduplicate_large_table(
    df: DataFrame, key_cols: Sequence[str], split: DuplicateSplit | None = None
) -> DataFrame:
    """Apply `deduplicate_by_key` to a large materialized table, sorting and shuffling only duplicate candidates.

    `split` is an optional precomputed `split_duplicate_candidates` result for this key. It may have extra columns.
    """
    unique_df, candidates_df = (
        subset_df.select(df.columns)
        for subset_df in split or split_duplicate_candidates(df, key_cols)
    )
    return deduplicate_known_unique(unique_df, key_cols).union(
        deduplicate_by_key(candidates_df, key_cols)
    )


def most_frequent(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's most frequent non-null value, if any, as `output_col`. Ties go to the lowest value."""
    frequency = F.sum(weight) if weight else count("*")
    counts_df = df.groupBy(*group_cols, value_col).agg(frequency.alias("_uses"))
    return counts_df.groupBy(*group_cols).agg(
        min_by(value_col, struct(isnull(value_col), -col("_uses"), value_col)).alias(
            output_col
        )
    )


def with_group_min(
    df: DataFrame, group_key: Column, value_col: Column | str, output_col: str
) -> DataFrame:
    """Add the minimum of `value_col` per `group_key` as `output_col`. Rows with a null key keep their own value.

    Struct fields are compared with null-safe equality. Only groups with multiple rows are joined back.
    """
    keyed_df = df.withColumn("_group", group_key)
    group_min_df = keyed_df.groupBy("_group").agg(
        F.min(value_col).alias(output_col), count("*").alias("_rows")
    )
    joined_df = lookup(
        keyed_df, group_min_df.where("_rows > 1").drop("_rows"), "_group"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, value_col)).drop(
        "_group"
    )


def composite_key_or_null(*columns: Column | str) -> Column:
    """Build a composite key that is null, and so never matches, if any of the columns is null."""
    any_null = greatest(lit(False), *[isnull(column) for column in columns])
    return when(~any_null, struct(*columns))


def group_key_with_distinct_nulls(key_col: Column, id_col: str) -> Column:
    """Build a grouping key that falls back to `id_col`, so each row with a null key forms its own group."""
    return coalesce(concat(lit("key "), key_col), concat(lit("id "), id_col))


def first_non_null(value_col: Column | str, order_by: str) -> Column:
    """Return an aggregate expression for the first non-null value, ordered by `order_by`."""
    return min_by(value_col, when(isnotnull(value_col), col(order_by)))


def concat_sorted_ids(id_col: str) -> Column:
    """Aggregate the ids merged into one record as a sorted, comma-separated string."""
    return array_join(sort_array(collect_list(id_col)), ", ")


def with_min_by_prefix(
    df: DataFrame, text_col: str, value_col: str, output_col: str, min_length: int
) -> DataFrame:
    """Add the minimum of `value_col` over rows whose text equals or starts with this row's text.

    Texts shorter than `min_length` only match exactly. To avoid pairwise comparisons, each distinct text is
    truncated to the lengths of texts sharing its first `min_length` characters, then matched by equality.
    """
    text_length = length(text_col)
    texts_df = df.groupBy(text_col).agg(F.min(value_col).alias(output_col))
    long_texts_df = texts_df.where(text_length >= min_length).withColumn(
        "_opening", substring(text_col, 1, min_length)
    )
    lengths_df = long_texts_df.select(
        "_opening", text_length.alias("_length")
    ).distinct()
    prefix_lengths_df = matched(long_texts_df, lengths_df, "_opening").where(
        col("_length") < text_length
    )
    candidates_df = texts_df.union(
        prefix_lengths_df.select(left(text_col, "_length"), output_col)
    )
    return lookup(
        df,
        candidates_df.groupBy(text_col).agg(F.min(output_col).alias(output_col)),
        text_col,
    )
