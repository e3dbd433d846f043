"""Running totals, row numbers, forward fill and exact quantiles that scale to groups too large for one task.

A plain window sorts each group in a single task. These operators first split the sort key into ranges (slices).
The window runs within each group and slice, and the result is combined with the aggregate of the preceding
slices, taken from a summary with one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from sparehouse.functions.text import or_else

ROWS_PER_SLICE = 200_000
SLICES_PER_SHUFFLE_PARTITION = 4
SAMPLES_PER_SLICE = 20


def slices_by_rank(
    df: DataFrame, sort_key: Column, rows_per_slice: int = ROWS_PER_SLICE
) -> Column | None:
    """Build a slice ID that increases with `sort_key` and splits the rows into ranges of similar size.

    Return None if all rows fit in one slice. The bounds come from a sample whose size is capped by
    the shuffle partition setting; they affect load balance, never results. This scans `df`,
    so it should be materialized.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        row_count // rows_per_slice + 1, SLICES_PER_SHUFFLE_PARTITION * num_partitions
    )
    if num_slices == 1:
        return None
    sample = df.select(sort_key.alias("value")).sample(
        min(1.0, SAMPLES_PER_SLICE * num_slices / row_count), seed=1
    )
    step = max(1, min(SAMPLES_PER_SLICE, row_count // num_slices))
    bounds_df = sample.agg(
        F.filter(sort_array(collect_list("value")), lambda _, i: i % step == 0).alias(
            "bounds"
        )
    )
    bounds = from_json(
        lit(bounds_df.select(to_json("bounds")).first()[0]),
        bounds_df.schema[0].dataType,
    )

    def binary_search(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    strides = [2**power for power in range(num_slices.bit_length() + 1, -1, -1)]
    return F.aggregate(lit(strides), lit(0), binary_search)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    amount: Column | str,
    output_col: str,
    slice_id: Column | None,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row."""
    return _cumulative_aggregate(
        df,
        group_cols,
        sort_key,
        slice_id,
        amount,
        output_col,
        F.sum,
        lambda acc, x: or_else(acc, 0) + x,
    )


def forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    output_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or across the table if `group_cols` is empty."""
    slice_id = slices_by_rank(df, sort_key, rows_per_slice)
    return running_total(df, group_cols, sort_key, lit(1), output_col, slice_id)


def carry_down(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    width: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Forward fill `value_col` into `output_col` within each group, ordered by `position_col`.

    Positions are integers that rarely repeat within a group, so fixed-width slices work without sampling.
    """
    sort_key = struct(position_col, isnull(value_col), value_col)
    slice_id = floor(col(position_col) / width)
    indexed_value = when(isnotnull(value_col), struct(position_col, value_col))
    filled = _cumulative_aggregate(
        df, group_cols, sort_key, slice_id, indexed_value, output_col, F.max, greatest
    )
    return filled.withColumn(output_col, col(output_col)[value_col])


def _cumulative_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    slice_id: Column | None,
    value: Column | str,
    output_col: str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def accumulate_over(*keys: str) -> Column:
        return aggregate(value).over(
            Window.partitionBy(*keys)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    # The struct is never null, so rows with null group keys still join to their summary.
    grouped = df.withColumn("_series", struct(lit(0), *group_cols))
    if slice_id is None:
        return grouped.withColumn(output_col, accumulate_over("_series")).drop(
            "_series"
        )
    sliced = grouped.withColumn("_slice", slice_id)
    preceding_window = (
        Window.partitionBy("_series")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy("_series", "_slice")
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_window))
    )
    joined = sliced.withColumn(output_col, accumulate_over("_series", "_slice")).join(
        prefix_aggregates, ["_series", "_slice"], "left"
    )
    other_cols = [column for column in df.columns if column != output_col]
    return joined.select(
        *other_cols, combine(col("_carried"), col(output_col)).alias(output_col)
    )


def ranked_values(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the cumulative counts for exact quantiles, given one row per group and distinct value.

    Adds `last_position`, the position of the value's last occurrence in the sorted group, and `group_size`.
    Pre-aggregating the counts means only distinct values are sorted, regardless of group size.
    """
    window = Window.partitionBy(*group_cols)
    return value_counts.withColumns(
        {
            "last_position": F.sum(count_col).over(window.orderBy(value_col)),
            "group_size": F.sum(count_col).over(window),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate that selects the value at a 1-based position from the output of `ranked_values`."""
    return F.min(when(col("last_position") >= position, col(value_col)))
