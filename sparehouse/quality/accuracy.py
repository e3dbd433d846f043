"""Accuracy metrics: score rules against known defects and compare tables with a trusted reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from sparehouse.functions.numbers import safe_divide, read_number
from sparehouse.functions.text import or_else
from sparehouse.operators.frames import alias_columns, union_all
from sparehouse.operators.joins import found_in, lookup
from sparehouse.quality.runs import QualityRunResult
from sparehouse.sources.warehouse import Warehouse

GROUND_TRUTH_TABLE = "quality/answer_key"

# Sentinel record key in the ground truth for a defect that affects an entire column.
WHOLE_COLUMN = "*"


def ground_truth_from_log(defect_log: DataFrame) -> DataFrame:
    """Build the ground truth from a log of known defects.

    The log has `source`, `column_name`, `correct_value` and `raw_value`, and locates each defect either by
    `record_key` or, for workbooks, by `sheet_name` and a `location` such as 'C47' or 'row 47'. Any other
    location refers to the entire column. Entries whose raw value equals a non-null correct value are dropped.
    """
    row_number = regexp_extract("location", r"^(?:[A-Z]+|row )([0-9]+)\z", 1)
    key = coalesce(
        "record_key",
        when(row_number != "", concat("sheet_name", lit("!"), row_number)),
        lit(WHOLE_COLUMN),
    )
    defects = defect_log.where(
        "correct_value IS NULL OR NOT correct_value <=> raw_value"
    )
    return defects.select("source", key.alias("record_key"), "column_name")


def score_detection(
    run_result: QualityRunResult, ground_truth: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store the ground truth (`source`, `record_key`, `column_name`) and return recall and precision per source.

    The ground truth may list either record of a duplicate pair, so issues are also matched on their
    related record. Every issue on a column with a column-wide defect counts as a true positive.
    """
    stored_truth = warehouse.replace(GROUND_TRUTH_TABLE, ground_truth)
    is_column_wide = col("record_key") == WHOLE_COLUMN
    defects = stored_truth.where(~is_column_wide)
    column_defects = (
        stored_truth.where(is_column_wide)
        .selectExpr("source", "column_name", "true AS confirmed")
        .distinct()
    )
    issues = run_result.issues.join(
        run_result.rules.select("rule_id", "source", "column_name"), "rule_id"
    )
    flagged = lookup(issues, column_defects, ["source", "column_name"])
    related = issues.where("related_key IS NOT NULL")
    related_to_defects = found_in(
        related, defects, {"source": "source", "record_key": "related_key"}
    )
    flag_dfs = [
        defects.selectExpr("source", "record_key", "true AS defect"),
        flagged.selectExpr("source", "record_key", "true AS flagged", "confirmed"),
        related.selectExpr("source", "related_key AS record_key", "true AS pointed_at"),
        related_to_defects.selectExpr("source", "record_key", "true AS confirmed"),
        run_result.rules.select("source"),
    ]
    flag_aggs = [
        bool_or(flag).alias(flag)
        for flag in ("defect", "flagged", "pointed_at", "confirmed")
    ]
    records = union_all(flag_dfs).groupBy("source", "record_key").agg(*flag_aggs)
    scores = records.groupBy("source").agg(
        expr("count_if(defect) AS defect_records"),
        expr("count_if(defect AND (flagged OR pointed_at)) AS detected"),
        expr("count_if(flagged) AS flagged_records"),
        expr("count_if(flagged AND (defect OR confirmed)) AS correctly_flagged"),
    )
    rates = alias_columns(
        recall=safe_divide("detected", "defect_records"),
        precision=safe_divide("correctly_flagged", "flagged_records"),
    )
    return scores.select("*", *rates)


def comparable(value: Column, data_type: DataType) -> Column:
    """Normalise a value to a string for comparison: timestamps to dates, numbers to two decimals, booleans to Y/N."""
    decimal_type = "decimal(38,2)"
    if isinstance(data_type, StringType):
        date_part = when(
            value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}"),
            substring(value, 1, 10),
        )
        text = coalesce(
            date_part, read_number(value, decimal_type).cast("string"), value
        )
    elif isinstance(data_type, BooleanType):
        text = when(value, "Y").when(~value, "N")
    else:
        text = value.try_cast(
            decimal_type if isinstance(data_type, NumericType) else "date"
        ).cast("string")
    return or_else(text, "")


def _is_exact_match(
    expected: Column, expected_type: DataType, actual: Column, actual_type: DataType
) -> Column:
    """Fast-path equality check: true for most matching cells, and never true if the normalised values differ."""
    if expected_type == actual_type:
        return expected.eqNullSafe(actual)
    if not isinstance(actual_type, StringType):
        return lit(False)
    text_matches = expected.cast("string") == actual
    if isinstance(expected_type, IntegralType | DecimalType):
        # Strings with an exponent or more than twelve digits are not parsed as numbers.
        return text_matches & (length(actual) <= 12) & ~actual.contains("E")
    if isinstance(expected_type, TimestampNTZType):
        return text_matches & (length(actual) == len("2026-03-14 09:30:00"))
    return text_matches if isinstance(expected_type, DateType) else lit(False)


def compare_cells(
    expected_df: DataFrame, actual_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the per-column share of cells in `expected_df` that `actual_df` matches, joining on the unique `key`."""
    columns = [name for name in expected_df.columns if name not in key]

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        values = [
            col(name).alias(f"{prefix}_{index}") for index, name in enumerate(columns)
        ]
        return df.select(*key, *values, lit(True).alias(prefix))

    def count_matches(index: int, name: str) -> Column:
        expected = col(f"_expected_{index}"), expected_df.schema[name].dataType
        actual = col(f"_found_{index}"), actual_df.schema[name].dataType
        is_match = when(_is_exact_match(*expected, *actual), True).otherwise(
            comparable(*expected) == comparable(*actual)
        )
        return count_if(col("_expected") & col("_found") & is_match)

    joined = prefix_columns(expected_df, "_expected").join(
        prefix_columns(actual_df, "_found"), list(key), "full"
    )
    counts = [
        entry
        for index, name in enumerate(columns)
        for entry in (lit(name), count_matches(index, name))
    ]
    totals = joined.agg(
        create_map(*counts).alias("agreeing"),
        expr("count(_expected) AS cells"),
        expr("count_if(_found IS NULL) AS missing_keys"),
        expr("count_if(_expected IS NULL) AS extra_keys"),
    )
    by_column = totals.select(
        "*", explode("agreeing").alias("column_name", "correct_cells")
    )
    accuracy = safe_divide("correct_cells", "cells").alias("accuracy")
    return by_column.select(
        "column_name", "cells", "correct_cells", accuracy, "missing_keys", "extra_keys"
    )
