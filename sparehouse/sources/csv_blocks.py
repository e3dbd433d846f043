"""Split CSV files of any size into records in parallel, with support for multiline values.

Files are read as lines, block by block. Whether a line starts inside a quoted value depends on all preceding lines,
but there are only two possible quote states. Each slice of a file is therefore evaluated for both, and the results are
stored in two-element arrays: index 0 assumes a start outside quotes and index 1 a start inside. A summary with one row
per slice then resolves the actual start state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    last,
    lit,
    max_by,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sparehouse.functions.csv_text import ends_inside_quotes
from sparehouse.functions.text import or_else
from sparehouse.operators.frames import alias_columns
from sparehouse.operators.joins import matched
from sparehouse.plans.scratch import Materializer

FILE_PATTERN = "*.{csv,csv.gz}"

SLICE_KEY = ["file_path", "block", "part"]
LINES_PER_SLICE = 1_000_000


def read_lines(spark: SparkSession, path: str, keep: Materializer) -> DataFrame:
    """Read the CSV files in a folder as lines, scanning each file once.

    Each row has `file_path`, `line_number`, `value`, `starts_inside`, `ends_inside` and `number`, the record number
    within the file.
    """
    lines = keep(_read_lines_with_quote_states(spark, path))
    return matched(lines, keep(_resolve_slice_states(lines)), SLICE_KEY).selectExpr(
        "file_path",
        "lines_before + place AS line_number",
        "value",
        "starts[start] AS starts_inside",
        "ends[int(starts[start])] AS ends_inside",
        "records_before + numbers[start] AS number",
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into rows of `file_path`, `number` and `record`. Accepts LF or CRLF and skips empty records."""
    single_line = lines.where(~_is_fragment() & _is_non_empty()).select(
        "file_path", "number", "value"
    )
    records = single_line.union(
        lines.where(_is_fragment())
        .groupBy("file_path", "number")
        .agg(_join_fragments(lit(True)))
    )
    return records.select(
        "file_path", "number", _strip_line_ending("value").alias("record")
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Compute each file's `records` count, `header`, final quote state (`ends_inside`) and `file_sha256` in one pass.

    The fingerprint is a digest of the hashes of the numbered lines, so no task needs the whole file.
    """
    salted_hashes = [
        bit_xor(xxhash64(lit(salt), "line_number", "value")) for salt in (0, 1)
    ]
    aggregations = alias_columns(
        records=F.max("number"),
        header=_join_fragments(
            (col("number") == 1) & (_is_fragment() | _is_non_empty())
        ),
        ends_inside=max_by("ends_inside", "line_number"),
        file_sha256=sha2(concat_ws(",", count("*"), *salted_hashes), 256),
    )
    header = when(col("records") > 0, _strip_line_ending("header"))
    return lines.groupBy("file_path").agg(*aggregations).withColumn("header", header)


def _join_fragments(condition: Column) -> Column:
    fragments = collect_list(when(condition, struct("line_number", "value")))
    return array_join(sort_array(fragments)["value"], "\n")


def _strip_line_ending(column: str) -> Column:
    return expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _is_fragment() -> Column:
    return expr("starts_inside OR ends_inside")


def _is_non_empty() -> Column:
    return ~col("value").isin("", "\r")


def _preceding_rows_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _with_start_quote_states(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add `starts`, each row's starting quote state for both possible initial states of its window partition.

    The input column `ends` holds each row's end state for both of its own start states. A row preserves the state,
    toggles it, or resets it to a fixed value, as a row with a stray quote does.
    """
    with_parity = rows.withColumn(
        "flipped",
        expr("count_if(ends[0] AND NOT ends[1])").over(_preceding_rows_window(order))
        % 2
        == 1,
    )
    last_reset = last(
        expr("if(ends[0] = ends[1], ends[0] != flipped, NULL)"), ignorenulls=True
    ).over(_preceding_rows_window(order))
    start_states = array(
        *[or_else("reset", in_quotes) != col("flipped") for in_quotes in (False, True)]
    )
    return (
        with_parity.withColumn("reset", last_reset)
        .withColumn("starts", start_states)
        .drop("flipped", "reset")
    )


def _read_lines_with_quote_states(spark: SparkSession, path: str) -> DataFrame:
    value = col("value")
    quoted_end_states = array(
        ends_inside_quotes(value), ends_inside_quotes(concat(lit('"'), value))
    )
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter=FILE_PATTERN).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
    )
    sliced = lines.withColumn("part", expr(f"line DIV {LINES_PER_SLICE}"))
    window = (
        Window.partitionBy(SLICE_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_states = when(value.contains('"'), quoted_end_states).otherwise(
        lit([False, True])
    )
    record_numbers = [
        count_if(~col("starts")[state] & _is_non_empty()).over(window)
        for state in (0, 1)
    ]
    position_columns = {
        "place": row_number().over(window),
        "numbers": array(*record_numbers),
    }
    return (
        _with_start_quote_states(sliced.withColumn("ends", end_states), window)
        .withColumns(position_columns)
        .drop("line")
    )


def _resolve_slice_states(lines: DataFrame) -> DataFrame:
    aggregations = alias_columns(
        ends=array(
            *[expr(f"max_by(ends[int(starts[{state}])], place)") for state in (0, 1)]
        ),
        counts=expr("array(max(numbers[0]), max(numbers[1]))"),
        lines=count("*"),
    )
    window = Window.partitionBy("file_path").orderBy("block", "part")
    slices = _with_start_quote_states(
        lines.groupBy(SLICE_KEY).agg(*aggregations), window
    ).withColumn("start", expr("int(starts[0])"))
    offsets = alias_columns(
        records_before=or_else(
            expr("sum(counts[start])").over(_preceding_rows_window(window)), 0
        ),
        lines_before=or_else(F.sum("lines").over(_preceding_rows_window(window)), 0),
    )
    return slices.select(*SLICE_KEY, "start", *offsets)
