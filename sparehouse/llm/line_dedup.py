"""Deduplicate runs of consecutive lines across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count,
    flatten,
    inline,
    lit,
    md5,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from sparehouse.functions.text import evaluate_once
from sparehouse.llm.documents import (
    DOCUMENT_KEY,
    slices_outside_spans,
    total_span_length,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    with_derived_columns,
)
from sparehouse.llm.runtime import workspace
from sparehouse.operators.joins import matched
from sparehouse.plans.scratch import materialize

PADDING = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate runs of `window` consecutive lines from `text`, keeping the first occurrence.

    Adds `removed_lines` (zero-based, end-exclusive line spans) and `n_removed_lines`. Occurrences are ordered by
    document ID, then by position, so duplicates within a document are also removed. Lines are trimmed before
    comparison. Blank lines are excluded from windows and are removed only when they fall inside a removed window.
    Null text and text with fewer lines than a window are unchanged; a fully duplicated text becomes empty.
    """

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        spans = duplicates["spans"]
        deduplicated_text = array_join(
            flatten(slices_outside_spans(split("text", "\n"), spans)), "\n"
        )
        text = when(spans.isNull(), col("text")).otherwise(deduplicated_text)
        return {
            "text": text,
            "removed_lines": spans_or_empty(spans),
            "n_removed_lines": total_span_length(spans),
        }

    return with_derived_columns(
        docs, repeated_lines(docs, window), build_output_columns
    )


def repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the document key and merged duplicate line `spans` for each document that repeats a window.

    To handle skew from very common windows, the first occurrence is a minimum that is partially aggregated before
    the shuffle, and adaptive query execution can split the join back to the other occurrences.
    """
    if window < 1:
        raise ValueError("window must be positive")
    position = struct(*DOCUMENT_KEY, "start")
    with workspace(docs.sparkSession, "line_windows") as materialize_temp:
        windows_df = materialize_temp(
            select_keyed_texts(docs).select(
                *DOCUMENT_KEY, inline(_hash_line_windows(col("text"), window))
            )
        )
        first_seen_df = windows_df.groupBy("digest").agg(
            F.min(position).alias("first"), count("*").alias("occurrences")
        )
        duplicates_df = matched(
            windows_df, first_seen_df.where("occurrences > 1"), "digest"
        ).where(position != col("first"))
        return materialize(merge_spans(duplicates_df), "repeated_lines")


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return the `start`, `end` and 128-bit `digest` of each sliding window of `window_size` non-blank lines."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(PADDING)).alias("line")
        )

    def hash_window(window_lines: Column) -> Column:
        return struct(
            window_lines[0]["number"].alias("start"),
            (window_lines[window_size - 1]["number"] + 1).alias("end"),
            unhex(md5(array_join(window_lines["line"], "\n"))).alias("digest"),
        )

    def build_windows(lines: Column) -> Column:
        slices = transform(
            lines, lambda _, start: F.slice(lines, start + 1, window_size)
        )
        return transform(
            F.filter(slices, lambda window_lines: size(window_lines) == window_size),
            hash_window,
        )

    return evaluate_once(
        F.filter(
            transform(split(text, "\n"), to_numbered_line),
            lambda line: line["line"] != "",
        ),
        build_windows,
    )
