"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    to_json,
    transform,
    xxhash64,
    zip_with,
)

from sparehouse.functions.text import evaluate_once

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

# Composite document key for intermediate tables; handles null and duplicate ids. Sorts by id, nulls last.
DOCUMENT_KEY = ["id_key", "text_key"]
MAX_ID = 2**63 - 1

MAX_BROADCAST_BYTES = 16 << 20

# Takes a struct column and returns new columns by name.
DeriveColumns = Callable[[Column], Mapping[str, Column]]


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    id_key = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [id_key.alias("id_key"), xxhash64("text").alias("text_key")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key and text, replacing null text with an empty string."""
    return docs.select(*document_key(), coalesce("text", lit("")).alias("text"))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    temp_col = _temp_column_name()
    packed = docs.withColumn(temp_col, struct)
    return packed.withColumns(
        {
            field: col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a full scan shows `df` fits in `MAX_BROADCAST_BYTES`; otherwise return it unchanged.

    The other join side is a corpus or its index, which costs far more to shuffle than Spark's default threshold assumes.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(F.struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def with_derived_columns(
    docs: DataFrame, results: DataFrame, derive: DeriveColumns
) -> DataFrame:
    """Left join `results` on the document key and add columns derived from the joined row, which is null if unmatched.

    `results` is read twice, so it should be materialized.
    """
    keyed_docs, key_cols = _with_key(docs)
    result_col = _temp_column_name()
    packed = results.select(
        *DOCUMENT_KEY, F.struct(*results.drop(*DOCUMENT_KEY).columns).alias(result_col)
    )
    joined = keyed_docs.join(
        broadcast_if_small(packed).toDF(*key_cols, result_col), key_cols, "left"
    )
    return joined.withColumns(dict(derive(col(result_col)))).drop(*key_cols, result_col)


def select_distinct_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in `selected_keys`, deduplicated by key."""
    keyed_docs, key_cols = _with_key(docs)
    return (
        keyed_docs.dropDuplicates(key_cols)
        .join(selected_keys.select(DOCUMENT_KEY).toDF(*key_cols), key_cols, "left_semi")
        .drop(*key_cols)
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `excluded_keys`."""
    keyed_docs, key_cols = _with_key(docs)
    return keyed_docs.join(
        broadcast_if_small(excluded_keys.select(DOCUMENT_KEY)).toDF(*key_cols),
        key_cols,
        "left_anti",
    ).drop(*key_cols)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) intervals into one sorted `spans` array per document."""
    window_spec = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("stretch", count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def spans_or_empty(spans: Column) -> Column:
    """Coalesce null `spans` to an empty array."""
    return coalesce(spans, F.array())


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by merged spans, or zero for null."""
    return total(
        transform(spans_or_empty(spans), lambda span: span["end"] - span["start"])
    )


def slices_outside_spans(items: Column, spans: Column) -> Column:
    """Return the slices of an array before, between and after the merged spans."""

    def slice_gaps(array: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(array))
        return zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    return evaluate_once(items, slice_gaps)


def _with_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    key_cols = [_temp_column_name() for _ in DOCUMENT_KEY]
    return docs.withColumns(dict(zip(key_cols, document_key(), strict=True))), key_cols


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"
