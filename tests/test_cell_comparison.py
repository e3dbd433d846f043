"""Tests for comparing typed cells with raw strings. All values and format variants are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import col, raise_error

from sparehouse.operators.frames import literal_frame
from sparehouse.quality import accuracy

TEXTS = [
    None,
    "",
    "5",
    " 5",
    "5.00",
    "5.005",
    "-7",
    "1234567890123",
    "0E-8",
    "0.00000000",
    "true",
    "Y",
    "n/a",
]
TEXTS += [
    "2026-03-14",
    "2026-03-14 09:30:00",
    "2026-03-14T10:00",
    "+12026-03-14 09:30:00",
]


@pytest.mark.parametrize(
    "kind",
    [
        "string",
        "bigint",
        "decimal(14,2)",
        "decimal(20,8)",
        "double",
        "boolean",
        "date",
        "timestamp_ntz",
    ],
)
def test_cells_match_iff_normalized_values_are_equal(spark, kind):
    rows = [(row_id, *pair) for row_id, pair in enumerate(product(TEXTS, TEXTS))]
    strings_df = literal_frame(spark, rows, "id int, trusted string, raw string")
    pairs_df = strings_df.withColumn("trusted", col("trusted").try_cast(kind))
    expected, actual = (
        accuracy.comparable(col(name), pairs_df.schema[name].dataType)
        for name in ("trusted", "raw")
    )
    trusted_df, raw_df = (
        pairs_df.selectExpr("id", f"{name} AS cell") for name in ("trusted", "raw")
    )
    assert (
        accuracy.compare_cells(trusted_df, raw_df, ["id"]).first().correct_cells
        == pairs_df.where(expected == actual).count()
    )


def test_skips_parsing_when_string_representations_match(spark, monkeypatch):
    monkeypatch.setattr(
        accuracy,
        "comparable",
        lambda value, _: raise_error(value.cast("string")).cast("string"),
    )
    rows = [(1, "P1", "5", "2.50", "2026-03-14")]
    raw_df = literal_frame(
        spark, rows, "id int, part string, qty string, price string, day string"
    )
    trusted_df = raw_df.selectExpr(
        "id", "part", "bigint(qty)", "cast(price AS decimal(14,2))", "date(day)"
    )
    assert [
        row.accuracy
        for row in accuracy.compare_cells(trusted_df, raw_df, ["id"]).collect()
    ] == [1.0] * 4
