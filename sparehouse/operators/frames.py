"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids a Python worker and gives Spark a known size."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `groupBy` and `agg`."""
    return [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return one row per table, with its name in `name_col` and its row count in `count_col`."""
    return union_all(
        df.selectExpr(f"'{name}' AS {name_col}", f"count(*) AS {count_col}")
        for name, df in tables.items()
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Conform a DataFrame to a DDL schema, dropping extra columns and filling missing ones with nulls."""
    return df.to(StructType.fromDDL(schema))
