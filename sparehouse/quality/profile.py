"""Column-level profiling of the raw ERP extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sparehouse.operators.frames import union_all
from sparehouse.plans.project import Project
from sparehouse.plans.run import Run
from sparehouse.sources import layouts, raw

# 2^14 HyperLogLog registers per column keep the standard error below 1%.
SKETCH_BITS = 14


def profile_columns(
    df: DataFrame, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Compute row, missing, padded and approximate distinct counts for each string column in a single scan."""
    profile_exprs = [f"""named_struct(
            'column_name', '{name}',
            'row_count', count(*),
            'missing_values', count(*) - count_if(`{name}` != ''),
            'padded_values', count_if(startswith(`{name}`, ' ') OR endswith(`{name}`, ' ')),
            'distinct_estimate', hll_sketch_estimate(hll_sketch_agg(nullif(`{name}`, ''), {SKETCH_BITS}))
        )""" for name in columns]
    aggregated = df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return aggregated.selectExpr(f"'{table_name}' AS source_table", "inline(profiles)")


def raw_column_profile(spark: SparkSession, project: Project | str) -> DataFrame:
    """Profile every column of the five raw ERP extracts."""
    run = Run(spark, project)
    return union_all(
        profile_columns(run.get(raw.EXTRACTS[layout]), layout.name, layout.readers)
        for layout in layouts.DOCUMENTS
    )
