"""Helpers for inspecting the shuffles in a DataFrame's physical plan."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle, planned with the auto-broadcast join threshold set to zero."""
    conf = df.sparkSession.conf
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = conf.get(threshold_key)
    conf.set(threshold_key, "0")
    try:
        with redirect_stdout(StringIO()) as plan:
            df.select("*").explain("formatted")
    finally:
        conf.set(threshold_key, original_threshold)
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the planned shuffles whose input includes the column."""
    return sum(column in columns for columns in get_shuffle_columns(df))
