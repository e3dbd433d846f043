"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sparehouse.sources.filesystem import HadoopPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Writes a DataFrame to shared storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create a unique directory on shared storage and return its path. It is deleted when the application exits."""
    path = _new_path(spark, label)
    HadoopPath(spark, path).create_temporary_folder()
    return path


def materialize(
    frame: DataFrame, label: str = "step", reader: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using the `reader` session if given or else its own.

    Parquet is used instead of `checkpoint()` because it enables column pruning and gives Spark accurate
    size statistics, so the result is broadcast only if it is small.
    """
    return _materialize_to_parquet(
        frame,
        f"{scratch_path(frame.sparkSession, label)}/rows",
        reader or frame.sparkSession,
    )


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose output is deleted when the `with` block exits."""
    temp_dir = _new_path(spark, label)
    cleanup = HadoopPath(spark, temp_dir).create_temporary_folder()
    try:
        yield lambda frame: _materialize_to_parquet(
            frame, f"{temp_dir}/{uuid4().hex}", spark
        )
    finally:
        cleanup()


def _materialize_to_parquet(
    frame: DataFrame, path: str, reader: SparkSession
) -> DataFrame:
    frame.write.parquet(path)
    return reader.read.schema(frame.schema).parquet(path)


def _new_path(spark: SparkSession, label: str) -> str:
    return f"{_get_shared_dir(spark).rstrip('/')}/sparehouse-{label}-{uuid4().hex}"


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="sparehouse-")
