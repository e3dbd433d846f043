"""Session setup for the corpus operators, and helpers for running NumPy code on batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from sparehouse.llm.arrays import chunk_slices
from sparehouse.plans.scratch import Materializer, scratch_path, working_tables
from sparehouse.session import apply_defaults
from sparehouse.sources.filesystem import HadoopPath

# Documents are large rows, so limit Arrow batches by bytes rather than row count to bound Python worker memory.
SESSION_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply `SESSION_DEFAULTS` without overriding settings the user has configured."""
    apply_defaults(spark, SESSION_DEFAULTS)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer that writes intermediate tables to shared storage so they survive executor loss.

    Every step ends by writing a table, after which its shuffle files only waste executor disk space. Shuffle cleanup
    is therefore enabled by default within the block, so Spark deletes them after each step.
    """
    apply_session_defaults(spark)
    cleanup_was_unset = spark.conf.get(SHUFFLE_CLEANUP, None) is None
    apply_defaults(spark, {SHUFFLE_CLEANUP: "true"})
    try:
        with working_tables(spark, label) as materializer:
            yield materializer
    finally:
        if cleanup_was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP)


def prepare_workers(spark: SparkSession) -> None:
    """Call `apply_session_defaults` and ship the library to the executors so it need not be installed on them."""
    apply_session_defaults(spark)
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parent.parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{scratch_path(spark, 'library')}/{package_dir.name}-modules.zip"
    HadoopPath(spark, zip_path).create_file(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `batch_fn` to `text` in an Arrow UDF, passing size-limited chunks of non-null, valid UTF-8."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in chunk_slices(texts)]
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again in a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(valid_text())


def valid_text() -> Column:
    """Sanitise `text` for Python, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")
