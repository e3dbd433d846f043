"""SparkSession creation and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the jobs rely on in every session, including one created by the caller.
JOB_DEFAULTS = {
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write to several table partitions concurrently instead of sorting all its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A layer build compiles several hundred small stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one set by spark-submit is used."""
    builder = SparkSession.builder.appName("sparehouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> None:
    """Apply `JOB_DEFAULTS` and `extra_defaults` to a session without overriding values that are already set."""
    for key, value in {**JOB_DEFAULTS, **(extra_defaults or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
