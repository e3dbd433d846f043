"""Discovery of jobs that can be run by name. A job takes a SparkSession and a project, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

PACKAGES = ("sources", "quality", "clean", "mart", "kpis", "planning", "streaming")

Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "project",
    ]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `PACKAGES` whose first parameters are `spark` and `project`, keyed by name."""
    jobs: dict[str, Job] = {}
    for package in (import_module(f"sparehouse.{name}") for name in PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(inspect.getmembers(import_module(module.name), _is_job))
    return jobs
