"""Command-line interface for running a job by name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from sparehouse.jobs import Job, discover_jobs
from sparehouse.planning.scenarios import Scenario
from sparehouse.plans.project import DEFAULT_REPORT_DATE, LAYERS, Period, Project
from sparehouse.session import build_session

# Jobs that continue after a file or rule fails and report each step's `status` in their result.
JOBS_WITH_STEP_STATUS = (
    "load_csv_extracts",
    "load_raw_files",
    "ingest_external_feeds",
    "run_quality_checks",
)


def _period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


def _scenario(text: str) -> Scenario:
    name, *factors = text.split(":")
    return Scenario(name, *map(float, factors))


# argparse settings for job-specific parameters, keyed by type annotation. Other types are for Python callers only.
OPTIONS = {
    "int": {"type": int},
    "str": {},
    "str | None": {},
    "Period | None": {"type": _period, "metavar": "FIRST..LAST"},
    "Sequence[Scenario]": {
        "type": _scenario,
        "nargs": "+",
        "metavar": "NAME:DEMAND[:LEAD_TIME[:SERVICE]]",
    },
}


def _get_cli_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in list(inspect.signature(job).parameters.values())[2:]
        if param.annotation in OPTIONS
    ]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--raw", required=True, help="the folder of raw tables")
    common.add_argument(
        "--warehouse", help="where tables and logs are published (default: thrown away)"
    )
    common.add_argument(
        "--stored",
        nargs="+",
        default=[],
        choices=LAYERS,
        help="layers to read from the warehouse",
    )
    common.add_argument(
        "--report-date",
        type=date.fromisoformat,
        default=DEFAULT_REPORT_DATE,
        help="YYYY-MM-DD",
    )
    common.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )

    parser = argparse.ArgumentParser(
        prog="sparehouse", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for param in _get_cli_parameters(job):
            required_or_default = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **required_or_default,
                **OPTIONS[param.annotation],
            )
    return parser


def _has_failed_steps(job: Job, result: DataFrame) -> bool:
    return (
        job.__name__ in JOBS_WITH_STEP_STATUS
        and not result.where("status IN ('failed', 'error')").isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit code 1 if it completed but any of its files or rules failed."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    project = Project(args.raw, args.warehouse, tuple(args.stored), args.report_date)
    result = args.job(
        spark,
        project,
        **{
            param.name: getattr(args, param.name)
            for param in _get_cli_parameters(args.job)
        },
    )
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    else:
        result.cache().show(40, truncate=60)
    return int(_has_failed_steps(args.job, result))
