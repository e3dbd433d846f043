"""Table definitions: each table is a plain function of DataFrames that declares its upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True, eq=False)
class Table:
    """A node in the pipeline DAG. Calling it invokes `build` directly, so it also works on other DataFrames.

    keep: materialize the result once per run instead of recomputing it for each downstream step.
    stored_as: the warehouse table to publish to, such as 'clean/clean_parts'.
    key: the primary key columns, validated before the table is published.
    check: an extra validation before publishing. It receives the written DataFrame and the inputs, and raises on failure.
    partition_by: the partition column of the published table.
    """

    build: Callable[..., Any]
    inputs: tuple[Table | Setting, ...] = ()
    keep: bool = False
    stored_as: str | None = None
    key: Sequence[str] = ()
    check: Callable[..., None] | None = None
    partition_by: str | None = None

    def __call__(self, *inputs: Any) -> Any:
        return self.build(*inputs)

    @property
    def layer(self) -> str | None:
        """The warehouse layer that stores the table, if any."""
        return self.stored_as and self.stored_as.partition("/")[0]

    @property
    def name(self) -> str:
        """The table's name within its layer, falling back to the name of its build function."""
        return (
            self.stored_as.partition("/")[2] if self.stored_as else self.build.__name__
        )


@dataclass(frozen=True)
class Setting:
    """An input injected by the run."""

    name: str


SPARK = Setting("spark")
PROJECT = Setting("project")
WAREHOUSE = Setting("warehouse")
# Injects the run itself, so a table can lazily resolve an input that it only needs conditionally.
RUN = Setting("run")


def table(
    *inputs: Table | Setting,
    keep: bool = False,
    stored_as: str | None = None,
    key: Sequence[str] = (),
    partition_by: str | None = None,
) -> Callable[[Callable[..., Any]], Table]:
    """Declare the decorated function as a table whose arguments are `inputs`, in order."""
    return lambda build: Table(
        build, inputs, keep, stored_as, key, partition_by=partition_by
    )
