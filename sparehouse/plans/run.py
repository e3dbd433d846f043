"""A single job execution that builds each required table exactly once."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import replace
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparehouse.operators.constraints import assert_primary_key
from sparehouse.plans.project import Project
from sparehouse.plans.scratch import materialize, scratch_path
from sparehouse.plans.tables import RUN, Setting, Table
from sparehouse.plans.threads import map_concurrently
from sparehouse.session import apply_defaults
from sparehouse.sources.warehouse import Warehouse


class Run:
    """Builds tables on demand in dependency order, running independent builds concurrently.

    Runs share no state. `given` overrides selected tables with prebuilt DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        project: Project | str,
        given: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.project = (
            project if isinstance(project, Project) else Project(str(project))
        )
        self._given = given or {}
        self._results: dict[Table, Future] = {}
        self._to_publish: set[Table] = set()
        self._warehouse_dir = self.project.warehouse_dir
        self._lock = RLock()

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse this run publishes to."""
        with self._lock:
            self._warehouse_dir = self._warehouse_dir or scratch_path(
                self.spark, "warehouse"
            )
        return Warehouse(self.spark, self._warehouse_dir)

    @property
    def project_with_warehouse(self) -> Project:
        """The project with `warehouse_dir` set to this run's warehouse, even if temporary, so other jobs can use it."""
        return replace(self.project, warehouse_dir=self.warehouse.root)

    def reading(self, layer: str, *shared_tables: Table) -> Run:
        """Return a new run that reads `layer` from this run's warehouse and reuses its results for `shared_tables`."""
        project = replace(
            self.project_with_warehouse,
            stored_layers=(*self.project.stored_layers, layer),
        )
        return Run(
            self.spark,
            project,
            dict(zip(shared_tables, self.get_all(*shared_tables), strict=True)),
        )

    def get(self, target: Table | Setting) -> Any:
        """Resolve a table or run parameter. The first caller builds the table; other callers block on its result."""
        if isinstance(target, Setting):
            return self if target is RUN else getattr(self, target.name)
        new_future: Future = Future()
        with self._lock:
            future = self._results.setdefault(target, new_future)
        if future is new_future:
            try:
                future.set_result(self._build(target))
            except BaseException as error:
                future.set_exception(error)
        return future.result()

    def get_all(self, *targets: Table | Setting) -> list[Any]:
        """Resolve several tables or run parameters, building the tables concurrently."""
        with self._lock:
            pending_tables = [
                table
                for table in targets
                if isinstance(table, Table) and table not in self._results
            ]
        map_concurrently(self.spark, self.get, pending_tables)
        return [self.get(table) for table in targets]

    def publish(self, *tables: Table) -> list[DataFrame]:
        """Overwrite these tables in the warehouse. Downstream steps read the published data."""
        with self._lock:
            already_built = {
                table for table in tables if table in self._results
            } - self._to_publish
            self._to_publish.update(tables)

        def publish_table(table: Table) -> DataFrame:
            return (
                self._store(table, self.get(table))
                if table in already_built
                else self.get(table)
            )

        return map_concurrently(self.spark, publish_table, tables)

    def _build(self, table: Table) -> Any:
        if table in self._given:
            df = self._given[table]
        elif self._is_stored(table):
            return self.warehouse.read(table.stored_as)
        else:
            df = table.build(*self.get_all(*table.inputs))
        if table in self._to_publish:
            return self._store(table, df)
        return materialize(df, table.name) if table.keep else df

    def _is_stored(self, table: Table) -> bool:
        """Return whether to read the table from the warehouse: its layer is stored and this run is not overwriting it."""
        with self._lock:
            will_overwrite = any(
                table.stored_as == other.stored_as for other in self._to_publish
            )
        return table.layer in self.project.stored_layers and not will_overwrite

    def _store(self, table: Table, df: DataFrame) -> DataFrame:
        def validate(written_df: DataFrame) -> None:
            if table.key:
                assert_primary_key(written_df, table.key, table.stored_as)
            if table.check:
                table.check(written_df, *self.get_all(*table.inputs))

        return self.warehouse.replace(
            table.stored_as, df, check=validate, partition_by=table.partition_by
        )
