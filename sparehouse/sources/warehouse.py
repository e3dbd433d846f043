"""Published tables, stored as Parquet folders with atomic commits.

Each write goes to a new folder under the table and becomes visible only once an empty commit marker references it.
A failed or interrupted job therefore leaves existing rows intact, and nothing is ever deleted:

    clean/clean_parts/3f2a.../part-00000.parquet
    clean/clean_parts/_commits/00000002.replace..3f2a...

Only one job may replace a table at a time; concurrent reads are safe.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sparehouse.sources.filesystem import HadoopPath

Validator = Callable[[DataFrame], None]

# Partitioned tables are the largest, and Snappy compresses their repeated monetary amounts poorly.
PARTITIONED_CODEC = "zstd"


class _Commit(NamedTuple):
    number: str
    mode: str
    tag: str
    folder: str


def table_name(label: str) -> str:
    """Sanitise a label from the data for use as a folder name, keeping distinct labels distinct."""
    if re.fullmatch("[a-z0-9][a-z0-9_]{0,99}", label):
        return label
    slug = re.sub("[^a-z0-9]+", "_", label.lower()).strip("_")[:60] or "table"
    return f"{slug}-{hashlib.sha256(label.encode()).hexdigest()[:12]}"


class Warehouse:
    """Reads and writes tables under a root folder, with names such as 'clean/clean_parts'.

    A write may have a `tag`, which must not contain dots. Tags let a restarted job detect what it has
    already written, and let readers scan only the part of a log that they need.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def replace(
        self,
        name: str,
        df: DataFrame,
        tag: str = "",
        check: Validator | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows. Nothing is committed if `check` raises on them."""
        return self._write(name, df, "replace", tag, check, partition_by)

    def append(self, name: str, df: DataFrame, tag: str = "") -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._write(name, df, "append", tag)

    def replace_part(self, name: str, df: DataFrame, tag: str) -> DataFrame:
        """Overwrite only the rows previously written with `tag`, and return the new rows."""
        return self._write(name, df, "part", tag)

    def read(self, name: str, tag: str | None = None) -> DataFrame:
        """Read the table, or only the rows written with `tag`."""
        df = self.read_if_present(name, tag)
        if df is None:
            raise FileNotFoundError(f"no job has published {name} in {self.root}")
        return df

    def read_if_present(self, name: str, tag: str | None = None) -> DataFrame | None:
        """Like `read`, but return None if nothing has been published."""
        folders = self.folders(name, tag)
        return self.spark.read.parquet(*folders) if folders else None

    def folders(self, name: str, tag: str | None = None) -> list[str]:
        """Return the table's active data folders, optionally filtered by `tag`."""
        return [
            f"{self.root}/{name}/{commit.folder}"
            for commit in self._current(name)
            if tag in (None, commit.tag)
        ]

    def write_report(self, name: str, markdown: str) -> None:
        """Write a Markdown report to the `reports` folder, with a timestamp suffix in the file name."""
        path = f"{self.root}/reports/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.md"
        HadoopPath(self.spark, path).create_file(markdown)

    def tags(self, name: str) -> list[str]:
        """Return the tags of the active commits, oldest first, or an empty list if the table does not exist."""
        return [commit.tag for commit in self._current(name)]

    def unused_folders(self, name: str) -> list[str]:
        """Return the folders of superseded or uncommitted writes, for the storage retention job to expire."""
        active_folders = {commit.folder for commit in self._current(name)} | {
            "_commits"
        }
        folders = HadoopPath(self.spark, f"{self.root}/{name}").names()
        return [
            f"{self.root}/{name}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        tag: str,
        check: Validator | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        folder = uuid4().hex
        path = f"{self.root}/{name}/{folder}"
        df.write.parquet(
            path,
            partitionBy=partition_by,
            compression=PARTITIONED_CODEC if partition_by else None,
        )
        if (
            partition_by
            and not HadoopPath(self.spark, f"{path}/{partition_by}=*").has_matches()
        ):
            # An empty partitioned write creates no data files, so write an empty file to preserve the schema.
            df.limit(0).write.parquet(path, mode="append")
        written_df = self.spark.read.schema(df.schema).parquet(path)
        if check:
            check(written_df)
        commit_number = (
            len(HadoopPath(self.spark, f"{self.root}/{name}/_commits").names()) + 1
        )
        marker = ".".join(_Commit(f"{commit_number:08d}", mode, tag, folder))
        HadoopPath(self.spark, f"{self.root}/{name}/_commits/{marker}").create_file()
        return written_df

    def _current(self, name: str) -> list[_Commit]:
        """Return the commits from the last full overwrite onwards, excluding those superseded by `replace_part`."""
        markers = HadoopPath(self.spark, f"{self.root}/{name}/_commits").names()
        commits = [
            _Commit(*marker.split(".")) for marker in markers if marker[0].isdigit()
        ]
        start = max(
            (index for index, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        )
        latest_parts = {
            commit.tag: commit for commit in commits if commit.mode == "part"
        }
        return [
            commit
            for commit in commits[start:]
            if commit >= latest_parts.get(commit.tag, commit)
        ]
