"""Shared streaming utilities: file sources, deduplication and exactly-once batch writes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit

from sparehouse.operators.duplicates import last_per_group, drop_null_keys
from sparehouse.operators.frames import (
    conform_to_schema,
    literal_frame,
    alias_columns,
    union_all,
)
from sparehouse.operators.joins import found_in
from sparehouse.plans.scratch import working_tables
from sparehouse.session import apply_defaults
from sparehouse.sources.layouts import RawTableLayout
from sparehouse.sources.warehouse import Warehouse

# State holds a row for every key ever seen, so keep it on executor disks (RocksDB) and use changelog checkpointing.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Live table segments are compacted into one when this many of them each cover the same number of batches.
PIECES_PER_MERGE = 8
# Keys that differ only in their last characters share a bucket. IDs increase over time, so a batch touches few buckets.
BUCKETS, BUCKET_DIGITS = 1024, 4


@dataclass(frozen=True)
class Inbox:
    """A source folder that receives a raw table's Parquet files in row order."""

    folder: str
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession, layout: RawTableLayout) -> DataFrame:
        """Read the folder as a streaming DataFrame with typed columns."""
        reader = spark.readStream.schema(layout.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return layout.typed(reader.parquet(self.folder))


def with_first_seen_markers(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a marker row with each key's `first_row_no` to the batch in which that key first appears.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all rows for a key to one task.
    This aggregation combines on the map side and stores keys and row numbers in state rather than full rows.
    A key is new if all its occurrences have the same batch timestamp. There is no watermark, because
    duplicates can arrive arbitrarily late.
    """
    timestamped_df = drop_null_keys(stream_df, key).withColumn(
        "_batch_time", current_timestamp()
    )
    key_aggs = alias_columns(
        first_row_no=F.min("row_no"),
        first_seen=F.min("_batch_time"),
        last_seen=F.max("_batch_time"),
    )
    new_keys_df = (
        timestamped_df.groupBy(*key).agg(*key_aggs).where("first_seen = last_seen")
    )
    return union_all([stream_df, new_keys_df.select("first_row_no")])


def filter_first_occurrences(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a batch from `with_first_seen_markers`, keeping only each key's first occurrence in the stream."""
    markers_df = batch_df.where("first_row_no IS NOT NULL").selectExpr(
        "first_row_no AS row_no"
    )
    return batch_df.drop("first_row_no").join(markers_df, "row_no")


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each pending micro-batch and its ID, then stop.

    Each batch is materialized first, so `process_batch` can reread it and its joins use adaptive query execution.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(warehouse.spark, "batch") as materialize:
            process_batch(materialize(batch_df), batch_id)

    apply_defaults(stream_df.sparkSession, STREAM_DEFAULTS)
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start().awaitTermination()


def get_active_segment_ids(batch_count: int) -> list[int]:
    """Return the active segments' batch IDs. Their count is the digit sum of `batch_count` in base `PIECES_PER_MERGE`."""
    segment_ids = []
    while batch_count:
        segment_ids.append(batch_count - 1)
        batches_in_segment = 1
        while batch_count % (batches_in_segment * PIECES_PER_MERGE) == 0:
            batches_in_segment *= PIECES_PER_MERGE
        batch_count -= batches_in_segment
    return segment_ids


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that each batch upserts into by publishing one segment of changed rows.

    Segments are merged by tiered compaction, so the segment count and write amplification grow only
    logarithmically with the number of batches. Segment IDs are computed rather than found by listing a folder.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    schema: str

    def rows(
        self, touched_by: DataFrame | None = None, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally only those matching `touched_by` on the key or the key prefix `on`."""
        stored_df = self._read(get_active_segment_ids(self._batches()))
        if touched_by is not None:
            buckets = [
                row[0] for row in touched_by.select(self._bucket()).distinct().collect()
            ]
            stored_df = found_in(
                stored_df.where(col("bucket").isin(buckets)), touched_by, on or self.key
            )
        return last_per_group(stored_df, self.key, "batch_id").drop(
            "batch_id", "bucket"
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's new and changed rows. Retrying an already committed batch is a no-op."""
        if self._has(batch_id):
            return
        metadata_columns = {
            "batch_id": lit(batch_id).cast("bigint"),
            "bucket": self._bucket(),
        }
        segment_df = conform_to_schema(changes_df, self.schema).withColumns(
            metadata_columns
        )
        if ids_to_compact := sorted(
            set(get_active_segment_ids(batch_id))
            - set(get_active_segment_ids(batch_id + 1))
        ):
            compacted_df = last_per_group(
                segment_df.unionByName(self._read(ids_to_compact)), self.key, "batch_id"
            )
            segment_df = compacted_df.hint("rebalance", "bucket")
        self.warehouse.replace(
            self._piece(batch_id), segment_df.sortWithinPartitions("bucket")
        )

    def accumulate(
        self, rows: DataFrame, batch_id: int, **aggs: Callable[[str], Column]
    ) -> None:
        """Merge a batch into the running totals. `aggs` maps each column to its aggregate, such as sum or max."""
        combined_df = self.rows(touched_by=rows).unionByName(rows)
        self.upsert(
            combined_df.groupBy(*self.key).agg(
                *[agg(name).alias(name) for name, agg in aggs.items()]
            ),
            batch_id,
        )

    def _piece(self, batch_id: int) -> str:
        return f"{self.name}/{batch_id}"

    def _has(self, batch_id: int) -> bool:
        return bool(self.warehouse.tags(self._piece(batch_id)))

    def _batches(self) -> int:
        """Count the committed batches. Batch IDs are contiguous, so a binary search finds the first missing one."""
        upper_bound = 1
        while self._has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda batch_id: not self._has(batch_id),
        )

    def _read(self, segment_ids: Sequence[int]) -> DataFrame:
        spark = self.warehouse.spark
        schema = f"{self.schema}, batch_id bigint, bucket bigint"
        folders = [
            folder
            for batch_id in segment_ids
            for folder in self.warehouse.folders(self._piece(batch_id))
        ]
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else literal_frame(spark, [], schema)
        )

    def _bucket(self) -> Column:
        """Return the hash bucket expression. Segments are sorted by bucket so lookups can skip files and pages."""
        return expr(
            f"pmod(xxhash64(left({self.key[0]}, length({self.key[0]}) - {BUCKET_DIGITS})), {BUCKETS})"
        )
