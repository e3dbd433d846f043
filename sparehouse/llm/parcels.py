"""Shuffle numeric columns as compressed blocks.

One Spark row per token would make the shuffle several times larger than the text. Tasks therefore batch all values
for a shard into a single row, similar to how Spark's ALS matrix factorization exchanges factor blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sparehouse.llm.arrays import run_offsets

MESSAGE_SCHEMA = "shard long, topic long, sender long, payload binary, total long"
BATCH_BYTES = 2 << 20

# Per-column header: type code, bytes per encoded value, value count, negative value count, compressed size.
_HEADER = struct.Struct("<cBIII")
_CODEC = pa.Codec("zstd", 1)


class ShardMessage(NamedTuple):
    """Serialized columns addressed to a shard. Spark can sum `total` without deserializing the payload."""

    shard: int
    topic: int
    sender: int
    payload: bytes = b""
    total: int = 0

    @property
    def columns(self) -> list[np.ndarray]:
        """The deserialized payload columns."""
        return unpack(self.payload)


class Inbox:
    """A single-pass stream of one shard's messages, ordered by topic and sender and not retained in memory."""

    def __init__(self, messages: Iterator[ShardMessage]) -> None:
        self._parcels = messages
        self._next = next(messages, None)
        self.shard = None if self._next is None else self._next.shard

    def take(self, *topics: int) -> Iterator[ShardMessage]:
        """Consume and yield messages while their topic is in `topics`."""
        while self._next is not None and self._next.topic in topics:
            message, self._next = self._next, next(self._parcels, None)
            yield message


def pack(*columns: np.ndarray) -> bytes:
    """Serialize float or integer columns. Small integers compress to about their entropy; negatives take 8 bytes."""
    chunks = []
    for column in columns:
        if column.dtype.kind == "f":
            type_code = b"f"
            encoded = column.astype("<f8")
            negatives = np.zeros(0, "<i8")
        else:
            column = column.astype("<i8", copy=False)
            type_code = b"u"
            encoded = np.maximum(column, -1) + 1
            negatives = column[column < 0]
        byte_width = (
            8
            if type_code == b"f"
            else (int(encoded.view("<u8").max(initial=0)).bit_length() + 7) // 8
        )
        compressed = _CODEC.compress(
            encoded.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes(),
            asbytes=True,
        )
        chunks += [
            _HEADER.pack(
                type_code, byte_width, len(encoded), len(negatives), len(compressed)
            ),
            compressed,
            negatives.tobytes(),
        ]
    return b"".join(chunks)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize a payload produced by `pack` into columns of 64-bit values."""
    columns, offset = [], 0
    while offset < len(payload):
        type_code, byte_width, num_values, num_negatives, compressed_size = (
            _HEADER.unpack_from(payload, offset)
        )
        offset += _HEADER.size
        byte_planes = np.frombuffer(
            _CODEC.decompress(
                payload[offset : offset + compressed_size], byte_width * num_values
            ),
            np.uint8,
        )
        encoded = np.zeros(
            (num_values, 1 << max(byte_width - 1, 0).bit_length()), np.uint8
        )
        for byte_index, plane in enumerate(byte_planes.reshape(byte_width, num_values)):
            encoded[:, byte_index] = plane
        column = encoded.ravel().view(f"<{type_code.decode()}{encoded.shape[1]}")
        if type_code == b"u":
            column = np.subtract(column, 1, dtype=np.int64, casting="unsafe")
        if num_negatives:
            column[column < 0] = np.frombuffer(
                payload, "<i8", num_negatives, offset + compressed_size
            )
        columns.append(column)
        offset += compressed_size + 8 * num_negatives
    return columns


def scatter_to_shards(
    shard_ids: np.ndarray, topic: int, sender: int, *columns: np.ndarray
) -> Iterator[ShardMessage]:
    """Yield one message per destination shard, preserving row order within each shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids, *columns = (column[order] for column in (shard_ids, *columns))
    for start, end in pairwise(run_offsets(shard_ids).tolist()):
        yield ShardMessage(
            int(shard_ids[start]),
            topic,
            sender,
            pack(*(column[start:end] for column in columns)),
        )


def concat_tables(
    tables: Iterable[Iterable[np.ndarray]], num_columns: int
) -> list[np.ndarray]:
    """Vertically concatenate tables that each have `num_columns` columns."""
    return [
        np.concatenate(parts)
        for parts in zip([np.zeros(0, np.int64)] * num_columns, *tables, strict=True)
    ]


def to_batches(messages: Iterable[ShardMessage]) -> Iterator[pa.RecordBatch]:
    """Convert messages to Arrow record batches matching `MESSAGE_SCHEMA`."""
    buffer, buffered_bytes = [], 0
    for message in messages:
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(message._asdict())
        buffered_bytes += len(message.payload)
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def about(*topics: int) -> Column:
    """Return a predicate matching messages with any of the given topics."""
    return col("topic").isin([int(topic) for topic in topics])


def map_shards(
    messages_df: DataFrame,
    num_shards: int,
    process_shard: Callable[[Inbox], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition messages by shard, and apply `process_shard` to each non-empty inbox to produce rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inbox = Inbox(
            ShardMessage(**row) for batch in batches for row in batch.to_pylist()
        )
        if inbox.shard is not None:
            yield from process_shard(inbox)

    partitioned_df = messages_df.repartitionById(
        num_shards, messages_df["shard"].cast("int")
    ).sortWithinPartitions("topic", "sender")
    return partitioned_df.mapInArrow(process_partition, schema)


def exchange(
    messages_df: DataFrame,
    num_shards: int,
    process_shard: Callable[[Inbox], Iterable[ShardMessage]],
) -> DataFrame:
    """Run `map_shards` with a function that emits messages instead of record batches."""
    return map_shards(
        messages_df,
        num_shards,
        lambda inbox: to_batches(process_shard(inbox)),
        MESSAGE_SCHEMA,
    )
