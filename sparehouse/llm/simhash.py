"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints.

Distinct fingerprints are ordered by popcount and split into tiles. Tile pairs are compared exactly using XOR and
popcount. A pair is pruned if its popcount ranges alone rule out a match within the radius.

Tiles are built within buckets to avoid quadratic growth in the number of tile pairs. If 64 bits are split into
`radius + k` blocks, two fingerprints within the radius match on at least `k` blocks. Each combination of `k` blocks
defines a bucket key, so no match is missed. `k` scales with the corpus size and does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
    transform,
    xxhash64,
)

from sparehouse.llm.arrays import WordBuffer, expand_group_indices
from sparehouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from sparehouse.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    select_distinct_documents,
)
from sparehouse.llm.runtime import map_text_batches, prepare_workers, workspace
from sparehouse.operators.joins import lookup, matched
from sparehouse.plans.scratch import Materializer, materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
TILE_SIZE = 1024
TILES_PER_BUCKET = 8
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most `radius` bits. A text shorter than `shingle_words`
    is treated as one shingle. Null texts and texts without words have fingerprint zero and are matched normally.
    `component_id` is null only if every id in the component is null.
    """
    with workspace(docs.sparkSession, "fingerprints") as keep:
        members = _assign_components(docs, shingle_words, radius, keep)
        component_ids = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return materialize(
            matched(members, component_ids, "root").select(
                "doc_id", "fingerprint", "component_id"
            ),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, choosing one with the smallest id."""
    with workspace(docs.sparkSession, "fingerprints") as keep:
        min_keys = (
            _assign_components(docs, shingle_words, radius, keep)
            .groupBy("root")
            .agg(F.min(struct(DOCUMENT_KEY)).alias("key"))
        )
        return select_distinct_documents(
            docs, materialize(min_keys.select("key.*"), "survivors")
        )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash by a strict bitwise majority vote over the XXH64 hashes of its lowercased shingles."""
    words = WordBuffer.of(pc.ascii_lower(texts))
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    text_idx, starts = expand_group_indices(shingle_counts)
    hashes = words.hash_runs(
        words.text_offsets[text_idx] + starts, shingle_widths[text_idx], SHINGLE_SEED
    )
    votes = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return edges connecting all `fingerprint` values within Hamming distance `radius` of each other.

    Each tile pair emits a spanning forest of its matches, which keeps the edge count low for dense groups.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}")
    prepare_workers(distinct_fingerprints.sparkSession)
    tiles = keep(
        _build_tiles(
            distinct_fingerprints,
            bucket_masks(
                distinct_fingerprints.count(), radius, tile_size * TILES_PER_BUCKET
            ),
            tile_size,
        )
    )
    right_tiles = tiles.selectExpr(
        "bucket", "tile AS other_tile", "fewest AS other_fewest", "members AS others"
    )
    pairs = matched(tiles, right_tiles, "bucket").where(
        f"tile <= other_tile AND other_fewest - most <= {radius}"
    )
    repartitioned = pairs.repartition("bucket", "tile", "other_tile").select(
        "members", "others"
    )
    return repartitioned.mapInArrow(partial(_compare_tiles, radius=radius), EDGE_SCHEMA)


def bucket_masks(num_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    The masks are wide enough for a target mean bucket size of `bucket_size`.
    """
    matching_blocks = 0
    while (
        num_fingerprints
        > bucket_size
        * 2 ** (FINGERPRINT_BITS * matching_blocks // max(1, radius + matching_blocks))
        and radius + matching_blocks < FINGERPRINT_BITS
    ):
        matching_blocks += 1
    num_blocks = radius + matching_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, matching_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, keep: Materializer
) -> DataFrame:
    """Return each row's id, key, fingerprint and `root` (the smallest fingerprint in its connected component)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    prepare_workers(docs.sparkSession)
    fingerprint = map_text_batches(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = keep(
        docs.select("doc_id", *document_key(), fingerprint.alias("fingerprint"))
    )
    edges = link_similar_fingerprints(
        keep(doc_fingerprints.select("fingerprint").distinct()), radius, keep=keep
    )
    with_roots = lookup(
        doc_fingerprints, connected_components(edges, keep), {"node": "fingerprint"}
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _build_tiles(
    distinct_fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Split each bucket into tiles of about `tile_size` `members`, with min and max popcounts `fewest` and `most`.

    To avoid sorting buckets, a per-bucket histogram assigns each popcount a range of positions, and fingerprints
    are hash-distributed across that range.
    """
    bucket_keys = transform(
        lit(masks), lambda mask: xxhash64(mask, col("fingerprint").bitwiseAND(mask))
    )
    bucketed = distinct_fingerprints.withColumn(
        "ones", bit_count("fingerprint")
    ).withColumn("bucket", explode(bucket_keys))
    bucket_window = Window.partitionBy("bucket")
    histogram = (
        bucketed.groupBy("bucket", "ones")
        .agg(count("*").alias("places"))
        .withColumn(
            "first_place",
            F.sum("places").over(bucket_window.orderBy("ones")) - col("places"),
        )
        .withColumn("bucket_size", F.sum("places").over(bucket_window))
    )
    tile_id = expr(
        f"(first_place + pmod(xxhash64(fingerprint), places)) DIV {tile_size}"
    )
    return (
        matched(bucketed, histogram.where("bucket_size > 1"), ["bucket", "ones"])
        .groupBy("bucket", tile_id.alias("tile"))
        .agg(
            F.min("ones").alias("fewest"),
            F.max("ones").alias("most"),
            collect_list("fingerprint").alias("members"),
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_batches = []
        for left_tile, right_tile in zip(
            batch["members"], batch["others"], strict=True
        ):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            within_radius = (
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            left_idx, right_idx = np.divmod(np.flatnonzero(within_radius), len(right))
            if (left[left_idx] != right[right_idx]).any():
                edge_batches.append(build_star_edges(left[left_idx], right[right_idx]))
        if edge_batches:
            yield pa.concat_batches(edge_batches)
