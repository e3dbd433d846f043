"""Substring deduplication: remove long passages found in earlier documents using relative Lempel-Ziv parsing.

Parsing every document against the whole corpus would be quadratic, so the reference is partitioned into blocks by
content. A window's *anchor* is its minimizer (the word n-gram with the smallest hash), so identical windows share it.
Consecutive windows with the same anchor form a *passage*, and a reference block holds all passages for a set of
anchors. Each document is therefore parsed against exactly the blocks that could contain one of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    flatten,
    inline,
    struct,
    transform,
    when,
)

from sparehouse.functions.text import evaluate_once
from sparehouse.llm.arrays import (
    WordBuffer,
    chunk_slices,
    expand_group_indices,
    mix,
    run_offsets,
    sliding_reduce,
    rebatch_by_key,
)
from sparehouse.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    WORD_PATTERN,
    slices_outside_spans,
    broadcast_if_small,
    total_span_length,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    with_derived_columns,
    words,
)
from sparehouse.llm.lempel_ziv import ReferenceBlock
from sparehouse.llm.runtime import prepare_workers, workspace
from sparehouse.operators.joins import matched
from sparehouse.plans.scratch import Materializer, materialize

PASSAGE_SCHEMA = "start int, length int, anchor long, digest long"
REPEATED_PARTS_SCHEMA = (
    "anchor long, digest long, id_key long, part_start long, part_end long"
)
CONTENT_KEY = ["anchor", "digest"]
WORD_WITH_SPACING = f"[{WHITE_SPACE}]*+{WORD_PATTERN}[{WHITE_SPACE}]*+"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_passages: int = 4000
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also occurs in a document with a smaller id.

    Adds `removed_spans` (word positions, end exclusive) and `n_removed`. Words are compared exactly, ignoring the
    whitespace between them, and are removed with their trailing whitespace. Matches are computed on the original
    input, and sequences repeated only within one id are retained. Null, empty and short texts are unchanged; a fully
    duplicated text becomes empty.
    """

    def build_output_columns(repeats: Column) -> dict[str, Column]:
        spans = repeats["spans"]
        remaining_text = array_join(
            flatten(slices_outside_spans(words(col("text"), WORD_WITH_SPACING), spans)),
            "",
        )
        text = when(spans.isNull(), col("text")).otherwise(remaining_text)
        return {
            "text": text,
            "removed_spans": spans_or_empty(spans),
            "n_removed": total_span_length(spans),
        }

    return with_derived_columns(
        docs, repeated_spans(docs, min_words, block_passages), build_output_columns
    )


def repeated_spans(
    docs: DataFrame, min_words: int = 50, block_passages: int = 4000
) -> DataFrame:
    """Return the key and merged `spans` of each document with repeated text. `block_passages` only bounds memory.

    Passages are deduplicated before parsing because each exact duplicate is a single Lempel-Ziv factor, so a block
    holds each passage once. If an anchor has more than `block_passages` distinct passages, they are split into
    individual windows, for which finding factors is equivalent to finding exact duplicates.
    """
    if min_words < 1 or block_passages < 1:
        raise ValueError("min_words and block_passages must be positive")
    prepare_workers(docs.sparkSession)
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "passages") as keep:
        passages = keep(
            _extract_passages(texts, min_words, anchor_words=max(1, min_words // 3))
        )
        candidates = keep(matched(passages, _find_shared_anchors(passages), "anchor"))
        first_occurrences = keep(_find_first_occurrences(candidates))
        to_parse = keep(
            _with_text(_find_anchor_variants(first_occurrences), texts, keep)
        )
        is_hot_anchor = col("variants") > block_passages
        parsed = _find_repeated_parts(
            to_parse.where(~is_hot_anchor), min_words, block_passages
        )
        parts = parsed.unionByName(
            _find_repeated_windows(to_parse.where(is_hot_anchor), min_words, keep)
        )
        duplicate_spans = _find_later_duplicates(
            candidates, first_occurrences
        ).selectExpr(*DOCUMENT_KEY, "start", "start + length AS end")
        return materialize(
            merge_spans(
                _parts_to_spans(parts, candidates).unionByName(duplicate_spans)
            ),
            "repeated_spans",
        )


def split_passages(
    text_words: WordBuffer, window_size: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's text index, start position, length and anchor. Every window is in exactly one passage."""
    ngrams_per_window = window_size - anchor_words + 1
    ngram_hashes = sliding_reduce(text_words.hashes(), anchor_words, mix)
    text_idx, starts = expand_group_indices(
        np.maximum(text_words.counts - window_size + 1, 0)
    )
    anchors = sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[
        text_words.text_offsets[text_idx] + starts
    ]
    # Periodic text can keep the same anchor indefinitely, so cap each run at the number of windows one n-gram can anchor.
    run_idx, position_in_run = expand_group_indices(
        np.diff(run_offsets(text_idx, anchors))
    )
    offsets = run_offsets(run_idx, position_in_run // ngrams_per_window)
    first_windows = offsets[:-1]
    return (
        text_idx[first_windows],
        starts[first_windows],
        np.diff(offsets) + window_size - 1,
        anchors[first_windows],
    )


def _extract_passages(
    texts: DataFrame, window_size: int, anchor_words: int
) -> DataFrame:
    """Explode each `text` into one row per passage, passing the other columns through."""
    passthrough_schema = texts.drop("text").schema

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            text_words = WordBuffer.of(chunk["text"])
            text_idx, start, length, anchor = split_passages(
                text_words, window_size, anchor_words
            )
            digest = text_words.hash_runs(
                text_words.text_offsets[text_idx] + start, length
            )
            columns = {
                name: chunk[name].take(text_idx) for name in passthrough_schema.names
            }
            columns |= {
                "start": start.astype(np.int32),
                "length": length.astype(np.int32),
            }
            yield pa.record_batch(
                columns
                | {"anchor": anchor.view(np.int64), "digest": digest.view(np.int64)}
            )

    return texts.mapInArrow(
        split_batches, f"{passthrough_schema.toDDL()}, {PASSAGE_SCHEMA}"
    )


def _find_shared_anchors(passages: DataFrame) -> DataFrame:
    is_shared = F.min("id_key") < F.max("id_key")
    return (
        passages.groupBy("anchor")
        .agg(is_shared.alias("is_shared"))
        .where("is_shared")
        .select("anchor")
    )


def _find_first_occurrences(passages: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct passage, flagging those that also occur in a later document."""
    first = F.min(struct(*DOCUMENT_KEY, "start", "length")).alias("first")
    is_copied = (F.min("id_key") < F.max("id_key")).alias("is_copied")
    return (
        passages.groupBy(CONTENT_KEY)
        .agg(first, is_copied)
        .select(*CONTENT_KEY, "first.*", "is_copied")
    )


def _find_later_duplicates(
    passages: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    first_doc_ids = first_occurrences.where("is_copied").select(
        *CONTENT_KEY, col("id_key").alias("owner")
    )
    return matched(passages, first_doc_ids, CONTENT_KEY).where("id_key > owner")


def _find_anchor_variants(first_occurrences: DataFrame) -> DataFrame:
    """Return distinct passages that share an anchor, with the passage count per anchor as `variants`."""
    variant_counts = first_occurrences.groupBy("anchor").agg(
        count("*").alias("variants")
    )
    return matched(first_occurrences, variant_counts.where("variants > 1"), "anchor")


def _with_text(passages: DataFrame, texts: DataFrame, keep: Materializer) -> DataFrame:
    """Add each passage's `text`, splitting each document into words only once."""
    fields = [*CONTENT_KEY, "variants", "start", "length"]
    passages_by_doc = keep(
        passages.groupBy(DOCUMENT_KEY).agg(collect_list(struct(fields)).alias("wanted"))
    )
    source_texts = texts.join(
        broadcast_if_small(passages_by_doc.select(DOCUMENT_KEY)), DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)

    def add_passage_text(passage: Column, text_words: Column) -> Column:
        text = array_join(
            F.slice(text_words, passage["start"] + 1, passage["length"]), " "
        )
        return passage.withField("text", text)

    passages_with_text = evaluate_once(
        words(col("text")),
        lambda text_words: transform(
            "wanted", lambda passage: add_passage_text(passage, text_words)
        ),
    )
    return source_texts.join(passages_by_doc, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, inline(passages_with_text)
    )


def _find_repeated_parts(
    passages: DataFrame, min_words: int, block_passages: int
) -> DataFrame:
    """Find the parts of each distinct passage that appear in documents preceding its first occurrence."""

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "anchor", block_passages):
            reference = ReferenceBlock(
                WordBuffer.of(block["text"]), block["id_key"].to_numpy()
            )
            passage_idx, start, end = reference.repeated_spans(min_words)
            key_columns = {
                name: block[name].take(passage_idx) for name in [*CONTENT_KEY, "id_key"]
            }
            yield pa.record_batch(key_columns | {"part_start": start, "part_end": end})

    repartitioned = (
        passages.select(*CONTENT_KEY, "id_key", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return repartitioned.mapInArrow(parse_blocks, REPEATED_PARTS_SCHEMA)


def _find_repeated_windows(
    passages: DataFrame, min_words: int, keep: Materializer
) -> DataFrame:
    """Find the same repeats as `_find_repeated_parts`, matching individual windows to avoid skew from hot anchors."""
    parent_passages = passages.select(
        *DOCUMENT_KEY, struct(CONTENT_KEY).alias("whole"), "text"
    )
    windows = keep(
        _extract_passages(parent_passages, min_words, anchor_words=min_words)
    )
    duplicates = _find_later_duplicates(windows, _find_first_occurrences(windows))
    return duplicates.selectExpr(
        "whole.*", "id_key", "start AS part_start", "start + length AS part_end"
    )


def _parts_to_spans(parts: DataFrame, passages: DataFrame) -> DataFrame:
    """Convert repeated parts to document spans at every occurrence of their passage in its earliest document."""
    bounds = ["int(start + part_start) AS start", "int(start + part_end) AS end"]
    return matched(passages, parts, [*CONTENT_KEY, "id_key"]).selectExpr(
        *DOCUMENT_KEY, *bounds
    )
