"""Benchmark decontamination of a training corpus using a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from sparehouse.functions.text import evaluate_once
from sparehouse.llm.documents import (
    DOCUMENT_KEY,
    broadcast_if_small,
    total_span_length,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    with_derived_columns,
    exclude_documents,
    words,
)
from sparehouse.llm.runtime import apply_session_defaults, workspace
from sparehouse.operators.frames import union_all
from sparehouse.operators.joins import matched
from sparehouse.plans.scratch import Materializer, materialize

# A term is a run of ASCII alphanumerics and non-ASCII characters. Java matches listed characters faster than ranges.
TERM_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# Sentinel indexed after each document's last word, so its position is the word count. Real terms are never empty.
END_MARKER = ""
# Postings are joined in segments of this many positions, which bounds the fan-out for a highly repeated word.
SEGMENT_LENGTH = 64


def with_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Add each document's overlap with the sliding word windows of `benchmark`, which has `item_id` and `text`.

    Adds `n_words`; `hit_spans` and `n_hit`, the spans and count of words covered by exact matches; `item_ids`, the
    exactly matched items as sorted strings; and `near_item_ids`, the items that only have proximity matches.
    Matching ignores ASCII case and punctuation. An item shorter than `window` forms a single window, and null text
    has no words. Items with a null id count toward hits but are not listed; rows sharing an id are one item.
    """
    with workspace(docs.sparkSession, "index") as materializer:
        windows, postings, matches = _search(
            docs, benchmark, window, slop, materializer
        )
        doc_lengths = postings.where(col("term") == _hash_term(lit(END_MARKER)))
        doc_lengths = doc_lengths.groupBy(DOCUMENT_KEY).agg(
            F.max("position").cast("long").alias("n_words")
        )
        hit_spans = merge_spans(
            matches.where("distance = 0").withColumn(
                "end", col("start") + col("length")
            )
        )
        matched_items = _collect_matched_items(matches, windows)
        overlaps = materialize(
            doc_lengths.join(hit_spans, DOCUMENT_KEY, "left").join(
                matched_items, DOCUMENT_KEY, "left"
            ),
            "overlap",
        )

    def derive_overlap_columns(overlap: Column) -> dict[str, Column]:
        count_cols = {
            "n_words": overlap["n_words"],
            "n_hit": total_span_length(overlap["spans"]),
        }
        item_cols = {
            name: coalesce(overlap[name], array())
            for name in ("item_ids", "near_item_ids")
        }
        return count_cols | {"hit_spans": spans_or_empty(overlap["spans"])} | item_cols

    return with_derived_columns(docs, overlaps, derive_overlap_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, either exactly or within `slop` positions."""
    with workspace(docs.sparkSession, "index") as materializer:
        *_, matches = _search(docs, benchmark, window, slop, materializer)
        return exclude_documents(
            docs, materialize(matches.select(DOCUMENT_KEY).distinct(), "contaminated")
        )


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index without a shuffle. Each row has a document key, `position` and 64-bit `term` hash.

    Once persisted, the index can be reused by `find_phrases` for any number of benchmarks.
    """
    terms = posexplode(
        array_append(words(col("text"), TERM_PATTERN), END_MARKER)
    ).alias("position", "word")
    exploded = select_keyed_texts(docs).select(*DOCUMENT_KEY, terms)
    return exploded.select(
        *DOCUMENT_KEY, "position", _hash_term(col("word")).alias("term")
    )


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct sliding windows as `item_id`, `terms` and `phrase`, a hash of the terms."""
    if window < 1:
        raise ValueError("window must be positive")

    def slice_windows(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window + 1, lit(1)))
        return when(
            size(terms) > 0,
            transform(starts, lambda start: F.slice(terms, start, window)),
        )

    window_terms = explode(
        evaluate_once(
            transform(words(col("text"), TERM_PATTERN), _hash_term), slice_windows
        )
    ).alias("terms")
    return (
        benchmark.select(col("item_id").cast("string"), window_terms)
        .withColumn("phrase", xxhash64("terms"))
        .distinct()
    )


def find_phrases(
    postings: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Search persisted postings for the `terms` of each `phrase`; return document key, `start`, `length`, `distance`.

    Each posting of a phrase's rarest term gives a candidate start position. A candidate matches if every other term
    is within `slop` of its expected position; `distance` is the largest displacement, so zero means an exact
    match. The second rarest term is intersected first, so the long posting lists of common terms are read only for
    the remaining candidate documents.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    apply_session_defaults(postings.sparkSession)
    terms = broadcast_if_small(materializer(_rank_terms_by_rarity(phrases, postings)))
    candidates = matched(postings, terms.where("rarity = 1"), "term").selectExpr(
        *DOCUMENT_KEY, "phrase", "length", "position - offset AS start", "0 AS distance"
    )
    pair_matches = materializer(
        _intersect(candidates, postings, terms.where("rarity = 2"), lit(1), slop)
    )
    pruned_postings = postings.join(
        broadcast_if_small(materializer(pair_matches.select("id_key").distinct())),
        "id_key",
        "left_semi",
    )
    longer_matches = _intersect(
        pair_matches,
        pruned_postings,
        terms.where("rarity > 2"),
        col("length") - 2,
        slop,
    )
    return union_all(
        [
            candidates.where("length = 1").distinct(),
            pair_matches.where("length = 2"),
            longer_matches,
        ]
    )


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the windows, postings and matches. The index is single-use, so it only needs the benchmark's terms."""
    windows = materializer(build_benchmark_windows(benchmark, window))
    end_marker = docs.sparkSession.range(1).select(
        _hash_term(lit(END_MARKER)).alias("term")
    )
    vocabulary = materializer(
        windows.select(explode("terms").alias("term")).union(end_marker).distinct()
    )
    postings = materializer(
        build_postings(docs).join(broadcast_if_small(vocabulary), "term")
    )
    return (
        windows,
        postings,
        materializer(find_phrases(postings, windows, slop, materializer)),
    )


def _rank_terms_by_rarity(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each `term` of each phrase with its `offset` and its `rarity` rank in the phrase, where 1 is rarest."""
    distinct_phrases = phrases.select("phrase", "terms").distinct()
    terms = distinct_phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    frequencies = postings.groupBy("term").agg(count("*").alias("frequency"))
    window_spec = Window.partitionBy("phrase")
    return (
        matched(terms, frequencies, "term")
        .withColumn(
            "rarity", row_number().over(window_spec.orderBy("frequency", "offset"))
        )
        .withColumn("indexed_terms", count("*").over(window_spec))
        .where("indexed_terms = length")
        .select("phrase", "length", "offset", "term", "rarity")
    )


def _intersect(
    candidates: DataFrame,
    postings: DataFrame,
    terms: DataFrame,
    required_count: Column,
    slop: int,
) -> DataFrame:
    """Keep candidates that match all `required_count` terms within `slop`, and update their `distance`."""
    segments = expr(
        f"sequence((place - {slop}) DIV {SEGMENT_LENGTH}, (place + {slop}) DIV {SEGMENT_LENGTH})"
    )
    probes = (
        matched(candidates, terms.select("phrase", "offset", "term"), "phrase")
        .withColumn("place", col("start") + col("offset"))
        .withColumn("stretch", explode(segments))
    )
    term_postings = matched(postings, terms.select("term").distinct(), "term")
    displacement = F.abs(col("position") - col("place"))
    joined = probes.join(
        term_postings.withColumn("stretch", expr(f"position DIV {SEGMENT_LENGTH}")),
        [*DOCUMENT_KEY, "term", "stretch"],
    )
    candidate_key = [*DOCUMENT_KEY, "phrase", "length", "start"]
    return (
        joined.where(displacement <= slop)
        .groupBy(*candidate_key, "offset")
        .agg(F.min(greatest("distance", displacement)).alias("distance"))
        .groupBy(candidate_key)
        .agg(F.max("distance").alias("distance"), count("*").alias("terms_met"))
        .where(col("terms_met") == required_count)
        .drop("terms_met")
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    item_matches = matched(matches, windows.select("phrase", "item_id"), "phrase")
    exact_ids = collect_set(when(col("distance") == 0, col("item_id")))
    near_ids = array_except(collect_set("item_id"), exact_ids)
    return item_matches.groupBy(DOCUMENT_KEY).agg(
        sort_array(exact_ids).alias("item_ids"),
        sort_array(near_ids).alias("near_item_ids"),
    )


def _hash_term(word: Column) -> Column:
    """Hash a word after ASCII lowercasing. Only the few words containing A-Z go through `translate`."""
    lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(word.rlike("[A-Z]"), lowercased).otherwise(word))
