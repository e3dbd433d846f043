"""Detect personal data (PII) with weak supervision, without labelled examples.

Regex patterns generate candidate spans. Labeling functions vote on each candidate based on its format, gazetteers and
the preceding words. Expectation-maximisation estimates each function's accuracy from their agreement, and the resulting
soft labels train a classifier that also uses features no labeling function covers. Texts and candidates are processed
entirely with built-in Spark functions; only the candidate count per feature combination is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    inline,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sparehouse.functions.text import evaluate_once
from sparehouse.llm.documents import (
    DOCUMENT_KEY,
    slices_outside_spans,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    with_derived_columns,
)
from sparehouse.llm.label_model import (
    estimate_accuracies,
    fit_logistic,
    compute_posteriors,
)
from sparehouse.llm.personal_data_kinds import COUNTER_CUES, DETECTORS, KINDS, Detector
from sparehouse.llm.runtime import workspace
from sparehouse.operators.frames import alias_columns
from sparehouse.plans.scratch import Materializer, materialize

CONTEXT_CHARS = 40
# Soft label for a candidate on which every labeling function abstains.
UNVOTED_PROBABILITY = 0.15

LABELING_FUNCTIONS = ("form", "filler", "gazetteer", "stop_list", "cue", "counter_cue")
# Features used only by the classifier. Together with the votes and kinds they give 3 * 2 ** 8 * 10 combinations.
SHAPE_FEATURES = ("is_assigned", "is_quoted", "opens_sentence")


@dataclass(frozen=True)
class SpanClassifier:
    """A trained model: each labeling function's accuracy, and a logistic regression intercept and weights per kind."""

    accuracies: Mapping[str, float]
    weights: Mapping[str, tuple[float, ...]]

    def probability(self) -> Column:
        """Return the probability that a candidate is personal data."""
        weights = lit([list(self.weights[kind]) for kind in KINDS])[_kind_index()]
        features = [lit(1), *map(col, LABELING_FUNCTIONS + SHAPE_FEATURES)]
        return 1 / (
            1 + exp(-sum(weights[i] * feature for i, feature in enumerate(features)))
        )


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add `personal_data`: spans with `start`, `kind`, `end`, `is_base` and `probability`, sorted by start and kind.

    Offsets are in code points, and the end is exclusive. Base spans are always included, even if they overlap. Other
    candidates are included if their probability reaches the threshold and they overlap no base span. Null or empty
    text has no spans, and duplicate rows count only once in training.
    """
    span_struct = struct(
        "start", _kind_index().alias("order"), "kind", "end", "is_base", "probability"
    )
    spans = transform(
        sort_array(collect_list(span_struct)), lambda span: span.dropFields("order")
    )
    with workspace(docs.sparkSession, "candidates") as materializer:
        spans_df = materialize(
            _find_accepted_spans(docs, threshold, materializer)
            .groupBy(DOCUMENT_KEY)
            .agg(spans.alias("spans"))
        )
    return with_derived_columns(
        docs,
        spans_df,
        lambda result: {"personal_data": spans_or_empty(result["spans"])},
    )


def redact_personal_data(
    docs: DataFrame, replacement: str = "[REDACTED]", threshold: float = 0.5
) -> DataFrame:
    """Replace the spans from `find_personal_data` in `text`, merging overlapping or adjacent ones. Null stays null."""

    def redact(result: Column) -> dict[str, Column]:
        gaps = transform(
            slices_outside_spans(split("text", ""), result["spans"]),
            lambda gap: array_join(gap, ""),
        )
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                array_join(gaps, replacement)
            )
        }

    with workspace(docs.sparkSession, "candidates") as materializer:
        return with_derived_columns(
            docs,
            materialize(
                merge_spans(_find_accepted_spans(docs, threshold, materializer))
            ),
            redact,
        )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return each candidate's document key, `kind`, `start`, `end` and `is_base`, plus its votes and shape features."""
    value = col("value")
    left_context = col("before")

    def dispatch_by_detector(build_expr: Callable[[Detector], Column]) -> Column:
        return coalesce(
            *[
                when(col("detector") == i, build_expr(d))
                for i, d in enumerate(DETECTORS)
            ]
        )

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
        )

    is_well_formed = dispatch_by_detector(
        lambda detector: detector.is_well_formed(value)
    )
    features = {
        "form": coalesce(2 * is_well_formed.cast("int") - 1, lit(0)),
        "filler": -value.rlike(r"^(\w)(?:\W?+\1)++$|^(\p{L}++)(?: \2)++$").cast("int"),
        "gazetteer": dispatch_by_detector(
            lambda detector: value.rlike(detector.listed)
        ).cast("int"),
        "stop_list": -dispatch_by_detector(
            lambda detector: value.rlike(detector.excluded)
        ).cast("int"),
        "cue": dispatch_by_detector(
            lambda detector: is_preceded_by(detector.cues)
        ).cast("int"),
        "counter_cue": -is_preceded_by(COUNTER_CUES).cast("int"),
        "is_assigned": left_context.rlike("""[:=] ?["']?$""").cast("int"),
        "is_quoted": left_context.rlike("""["'<(]$""").cast("int"),
        "opens_sentence": left_context.rlike(r"(?:^|[.!?] |\n)\z").cast("int"),
    }
    kind = dispatch_by_detector(lambda d: lit(d.kind))
    is_base = dispatch_by_detector(lambda d: lit(d.is_base))
    labeled_df = _find_detector_matches(docs).select(
        *DOCUMENT_KEY,
        "start",
        "end",
        *alias_columns(kind=kind, is_base=is_base, **features),
    )
    return labeled_df.where("NOT is_base OR form = 1")


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate labeling function accuracies from all candidates, then fit a classifier per kind on the soft labels."""
    rows = sorted(
        candidates.groupBy("kind", *LABELING_FUNCTIONS, *SHAPE_FEATURES)
        .count()
        .collect()
    )
    kinds = np.array([row.kind for row in rows], str)
    matrix = np.array([row[1:] for row in rows], float).reshape(
        -1, len(LABELING_FUNCTIONS + SHAPE_FEATURES) + 1
    )
    votes = matrix[:, : len(LABELING_FUNCTIONS)]
    features = np.insert(matrix[:, :-1], 0, 1, axis=1)
    counts = matrix[:, -1]

    accuracies = estimate_accuracies(votes, counts)
    targets = np.where(
        votes.any(axis=1), compute_posteriors(votes, accuracies), UNVOTED_PROBABILITY
    )
    coefs_by_kind = {
        kind: fit_logistic(*(arr[kinds == kind] for arr in (features, targets, counts)))
        for kind in KINDS
    }
    weights = {kind: tuple(coefs.tolist()) for kind, coefs in coefs_by_kind.items()}
    return SpanClassifier(
        dict(zip(LABELING_FUNCTIONS, accuracies.tolist(), strict=True)), weights
    )


def _find_accepted_spans(
    docs: DataFrame, threshold: float, materializer: Materializer
) -> DataFrame:
    candidates = materializer(label_candidates(docs))
    scored_df = candidates.withColumn(
        "probability", train_span_classifier(candidates).probability()
    )
    doc_window = Window.partitionBy(DOCUMENT_KEY)
    is_base = col("is_base")
    running_max_base_end = F.max(when(is_base, col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = coalesce(
        (running_max_base_end > col("start")) | (next_base_start < col("end")),
        lit(False),
    )
    is_accepted = is_base | ((col("probability") >= threshold) & ~overlaps_base)
    return scored_df.withColumn("is_accepted", is_accepted).where("is_accepted")


def _find_detector_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match of each `detector`, with `value`, `start`, `end` and the left context in `before`.

    Spark has no function that returns all match offsets, so they are running sums of the match and gap lengths.
    """
    text = col("text")

    def extract_matches(detector_index: int, detector: Detector) -> Column:
        def zip_with_gaps(values: Column, gaps: Column) -> Column:
            def build_match_struct(value: Column, i: Column) -> Column:
                left_context = right(gaps[i], lit(CONTEXT_CHARS))
                advance = length(gaps[i]) + length(value)
                return struct(
                    *alias_columns(
                        detector=lit(detector_index),
                        number=i,
                        value=value,
                        before=left_context,
                        advance=advance,
                    )
                )

            return transform(values, build_match_struct)

        def add_context(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, detector.pattern))
            return evaluate_once(
                gaps, lambda bound_gaps: zip_with_gaps(values, bound_gaps)
            )

        return evaluate_once(
            regexp_extract_all(text, lit(detector.pattern), 0), add_context
        )

    matches_by_hint: dict[str, list[Column]] = {}
    for detector_index, detector in enumerate(DETECTORS):
        matches_by_hint.setdefault(detector.hint, []).append(
            extract_matches(detector_index, detector)
        )
    match_arrays = [
        when(text.rlike(hint), concat(*cols)).otherwise(array())
        for hint, cols in matches_by_hint.items()
    ]
    matches_df = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, inline(concat(*match_arrays)))
        .distinct()
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*DOCUMENT_KEY, "detector").orderBy("number"))
        .cast("int")
    )
    return matches_df.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )


def _kind_index() -> Column:
    return array_position(lit(list(KINDS)), col("kind")).cast("int") - 1
