"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparehouse.llm.arrays import (
    SPACE,
    to_code_points,
    lengths_to_offsets,
    segment_sums,
)
from sparehouse.llm.documents import with_struct_fields
from sparehouse.llm.runtime import map_text_batches, prepare_workers, valid_text

UNDETERMINED = "und"
# Limit on languages times buckets. Caps the collected and broadcast model at 64 MB of log probabilities.
MAX_MODEL_CELLS = 1 << 24
# Characters per chunk. Small enough for a chunk's n-grams to fit in the CPU cache, regardless of text length.
STRETCH_CHARS = 1 << 17
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that converts texts to a sparse count matrix with one column per hash bucket."""

    max_order: int = 4
    bucket_bits: int = 16

    @property
    def buckets(self) -> int:
        """The number of hash buckets. Also the index of an extra sentinel bucket for ignored n-grams."""
        return 1 << self.bucket_bits

    def sparse_blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram bucket ids and relative text offsets for each chunk of characters.

        Letters are lowercased and word separators become spaces. An n-gram is counted only if it contains a letter
        and lies within one text, so a text's features never depend on adjacent texts or chunk boundaries.
        """
        padded = [f" {text} " for text in texts.to_pylist()]
        offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
        joined = "".join(padded) + " " * self.max_order
        for chunk_start in range(0, offsets[-1], STRETCH_CHARS):
            size = min(STRETCH_CHARS, offsets[-1] - chunk_start)
            text_starts = (
                offsets[
                    (offsets > chunk_start)
                    & (offsets < chunk_start + size + self.max_order)
                ]
                - chunk_start
            )
            bucket_ids = self._buckets(
                to_code_points(
                    joined[chunk_start : chunk_start + size + self.max_order]
                ),
                text_starts,
            )
            yield bucket_ids, np.clip(offsets - chunk_start, 0, size)

    def _buckets(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return bucket ids by n-gram order and start position. The last `max_order` characters are lookahead only."""
        normalization_table, is_letter = _build_character_tables()
        characters = normalization_table.take(code_points)
        letter_mask = is_letter.take(code_points)
        size = len(code_points) - self.max_order
        is_continuation = np.ones(len(code_points), bool)
        is_continuation[text_starts] = False
        bucket_ids = np.empty((self.max_order, size), np.intp)
        hashes = np.zeros(size, np.uint32)
        has_letter = np.zeros(size, bool)
        is_within_text = np.ones(size, bool)
        for offset in range(self.max_order):
            hashes = (
                (hashes ^ (hashes >> 15)) + characters[offset : offset + size]
            ) * HASH_MULTIPLIER
            has_letter |= letter_mask[offset : offset + size]
            bucket_ids[offset] = np.where(
                has_letter & is_within_text,
                hashes >> (32 - self.bucket_bits),
                self.buckets,
            )
            is_within_text &= is_continuation[offset + 1 : offset + 1 + size]
        return bucket_ids


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. `log_probabilities` has one row per language and a final zero column for ignored n-grams."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        has_letter = np.zeros(len(texts), bool)
        for bucket_ids, offsets in self.hasher.sparse_blocks(texts):
            has_letter |= segment_sums(bucket_ids[0] < self.hasher.buckets, offsets)
            for language_index, log_probs in enumerate(self.log_probabilities):
                log_likelihoods[:, language_index] += segment_sums(
                    log_probs.take(bucket_ids).sum(axis=0).astype(np.float64), offsets
                )
        if self.languages:
            # All n-gram orders cover the same characters, so average them to avoid overcounting the evidence.
            log_joint = self.log_priors + log_likelihoods / self.hasher.max_order
            best_indices[has_letter] = log_joint.argmax(axis=1)[has_letter]
            scores[has_letter] = (
                1
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                    has_letter
                ]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_identifier(
    docs: DataFrame, hasher: NgramHasher | None = None, smoothing: float = 0.1
) -> LanguageIdentifier:
    """Fit the model on the n-gram counts of documents with a non-null `lang`, counting each row once.

    Counts are pre-aggregated per partition, so a dominant language costs no more to shuffle than a rare one.
    """
    prepare_workers(docs.sparkSession)
    hasher = hasher or NgramHasher()
    labeled_docs = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), valid_text()
    )
    max_languages = MAX_MODEL_CELLS // hasher.buckets
    doc_counts = dict(
        sorted(
            labeled_docs.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; use fewer bucket bits"
        )
    languages = tuple(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), hasher.buckets), np.int64)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                language_counts = counts[languages.index(language)]
                for bucket_ids, _ in hasher.sparse_blocks(texts):
                    language_counts += np.bincount(
                        bucket_ids.ravel(), minlength=hasher.buckets + 1
                    )[:-1]
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "ngrams": counts.ravel()[nonzero_cells]}
        )

    partial_counts = labeled_docs.mapInArrow(count_ngrams, "cell long, ngrams long")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.full((len(languages), hasher.buckets), float(smoothing))
    counts.ravel()[total_counts["cell"].to_numpy()] += total_counts["ngrams"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # Ignore n-grams unseen in training, which would otherwise favor the language with the least text.
    log_probabilities[:, (counts == smoothing).all(axis=0)] = 0
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    return LanguageIdentifier(
        hasher, languages, np.log(priors), np.pad(log_probabilities, ((0, 0), (0, 1)))
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred` and its probability `score`, based only on the text. Ties are broken by language name.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(identifier)
    return with_struct_fields(
        docs,
        map_text_batches(
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred string, score double",
        ),
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build normalization and is-letter lookup tables indexed by code point. Combining marks are left unchanged."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.view("<U1")
    is_letter = np.strings.isalpha(characters)
    uppercase_points = np.flatnonzero(np.strings.isupper(characters))
    is_separator = ~is_letter & (
        (code_points < 128)
        | np.strings.isspace(characters)
        | np.strings.isnumeric(characters)
    )
    normalization_table = np.where(is_separator, np.uint32(SPACE), code_points)
    normalization_table[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return normalization_table, is_letter
