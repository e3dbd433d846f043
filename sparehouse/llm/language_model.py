"""Score documents with a hierarchical Pitman-Yor bigram model.

In Chinese restaurant process terms, each context word has a restaurant, and all share one parent whose base
distribution is uniform over the vocabulary plus one unknown word. A token's probability is the mean of its predictive
probabilities over several sampled seating arrangements. Nothing is pruned. The model stays sharded, and only the
bounded set of frequent words and bigrams is broadcast to the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparehouse.llm.arrays import chunk_slices, run_offsets, segment_sums
from sparehouse.llm.bigrams import KeyIndex, ShardLayout, MessageTopic
from sparehouse.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    ShardMessage,
    about,
    concat_tables,
    scatter_to_shards,
    exchange,
    pack,
    map_shards,
    to_batches,
)
from sparehouse.llm.runtime import prepare_workers
from sparehouse.llm.seating import PitmanYor

BASE_SMOOTHING = 0.1
BLOCK_BYTES = 4 << 20
SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
SUM_SCHEMA = "block long, document long, doc_id long, n_tokens long, n_known long, base_score double, score double"


class SeatingStatistics(NamedTuple):
    """Sufficient statistics for scoring a set of words and bigrams. The matrices have one column per sample."""

    pair_contexts: np.ndarray
    pair_words: np.ndarray
    pair_customers: np.ndarray
    pair_tables_of_all_samples: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    context_tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray

    @classmethod
    def merged(
        cls, parts: Iterable[Iterable[np.ndarray]], num_samples: int
    ) -> SeatingStatistics:
        """Concatenate partial statistics, whose matrices may be flattened or two-dimensional."""
        columns = concat_tables(
            (map(np.ravel, part) for part in parts), len(cls._fields)
        )
        return cls(
            *columns[:6], *(matrix.reshape(-1, num_samples) for matrix in columns[6:])
        )

    def packed(self, pair_mask: np.ndarray, word_mask: np.ndarray) -> bytes:
        """Serialize the selected bigrams and words into a message payload."""
        return pack(
            *(column[pair_mask] for column in self[:4]),
            *(column[word_mask].ravel() for column in self[4:]),
        )


@dataclass(frozen=True)
class SharedModelState:
    """Model state broadcast to every task. The root totals have one value per sample."""

    layout: ShardLayout
    contexts: PitmanYor
    root: PitmanYor
    tokens: int
    vocabulary: int
    root_customers: np.ndarray
    root_tables: np.ndarray
    frequent: SeatingStatistics


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the shared state and a DataFrame of shard messages holding the remaining statistics."""

    shared: SharedModelState
    shards: DataFrame


class Predictor:
    """Computes probabilities from the shared model state and, in a shard task, that shard's statistics."""

    def __init__(
        self, shared: SharedModelState, messages: Iterable[ShardMessage] = ()
    ) -> None:
        context_prior = shared.contexts
        root_prior = shared.root
        num_samples = len(shared.root_tables)
        stats = SeatingStatistics.merged(
            [shared.frequent, *(message.columns for message in messages)], num_samples
        )
        self._words = KeyIndex(shared.layout, stats.words)
        counts, context_tables, root_customers, root_tables = map(
            partial(self._by_place, stats.words), stats[5:]
        )
        self._is_known = (counts > 0).astype(np.int64)
        self._base = np.log10(
            (counts + BASE_SMOOTHING)
            / (shared.tokens + BASE_SMOOTHING * (shared.vocabulary + 1))
        )
        self._all_weights = context_prior.strength + counts
        self._new_table = context_prior.new_table_weight(context_tables)
        unseen_weight = root_prior.new_table_weight(shared.root_tables) / (
            shared.vocabulary + 1
        )
        seen_weight = root_prior.old_table_weight(root_customers, root_tables)
        self._parent = (seen_weight + unseen_weight) / (
            root_prior.strength + shared.root_customers
        )

        self._paired = KeyIndex(
            shared.layout, np.concatenate([stats.pair_contexts, stats.pair_words])
        )
        self._pairs = pd.Index(self._pair_codes(stats.pair_contexts, stats.pair_words))
        mean_tables = stats.pair_tables_of_all_samples / num_samples
        # Missing bigrams resolve to index -1, which selects the appended zero.
        self._old_table = np.append(
            context_prior.old_table_weight(stats.pair_customers, mean_tables), 0
        )

    def old_table_weights(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each bigram's mean existing-table weight, or zero if this predictor does not hold the bigram."""
        return self._old_table[
            self._pairs.get_indexer(self._pair_codes(contexts, words))
        ]

    def word_figures(
        self, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's in-vocabulary flag, smoothed unigram score and per-sample parent probability."""
        indices = self._words.places(words)
        return (
            self._is_known[indices],
            self._base[indices],
            self._parent.take(indices, axis=0),
        )

    def scores(
        self, contexts: np.ndarray, pair_weights: np.ndarray, parent_probs: np.ndarray
    ) -> np.ndarray:
        """Return log10 of the mean predictive probability, combining existing-table and parent backoff weights."""
        indices = self._words.places(contexts)
        backoff = (self._new_table.take(indices, axis=0) * parent_probs) @ np.full(
            parent_probs.shape[1], 1 / parent_probs.shape[1]
        )
        return np.log10((pair_weights + backoff) / self._all_weights[indices])

    def _by_place(self, words: np.ndarray, values: np.ndarray) -> np.ndarray:
        reindexed = np.zeros((self._words.size, *values.shape[1:]))
        reindexed[self._words.places(words)] = values
        return reindexed

    def _pair_codes(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self._paired.places(contexts) * self._paired.size + self._paired.places(
            words
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each input row.

    Tokens are the words, with A to Z lower-cased, plus an end token; null or empty text has only the end token.
    `score` is the model's log10 probability of the text, and `base_score` that of an additively smoothed unigram model.
    A model trained on no rows contains only the unknown word, so it scores every text as 0.
    """
    prepare_workers(docs.sparkSession)
    shared_bc = docs.sparkSession.sparkContext.broadcast(model.shared)
    num_shards = model.shared.layout.shards
    # Partial sums are keyed by row position within a block, so row order must be deterministic across task retries.
    sorted_df = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    requests_df = sorted_df.mapInArrow(
        lambda batches: to_batches(_score_frequent_pairs(batches, shared_bc)),
        MESSAGE_SCHEMA,
    )
    responses_df = exchange(
        requests_df.union(model.shards),
        num_shards,
        lambda inbox: _score_sharded_pairs(inbox, shared_bc.value),
    )
    rare_words_df = model.shards.where(about(MessageTopic.RARE_WORDS))
    sums_df = map_shards(
        responses_df.union(rare_words_df),
        num_shards,
        lambda inbox: _aggregate_shard_scores(inbox, shared_bc.value),
        SUM_SCHEMA,
    )
    return (
        sums_df.groupBy("block", "document")
        .agg(
            F.max("doc_id").alias("doc_id"),
            *[F.sum(name).alias(name) for name in SUM_COLUMNS],
        )
        .select(
            "doc_id",
            *SUM_COLUMNS,
            F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
        )
    )


def _score_frequent_pairs(
    batches: Iterator[pa.RecordBatch], shared_bc: Broadcast[SharedModelState]
) -> Iterator[ShardMessage]:
    """Score each document block's frequent bigrams map-side, and route the remaining tokens to their shards."""
    layout = shared_bc.value.layout
    predictor = Predictor(shared_bc.value)
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], BLOCK_BYTES)
    )
    for block_index, block in enumerate(blocks):
        block_id = (TaskContext.get().partitionId() << 32) + block_index
        contexts, words, lengths = layout.pairs_of(block["text"])
        doc_indices = np.repeat(np.arange(len(block)), lengths)
        pair_weights = predictor.old_table_weights(contexts, words)
        local = np.flatnonzero(pair_weights)
        remote = np.flatnonzero(pair_weights == 0)
        is_known, base_scores, parent_probs = predictor.word_figures(words[local])
        sums = _sum_by_document(
            doc_indices[local],
            is_known,
            base_scores,
            predictor.scores(contexts[local], pair_weights[local], parent_probs),
        )
        id_columns = block["doc_id"].fill_null(0).to_numpy(), block[
            "doc_id"
        ].is_null().to_numpy(zero_copy_only=False)
        yield ShardMessage(
            block_id % layout.shards,
            MessageTopic.DOCUMENT_SUMS,
            block_id,
            pack(*sums, *id_columns),
        )
        contexts, words = contexts[remote], words[remote]
        yield from scatter_to_shards(
            layout.pair_shards(contexts, words),
            MessageTopic.TOKENS,
            block_id,
            doc_indices[remote],
            contexts,
            words,
        )


def _score_sharded_pairs(
    inbox: Inbox, shared: SharedModelState
) -> Iterator[ShardMessage]:
    """Score tokens on their bigram's shard, forwarding any whose rare context word belongs to another shard."""
    layout = shared.layout
    predictor = Predictor(
        shared, inbox.take(MessageTopic.RARE_WORDS, MessageTopic.RARE_PAIRS)
    )
    pending = _PendingTokenBuffer(inbox.shard, layout)
    for message in inbox.take(MessageTopic.TOKENS):
        doc_indices, contexts, words = message.columns
        pair_weights = predictor.old_table_weights(contexts, words)
        is_known, base_scores, parent_probs = predictor.word_figures(words)
        is_remote = (contexts < 0) & (layout.word_shards(contexts) != inbox.shard)
        sums = _sum_by_document(
            doc_indices,
            is_known,
            base_scores,
            np.where(
                is_remote, 0, predictor.scores(contexts, pair_weights, parent_probs)
            ),
        )
        yield ShardMessage(
            message.sender % layout.shards,
            MessageTopic.DOCUMENT_SUMS,
            message.sender,
            pack(*sums),
        )
        block_ids = np.full(len(doc_indices), message.sender)
        yield from pending.add(
            [
                column[is_remote]
                for column in (
                    contexts,
                    block_ids,
                    doc_indices,
                    pair_weights,
                    *parent_probs.T,
                )
            ]
        )
    yield from pending.send()
    yield from inbox.take(MessageTopic.DOCUMENT_SUMS)


class _PendingTokenBuffer:
    """Buffers tokens across blocks to reduce the number of forwarded messages."""

    MAX_TOKENS = 200_000

    def __init__(self, sender: int, layout: ShardLayout) -> None:
        self._sender, self._layout = sender, layout
        self._tables: list[list[np.ndarray]] = []
        self._tokens = 0

    def add(self, columns: list[np.ndarray]) -> Iterator[ShardMessage]:
        if len(columns[0]):
            self._tables.append(columns)
            self._tokens += len(columns[0])
        if self._tokens >= self.MAX_TOKENS:
            yield from self.send()

    def send(self) -> Iterator[ShardMessage]:
        if self._tables:
            columns = concat_tables(self._tables, len(self._tables[0]))
            self._tables, self._tokens = [], 0
            yield from scatter_to_shards(
                self._layout.word_shards(columns[0]),
                MessageTopic.TOKENS,
                self._sender,
                *columns,
            )


def _aggregate_shard_scores(
    inbox: Inbox, shared: SharedModelState
) -> Iterator[pa.RecordBatch]:
    """Score forwarded tokens, and aggregate the partial sums from all shards for this shard's blocks."""
    predictor = Predictor(shared, inbox.take(MessageTopic.RARE_WORDS))
    for message in inbox.take(MessageTopic.TOKENS):
        contexts, block_ids, doc_indices, pair_weights, *parent_probs = message.columns
        sums = np.zeros((len(SUM_COLUMNS), len(doc_indices)))
        sums[-1] = predictor.scores(
            contexts, pair_weights, np.column_stack(parent_probs)
        )
        yield _rows(
            block_ids, doc_indices, pa.nulls(len(doc_indices), pa.int64()), sums
        )
    for block_id, messages in groupby(
        inbox.take(MessageTopic.DOCUMENT_SUMS), key=lambda message: message.sender
    ):
        parts = [message.columns for message in messages]
        # Only the part from the originating block has the trailing document ID columns.
        *_, doc_ids, is_null = max(parts, key=len)
        doc_indices, *metrics = concat_tables(
            (part[: 1 + len(SUM_COLUMNS)] for part in parts), 1 + len(SUM_COLUMNS)
        )
        sums = np.array(
            [np.bincount(doc_indices, metric, len(doc_ids)) for metric in metrics]
        )
        yield _rows(
            np.full(len(doc_ids), block_id),
            np.arange(len(doc_ids)),
            pa.array(doc_ids, mask=is_null > 0),
            sums,
        )


def _sum_by_document(doc_indices: np.ndarray, *metrics: np.ndarray) -> list[np.ndarray]:
    """Return the distinct document indices, token counts and metric sums for tokens ordered by document."""
    offsets = run_offsets(doc_indices)
    return [
        doc_indices[offsets[:-1]],
        np.diff(offsets),
        *(segment_sums(metric, offsets) for metric in metrics),
    ]


def _rows(
    block_ids: np.ndarray, doc_indices: np.ndarray, doc_ids: pa.Array, sums: np.ndarray
) -> pa.RecordBatch:
    columns = [block_ids, doc_indices, doc_ids, *sums[:2].astype(np.int64), *sums[2:]]
    return pa.record_batch(columns, names=["block", "document", "doc_id", *SUM_COLUMNS])
