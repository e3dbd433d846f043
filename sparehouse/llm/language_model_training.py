"""Train the hierarchical Pitman-Yor model with blocked Gibbs sampling over all tokens in a corpus.

Each sweep has two steps. Bigram shards resample the seating of every context restaurant and send the table counts
to the word shards. Word shards sum these into the customer counts of the shared parent, resample the parent and
return the weights for the next sweep. No shard has to hold an entire restaurant, regardless of its size.
Random generators are seeded from the seed, sweep and shard, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sparehouse.llm.arrays import chunk_slices
from sparehouse.llm.bigrams import ShardLayout, PairCounts, MessageTopic, hash_tokens
from sparehouse.llm.language_model import (
    BLOCK_BYTES,
    LanguageModel,
    SeatingStatistics,
    SharedModelState,
)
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
    unpack,
)
from sparehouse.llm.runtime import prepare_workers, workspace
from sparehouse.llm.seating import PitmanYor
from sparehouse.operators.frames import union_all
from sparehouse.plans.scratch import Materializer, materialize

COMPACTION_THRESHOLD_ROWS = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters, Markov chain length and sharding settings."""

    contexts: PitmanYor = PitmanYor(discount=0.85, strength=10.0)
    root: PitmanYor = PitmanYor(discount=0.7, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    tokens_per_shard: int = 2_000_000
    # Minimum share of all tokens for a word or bigram to count as frequent, so at most 1 / share of them qualify.
    frequent_share: float = 2**-20
    min_frequent_count: int = 8


@dataclass(frozen=True)
class _SweepState:
    """State shared by all shards during a Gibbs sweep. The root totals come from the previous sweep."""

    training: TrainingConfig
    shards: int
    vocabulary: int
    number: int
    root_customers: int = 0
    root_tables: int = 0

    @property
    def is_sample(self) -> bool:
        return self.number > self.training.burn_in

    @property
    def unseen_weight(self) -> float:
        return self.training.root.new_table_weight(self.root_tables) / (
            self.vocabulary + 1
        )

    def rng(self, step: MessageTopic, shard_id: int) -> np.random.Generator:
        return np.random.default_rng([self.training.seed, self.number, step, shard_id])


def train_language_model(
    docs: DataFrame, config: TrainingConfig | None = None
) -> LanguageModel:
    """Train a model on the `text` column. Null text is treated as empty, and rows are not deduplicated."""
    config = config or TrainingConfig()
    if config.samples < 1 or config.burn_in < 0:
        raise ValueError("the chain needs a sample, and a burn-in that is not negative")
    prepare_workers(docs.sparkSession)
    texts_df = docs.select("text")
    with workspace(docs.sparkSession, "seating") as materialize_temp:
        word_counts_df = materialize_temp(_count_words(texts_df))
        num_tokens, vocab_size = word_counts_df.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        frequency_threshold = max(
            config.min_frequent_count, num_tokens * config.frequent_share
        )
        frequent_words = (
            word_counts_df.where(col("n") >= frequency_threshold)
            .toArrow()
            .sort_by([("n", "descending"), ("word", "ascending")])
        )
        layout = ShardLayout(
            frequent_words["word"].to_numpy(),
            max(4, math.ceil(num_tokens / config.tokens_per_shard)),
        )

        pairs_df = materialize_temp(_count_pairs(texts_df, layout))
        fixed_sums_df = materialize_temp(
            exchange(
                pairs_df.where(about(MessageTopic.FIXED_SUMS)),
                layout.shards,
                _merge_fixed_sums,
            )
        )
        first_sweep = _SweepState(config, layout.shards, vocab_size, 0)
        chain = _run_chain(
            pairs_df.where(about(MessageTopic.REPEATED_PAIRS)),
            fixed_sums_df,
            first_sweep,
            materialize_temp,
        )
        sample_dfs, root_totals = zip(*chain, strict=True)
        parts = union_all(
            [pairs_df.where(about(MessageTopic.PAIRS)), fixed_sums_df, *sample_dfs]
        )
        model_df = materialize(
            exchange(
                parts, layout.shards, partial(_assemble_shard, frequency_threshold)
            ),
            "model",
        )

    parts = (
        model_df.where(about(MessageTopic.FREQUENT_MODEL)).select("payload").collect()
    )
    stats = SeatingStatistics.merged(
        (unpack(part.payload) for part in parts), config.samples
    )
    shared = SharedModelState(
        layout,
        config.contexts,
        config.root,
        num_tokens,
        vocab_size,
        *np.array(root_totals).T,
        stats,
    )
    return LanguageModel(
        shared, model_df.where(about(MessageTopic.RARE_WORDS, MessageTopic.RARE_PAIRS))
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Return each distinct `word` with its count `n`."""
    num_shards = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardMessage]:
        for block in _iter_text_blocks(batches):
            words, counts = np.unique(hash_tokens(block)[0], return_counts=True)
            yield from scatter_to_shards(
                words % num_shards, MessageTopic.WORD_SUMS, 0, words, counts
            )

    def merge_counts(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _sum_by_word(
                *_merge_messages(inbox.take(MessageTopic.WORD_SUMS), _sum_by_word, 2)
            ),
            ["word", "n"],
        )

    partial_counts_df = texts_df.mapInArrow(
        lambda batches: to_batches(count_partition(batches)), MESSAGE_SCHEMA
    )
    return map_shards(partial_counts_df, num_shards, merge_counts, "word long, n long")


def _count_pairs(texts_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return each shard's bigram counts, a copy of its repeated bigrams, and per-word sums constant across sweeps."""
    layout_bc = texts_df.sparkSession.sparkContext.broadcast(layout)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardMessage]:
        for block in _iter_text_blocks(batches):
            contexts, words, counts = layout_bc.value.counted_pairs_of(block)
            yield from scatter_to_shards(
                layout_bc.value.pair_shards(contexts, words),
                MessageTopic.PAIRS,
                0,
                contexts,
                words,
                counts,
            )

    def merge_counts(inbox: Inbox) -> Iterator[ShardMessage]:
        pairs = PairCounts.of(
            *_merge_messages(
                inbox.take(MessageTopic.PAIRS),
                lambda *columns: PairCounts.of(*columns).spelled_out(),
                3,
            )
        )
        yield ShardMessage(inbox.shard, MessageTopic.PAIRS, 0, pack(*pairs))
        yield ShardMessage(
            inbox.shard, MessageTopic.REPEATED_PAIRS, 0, pack(*pairs.repeated())
        )
        singleton_tables = (
            pairs.sum_by(indices, pairs.counts == 1)
            for indices in (pairs.contexts, pairs.words)
        )
        sums = pairs.keys, pairs.sum_by(pairs.words, pairs.counts), *singleton_tables
        yield from scatter_to_shards(
            layout_bc.value.word_shards(pairs.keys), MessageTopic.FIXED_SUMS, 0, *sums
        )

    return exchange(
        texts_df.mapInArrow(
            lambda batches: to_batches(count_partition(batches)), MESSAGE_SCHEMA
        ),
        layout.shards,
        merge_counts,
    )


def _merge_fixed_sums(inbox: Inbox) -> Iterator[ShardMessage]:
    sums = _sum_by_word(
        *_merge_messages(inbox.take(MessageTopic.FIXED_SUMS), _sum_by_word, 4)
    )
    yield ShardMessage(inbox.shard, MessageTopic.FIXED_SUMS, 0, pack(*sums))


def _merge_messages(
    messages: Iterable[ShardMessage],
    combine: Callable[..., Iterable[np.ndarray]],
    num_columns: int,
) -> list[np.ndarray]:
    """Concatenate message columns, pre-aggregating periodically so duplicate keys do not accumulate in memory."""
    tables, buffered_rows = [], 0
    for message in messages:
        if buffered_rows >= COMPACTION_THRESHOLD_ROWS:
            tables = [combine(*concat_tables(tables, num_columns))]
            buffered_rows = 0
        tables.append(message.columns)
        buffered_rows += len(tables[-1][0])
    return concat_tables(tables, num_columns)


def _sum_by_word(keys: np.ndarray, *figures: np.ndarray) -> list[np.ndarray]:
    words, indices = np.unique(keys, return_inverse=True)
    return [
        words,
        *(np.bincount(indices, values).astype(np.int64) for values in figures),
    ]


def _iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], BLOCK_BYTES)
    )


def _run_chain(
    pairs_df: DataFrame,
    fixed_sums_df: DataFrame,
    sweep: _SweepState,
    materialize_temp: Materializer,
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield each sample's messages with its root customer and table totals. Sweep 0 initializes the seating."""
    input_df = pairs_df
    config = sweep.training
    total_topics = (MessageTopic.ROOT_CUSTOMERS, MessageTopic.ROOT_TABLES)
    sum_exprs = [
        F.sum(when(about(topic), col("total"))).alias(topic.name)
        for topic in total_topics
    ]
    while sweep.number <= config.burn_in + config.samples:
        context_seating_df, observation = (
            exchange(input_df, sweep.shards, partial(_seat_contexts, sweep)),
            Observation(),
        )
        state_df = materialize_temp(
            exchange(
                context_seating_df.union(fixed_sums_df),
                sweep.shards,
                partial(_seat_root, sweep),
            ).observe(observation, *sum_exprs)
        )
        root_totals = [observation.get[topic.name] or 0 for topic in total_topics]
        if sweep.is_sample:
            yield state_df.where(
                about(MessageTopic.PAIR_TABLES, MessageTopic.WORD_SAMPLE)
            ), root_totals
        input_df = pairs_df.union(state_df.where(about(MessageTopic.WEIGHTS)))
        sweep = _SweepState(
            config, sweep.shards, sweep.vocabulary, sweep.number + 1, *root_totals
        )


def _seat_contexts(sweep: _SweepState, inbox: Inbox) -> Iterator[ShardMessage]:
    """Sample table counts for this shard's repeated bigrams, and send the per-word sums to each word's shard."""
    context_prior = sweep.training.contexts
    root_prior = sweep.training.root
    pairs = PairCounts(*next(inbox.take(MessageTopic.REPEATED_PAIRS)).columns)
    shard_ids = pairs.keys % sweep.shards
    if sweep.number == 0:
        table_counts = np.round(pairs.counts**context_prior.discount).astype(np.int64)
    else:
        # Weights arrive without keys, in the order in which this shard sent its sums.
        rates, weights = received = np.empty((2, len(shard_ids)))
        float_bits = concat_tables(
            (message.columns for message in inbox.take(MessageTopic.WEIGHTS)), 2
        )
        received[:, np.argsort(shard_ids, kind="stable")] = np.array(
            float_bits, np.int32
        ).view(np.float32)
        parent_probs = (weights + sweep.unseen_weight) / (
            root_prior.strength + sweep.root_customers
        )
        rng = sweep.rng(MessageTopic.PAIR_TABLES, inbox.shard)
        table_counts = context_prior.draw_tables(
            pairs.counts, rates[pairs.contexts] * parent_probs[pairs.words], rng
        )
    if sweep.is_sample:
        yield ShardMessage(
            inbox.shard, MessageTopic.PAIR_TABLES, sweep.number, pack(table_counts)
        )
    sums = (
        pairs.sum_by(indices, table_counts) for indices in (pairs.contexts, pairs.words)
    )
    yield from scatter_to_shards(
        shard_ids, MessageTopic.WORD_SUMS, inbox.shard, pairs.keys, *sums
    )


def _seat_root(sweep: _SweepState, inbox: Inbox) -> Iterator[ShardMessage]:
    """Sample root table counts for this shard's words, then each word's new-table rate as a context and root weight."""
    context_prior = sweep.training.contexts
    root_prior = sweep.training.root
    rng = sweep.rng(MessageTopic.WEIGHTS, inbox.shard)
    yield from inbox.take(MessageTopic.PAIR_TABLES)
    words, counts, *singleton_tables = concat_tables(
        (message.columns for message in inbox.take(MessageTopic.FIXED_SUMS)), 4
    )
    partial_sums = [
        (message.sender, message.columns)
        for message in inbox.take(MessageTopic.WORD_SUMS)
    ]
    senders, keys, *sampled_tables = concat_tables(
        ([np.full(len(sums[0]), sender), *sums] for sender, sums in partial_sums), 4
    )
    indices = np.searchsorted(words, keys)
    context_tables, root_customers = np.add(
        singleton_tables,
        np.int64([np.bincount(indices, sums, len(words)) for sums in sampled_tables]),
    )

    root_tables = root_prior.draw_tables(
        root_customers, np.full(len(words), sweep.unseen_weight), rng
    )
    yield ShardMessage(
        inbox.shard, MessageTopic.ROOT_CUSTOMERS, 0, total=int(root_customers.sum())
    )
    yield ShardMessage(
        inbox.shard, MessageTopic.ROOT_TABLES, 0, total=int(root_tables.sum())
    )
    if sweep.is_sample:
        yield ShardMessage(
            inbox.shard,
            MessageTopic.WORD_SAMPLE,
            sweep.number,
            pack(context_tables, root_customers, root_tables),
        )

    rates = context_prior.draw_opening_rates(context_tables, rng)
    weights = rng.standard_gamma(
        root_prior.old_table_weight(root_customers, root_tables)
    )
    # A word that occurs once always has exactly one table, so send zeros, which compress well.
    float_bits = (
        np.where(counts > 1, [rates, weights], 0).astype(np.float32).view(np.int32)
    )
    yield from scatter_to_shards(
        senders, MessageTopic.WEIGHTS, inbox.shard, *float_bits[:, indices]
    )


def _assemble_shard(often: float, inbox: Inbox) -> Iterator[ShardMessage]:
    """Merge a shard's samples, and split its words and bigrams into frequent and rare sets."""
    pairs = PairCounts(
        *concat_tables(
            (message.columns for message in inbox.take(MessageTopic.PAIRS)), 4
        )
    )
    sampled_tables = sum(
        message.columns[0] for message in inbox.take(MessageTopic.PAIR_TABLES)
    )
    words, counts, *_ = concat_tables(
        (message.columns for message in inbox.take(MessageTopic.FIXED_SUMS)), 4
    )
    samples = [message.columns for message in inbox.take(MessageTopic.WORD_SAMPLE)]
    table_counts = np.full(len(pairs.counts), len(samples))
    table_counts[pairs.counts > 1] = sampled_tables
    stats = SeatingStatistics(
        *pairs.spelled_out(), table_counts, words, counts, *np.stack(samples, axis=2)
    )
    is_frequent_pair = pairs.counts >= often
    is_frequent_word = stats.words >= 0
    yield ShardMessage(
        inbox.shard,
        MessageTopic.FREQUENT_MODEL,
        0,
        stats.packed(is_frequent_pair, is_frequent_word),
    )
    yield ShardMessage(
        inbox.shard,
        MessageTopic.RARE_WORDS,
        0,
        stats.packed(np.zeros_like(is_frequent_pair), ~is_frequent_word),
    )
    yield ShardMessage(
        inbox.shard,
        MessageTopic.RARE_PAIRS,
        0,
        stats.packed(~is_frequent_pair, np.zeros_like(is_frequent_word)),
    )
