from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparehouse.llm.language_model import score_documents
from sparehouse.llm.language_model_training import TrainingConfig, train_language_model
from sparehouse.llm.parcels import pack, unpack
from sparehouse.llm.seating import TABULATED_CUSTOMERS, PitmanYor
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    lower_ascii,
    random_words,
    split_words,
    with_clashing_columns,
)

END_TOKEN = ""


def pairs_of(text):
    tokens = [*split_words(lower_ascii(text)), END_TOKEN]
    return list(zip([END_TOKEN, *tokens], tokens, strict=False))


class ChineseRestaurantProcess:
    """Reference Chinese restaurant process for Gibbs sampling, reseating one customer at a time."""

    def __init__(self, process, parent, rng):
        self.process = process
        self.parent = parent
        self.rng = rng
        self.tables = {}
        self.all_tables = 0
        self.all_customers = 0

    def new_table(self, dish):
        base_probability = (
            self.parent.probability(dish)
            if isinstance(self.parent, ChineseRestaurantProcess)
            else self.parent
        )
        return (
            self.process.strength + self.process.discount * self.all_tables
        ) * base_probability

    def probability(self, dish):
        existing_weight = sum(
            size - self.process.discount for size in self.tables.get(dish, [])
        )
        return (existing_weight + self.new_table(dish)) / (
            self.process.strength + self.all_customers
        )

    def seat(self, dish):
        sizes = self.tables.setdefault(dish, [])
        weights = [size - self.process.discount for size in sizes] + [
            self.new_table(dish)
        ]
        (table,) = self.rng.choices(range(len(weights)), weights)
        self.all_customers += 1
        if table == len(sizes):
            sizes.append(0)
            self.all_tables += 1
            if isinstance(self.parent, ChineseRestaurantProcess):
                self.parent.seat(dish)
        sizes[table] += 1

    def unseat(self, dish):
        sizes = self.tables[dish]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        self.all_customers -= 1
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            self.all_tables -= 1
            if isinstance(self.parent, ChineseRestaurantProcess):
                self.parent.unseat(dish)


def estimate_reference_probabilities(train_bigrams, eval_bigrams, config):
    rng, means = random.Random(0), Counter()
    root = ChineseRestaurantProcess(
        config.root, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = {
        context: ChineseRestaurantProcess(config.contexts, root, rng)
        for context, _ in [*train_bigrams, *eval_bigrams]
    }
    for sweep in range(30):
        for context, word in train_bigrams:
            if sweep:
                restaurants[context].unseat(word)
            restaurants[context].seat(word)
        if sweep >= 20:
            means.update(
                {
                    (context, word): restaurants[context].probability(word) / 10
                    for context, word in eval_bigrams
                }
            )
    return means


def generate_markov_text(rng, length):
    """Generate text in which about half of the sampled words are followed by a deterministic successor."""
    words = random_words(rng, length, 600)
    return " ".join(
        f"{word} after-{word}" if rng.random() < 0.5 else word for word in words
    )


@pytest.fixture(scope="module")
def learned():
    rng = random.Random(4)
    return [
        (doc_id, generate_markov_text(rng, rng.randrange(60))) for doc_id in range(150)
    ] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def model(spark, learned):
    return train_language_model(
        with_clashing_columns(create_documents_df(spark, learned)),
        TrainingConfig(tokens_per_shard=1500),
    )


def test_scores_match_unigram_counts_and_reference_sampler(spark, learned, model):
    rng = random.Random(40)
    documents = learned + [
        (200 + i, generate_markov_text(rng, 80).upper()) for i in range(30)
    ]
    documents.append((300, generate_markov_text(rng, 30_000)))
    train_bigrams = [bigram for _, text in learned for bigram in pairs_of(text)]
    counts = Counter(word for _, word in train_bigrams)
    eval_bigrams = {bigram for _, text in documents for bigram in pairs_of(text)}
    probabilities = estimate_reference_probabilities(
        train_bigrams, eval_bigrams, TrainingConfig()
    )

    scored = score_documents(
        with_clashing_columns(create_documents_df(spark, documents), "block"), model
    ).collect()
    scored.sort(key=lambda row: (repr(row.doc_id), row.n_tokens))
    expected = sorted(
        (
            (repr(doc_id), len(pairs_of(text)), pairs_of(text))
            for doc_id, text in documents
        )
    )
    assert model.shared.tokens == len(train_bigrams)
    for row, (doc_id, num_tokens, bigrams) in zip(scored, expected, strict=True):
        assert (repr(row.doc_id), row.n_tokens) == (doc_id, num_tokens)
        assert row.n_known == sum(word in counts for _, word in bigrams)
        unigram_score = sum(
            math.log10(
                (counts[word] + 0.1) / (len(train_bigrams) + 0.1 * (len(counts) + 1))
            )
            for _, word in bigrams
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-10)
        assert row.score == pytest.approx(
            sum(math.log10(probabilities[bigram]) for bigram in bigrams),
            rel=0.02,
            abs=0.5,
        )
    longest_doc = max(scored, key=lambda row: row.n_tokens)
    assert longest_doc.perplexity < 0.6 * 10 ** (
        -longest_doc.base_score / longest_doc.n_tokens
    )


def test_model_is_independent_of_partitioning(spark, learned, model):
    retrained_model = train_language_model(
        create_documents_df(spark, learned[::-1], partitions=1),
        TrainingConfig(tokens_per_shard=1500),
    )
    original_scores, retrained_scores = (
        sorted(
            row.score
            for row in score_documents(
                create_documents_df(spark, learned, partitions), scoring_model
            ).collect()
        )
        for scoring_model, partitions in ((model, 2), (retrained_model, 5))
    )
    assert original_scores == pytest.approx(retrained_scores, rel=1e-12)


def test_training_and_scoring_handle_empty_input(spark, model):
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(
        create_documents_df(spark, []), TrainingConfig(burn_in=0, samples=1)
    )
    assert score_documents(
        create_documents_df(spark, [(1, "a b")]), empty_model
    ).collect() == [(1, 3, 0, 0, 0, 1)]


def test_sampled_table_counts_match_exact_distribution():
    # Seating weights for three customers: (1 - d)(2 - d) for one table, 3 arrangements of (1 - d) for two, 1 for three.
    weights = np.array([0.5 * 1.5 * 0.8, 3 * 0.5 * 0.8**2, 0.8**3])
    samples = PitmanYor(0.5, 1).draw_tables(
        np.full(100_000, 3), np.full(100_000, 0.8), np.random.default_rng(0)
    )
    assert np.bincount(samples)[1:] / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.005
    )


@pytest.mark.parametrize("weight", [1e-6, 0.5, 30, 300, 1e4, 1e9])
def test_approximate_sampler_matches_exact_sampler_at_threshold(weight):
    exact, approximate = (
        PitmanYor(0.8, 1).draw_tables(
            np.full(5000, count), np.full(5000, weight), np.random.default_rng(0)
        )
        for count in (TABULATED_CUSTOMERS, TABULATED_CUSTOMERS + 1)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.06)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.25, abs=0.05)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.floats(allow_nan=False)))
def test_pack_unpack_round_trip(integers, floats):
    columns = unpack(pack(np.array(integers, np.int64), np.array(floats, np.float64)))
    assert [column.tolist() for column in columns] == [integers, floats]
