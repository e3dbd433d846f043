"""A toxicity classifier that reads a text in overlapping windows of words, and how it is trained.

Each word enters the recurrent network as its own embedding beside the summed embeddings of its character n-grams,
so spellings that were never seen still mean something. A text is as toxic as its most toxic window. Labels exist only
for whole texts, so training is multiple-instance learning: each epoch first finds the window of every text that
decides its score, and then learns from that one.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparehouse.llm.arrays import (
    SPACE,
    WordBuffer,
    to_code_points,
    expand_group_indices,
    hash_byte_strings,
    mix,
    lengths_to_offsets,
    segment_sums,
    sliding_reduce,
)
from sparehouse.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
PADDING_ID = -1
WINDOWS_PER_BATCH = 512
REPEATED_WORD_WINDOWS = 3

# What counting assumes: the odds that a word is abusive, how much such a word raises the odds that its text is toxic,
# and how many of them explain a text so well that it says less about its other words.
ABUSIVE_PRIOR_ODDS = 0.01
ABUSIVE_LIFT = 200
EXPLAINING_WORDS = 3


@dataclass(frozen=True)
class NetworkConfig:
    """The sizes of the network and of its windows."""

    window: int = 32
    stride: int = 24
    max_vocabulary: int = 100_000
    ngram_sizes: tuple[int, ...] = (4, 6)
    ngram_bits: int = 18
    embedding: int = 8
    hidden: int = 8
    attention: int = 4


@dataclass(frozen=True)
class TrainingSchedule:
    """How long and how fast the network learns."""

    epochs: int = 6
    steps_per_epoch: int = 70
    batch: int = 64
    network_rate: float = 0.01
    embedding_rate: float = 4.0
    # The share of words that a step knows only by their characters.
    word_dropout: float = 0.1
    # The share of a toxic window's harmless words that a step replaces by words of a clean text.
    context_swap: float = 0.5
    seed: int = 0


class EncodedTexts(NamedTuple):
    """Texts as numbers. Distinct word `w` has the n-grams from `ngram_offsets[w]` to `ngram_offsets[w + 1]`."""

    tokens: np.ndarray
    text_offsets: np.ndarray
    word_hashes: np.ndarray
    ngrams: np.ndarray
    ngram_offsets: np.ndarray
    window_texts: np.ndarray
    window_starts: np.ndarray
    window: int

    @classmethod
    def of(cls, texts: pa.Array, shape: NetworkConfig) -> EncodedTexts:
        """Lower-case and split the texts. The windows cover every word; a text's last one ends where it ends."""
        words = WordBuffer.of(pc.utf8_lower(texts), SEPARATORS)
        distinct, tokens = words.dictionary()
        beyond = np.maximum(words.counts - shape.window, 0)
        text, number = expand_group_indices(
            np.where(words.counts > 0, 1 + -(-beyond // shape.stride), 0)
        )
        starts = words.text_offsets[text] + np.minimum(
            number * shape.stride, beyond[text]
        )
        ngrams = _character_ngrams(distinct, shape)
        return cls(
            tokens,
            words.text_offsets,
            hash_byte_strings(distinct),
            *ngrams,
            text,
            starts,
            shape.window,
        )

    def window_tokens(self, windows: np.ndarray | slice) -> np.ndarray:
        """The distinct word at each step of some windows, or `PADDING` after the end of a short text."""
        places = self.window_starts[windows] + np.arange(self.window)[:, None]
        is_inside = places < self.text_offsets[self.window_texts[windows] + 1]
        return np.where(is_inside, self.tokens.take(places, mode="clip"), PADDING_ID)

    def ngrams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of some distinct words, and how many each word has."""
        counts = self.ngram_offsets[words + 1] - self.ngram_offsets[words]
        word, number = expand_group_indices(counts)
        return self.ngrams[self.ngram_offsets[words][word] + number], counts


@dataclass(frozen=True)
class ToxicityNetwork:
    """The model. `word_vectors` has a row for each hash in `vocabulary`, and a last one of zeros for other words."""

    shape: NetworkConfig
    vocabulary: np.ndarray
    word_vectors: np.ndarray
    ngram_vectors: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        """The highest probability among the windows of each text; zero if it has no words."""
        encoded = EncodedTexts.of(texts, self.shape)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            encoded.window_texts,
            sigmoid(self.window_logits(encoded).astype(np.float64)),
        )
        return pa.array(scores)

    def window_logits(self, encoded: EncodedTexts) -> np.ndarray:
        """The network's verdict on every window."""
        vectors = self.embed(
            self.rows_of(encoded.word_hashes), encoded.ngrams, encoded.ngram_offsets
        )
        logits = np.empty(len(encoded.window_starts), np.float32)
        for first in range(0, len(logits), WINDOWS_PER_BATCH):
            tokens = encoded.window_tokens(
                windows := slice(first, first + WINDOWS_PER_BATCH)
            )
            logits[windows] = ForwardPass(
                self.weights, vectors.take(tokens, axis=0), tokens != PADDING_ID
            ).logits
        return logits

    def rows_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """The row of each word in `word_vectors`."""
        rows = np.searchsorted(self.vocabulary, word_hashes)
        return np.where(
            np.append(self.vocabulary, np.uint64(0))[rows] == word_hashes,
            rows,
            len(self.vocabulary),
        )

    def embed(
        self, rows: np.ndarray, ngrams: np.ndarray, ngram_offsets: np.ndarray
    ) -> np.ndarray:
        """The network's input for each of some words, and a last row of zeros for `PADDING`."""
        spelling = segment_sums(self.ngram_vectors.take(ngrams, axis=0), ngram_offsets)
        return np.pad(
            np.hstack(
                [self.word_vectors[rows], spelling * _ngram_weight(ngram_offsets)]
            ),
            ((0, 1), (0, 0)),
        )


def train_network(
    texts: pa.Array,
    is_toxic: np.ndarray,
    shape: NetworkConfig,
    schedule: TrainingSchedule,
) -> ToxicityNetwork:
    """Fit a network to labelled texts. Without examples of both classes it calls nothing toxic."""
    rng = np.random.default_rng(schedule.seed)
    encoded = EncodedTexts.of(texts, shape)
    in_texts, suspicion = _compute_word_stats(encoded, is_toxic)
    network = _initialize_network(encoded.word_hashes, in_texts, suspicion, shape, rng)
    window_counts = np.bincount(encoded.window_texts, minlength=len(texts))
    toxic, clean = (
        np.flatnonzero(wanted & (window_counts > 0)) for wanted in (is_toxic, ~is_toxic)
    )
    if not (len(toxic) and len(clean)):
        network.weights["output"][:] = 0
        return network

    optimiser = Adam(network.weights)
    rows = network.rows_of(encoded.word_hashes)
    half = schedule.batch // 2
    clean_windows = np.flatnonzero(~is_toxic[encoded.window_texts])
    targets = np.repeat(np.float32([1, 0]), half)
    # Before the network knows anything, windows are ranked by their most suspect word. A toxic text without such a
    # word is probably mislabelled, and is drawn less often.
    ranking = suspicion[encoded.window_tokens(slice(None))].max(axis=0)
    trust = (
        np.maximum.reduceat(np.append(ranking, 0), lengths_to_offsets(window_counts))[
            toxic
        ]
        ** 4
        + 1e-6
    )
    for epoch in range(schedule.epochs):
        ranking = network.window_logits(encoded) if epoch else ranking
        deciding = np.lexsort([ranking, encoded.window_texts])[
            np.cumsum(window_counts) - 1
        ]
        pace = 1 - epoch / schedule.epochs
        hardness = sigmoid(ranking[deciding[clean]].astype(np.float64)) + 0.02
        for _ in range(schedule.steps_per_epoch):
            drawn = np.append(
                _weighted_sample(toxic, trust, half, rng),
                _weighted_sample(clean, hardness, half // 2, rng),
            )
            tokens = encoded.window_tokens(
                np.append(deciding[drawn], rng.choice(clean_windows, half - half // 2))
            )
            contexts = encoded.window_tokens(rng.choice(clean_windows, half))
            tokens[:, :half] = _augment_contexts(
                tokens[:, :half], contexts, suspicion, schedule.context_swap, rng
            )
            # A harmless word stays harmless however often it is repeated, which the network would not guess.
            tokens[:, -REPEATED_WORD_WINDOWS:] = tokens[0, -REPEATED_WORD_WINDOWS:]
            gradients = _update_embeddings(
                network, encoded, tokens, targets, schedule, pace, rng
            )
            optimiser.step(gradients, pace * schedule.network_rate)
    return network


def _weighted_sample(
    texts: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    return rng.choice(texts, count, p=weights / weights.sum())


def _augment_contexts(
    tokens: np.ndarray,
    contexts: np.ndarray,
    suspicion: np.ndarray,
    share: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Toxic windows whose suspect words stand among other neighbours, so that a few cannot be learned by heart."""
    suspect = suspicion[tokens]
    is_drawn = (rng.random(tokens.shape) < share * (1 - np.sqrt(suspect))) & (
        suspect < suspect.max(axis=0)
    )
    return np.where(
        is_drawn & (tokens != PADDING_ID) & (contexts != PADDING_ID), contexts, tokens
    )


def _update_embeddings(
    network: ToxicityNetwork,
    encoded: EncodedTexts,
    tokens: np.ndarray,
    targets: np.ndarray,
    schedule: TrainingSchedule,
    pace: float,
    rng: np.random.Generator,
) -> Weights:
    """Take a step down the cross-entropy of some windows in the embeddings, and return its other gradients.

    The step is a plain one. An adaptive step would move a word that was seen once as far as one seen often.
    """
    is_word = tokens != PADDING_ID
    words, numbers = np.unique(tokens[is_word], return_inverse=True)
    ngrams, counts = encoded.ngrams_of(words)
    rows = np.where(
        rng.random(len(words)) < schedule.word_dropout,
        -1,
        network.rows_of(encoded.word_hashes[words]),
    )
    inputs = np.zeros((*tokens.shape, 2 * network.shape.embedding), np.float32)
    inputs[is_word] = network.embed(rows, ngrams, lengths_to_offsets(counts))[numbers]
    reading = ForwardPass(network.weights, inputs, is_word)
    gradients, of_inputs = reading.gradients(
        (sigmoid(reading.logits) - targets) / len(targets)
    )

    of_words = np.column_stack(
        [np.bincount(numbers, feature) for feature in of_inputs[is_word].T]
    )
    word_steps, spelling_steps = np.hsplit(
        (-pace * schedule.embedding_rate * of_words).astype(np.float32), 2
    )
    network.word_vectors[rows] += word_steps
    network.word_vectors[-1] = 0
    ngram_steps = np.repeat(
        spelling_steps * _ngram_weight(lengths_to_offsets(counts)), counts, axis=0
    )
    for feature, step in zip(network.ngram_vectors.T, ngram_steps.T, strict=True):
        np.add.at(feature, ngrams, step)
    return gradients


def _initialize_network(
    word_hashes: np.ndarray,
    in_texts: np.ndarray,
    suspicion: np.ndarray,
    shape: NetworkConfig,
    rng: np.random.Generator,
) -> ToxicityNetwork:
    """An untrained network for the commonest words. Their first feature starts as what counting says of them."""
    chosen = np.argsort(-in_texts, kind="stable")[
        : min(shape.max_vocabulary, np.count_nonzero(in_texts > 1))
    ]
    chosen = chosen[np.argsort(word_hashes[chosen])]
    word_vectors = np.zeros((len(chosen) + 1, shape.embedding), np.float32)
    word_vectors[:-1, 0] = 3 * suspicion[chosen]
    ngram_vectors = np.zeros((1 << shape.ngram_bits, shape.embedding), np.float32)
    weights = init_weights(2 * shape.embedding, shape.hidden, shape.attention, rng)
    return ToxicityNetwork(
        shape, word_hashes[chosen], word_vectors, ngram_vectors, weights
    )


def _compute_word_stats(
    encoded: EncodedTexts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts each word stands, and the probability that it is abusive, with a last zero for `PADDING`.

    Every toxic text with the word is evidence for that, and every clean one against. A toxic text counts for less
    the better other words explain it, so words that only keep bad company lose their suspicion round by round.
    """
    size = len(encoded.word_hashes) + 1
    texts, words = np.divmod(
        np.unique(
            expand_group_indices(np.diff(encoded.text_offsets))[0] * size
            + encoded.tokens
        ),
        size,
    )
    in_texts = np.bincount(words, minlength=size - 1)
    in_toxic = is_toxic[texts]
    of_clean_text = -np.log1p(
        (ABUSIVE_LIFT - 1) * in_toxic.sum() / max(1, len(in_toxic))
    )
    of_toxic_text = of_clean_text + np.log(ABUSIVE_LIFT)
    log_odds = np.log(ABUSIVE_PRIOR_ODDS) + of_clean_text * np.bincount(
        words[~in_toxic], minlength=size
    )

    texts, words = texts[in_toxic], words[in_toxic]
    suspicion = sigmoid(log_odds + of_toxic_text * np.bincount(words, minlength=size))
    for _ in range(11):
        by_others = np.bincount(texts, suspicion[words])[texts] - suspicion[words]
        witnesses = np.bincount(
            words, EXPLAINING_WORDS / np.maximum(by_others, EXPLAINING_WORDS), size
        )
        suspicion = (suspicion + sigmoid(log_odds + of_toxic_text * witnesses)) / 2
    return in_texts, suspicion


def _character_ngrams(
    distinct: np.ndarray, shape: NetworkConfig
) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of words that have a space on either side, word by word, and the words' offsets."""
    longest = max(shape.ngram_sizes)
    characters = to_code_points(
        (b" " + b"".join(distinct) + b" " * longest).decode()
    ).astype(np.uint64)
    word = np.cumsum(characters == SPACE) - 1
    size = len(characters) - longest - 1
    hashes = np.column_stack(
        [sliding_reduce(characters, width, mix)[:size] for width in shape.ngram_sizes]
    )
    is_inside = np.column_stack(
        [word[width - 2 :][:size] == word[:size] for width in shape.ngram_sizes]
    )
    counts = np.bincount(word[:size], is_inside.sum(axis=1), len(distinct)).astype(
        np.int64
    )
    return (hashes[is_inside] >> np.uint64(64 - shape.ngram_bits)).astype(
        np.int32
    ), lengths_to_offsets(counts)


def _ngram_weight(ngram_offsets: np.ndarray) -> np.ndarray:
    return (1 / np.sqrt(np.maximum(np.diff(ngram_offsets), 1), dtype=np.float32))[
        :, None
    ]
