"""Key encoding and sharding for the words and bigrams of a corpus."""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum, auto
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sparehouse.llm.arrays import WordBuffer, mix

SIGN_BIT = np.int64(-(2**63))
# End-of-text token. Also serves as the context of a text's first word.
END_TOKEN = -1


class MessageTopic(IntEnum):
    """Message payload types, in the order a shard processes them."""

    PAIRS = auto()
    REPEATED_PAIRS = auto()
    PAIR_TABLES = auto()
    FIXED_SUMS = auto()
    WORD_SUMS = auto()
    WEIGHTS = auto()
    WORD_SAMPLE = auto()
    ROOT_CUSTOMERS = auto()
    ROOT_TABLES = auto()
    FREQUENT_MODEL = auto()
    RARE_WORDS = auto()
    RARE_PAIRS = auto()
    TOKENS = auto()
    DOCUMENT_SUMS = auto()


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return negative hashes of the ASCII-lowercased words, with `END_TOKEN` after each text, and token counts."""
    words = WordBuffer.of(pc.ascii_lower(texts))
    return (
        np.insert(
            words.hashes().view(np.int64) | SIGN_BIT, words.text_offsets[1:], END_TOKEN
        ),
        words.counts + 1,
    )


@dataclass(frozen=True)
class ShardLayout:
    """Assigns keys and shards. Frequent words are keyed by rank and rare words by hash, so most keys fit in two bytes.

    A bigram is partitioned by its rare word, if it has one. A frequent word is never the sole partition key, which
    avoids skew: bigrams containing "the" are spread across the cluster.
    """

    frequent: np.ndarray
    shards: int

    def pairs_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context key and word key of every bigram, and each text's token count."""
        hashes, token_counts = hash_tokens(texts)
        ranks = self._ranks.get_indexer(hashes)
        keys = np.where(ranks >= 0, ranks, hashes)
        return np.roll(keys, 1), keys, token_counts

    def counted_pairs_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return bigram contexts, words and counts. Only bigrams of two frequent words are worth pre-aggregating."""
        contexts, words, _ = self.pairs_of(texts)
        is_rare = (contexts | words) < 0
        vocab_size = max(1, len(self.frequent))
        codes, counts = np.unique(
            (words * vocab_size + contexts)[~is_rare], return_counts=True
        )
        rare_pairs = (
            contexts[is_rare],
            words[is_rare],
            np.ones(np.count_nonzero(is_rare), np.int64),
        )
        return [
            np.concatenate(parts)
            for parts in zip(
                (codes % vocab_size, codes // vocab_size, counts),
                rare_pairs,
                strict=True,
            )
        ]

    def word_shards(self, words: np.ndarray) -> np.ndarray:
        """Return the shard that stores each word's statistics."""
        return words % self.shards

    def pair_shards(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard that stores each bigram's statistics."""
        pair_hashes = (
            mix(contexts.view(np.uint64), words.view(np.uint64)) >> np.uint64(24)
        ).view(np.int64)
        return self.word_shards(
            np.where(words < 0, words, np.where(contexts < 0, contexts, pair_hashes))
        )

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.frequent)


class KeyIndex:
    """Maps keys to dense indices: frequent words by rank, then the given rare words, then one slot for unknown keys."""

    def __init__(self, layout: ShardLayout, keys: np.ndarray) -> None:
        self._rare = pd.Index(pd.unique(keys[keys < 0]))
        self._first_rare = len(layout.frequent)
        self.size = self._first_rare + len(self._rare) + 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the dense index of each key."""
        indices = keys.copy()
        rare_positions = np.flatnonzero(keys < 0)
        rare_indices = self._rare.get_indexer(keys[rare_positions])
        indices[rare_positions] = np.where(
            rare_indices < 0, self.size - 1, self._first_rare + rare_indices
        )
        return indices


class PairCounts(NamedTuple):
    """Counts of distinct bigrams in a deterministic order. `contexts` and `words` index into the sorted `keys`."""

    keys: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None
    ) -> PairCounts:
        """Count each distinct (context, word) pair, or sum its `counts` if provided."""
        indices, keys = pd.factorize(np.concatenate([contexts, words]), sort=True)
        codes, inverse = np.unique(
            indices[len(words) :] * len(keys) + indices[: len(words)],
            return_inverse=True,
        )
        return cls(
            keys,
            codes % len(keys),
            codes // len(keys),
            np.bincount(inverse, counts).astype(np.int64),
        )

    def repeated(self) -> PairCounts:
        """Return the bigrams that occur more than once, preserving order.

        Singletons have only one possible seating arrangement in the Chinese restaurant process.
        """
        contexts, words, counts = (column[self.counts > 1] for column in self[1:])
        is_used = np.zeros(len(self.keys), bool)
        is_used[contexts] = is_used[words] = True
        new_indices = np.cumsum(is_used) - 1
        return PairCounts(
            self.keys[is_used], new_indices[contexts], new_indices[words], counts
        )

    def spelled_out(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context key, word key and count of each bigram."""
        return self.keys[self.contexts], self.keys[self.words], self.counts

    def sum_by(self, key_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum per-bigram values by key. Pass `contexts` or `words` as `key_indices`."""
        return np.bincount(key_indices, values, len(self.keys)).astype(np.int64)
