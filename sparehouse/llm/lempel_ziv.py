"""Relative Lempel-Ziv parsing within one reference block."""

from __future__ import annotations

import numpy as np

from sparehouse.llm.arrays import WordBuffer, expand_group_indices, lengths_to_offsets


class ReferenceBlock:
    """A suffix array over passages from multiple documents, used to parse each passage against earlier documents.

    Positions are word offsets into the concatenated passages, with a unique separator after each passage.
    """

    def __init__(self, passages: WordBuffer, doc_ids: np.ndarray) -> None:
        vocabulary, word_ids = passages.dictionary()
        symbols = np.insert(
            word_ids.astype(np.int64),
            passages.text_offsets[1:],
            len(vocabulary) + np.arange(len(doc_ids)),
        )
        self.starts = lengths_to_offsets(passages.counts + 1)[:-1]
        self.ends = self.starts + passages.counts
        self._ranks = _prefix_ranks(symbols, int(passages.counts.max()))
        self._suffixes = np.argsort(self._ranks[-1])
        self._places = np.empty_like(self._suffixes)
        self._places[self._suffixes] = np.arange(len(symbols))
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
        suffix_doc_ranks = np.repeat(doc_ranks, passages.counts + 1)[self._suffixes]
        self._earliest_after = _build_range_min_table(suffix_doc_ranks)
        self._earliest_before = _build_range_min_table(suffix_doc_ranks[::-1])

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each start position, the length in words of the longest match in an earlier document's passage.

        The best match is the nearest preceding or following suffix array entry that belongs to an earlier document.
        """
        last_rank = len(self._suffixes) - 1
        suffix_ranks = self._places[positions]
        successors = _next_smaller(self._earliest_after, suffix_ranks)
        predecessors = last_rank - _next_smaller(
            self._earliest_before, last_rank - suffix_ranks
        )
        max_lengths = np.zeros(len(positions), np.int64)
        for neighbours in (successors, predecessors):
            in_bounds = (neighbours >= 0) & (neighbours <= last_rank)
            prefix_lengths = self._common_prefix(
                positions[in_bounds], self._suffixes[neighbours[in_bounds]]
            )
            max_lengths[in_bounds] = np.maximum(max_lengths[in_bounds], prefix_lengths)
        return max_lengths

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all passages and return each factor's start and length (zero for an unmatched literal)."""
        factor_batches = []
        positions, ends = self.starts, self.ends
        while len(positions):
            lengths = self.longest_matches(positions)
            factor_batches.append((positions, lengths))
            positions = positions + np.maximum(lengths, 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        starts, lengths = map(np.concatenate, zip(*factor_batches, strict=True))
        return starts, lengths

    def repeated_spans(
        self, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, start and end of each span covered by matches of at least `min_words` words.

        A greedy factor boundary can split a long match into two short ones, so positions whose `min_words` window
        crosses a factor's end are also checked. All other matches lie within a single factor.
        """
        starts, lengths = self.factors()
        factor_indices, lookback = expand_group_indices(
            np.clip(lengths - 1, 0, min_words - 1)
        )
        crossing_starts = (starts + lengths)[factor_indices] - 1 - lookback
        crossing_starts = crossing_starts[
            crossing_starts + min_words <= self.ends[self._passage_at(crossing_starts)]
        ]
        starts = np.concatenate([starts, crossing_starts])
        lengths = np.concatenate([lengths, self.longest_matches(crossing_starts)])

        is_long = lengths >= min_words
        num_positions = len(self._suffixes)
        start_counts, end_counts = (
            np.bincount(endpoints[is_long], minlength=num_positions)
            for endpoints in (starts, starts + lengths)
        )
        boundaries = np.flatnonzero(
            np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
        )
        passage_indices = self._passage_at(boundaries[::2])
        return (
            passage_indices,
            boundaries[::2] - self.starts[passage_indices],
            boundaries[1::2] - self.starts[passage_indices],
        )

    def _passage_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefix_lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            prefix_lengths += (
                ranks[left + prefix_lengths] == ranks[right + prefix_lengths]
            ) * (1 << level)
        return prefix_lengths


def _prefix_ranks(symbols: np.ndarray, depth: int) -> list[np.ndarray]:
    """Rank every suffix by its first 1, 2, 4, ... symbols (prefix doubling) until `depth` symbols are covered."""
    ranks, width = [symbols], 1
    while width < depth:
        shifted_ranks = np.concatenate([ranks[-1][width:], np.zeros(width, np.int64)])
        ranks.append(
            np.unique(ranks[-1] * len(symbols) + shifted_ranks, return_inverse=True)[1]
        )
        width *= 2
    return ranks


def _build_range_min_table(values: np.ndarray) -> list[np.ndarray]:
    """Build a sparse table of minima over 1, 2, 4, ... values from each index, padded with a smaller sentinel (-1)."""
    sparse_table = [np.append(values, np.int32(-1))]
    width = 1
    while width < len(values):
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                np.concatenate(
                    [sparse_table[-1][width:], np.full(width, -1, np.int32)]
                ),
            )
        )
        width *= 2
    return sparse_table


def _next_smaller(sparse_table: list[np.ndarray], indices: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value after each of `indices`."""
    values = sparse_table[0][indices]
    next_indices = indices + 1
    for level, minima in reversed(list(enumerate(sparse_table))):
        next_indices += (minima[next_indices] >= values) * (1 << level)
    return next_indices
