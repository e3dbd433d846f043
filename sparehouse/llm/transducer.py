"""Byte-pair encoding (BPE) as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of its own bytes
(Berglund and van der Merwe, 2023). A nondeterministic transducer can therefore guess token boundaries and validate
each token against the previous one. The deterministic transducer tracks all candidates at once and emits a token as
soon as they agree on it, so the required lookahead depends on the vocabulary, not on the text. The state space is
far too large to precompute, so states are built lazily as the input reaches them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparehouse.llm.arrays import (
    GOLDEN_RATIO,
    chunk_slices,
    join_to_bytes,
    concat_segments,
)

NO_MERGE = 1 << 62
# Sentinel symbol that follows a piece's last byte and flushes all pending tokens.
END_OF_PIECE = 256
NUM_SYMBOLS = 257
START_STATE = 0

# Maximum piece length and batch size, in bytes, for vectorized encoding through the cache of recent transitions.
LOCKSTEP_LENGTH = 48
LOCKSTEP_BYTES = 1 << 18


class State(NamedTuple):
    """Transducer state: the bytes consumed but not yet emitted, and their candidate tokenizations."""

    pending: bytes = b""
    # Candidate start offsets of the current token in `pending`, each paired with the preceding tokens.
    guesses: tuple[tuple[int, tuple[int, ...]], ...] = ()
    # The encoding of `pending` if the input ends here.
    tokens: tuple[int, ...] = ()


class MergeTransducer:
    """BPE encoder equivalent to merging adjacent pairs, lowest rank first and leftmost first on ties.

    States and outputs have integer ids, and a transition ("move") packs the next state id and the output id into
    one integer. `max_moves` bounds memory: at that many transitions, the caches are cleared and rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 300_000) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._may_follow = lru_cache(max_moves // 8)(self._stay_apart)
        self._max_moves = max_moves
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece into token ids, packed as little-endian 32-bit integers."""
        state_id, output = START_STATE, bytearray()
        for symbol in chain(piece, [END_OF_PIECE]):
            if len(self._moves) >= self._max_moves:
                current_state = self._states[state_id]
                self._forget()
                state_id = self._number_of(current_state)
            state_id, output_id = divmod(
                self._move(state_id * NUM_SYMBOLS + symbol), 1 << 32
            )
            output += self._outputs[output_id]
        return bytes(output)

    def encode_all(self, pieces: pa.Array) -> pa.Array:
        """Encode an array of pieces. Equivalent to calling `encode` on each one."""
        is_long = pc.greater(pc.binary_length(pieces), LOCKSTEP_LENGTH)
        short_pieces = pc.if_else(is_long, pa.scalar(b"", pieces.type), pieces)
        chunks = [
            self._encode_in_lockstep(short_pieces[rows])
            for rows in chunk_slices(short_pieces, LOCKSTEP_BYTES)
        ]
        encoded_long = pa.array(
            map(self.encode, pieces.filter(is_long).to_pylist()), pa.large_binary()
        )
        return pc.replace_with_mask(
            pa.concat_arrays([encoded_long[:0], *chunks]), is_long, encoded_long
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._state_numbers))

    def _encode_in_lockstep(self, pieces: pa.Array) -> pa.Array:
        if len(self._moves) >= self._max_moves:
            self._forget()
        data, offsets = join_to_bytes(pieces)
        symbols = np.frombuffer(data, np.uint8).astype(np.int64)
        symbols[offsets[1:] - 1] = END_OF_PIECE
        positions = offsets[:-1]
        states = np.full(len(pieces), START_STATE)
        output_ids = np.empty(len(symbols), np.int64)
        while len(positions):
            inputs = symbols[positions]
            transitions = self._moves_at(states * NUM_SYMBOLS + inputs)
            output_ids[positions] = transitions & 0xFFFFFFFF
            positions = positions[inputs != END_OF_PIECE] + 1
            states = transitions[inputs != END_OF_PIECE] >> 32
        return concat_segments(
            pa.array(self._outputs, pa.large_binary()).take(output_ids), offsets
        )

    def _moves_at(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(33)).view(
            np.int64
        ) * len(self._recent) >> 31
        entries = self._recent.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        unique_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_entries = np.column_stack(
            [unique_keys, np.fromiter(map(self._move, unique_keys.tolist()), np.int64)]
        )
        self._recent[slots[misses[first_indices]]] = new_entries
        entries[misses] = new_entries[inverse]
        return entries[:, 1]

    def _move(self, key: int) -> int:
        """Return the transition for the state and symbol packed in `key`, computing it on a cache miss."""
        if (transition := self._moves.get(key)) is None:
            state = self._states[key // NUM_SYMBOLS]
            symbol = key % NUM_SYMBOLS
            next_state, tokens = (
                (State(), state.tokens)
                if symbol == END_OF_PIECE
                else self._successor(state, symbol)
            )
            output_id = self._output_numbers.setdefault(tokens, len(self._outputs))
            if output_id == len(self._outputs):
                self._outputs.append(struct.pack(f"<{len(tokens)}I", *tokens))
            transition = self._moves[key] = (
                self._number_of(next_state) << 32
            ) + output_id
        return transition

    def _successor(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """Consume one byte and return the next state and the token prefix common to all remaining candidates."""
        pending = state.pending + bytes([byte])
        candidates, tokens = [], ()
        for start, preceding in (*state.guesses, (len(state.pending), state.tokens)):
            suffix = pending[start:]
            if suffix in self._prefixes:
                candidates.append((start, preceding))
            if (
                not tokens
                and suffix in self._ranks
                and self._may_follow(*preceding[-1:], self._ranks[suffix])
            ):
                tokens = (*preceding, self._ranks[suffix])

        prefix_len = len(tokens)
        for _, preceding in candidates:
            while preceding[:prefix_len] != tokens[:prefix_len]:
                prefix_len -= 1
        emitted_bytes = sum(
            len(self._spellings[token]) for token in tokens[:prefix_len]
        )
        shifted = tuple(
            (start - emitted_bytes, preceding[prefix_len:])
            for start, preceding in candidates
        )
        return (
            State(pending[emitted_bytes:], shifted, tokens[prefix_len:]),
            tokens[:prefix_len],
        )

    def _number_of(self, state: State) -> int:
        """Get or assign a state's id, keyed by pending bytes since input before a confirmed boundary has no effect."""
        state_id = self._state_numbers.setdefault(state.pending, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _stay_apart(self, *tokens: int) -> bool:
        """Check whether applying BPE merges to the bytes of one or two tokens reproduces exactly those tokens."""
        expected = [self._spellings[token] for token in tokens]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        get_rank = self._ranks.get
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, NO_MERGE) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == NO_MERGE:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == expected

    def _forget(self) -> None:
        self._states, self._state_numbers = [State()], {b"": START_STATE}
        self._outputs, self._output_numbers = [b""], {(): 0}
        self._moves: dict[int, int] = {}
        self._recent = np.full((4 * self._max_moves, 2), -1)


# Well-formed UTF-8 (RFC 3629): each lead byte range maps to the ranges of its required continuation bytes.
CONTINUATION_BYTE_RANGE = (0x80, 0xBF)
UTF8_SEQUENCES = {
    (0xC2, 0xDF): (CONTINUATION_BYTE_RANGE,),
    (0xE0, 0xE0): ((0xA0, 0xBF), CONTINUATION_BYTE_RANGE),
    (0xE1, 0xEC): (CONTINUATION_BYTE_RANGE, CONTINUATION_BYTE_RANGE),
    (0xED, 0xED): ((0x80, 0x9F), CONTINUATION_BYTE_RANGE),
    (0xEE, 0xEF): (CONTINUATION_BYTE_RANGE, CONTINUATION_BYTE_RANGE),
    (0xF0, 0xF0): ((0x90, 0xBF), CONTINUATION_BYTE_RANGE, CONTINUATION_BYTE_RANGE),
    (0xF1, 0xF3): (
        CONTINUATION_BYTE_RANGE,
        CONTINUATION_BYTE_RANGE,
        CONTINUATION_BYTE_RANGE,
    ),
    (0xF4, 0xF4): ((0x80, 0x8F), CONTINUATION_BYTE_RANGE, CONTINUATION_BYTE_RANGE),
}
CONTINUATIONS_BY_LEAD_BYTE = {
    byte: rest
    for (low, high), rest in UTF8_SEQUENCES.items()
    for byte in range(low, high + 1)
}
REPLACEMENT_BYTES = "�".encode()


def build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes. Unassigned ids and one extra trailing entry map to U+FFFD."""
    token_bytes = [REPLACEMENT_BYTES] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        token_bytes[rank] = token
    return pa.array(token_bytes, pa.large_binary())


class StreamingDecoder:
    """Incremental token decoder that buffers UTF-8 characters split across tokens.

    Unknown ids and malformed bytes decode to U+FFFD. The output does not depend on how the input is chunked.
    """

    def __init__(self, spellings: pa.Array) -> None:
        self._spellings = spellings
        self._held = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode token ids and return the complete characters, buffering any trailing partial character."""
        ids = np.asarray(ids, np.int64)
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data = (
            self._held + tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        )
        complete_len = len(data) - _count_incomplete_bytes(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder for reuse, returning U+FFFD if the stream ends mid-character."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes of an incomplete UTF-8 character, tracking the expected byte ranges as state.

    A lead byte resets the state and a character has at most four bytes, so only the last three need scanning.
    """
    expected, consumed = (), 0
    for byte in data[-3:]:
        if expected and expected[0][0] <= byte <= expected[0][1]:
            expected, consumed = expected[1:], consumed + 1
        else:
            expected = CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
            consumed = 1
    return consumed if expected else 0
