"""NumPy utilities for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh64_intdigest

CHUNK_BYTES = 2 << 20
SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices, each with at most `chunk_bytes` bytes of text excluding its last row."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_bytes).tolist()
        )
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `key` into batches of about `batch_size` rows, never splitting a key across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while pending.num_rows > batch_size:
            keys = pending[key].to_numpy()
            split_index = int(np.searchsorted(keys, keys[batch_size - 1], side="right"))
            if split_index == len(keys):
                break
            yield pending[:split_index]
            pending = pending[split_index:]
    if pending is not None and pending.num_rows:
        yield pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(group_sizes)[group_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The two subwindows passed to `combine` may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two 64-bit values into an order-sensitive 64-bit hash."""
    mixed = first * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= GOLDEN_RATIO
    return mixed


def join_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a space after each, and return the bytes and the text offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def concat_segments(
    values: pa.LargeBinaryArray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the values in each segment without copying the data buffer."""
    _, offset_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offset_buffer, np.int64)[values.offset + offsets]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), data_buffer],
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class WordBuffer:
    """A contiguous buffer of the words in a batch of texts, each followed by a single space."""

    data: bytes
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordBuffer:
        """Tokenize texts on runs of `separators`, which must be ASCII. Null texts produce no words."""
        raw_bytes, byte_offsets = join_to_bytes(texts)
        data = np.frombuffer(
            raw_bytes.translate(bytes.maketrans(separators, b" " * len(separators))),
            np.uint8,
        )
        in_word = data != SPACE
        prev_in_word = np.roll(in_word, 1)
        text_offsets = np.searchsorted(
            np.flatnonzero(prev_in_word & ~in_word), byte_offsets
        )
        data = data[in_word | prev_in_word]
        return cls(
            data.tobytes(),
            np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    def dictionary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values (bytes with a trailing space) and the indices."""
        buffers = [None, pa.py_buffer(self.word_offsets), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.word_offsets) - 1, buffers
        ).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorized over 8-byte blocks. Words over 32 bytes are hashed individually."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        starts = self.word_offsets[:-1]
        lengths = np.diff(self.word_offsets) - 1
        hashes = mix(
            blocks[starts] & BYTE_PREFIX_MASKS.take(lengths, mode="clip"),
            lengths.view(np.uint64),
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            next_blocks = blocks[starts[pending] + offset] & BYTE_PREFIX_MASKS.take(
                lengths[pending] - offset, mode="clip"
            )
            hashes[pending] = mix(hashes[pending], next_blocks)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = self.hash_runs(pending, 1)
        return hashes ^ (hashes >> np.uint64(32))

    def hash_runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return the XXH64 hash of each word n-gram, with its words joined by single spaces."""
        data = self.data
        starts = self.word_offsets[start_indices]
        ends = self.word_offsets[start_indices + lengths] - 1
        bounds = zip(memoryview(starts), memoryview(ends), strict=True)
        return np.fromiter(
            (xxh64_intdigest(data[start:end], seed) for start, end in bounds),
            np.uint64,
            len(starts),
        )


def hash_byte_strings(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
