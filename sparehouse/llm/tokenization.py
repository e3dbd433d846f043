"""Document encoding and decoding with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from sparehouse.llm.arrays import lengths_to_offsets
from sparehouse.llm.documents import with_struct_fields
from sparehouse.llm.runtime import map_text_batches, prepare_workers
from sparehouse.llm.transducer import (
    MergeTransducer,
    StreamingDecoder,
    build_decode_table,
)

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODE_CHUNK_SIZE = 8192


class Tokenizer:
    """A BPE vocabulary and split pattern. The transducer is built lazily and grows in the process that uses it."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.ranks = dict(ranks)
        self.pattern = pattern

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks, self.pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a rank file with one base64 token and its rank per line. Executors do not need access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokenize = partial(regex.compile(self.pattern).findall, concurrent=False)
        pieces_by_text = [
            pa.array(pretokenize(text), pa.large_binary()) for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(pieces_by_text, pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        # Rank files require a piece in the vocabulary to be encoded as that token, even if no merge sequence produces it.
        tokens, packed_ids = self._whole_tokens
        exact_match_ids = packed_ids.take(pc.index_in(pieces.dictionary, tokens))
        encoded = pc.coalesce(
            exact_match_ids, self._transducer.encode_all(pieces.dictionary)
        ).take(pieces.indices)
        offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy())[
                lengths_to_offsets(list(map(len, pieces_by_text)))
            ]
            // 4
        )
        ids = np.frombuffer(encoded.buffers()[2], "<i4", offsets[-1])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence of token ids to text, feeding the streaming decoder in chunks."""
        decoder, texts = self.decoder(), []
        for ids in _to_id_arrays(sequences):
            chunks = [
                decoder.feed(ids[start : start + DECODE_CHUNK_SIZE])
                for start in range(0, len(ids), DECODE_CHUNK_SIZE)
            ]
            texts.append("".join(chunks) + decoder.finish())
        return pa.array(texts, pa.string())

    def decoder(self) -> StreamingDecoder:
        """Create a decoder for a single token stream."""
        return StreamingDecoder(self._spellings)

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self.ranks)

    @cached_property
    def _whole_tokens(self) -> tuple[pa.Array, pa.Array]:
        packed_ids = [rank.to_bytes(4, "little") for rank in self.ranks.values()]
        return pa.array(list(self.ranks), pa.large_binary()), pa.array(
            packed_ids, pa.large_binary()
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return build_decode_table(self.ranks)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids`, which is empty for null or empty text. Special-token strings are encoded as ordinary text."""
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.withColumn(
        "token_ids",
        map_text_batches(
            lambda texts: broadcast_tokenizer.value.encode(texts), "array<int>"
        ),
    )


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into `decoded`. A null array becomes an empty string; a null or unknown id becomes U+FFFD."""
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(sequences: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(sequences)

    return docs.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def encode_and_decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in one pass, using half as many Python workers.

    Also adds `token_bytes`: the ids packed as little-endian 32-bit integers, the format used in training files.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        buffers = [
            None,
            pa.py_buffer(ids.offsets.to_numpy() * 4),
            ids.values.buffers()[1],
        ]
        columns = [
            ids,
            pa.Array.from_buffers(pa.binary(), len(ids), buffers),
            broadcast_tokenizer.value.decode(ids),
        ]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "token_bytes", "decoded"]
        )

    return with_struct_fields(
        docs,
        map_text_batches(
            encode_and_decode,
            "token_ids array<int>, token_bytes binary, decoded string",
        ),
    )


def _to_id_arrays(sequences: pa.ListArray) -> list[np.ndarray]:
    """Convert each id list to a NumPy array. Null lists become empty arrays and null ids become -1."""
    ids = sequences.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(
        pc.list_value_length(sequences).fill_null(0).to_numpy()
    )
    return [ids[start:end] for start, end in pairwise(offsets.tolist())]
