from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sparehouse.llm.queries import load_multilingual_tokenizer
from sparehouse.llm.tokenization import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
    encode_and_decode_documents,
)
from sparehouse.llm.transducer import MergeTransducer
from sparehouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    rows_of,
    with_clashing_columns,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aeinst' \n\r\x1c\x85é0=-")
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, text):
    encoded = tokenizer.encode(pa.array([text]))
    assert encoded.to_pylist() == [library.encode_ordinary(text)]
    assert tokenizer.decode(encoded).to_pylist() == [text]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=40),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, text):
    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert Tokenizer(ranks, ".+").encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


def test_lookahead_and_memory_stay_bounded_on_very_long_word(tokenizer, library):
    word = "".join(random.Random(6).choices("etaoinsh", k=20_000)) + "a" * 5000
    for transducer in (
        MergeTransducer(tokenizer.ranks),
        MergeTransducer(tokenizer.ranks, max_moves=50),
    ):
        ids = [
            token
            for (token,) in struct.iter_unpack("<I", transducer.encode(word.encode()))
        ]
        assert ids == library.encode_ordinary(word)
        assert transducer.lookahead < 32


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
        max_size=12,
    )
)
def test_incremental_decoding_matches_batch_decoding(ids):
    decoder = Tokenizer(SINGLE_BYTE_VOCAB).decoder()
    assert "".join(decoder.feed([byte]) for byte in ids) + decoder.finish() == bytes(
        ids
    ).decode(errors="replace")


def test_decoder_emits_each_character_as_soon_as_it_is_complete():
    decoder = Tokenizer(SINGLE_BYTE_VOCAB).decoder()
    assert [decoder.feed([byte]) for byte in "é😀".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]
    assert decoder.feed([]) == decoder.finish() == ""


def test_documents_round_trip(spark, tokenizer, library):
    documents = [
        (1, "<|endoftext|> isn't special"),
        (2, "漢字 and 😀, over and over. " * 80_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, documents), "token_ids", "decoded"
    )
    result_df = decode_documents(encode_documents(docs_df, tokenizer), tokenizer)
    expected = sort_rows(
        (doc_id, library.encode_ordinary(text or ""), text or "")
        for doc_id, text in documents
    )
    assert rows_of(result_df, "doc_id", "token_ids", "decoded") == expected


def test_single_pass_round_trips_and_returns_packed_ids(spark, tokenizer, library):
    result_df = encode_and_decode_documents(
        with_clashing_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS, partitions=11),
            "token_bytes",
        ),
        tokenizer,
    )
    encoded = [
        (text or "", library.encode_ordinary(text or ""))
        for _, text in EDGE_CASE_DOCUMENTS
    ]
    expected = sort_rows(
        (text, ids, struct.pack(f"<{len(ids)}I", *ids)) for text, ids in encoded
    )
    assert rows_of(result_df, "decoded", "token_ids", "token_bytes") == expected


def test_decoding_handles_null_and_unknown_token_ids(spark):
    df = literal_frame(
        spark,
        [(1, None), (2, []), (3, [97, None, -7, 10**6, 0xC3])],
        "n int, token_ids array<int>",
    )
    assert rows_of(
        decode_documents(df, Tokenizer(SINGLE_BYTE_VOCAB)), "n", "decoded"
    ) == [(1, ""), (2, ""), (3, "a����")]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
