from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparehouse.llm.arrays import WordBuffer
from sparehouse.llm.lempel_ziv import ReferenceBlock
from sparehouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    create_documents_df,
    sort_rows,
    random_words,
    rows_of,
    seniority,
    split_words,
    with_clashing_columns,
)


def removed_by_brute_force(documents, window):
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in (split_words(text) for _, text in documents)
    ]
    first_seen = {}
    for (doc_id, _), ngrams in zip(documents, ngrams_by_doc, strict=True):
        for ngram in ngrams:
            first_seen[ngram] = min(
                first_seen.get(ngram, float("inf")), seniority(doc_id)
            )
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if first_seen[ngram] < seniority(doc_id)
            for offset in range(window)
        }
        for (doc_id, _), ngrams in zip(documents, ngrams_by_doc, strict=True)
    ]


def assert_matches_brute_force(spark, documents, window, **options):
    result_df = remove_repeated_passages(
        with_clashing_columns(create_documents_df(spark, documents), "n_removed"),
        window,
        **options,
    )
    expected = [
        (
            doc_id,
            [word for i, word in enumerate(split_words(text)) if i not in removed],
            len(removed),
        )
        for (doc_id, text), removed in zip(
            documents, removed_by_brute_force(documents, window), strict=True
        )
    ]
    actual = [
        (row.doc_id, split_words(row.text), row.n_removed)
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def build_reference_block(*passages):
    doc_ids, texts = zip(*passages, strict=True)
    return ReferenceBlock(WordBuffer.of(pa.array(texts)), np.array(doc_ids))


def test_factorization_is_greedy_and_references_only_earlier_documents():
    block = build_reference_block(
        (1, "a b c"), (1, "c d e f"), (2, "a b c d e x"), (3, "a b c d e x")
    )
    starts, lengths = block.factors()
    assert lengths[np.argsort(starts)].tolist() == [0, 0, 0] + [0, 0, 0, 0] + [
        3,
        2,
        0,
    ] + [6]


def test_finds_match_spanning_two_short_factors():
    # The greedy factors are "a b c" and "d e", but the four-word match "b c d e" spans both.
    block = build_reference_block((1, "a b c"), (1, "b c d e"), (2, "a b c d e"))
    assert [array.tolist() for array in block.repeated_spans(4)] == [[2], [1], [5]]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("ab", min_size=1, max_size=20)), min_size=1
    ),
    st.integers(1, 6),
)
def test_block_spans_cover_exactly_the_repeated_windows(passages, window):
    passages = [(doc_id, " ".join(letters)) for doc_id, letters in passages]
    actual = [set() for _ in passages]
    for passage_index, start, end in zip(
        *build_reference_block(*passages).repeated_spans(window), strict=True
    ):
        actual[passage_index].update(range(start, end))
    assert actual == removed_by_brute_force(passages, window)


@pytest.mark.parametrize(("window", "block_passages"), [(50, 4000), (50, 2), (4, 5)])
def test_duplicates_edits_and_shared_passages_match_brute_force(
    spark, window, block_passages
):
    rng = random.Random(window)
    shared = random_words(rng, 70)
    originals = [random_words(rng, rng.randrange(30, 400)) for _ in range(20)]
    texts = originals + [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(40)
    ]
    texts += [
        random_words(rng, 20) + shared[: rng.randrange(48, 71)] + random_words(rng, 20)
        for _ in range(30)
    ]
    texts += [["la"] * count for count in (49, 50, 300)] + [
        ["tick", "tock"] * 90,
        random_words(rng, 60_000) + shared,
    ]
    rng.shuffle(texts)
    documents = [
        (doc_id, rng.choice([" ", "\n", " \t "]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    assert_matches_brute_force(
        spark, documents + EDGE_CASE_DOCUMENTS, window, block_passages=block_passages
    )


def test_preserves_whitespace_in_retained_text(spark):
    documents = [
        (1, "a b c a b c"),
        (2, " Title\n\na  b\nc\nRest,\tas it was.\n"),
        (3, "a b c"),
        (4, None),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, documents), 3)
    assert rows_of(result_df, "doc_id", "text", "removed_spans") == [
        (1, "a b c a b c", []),
        (2, " Title\n\nRest,\tas it was.\n", [(1, 4)]),
        (3, "", [(0, 3)]),
        (4, None, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
