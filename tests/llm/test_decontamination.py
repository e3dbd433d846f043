from __future__ import annotations

import random
import re

import pytest

from sparehouse.llm.decontamination import (
    with_benchmark_overlap,
    drop_contaminated,
    find_phrases,
    build_postings,
    build_benchmark_windows,
)
from sparehouse.llm.documents import MAX_BROADCAST_BYTES
from sparehouse.operators.frames import literal_frame
from sparehouse.plans.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    create_documents_df,
    sort_rows,
    lower_ascii,
    random_words,
    rows_of,
    with_clashing_columns,
)

BENCHMARK_ITEM = "which valve limits the pressure in a closed hydraulic circuit"


def benchmark(spark, items):
    return literal_frame(spark, items, "item_id long, text string")


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def overlap_by_brute_force(documents, items):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in documents):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_item_ids - {None}
        )


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, -1])
def test_overlap_matches_brute_force_with_and_without_broadcasts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("sparehouse.llm.documents.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(10)
    passages = [random_words(rng, rng.randrange(8, 40), 300) for _ in range(14)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        (20, "W7"),
        (21, "w1, w2"),
        (22, "ÉCOLE école"),
        (23, "la " * 12),
        (24, None),
        (25, "?!"),
    ]
    items += [(26, items[0][1]), (1, "line TWO"), (None, "same id")]
    texts = [
        random_words(rng, rng.randrange(130), 300)
        + apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
        for _ in range(90)
    ]
    texts += [["La"] * 30_000, ["la"] * 9]
    documents = [
        (doc_id, rng.choice([" ", ", ", "_\n"]).join(words))
        for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS
    result = with_benchmark_overlap(
        with_clashing_columns(create_documents_df(spark, documents), "n_hit"),
        benchmark(spark, items),
    )
    expected = sort_rows(overlap_by_brute_force(documents, items))
    assert rows_of(result, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_proximity_matches_allow_small_insertions_and_swaps(spark):
    documents = [
        (1, f"Question: {BENCHMARK_ITEM.upper()}?"),
        (2, BENCHMARK_ITEM.replace("closed", "fully closed")),
        (3, BENCHMARK_ITEM.replace("closed hydraulic", "hydraulic, closed")),
        (4, BENCHMARK_ITEM.replace("closed", "large and fully closed")),
        (5, BENCHMARK_ITEM.replace("valve", "pump")),
    ]
    docs = create_documents_df(spark, documents)
    items = benchmark(spark, [(7, BENCHMARK_ITEM)])
    matches = find_phrases(
        materialize(build_postings(docs)), build_benchmark_windows(items, 10), slop=2
    )
    assert rows_of(matches, "id_key", "start", "distance") == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 1),
    ]
    assert rows_of(
        with_benchmark_overlap(docs, items).where("doc_id < 3"),
        "item_ids",
        "near_item_ids",
    ) == [
        (["7"], []),
        ([], ["7"]),
    ]
    assert rows_of(drop_contaminated(docs, items), "doc_id") == [(2,), (3,), (4,), (5,)]


def test_empty_inputs_have_no_overlap(spark):
    assert (
        with_benchmark_overlap(
            create_documents_df(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    overlap = with_benchmark_overlap(
        create_documents_df(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert rows_of(overlap, "n_words", "n_hit", "item_ids") == [(10, 0, [])]
