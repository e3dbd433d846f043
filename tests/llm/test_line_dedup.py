from __future__ import annotations

import random

from sparehouse.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    rows_of,
    seniority,
    with_clashing_columns,
)


def dedup_lines_by_brute_force(documents):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda document: seniority(document[0])
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:], strict=False
        ):
            window = tuple(lines[i].strip(" \t\v\f\r") for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(removed_indices),
        )
    return sort_rows(results[document] for document in documents)


def test_removes_duplicate_windows_and_merges_overlaps(spark):
    documents = [
        (1, "a\nb\nc\nd"),
        (2, "new\na\n\n b \r\nc\nd\nend"),
        (3, "a\nb\nother\nc\nd"),
        (4, "x\ny\nz\n-\nx\ny\nz"),
        (5, "a\nb\nc\nd"),
    ]
    assert rows_of(
        remove_repeated_lines(create_documents_df(spark, documents)),
        "doc_id",
        "text",
        "removed_lines",
    ) == [
        (1, "a\nb\nc\nd", []),
        (2, "new\nend", [(1, 6)]),
        (3, "a\nb\nother\nc\nd", []),
        (4, "x\ny\nz\n-", [(4, 7)]),
        (5, "", [(0, 4)]),
    ]


def test_random_and_edge_case_documents_match_brute_force(spark):
    rng = random.Random(8)
    lines = ["", " ", *[f"line {i}" for i in range(9)]]
    documents = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(200)
    ]
    documents += [
        (200, "\n".join(f"long {i % 30_000}" for i in range(50_000))),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = remove_repeated_lines(
        with_clashing_columns(create_documents_df(spark, documents), "n_removed_lines")
    )
    assert rows_of(
        result, "doc_id", "text", "n_removed_lines"
    ) == dedup_lines_by_brute_force(documents)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
