"""Test the report queries on a directory of Parquet tables against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from sparehouse.llm import queries
from sparehouse.llm.tokenization import SPLIT_PATTERN
from tests.llm.corpus import split_words
from tests.llm.test_decontamination import overlap_by_brute_force
from tests.llm.test_language_model import pairs_of
from tests.llm.test_line_dedup import dedup_lines_by_brute_force
from tests.llm.test_personal_data import BASE_DETECTORS, get_expected_base_spans
from tests.llm.test_quality_rules import statistics_by_brute_force
from tests.llm.test_simhash import compute_reference_simhash, groups_by_brute_force
from tests.llm.test_substring_dedup import removed_by_brute_force


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def tables(data_dir) -> dict[str, pa.Table]:
    """Load the sample tables and add one document that is null in every column except `doc_id`."""
    names = ("documents", "labels", "benchmark")
    loaded = {
        name: pq.read_table(data_dir / "sf0.01" / f"{name}.parquet") for name in names
    }
    null_doc = pa.Table.from_pylist([{"doc_id": 10**6}], loaded["documents"].schema)
    return loaded | {
        "documents": pa.concat_tables([loaded["documents"], null_doc]).sort_by("doc_id")
    }


@pytest.fixture(scope="module")
def documents(tables) -> list[tuple[int, str | None]]:
    return [(row["doc_id"], row["text"]) for row in tables["documents"].to_pylist()]


@pytest.fixture(scope="module")
def labels(tables) -> dict[int, dict]:
    return {row["doc_id"]: row for row in tables["labels"].to_pylist()}


@pytest.fixture(scope="module")
def report(spark, tables, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return lambda query: sorted(query(spark, str(corpus_dir)).collect())


def test_substring_dedup(report, documents):
    expected = []
    for (doc_id, text), removed in zip(
        documents, removed_by_brute_force(documents, 50), strict=True
    ):
        retained = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        expected.append(
            (
                doc_id,
                len(retained) + len(removed),
                len(removed),
                sha256(" ".join(retained)),
            )
        )
    assert report(queries.substring_dedup_report) == expected


def test_quality_rules(report, documents, labels):
    rows = report(queries.quality_rules_report)
    assert [row[:7] for row in rows] == [
        (doc_id, *statistics_by_brute_force(text)) for doc_id, text in documents
    ]
    evaluated = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(
        row.kept == labels[row.doc_id]["quality"] for row in evaluated
    ) >= 0.99 * len(evaluated)
    assert not any(row.kept and row.base_failed for row in rows)


def test_simhash(report, documents):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in documents
    }
    groups = groups_by_brute_force(fingerprints.values(), 4)
    min_doc_ids = {fp: doc_id for doc_id, fp in reversed(fingerprints.items())}
    assert report(queries.simhash_report) == [
        (doc_id, f"{fp % 2**64:016x}", min(map(min_doc_ids.get, groups[fp])))
        for doc_id, fp in fingerprints.items()
    ]


def test_language_model(report, documents):
    tokens = {
        doc_id: [word for _, word in pairs_of(text)] for doc_id, text in documents
    }
    counts = Counter(
        word
        for doc_id, words in tokens.items()
        if assign_fold(doc_id, 10)
        for word in words
    )
    rows = report(queries.language_model_report)
    assert [row[:5] for row in rows] == [
        (
            doc_id,
            assign_fold(doc_id, 10) == 0,
            len(words),
            sum(word in counts for word in words),
            counts.total(),
        )
        for doc_id, words in tokens.items()
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_toxicity(report, documents, labels):
    rows = report(queries.toxicity_report)
    assert [row[:2] for row in rows] == [
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id, _ in documents
    ]
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]


def test_tokenization(report, documents):
    ranks = queries.load_multilingual_tokenizer().ranks
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = [
        (doc_id, text or "", reference.encode_ordinary(text or ""))
        for doc_id, text in documents
    ]
    assert report(queries.tokenization_report) == [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, text, ids in encoded
    ]


def test_language_id(report, tables):
    rows = report(queries.language_id_report)
    languages = tables["documents"]["lang"].fill_null("und").to_pylist()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    is_correct = [
        row.lang_pred == language
        for row, language in zip(rows, languages, strict=True)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_line_dedup(report, documents):
    rows = report(queries.line_dedup_report)
    assert [(row.doc_id, row.text, row.n_removed_lines) for row in rows] == sorted(
        dedup_lines_by_brute_force(documents)
    )


def test_personal_data(report, documents):
    for row, (doc_id, text) in zip(
        report(queries.personal_data_report), documents, strict=True
    ):
        spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in get_expected_base_spans(text)
        ]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in BASE_DETECTORS
        ]
        assert row[:6] == (doc_id, *counts, sha256(",".join(spans)))
        assert set(spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == (text or "").count('token = "')


def test_decontamination(report, tables, documents):
    items = [(row["item_id"], row["text"]) for row in tables["benchmark"].to_pylist()]
    assert [row[:6] for row in report(queries.decontamination_report)] == [
        (
            doc_id,
            word_count,
            overlap_count,
            len(matched_ids),
            sha256(",".join(matched_ids)),
            overlap_count > 0,
        )
        for doc_id, word_count, overlap_count, matched_ids in overlap_by_brute_force(
            documents, items
        )
    ]
