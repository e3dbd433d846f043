"""All names, addresses, numbers and keys in this file are synthetic test data."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sparehouse.llm.label_model import estimate_accuracies, fit_logistic
from sparehouse.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    rows_of,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_products = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

EXTENDED_CASES = {
    "Write to jo.roe [at] gmail [dot] com today.": [
        ("email", "jo.roe [at] gmail [dot] com")
    ],
    "Call (415) 555-0134 now.": [("phone", "(415) 555-0134")],
    "Call +1 (415) 555-0134 now.": [],
    "The order 123-456-7890 shipped.": [],
    "SSN: 512-34-6789": [("national_id", "512-34-6789")],
    "See part 000-00-0000.": [],
    "Pay to DE89 3704 0044 0532 0130 00 soon.": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "Lot DE88 3704 0044 0532 0130 00 is late.": [],
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': [
        ("secret", "0a1b2c3d4e5f60718293a4b5c6d7e8f9")
    ],
    "Fixed in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9.": [],
    "She was born on 14.03.1961 and moved on 2.4.1980.": [("birth_date", "14.03.1961")],
    "He lives at 12 Quentham Mill Road now.": [("address", "12 Quentham Mill Road")],
    "We met Maria Brenmark and Dr. Orlo Corvath.": [
        ("name", "Maria Brenmark"),
        ("name", "Orlo Corvath"),
    ],
    "Under the General Public License. Then Elvask Valley flooded.": [],
}


def get_expected_base_spans(text):
    spans = [
        (match.start(), detector_index, kind, match.end())
        for detector_index, (kind, (pattern, is_valid)) in enumerate(
            BASE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def get_actual_base_spans(spark, documents):
    result = find_personal_data(
        with_clashing_columns(
            create_documents_df(spark, documents), "personal_data", "kind"
        )
    ).collect()
    return sort_rows(
        (
            row.doc_id,
            [
                (span.kind, span.start, span.end)
                for span in row.personal_data
                if span.is_base
            ],
        )
        for row in result
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [
        *"@.+- 0 1 7()\né😀",
        "a@b.c",
        "_x",
        "256",
        "0255",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 415 555 0134",
    ]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(600)
    ]
    documents += [
        (700, "a@b.c_d@e.f"),
        (701, "1.2.3.4@x.org"),
        (701, "1.2.3.4@x.org"),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = sort_rows(
        (doc_id, get_expected_base_spans(text)) for doc_id, text in documents
    )
    assert {kind for _, spans in expected for kind, *_ in spans} == set(BASE_DETECTORS)
    assert get_actual_base_spans(spark, documents) == expected


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "y." * 100_000 + "z",
        "😀 a@b.cd " * 20_000,
    ]
    spans_by_doc = dict(get_actual_base_spans(spark, enumerate(texts)))
    assert [spans_by_doc[doc_id] for doc_id in range(4)] == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]
    assert spans_by_doc[4] == [("email", 2 + 9 * i, 8 + 9 * i) for i in range(20_000)]


def test_classifier_detects_extended_types_and_rejects_false_positives(spark):
    result = find_personal_data(
        create_documents_df(spark, enumerate(EXTENDED_CASES))
    ).collect()
    assert {
        row.text: [
            (span.kind, row.text[span.start : span.end])
            for span in row.personal_data
            if not span.is_base
        ]
        for row in result
    } == EXTENDED_CASES


def test_redaction_replaces_overlapping_spans_once(spark):
    documents = [
        (1, "😀 From 1.2.3.4@x.org via 8.8.4.4"),
        (2, "Nothing here."),
        (3, None),
    ]
    redacted = redact_personal_data(create_documents_df(spark, documents), "#")
    assert rows_of(redacted, "doc_id", "text") == [
        (1, "😀 From # via #"),
        *documents[1:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = rng.choice([-1, 1], (200_000, 1))
    votes = np.where(
        rng.random((200_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((200_000, 4)) < 0.6)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.01)


def test_logistic_fit_recovers_known_weights():
    features = np.array([[1.0, 0, 0], [1, 1, 0], [1, 0, 1], [1, 1, 1]])
    targets = 1 / (1 + np.exp(-features @ [-2, 3, 1]))
    assert fit_logistic(
        features, targets, np.array([1e9, 1e4, 1e4, 1])
    ) == pytest.approx([-2, 3, 1], abs=1e-3)
