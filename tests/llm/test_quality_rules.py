from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sparehouse.llm.quality_rules import LineRules, clean_lines, with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    random_words,
    rows_of,
    split_words,
    with_clashing_columns,
)

PROSE = "The pump was replaced on Monday, and the crew went home early."
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_CASES = {
    PROSE: None,
    'She asked, "Is it done?"': None,
    "A sentence ends here. The next was cut": None,
    "泵已于周一更换。": None,
    "Prices rose by 5% & costs by $3 over the year, said the board.": None,
    f"{PROSE} {PROSE} {PROSE} They then discussed the privacy policy.": None,
    " \t": None,
    "Home | Products | Support | Legal.": "navigation",
    "Shop > Pumps > Seals": "navigation",
    "« Back to top!": "navigation",
    "Copyright 2026. All Rights Reserved.": "boilerplate",
    "Click here for more": "punctuation",
    "version 1.2 only": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today.": "punctuation",
}


def statistics_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_reports_expected_failed_rule_per_line(spark):
    lines = create_documents_df(spark, enumerate(LINE_CASES))
    assert (
        dict(lines.select("text", LineRules().failed_rule(lines.text)).collect())
        == LINE_CASES
    )


def test_removes_failed_lines_and_rejects_documents_over_removal_threshold(spark):
    menu = "Home | Products | Support"
    documents = [
        (1, f"{menu}\n{PROSE}\n\n{PROSE}"),
        (2, f"{menu}\n{PROSE}\n{menu}\nAll rights reserved."),
        (3, None),
    ]
    cleaned = clean_lines(
        with_clashing_columns(
            create_documents_df(spark, [*documents, (4, ""), (5, "no end")]), "kept"
        )
    )
    assert rows_of(
        cleaned,
        "doc_id",
        "text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_share",
        "kept",
    ) == [
        (1, f"{PROSE}\n\n{PROSE}", 1, 0, pytest.approx(25 / 149), True),
        (2, PROSE, 2, 1, pytest.approx(70 / 132), False),
        (3, None, 0, 0, 0, False),
        (4, "", 0, 0, 0, False),
        (5, "", 0, 0, 1, False),
    ]


def test_statistics_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        random_words(rng, rng.randrange(120), vocabulary=rng.choice([3, 20, 500]))
        for _ in range(150)
    ]
    texts += [["same"] * 100_000, random_words(rng, 100_000)]
    documents = [
        (doc_id, "".join(word + rng.choice("   \n") for word in words))
        for doc_id, words in enumerate(texts)
    ]
    documents += EDGE_CASE_DOCUMENTS
    result = with_text_statistics(
        with_clashing_columns(create_documents_df(spark, documents), "n_words")
    )
    expected = sort_rows(
        (doc_id, *statistics_by_brute_force(text)) for doc_id, text in documents
    )
    assert rows_of(clean_lines(result), "doc_id", *STATISTICS) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        clean_lines(with_text_statistics(create_documents_df(spark, []))).collect()
        == []
    )
