from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from sparehouse.llm.language_id import NgramHasher, identify_languages, train_identifier
from sparehouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    rows_of,
    with_clashing_columns,
)

# Synthetic languages, two of which share an alphabet and some syllables.
SYLLABLES = {
    "aa": "ta ri mo en sha lu",
    "bb": "ta ri sch ung ke it",
    "cc": "да не ко ст ри ю",
}


def labelled(spark, rows):
    return literal_frame(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(3)


def sample(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, sample(rng, language, 60), language)
        for doc_id, language in enumerate(["aa"] * 60 + ["bb"] * 20 + ["cc"] * 5)
    ]
    return train_identifier(
        labelled(spark, [*rows, (None, None, "aa"), (99, "no label", None)])
    )


def test_held_out_texts_are_identified(spark, identifier):
    rng = random.Random(70)
    rows = [
        (doc_id, sample(rng, language, 12).upper(), language)
        for doc_id, language in enumerate([*SYLLABLES] * 50)
    ]
    rows.append((999, sample(rng, "aa", 2000) + sample(rng, "bb", 60_000), "bb"))
    result = identify_languages(labelled(spark, rows), identifier)
    assert (
        result.where("lang_pred != lang OR score NOT BETWEEN 0.9 AND 1").collect() == []
    )


@pytest.mark.parametrize("stretch", [3, 1000])
def test_score_matches_naive_bayes_posterior(spark, monkeypatch, stretch):
    monkeypatch.setattr("sparehouse.llm.language_id.STRETCH_CHARS", stretch)
    training_texts = {"x": ["ab ab", "b"], "y": ["ba bb"]}
    rows = [
        (0, text, language)
        for language, texts in training_texts.items()
        for text in texts
    ]
    identifier = train_identifier(
        labelled(spark, rows), NgramHasher(max_order=2), smoothing=0.5
    )

    def extract_ngrams(text):
        return [
            *text.replace(" ", ""),
            *(f" {text} "[start : start + 2] for start in range(len(text) + 1)),
        ]

    def compute_joint_score(language):
        counts = Counter(
            ngram for text in training_texts[language] for ngram in extract_ngrams(text)
        )
        likelihood = math.prod(
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**16)
            for ngram in extract_ngrams("abb")
        )
        return len(training_texts[language]) * math.sqrt(likelihood)

    expected = {
        "lang_pred": "x",
        "score": pytest.approx(
            compute_joint_score("x")
            / (compute_joint_score("x") + compute_joint_score("y")),
            rel=1e-5,
        ),
    }
    assert identifier.predict(pa.array(["bb", "Abb!", "", "ba"]))[1].as_py() == expected


def test_texts_without_letters_are_undetermined(spark, identifier):
    result = identify_languages(
        with_clashing_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), "lang_pred"
        ),
        identifier,
    )
    assert result.count() == len(EDGE_CASE_DOCUMENTS)
    assert rows_of(result.where("lang_pred = 'und'"), "doc_id", "score") == [
        (doc_id, 0) for doc_id in (-5, 9001, 9002, 9003, None)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    identifier = train_identifier(labelled(spark, []))
    assert rows_of(
        identify_languages(create_documents_df(spark, [(1, "text")]), identifier),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert (
        identify_languages(create_documents_df(spark, []), identifier).collect() == []
    )
