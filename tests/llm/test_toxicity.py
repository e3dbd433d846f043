from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sparehouse.llm.recurrent import ForwardPass, init_weights
from sparehouse.llm.toxicity import score_toxicity, train_toxicity_model
from sparehouse.llm.toxicity_network import (
    PADDING_ID,
    NetworkConfig,
    EncodedTexts,
    TrainingSchedule,
    train_network,
)
from sparehouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    random_words,
    rows_of,
    with_clashing_columns,
)

# Synthetic insults used as the toxic vocabulary in these tests.
INSULTS = ("grobnik", "grobnikker", "grobniks", "snarfle", "blorgish", "zundwat")


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, toxic int")


def generate_labelled_documents(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        words = random_words(rng, rng.randrange(5, 300))
        for _ in range(2 if doc_id % 5 == 0 else 0):
            words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
        yield doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    label_rows += [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
        (9005, 0),
        (9006, 0),
        (777_777, 1),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*generate_labelled_documents(5, 600), *EDGE_CASE_DOCUMENTS]
        ),
        "toxic",
        "size",
    )
    return train_toxicity_model(docs_df, labels(spark, label_rows))


def test_classifies_held_out_documents_correctly(spark, model):
    scored_rows = score_toxicity(
        create_documents_df(spark, generate_labelled_documents(50, 400)), model
    ).collect()
    assert [
        row.doc_id for row in scored_rows if (row.score >= 0.7) != (row.doc_id % 5 == 0)
    ] == []


def test_detects_single_insult_anywhere_in_long_text_and_with_unseen_spelling(model):
    words = random_words(random.Random(1), 40_000)
    texts = [
        " ".join([*words[:i], "SNARFLE!", *words[i:]]) for i in (0, 12_345, len(words))
    ]
    *toxic_scores, clean_score = model.scores(
        pa.array([*texts, "you grobnikkers", " ".join(words)])
    ).to_pylist()
    assert min(toxic_scores) >= 0.7 > clean_score


@pytest.mark.parametrize("seed", range(3))
def test_learns_from_twenty_toxic_examples_with_label_noise(seed):
    texts = pa.array([text for _, text in generate_labelled_documents(seed, 500)])
    is_toxic = np.arange(500) % 5 == 0
    noisy_labels = is_toxic[:100] | (np.arange(100) == 1)
    network = train_network(
        texts[:100], noisy_labels, NetworkConfig(), TrainingSchedule(seed=seed)
    )
    flagged = network.scores(texts[100:]).to_numpy() >= 0.7
    assert flagged[is_toxic[100:]].mean() >= 0.9
    assert flagged[~is_toxic[100:]].mean() <= 0.02


@pytest.mark.parametrize("length", [1, 31, 32, 33, 56, 57, 1000])
def test_windows_cover_every_word(length):
    encoded = EncodedTexts.of(
        pa.array(["", " ".join(map(str, range(length))), "?"]), NetworkConfig()
    )
    assert set(encoded.window_tokens(slice(None)).ravel()) - {PADDING_ID} == set(
        range(length)
    )


def test_edge_cases_are_scored_and_documents_without_words_score_zero(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS, partitions=8)
        ),
        model,
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_DOCUMENTS)
    assert rows_of(scored_df.where("score = 0"), "doc_id") == [
        (9001,),
        (9002,),
        (9003,),
        (None,),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = [
        (doc_id, f"word{doc_id} word{doc_id + 2} shared") for doc_id in range(200)
    ]
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])
    schedule = TrainingSchedule(epochs=1)
    first_model, second_model = (
        train_toxicity_model(
            create_documents_df(spark, documents, partitions),
            labels_df,
            max_documents_per_class=5,
            schedule=schedule,
        )
        for partitions in (1, 7)
    )
    assert len(first_model.vocabulary) <= 10
    assert np.array_equal(first_model.ngram_vectors, second_model.ngram_vectors)


def test_model_trained_without_labels_returns_neutral_score(spark):
    untrained = train_toxicity_model(create_documents_df(spark, []), labels(spark, []))
    assert rows_of(
        score_toxicity(create_documents_df(spark, [(1, "grobnik")]), untrained), "score"
    ) == [(0.5,)]
    assert score_toxicity(create_documents_df(spark, []), untrained).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(size=value.shape)
        for name, value in init_weights(3, 2, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6):
                values[index] += step
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
