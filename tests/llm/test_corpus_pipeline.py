from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from sparehouse.llm.queries import load_multilingual_tokenizer
from sparehouse.operators.frames import literal_frame
from sparehouse.plans.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    random_words,
    rows_of,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = "which valve limits the pressure in a closed hydraulic circuit"


def corpus(spark, documents, lang="en"):
    return literal_frame(
        spark,
        [(doc_id, text, lang, None, len(text or "")) for doc_id, text in documents],
        SCHEMA,
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    literal_frame(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def run_stages(spark, docs, input_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, input_dir)))


def test_pipeline_removes_unidentified_duplicate_and_contaminated_text(spark, folder):
    rng = random.Random(0)
    article, other_article = (" ".join(random_words(rng, 3000)) for _ in range(2))
    footer = "Footer one.\nFooter two.\nFooter three."
    documents = {
        1: f"{article}\n{footer}",
        2: "404 404 404",
        3: f"{other_article}\n{footer}",
        4: f"{article}\n{footer}",
        5: f"{article} reposted",
        6: f"Quiz: {BENCHMARK_ITEM}?",
    }
    corpus(spark, documents.items()).write.parquet(f"{folder}/documents.parquet")
    doc_ids, token_ids = zip(
        *rows_of(corpus_pipeline.run(spark, folder), "doc_id", "token_ids"), strict=True
    )
    assert doc_ids == (1, 3)
    assert load_multilingual_tokenizer().decode(pa.array(token_ids)).to_pylist() == [
        documents[1],
        other_article,
    ]


def test_stages_handle_edge_cases_and_column_name_collisions(spark, folder):
    docs = with_clashing_columns(
        corpus(spark, EDGE_CASE_DOCUMENTS), "lang_pred", "n_removed_lines", "token_ids"
    )
    identified, line_deduped, doc_deduped, decontaminated, encoded = run_stages(
        spark, docs, folder
    )
    assert all(
        output.dtypes == docs.dtypes
        for output in (identified, line_deduped, doc_deduped, decontaminated)
    )
    assert rows_of(identified, "doc_id") == [
        (9004,),
        (9005,),
        (9006,),
        (9006,),
        (9006,),
        (None,),
    ]
    assert rows_of(
        line_deduped.where("doc_id IS NULL"), "text", "n_chars", "score"
    ) == [("But no id.", 10, "extra")]
    assert rows_of(encoded, "doc_id") == [(9004,), (9005,), (9006,), (9006,), (None,)]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = corpus(spark, [(1, "words"), (2, "123")], lang=None)
    assert rows_of(
        corpus_pipeline.keep_identified_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]


def test_empty_input_returns_no_rows(spark, folder):
    assert [
        output.count() for output in run_stages(spark, corpus(spark, []), folder)
    ] == [0] * 5
