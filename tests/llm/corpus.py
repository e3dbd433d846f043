"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparehouse.operators.frames import literal_frame

Document = tuple[int | None, str | None]

# Null and empty texts, unusual whitespace and scripts, a duplicate row, and null, duplicate or negative ids.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "Ünï cödé wörds 漢字 😀 ÉCOLE École x\x00y\x1f İ ß."),
    (9006, "The same row twice.\nLine two.\nLine three.\nLine four."),
    (9006, "The same row twice.\nLine two.\nLine three.\nLine four."),
    (9006, "Another text under the same id."),
    (None, "The same row twice.\nLine two.\nLine three.\nBut no id."),
    (None, None),
    (-5, "12 345 !!! ..."),
]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with the given number of partitions."""
    return literal_frame(spark, documents, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    names = [
        "id_key",
        "text_key",
        "start",
        "end",
        "spans",
        "digest",
        "score",
        "term",
        "row",
        "a.b",
        *extra_names,
    ]
    return docs.withColumns(dict.fromkeys(names, lit("extra")))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls."""
    return sorted(rows, key=repr)


def seniority(doc_id: int | None) -> float:
    """Return a sort key that matches the operators' id ordering, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample words from a Zipf-like distribution skewed toward the start of the vocabulary."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words
