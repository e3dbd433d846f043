"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Every stage supports empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from sparehouse.llm.decontamination import drop_contaminated
from sparehouse.llm.documents import WORD_PATTERN
from sparehouse.llm.language_id import identify_languages, train_identifier
from sparehouse.llm.line_dedup import remove_repeated_lines
from sparehouse.llm.queries import encode_with_digests, read_documents, read_table
from sparehouse.llm.runtime import workspace
from sparehouse.llm.simhash import drop_near_duplicates
from sparehouse.plans.scratch import materialize

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below `MIN_LANGUAGE_SCORE`.

    The identifier is trained on documents with a `lang` label. If there are none, only the letter filter applies.
    """
    identifier = train_identifier(docs)
    if not identifier.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    identified = identify_languages(_with_row_struct(docs), identifier)
    return identified.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents left with no words as a result.

    `n_chars` is recomputed for modified documents.
    """
    is_unchanged = col("n_removed_lines") == 0
    deduped = remove_repeated_lines(_with_row_struct(docs), window=3).where(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return deduped.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash over 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and token count, with digests of the ids and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    *filters, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in filters:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a `row` struct that protects the input columns from being overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
