"""Reports that run each corpus operator on the tables in a folder and return one summary row per document.

The folder contains `documents.parquet` (doc_id, text, lang), `benchmark.parquet` (item_id, text) and
`labels.parquet` (doc_id, toxic). Long outputs are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    split,
    transform,
)

from sparehouse.llm.decontamination import with_benchmark_overlap
from sparehouse.llm.documents import words
from sparehouse.llm.language_id import identify_languages, train_identifier
from sparehouse.llm.language_model import score_documents
from sparehouse.llm.language_model_training import train_language_model
from sparehouse.llm.line_dedup import remove_repeated_lines
from sparehouse.llm.personal_data import find_personal_data
from sparehouse.llm.personal_data_kinds import BASE_KINDS
from sparehouse.llm.quality_rules import RULES, clean_lines, with_text_statistics
from sparehouse.llm.simhash import find_near_duplicate_groups
from sparehouse.llm.substring_dedup import remove_repeated_passages
from sparehouse.llm.tokenization import Tokenizer, encode_and_decode_documents
from sparehouse.llm.toxicity import score_toxicity, train_toxicity_model
from sparehouse.sources.filesystem import HadoopPath

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_BYTES_PER_CORE = 2 << 20
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning by `doc_id` if the files are too small to give every core a partition."""
    docs = read_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        HadoopPath(spark, f"{folder}/documents.parquet").total_bytes()
        < n_cores * MIN_BYTES_PER_CORE
    )
    return docs.repartition(n_cores, "doc_id") if needs_repartition else docs


def load_multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer.from_file(Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words removed as 50-word passages seen in earlier documents, and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text"), min_words=50
    )
    return deduped_df.withColumn("kept", words(col("text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, removed line counts per rule, and whether it passes the filters."""
    cleaned_df = clean_lines(
        with_text_statistics(read_documents(spark, folder).select("doc_id", "text"))
    )
    stat_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    passes_filters = (col("kept") & ~col("base_failed")).alias("kept")
    return cleaned_df.select(
        "doc_id",
        *stat_cols,
        passes_filters,
        "lost_share",
        *[f"n_{rule}_lines" for rule in RULES],
    )


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, folder), shingle_words=4, radius=4
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log probability and perplexity, holding one of ten folds out of training."""
    docs = read_documents(spark, folder)
    held_out = _is_held_out(folds=10, fold=0)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.shared.tokens).cast("long").alias("train_tokens")
    scored_df = score_documents(docs, model)
    return scored_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and predicted label, holding one of three folds out of training."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", _is_held_out(folds=3, fold=1)
    )
    model = train_toxicity_model(
        docs.where("NOT held_out"), read_table(spark, folder, "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", predicted)


def tokenization_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return encode_with_digests(read_documents(spark, folder)).drop("token_ids")


def language_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language, holding one of four folds out of training."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", _is_held_out(folds=4, fold=2)
    )
    predictions_df = identify_languages(
        docs, train_identifier(docs.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text after deduplicating three-line windows, with original and removed line counts."""
    n_lines = (
        coalesce(array_size(split("text", "\n")), lit(0)).cast("long").alias("n_lines")
    )
    deduped_df = remove_repeated_lines(
        read_documents(spark, folder).select("doc_id", "text", n_lines), window=3
    )
    return deduped_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's personal data spans as `kind:start:end`, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = find_personal_data(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return spans_df.withColumn(
        "base", F.filter("personal_data", lambda span: span.is_base)
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap: words and items matched by 10-grams, and near-matching items."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return with_benchmark_overlap(
        docs, read_table(spark, folder, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with the multilingual tokenizer, returning `token_ids`, their count and round-trip digests."""
    return encode_and_decode_documents(
        docs.select("doc_id", "text"), load_multilingual_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns the document to the held-out fold."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
