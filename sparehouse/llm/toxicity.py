"""Toxicity scoring with a recurrent network trained on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, octet_length, xxhash64

from sparehouse.llm.runtime import (
    map_text_batches,
    prepare_workers,
    valid_text,
    workspace,
)
from sparehouse.llm.toxicity_network import (
    NetworkConfig,
    TrainingSchedule,
    ToxicityNetwork,
    train_network,
)
from sparehouse.operators.frames import literal_frame, union_all
from sparehouse.operators.joins import matched


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = 3000,
    max_bytes_per_class: int = 4 << 20,
    config: NetworkConfig | None = None,
    schedule: TrainingSchedule | None = None,
) -> ToxicityNetwork:
    """Train on whole documents marked 1 or 0 in `labels` (`doc_id`, `toxic`), within the per-class limits.

    Sampling by text hash makes the sample independent of partitioning and deduplicates texts. Null labels and null
    ids are ignored. A text with conflicting labels is treated as toxic.
    """
    texts, is_toxic = _sample_training_data(
        docs.select("doc_id", valid_text()),
        labels,
        max_documents_per_class,
        max_bytes_per_class,
    )
    return train_network(
        texts, is_toxic, config or NetworkConfig(), schedule or TrainingSchedule()
    )


def score_toxicity(docs: DataFrame, model: ToxicityNetwork) -> DataFrame:
    """Add `score`, the maximum toxicity (0 to 1) over all windows of the text. Texts without words score 0."""
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "score",
        map_text_batches(lambda texts: broadcast_model.value.scores(texts), "double"),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their labels by digest and size, so only the selected texts are shuffled or collected."""
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().distinct()
    )
    hashed_docs = docs.withColumns(
        {"digest": xxhash64("text"), "size": octet_length("text")}
    )
    labelled = matched(
        hashed_docs.drop("text").where(col("size") <= max_bytes), valid_labels, "doc_id"
    )
    with workspace(docs.sparkSession, "labelled") as keep:
        deduplicated = keep(
            labelled.groupBy("digest", "size").agg(bool_or("toxic").alias("toxic"))
        )
        class_samples = (
            deduplicated.where(class_filter).orderBy("digest").limit(max_documents)
            for class_filter in ("toxic", "NOT toxic")
        )
        candidates = union_all(class_samples).collect()

    selected_labels = {}
    remaining_bytes = {True: max_bytes, False: max_bytes}
    for digest, size, toxic in sorted(candidates):
        if size <= remaining_bytes[toxic]:
            selected_labels[digest] = toxic
            remaining_bytes[toxic] -= size
    label_lookup = broadcast(
        literal_frame(
            docs.sparkSession, selected_labels.items(), "digest long, toxic boolean"
        )
    )
    sample = (
        hashed_docs.join(label_lookup, "digest")
        .select("digest", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool)
