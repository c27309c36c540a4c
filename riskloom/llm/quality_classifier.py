"""Train a byte-level quality classifier on labelled documents and score a corpus with it."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from riskloom.functions.execution import evaluate_once
from riskloom.llm.byte_cnn import (
    CHUNK_BYTES,
    NetworkWeights,
    split_into_chunks,
    fit,
    predict_logits,
    sigmoid,
)
from riskloom.llm.columns import sanitize_text
from riskloom.llm.workers import batch_udf
from riskloom.operators.lookups import join_lookup
from riskloom.storage import checkpoint

MAX_TRAINING_TEXTS = 6_000
QUALITY_THRESHOLD = 0.7

# Maximum number of chunks sampled per training text, evenly spaced from start to end.
TRAINING_CHUNKS = 24

_TEXTS_PER_BATCH = 256


class QualityModel(NamedTuple):
    """A network trained on balanced classes, and the prior log odds of label 1."""

    network: NetworkWeights
    prior_log_odds: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text. Empty texts get the prior."""
        logits = np.full(len(texts), self.prior_log_odds)
        if indices := [index for index, text in enumerate(texts) if text]:
            logits[indices] += predict_logits(
                self.network, [split_into_chunks(texts[index]) for index in indices]
            )
        # Round off floating-point noise that depends on the other texts in the batch.
        return sigmoid(logits).round(9)


def _training_chunks(text: Column) -> Column:
    def sample_chunks(content: bytes) -> bytes:
        chunks = split_into_chunks(content)
        indices = np.linspace(0, len(chunks) - 1, min(len(chunks), TRAINING_CHUNKS))
        return chunks[indices.round().astype(int)].tobytes()

    @batch_udf("binary")
    def sample_chunks_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(sample_chunks, texts.to_pylist()), pa.binary())

    return sample_chunks_batch(text.cast("binary"))


def _sample_by_lowest_hash(
    examples: DataFrame, row_count: int, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hashes, prefiltering to keep the sort small."""
    fraction = (2 * sample_size + 100) / max(row_count, 1)
    candidates = examples.filter(col("ticket") / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy("ticket").limit(sample_size)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    doc_id: str = "doc_id",
    max_training_texts: int = MAX_TRAINING_TEXTS,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train the network on the texts in ``docs`` that are labelled 0 or 1 in ``labels``.

    Spark samples at most ``max_training_texts`` distinct texts by seeded hash, half per class, and
    takes up to ``TRAINING_CHUNKS`` chunks from each. Only this sample, at most 3 kB per text, is
    collected to the driver for training, and it does not depend on partitioning.

    Null ids, other labels and empty texts are ignored, and duplicates count once. An id with both
    labels counts as 0. Unless both classes have examples, the model scores every text with the
    smoothed prior of label 1, which is 0.5 if there are no examples at all.
    """
    content = sanitize_text(text)
    texts = docs.filter(col(text) != "").select(
        col(doc_id).alias("id"),
        content.alias("text"),
        evaluate_once(xxhash64(lit(seed), content)).alias("ticket"),
    )
    doc_labels = (
        labels.select(col(doc_id).alias("id"), col(label).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    examples = checkpoint(
        join_lookup(texts.drop("text"), doc_labels, ["id"]).drop("id").distinct()
    )
    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    negatives, positives = (
        _sample_by_lowest_hash(
            examples.filter(col("label") == class_label), count, max_training_texts // 2
        )
        for class_label, count in class_counts.items()
    )
    sample = (
        texts.join(broadcast(negatives.union(positives)), "ticket")
        .select("label", "ticket", _training_chunks(col("text")))
        .distinct()
    )
    samples_by_class = [], []
    for class_label, _, chunks in sorted(sample.collect()):
        samples_by_class[class_label].append(
            np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        )
    return QualityModel(
        fit(*samples_by_class, steps, seed),
        math.log((class_counts[1] + 1) / (class_counts[0] + 1)),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The text is the only feature and is read in full, one batch of chunks at a time. Null or empty
    text gets the training prior of label 1. Identical texts get the same score. Needs no shuffle.
    """

    @batch_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = slice(start, start + _TEXTS_PER_BATCH)
            scores[batch] = model.probabilities(texts[batch].to_pylist())
        return pa.array(scores)

    scored = docs.withColumn(
        "score", evaluate_once(score_batch(sanitize_text(text).cast("binary")))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
