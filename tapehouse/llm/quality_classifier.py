"""Text quality classification using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad click prediction", 2013). In each
epoch, every task runs online updates over its own partition of the examples, and the tasks'
optimizer states are then averaged per feature. Scoring is one sparse dot product per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.llm.arrays import (
    WordSpans,
    chain,
    hash_words,
    mix_hash,
    run_indices,
    split_batches,
    split_words,
)
from tapehouse.llm.corpus import bounded_sample

register_pickle_by_value(__name__)

QUALITY_THRESHOLD = 0.3

# Byte classes for word shapes: ASCII uppercase maps to "A", digits to "0", lowercase and non-ASCII to "a".
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate (``alpha``, ``beta``) and regularization (``l1``, ``l2``)."""

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: float
    ) -> tuple:
        """Run one FTRL step on an example and return the updated ``z`` and ``n`` for its features."""
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket. Bucket 0 holds the intercept."""

    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (0 or 1) to ``docs``.

        Reads only ``text``, without truncation, and needs no shuffle. Null and empty texts are
        scored on the intercept alone, duplicate rows are each scored, and a score equal to the
        threshold predicts 1. Existing ``score`` and ``predicted`` columns are overwritten. Empty
        input returns no rows.
        """
        scored = docs.withColumn("score", self._probability(docs))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows for which ``score`` predicts 1, with the schema unchanged."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for batch in split_batches([pa.record_batch({"text": texts})]):
                row_offsets, indices, values = featurize(
                    batch["text"], len(broadcast_weights.value)
                )
                margins.append(
                    np.add.reduceat(
                        broadcast_weights.value[indices] * values, row_offsets[:-1]
                    )
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return probability("text")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    n_buckets: int = 1 << 18,
    epochs: int = 5,
    n_partitions: int = 8,
    learner: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``) using at most ``max_examples`` documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Multiple labels
    for an id are averaged, and an id with multiple texts uses the first in sort order. With no
    examples, every text scores 0.5. The model has ``n_buckets`` weights regardless of corpus size.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(bounded_sample(valid_labels, max_examples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(n_partitions, "doc_id")
        .persist()
    )
    state = np.zeros((2, n_buckets))
    try:
        for epoch in range(epochs):
            broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
            averaged = (
                examples.sortWithinPartitions(F.xxhash64("doc_id", F.lit(epoch)))
                .mapInArrow(
                    partial(_train_partition, learner, broadcast_state),
                    "bucket long, z double, n double",
                )
                .groupBy("bucket")
                .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
                .toArrow()
            )
            broadcast_state.destroy()
            state[:, averaged["bucket"].to_numpy()] = (
                averaged["z"].to_numpy(),
                averaged["n"].to_numpy(),
            )
    finally:
        examples.unpersist()
    return QualityModel(learner.weights(*state))


def featurize(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to a sparse matrix in CSR format: row offsets, bucket indices and values.

    The features are unigrams and bigrams of words and of word shapes. Each value is the square
    root of the feature count divided by the word count, which normalizes for text length.
    """
    words = split_words(texts)
    text_indices = run_indices(words.counts)
    same_text = text_indices[1:] == text_indices[:-1]
    unigrams = hash_words(words)
    keys = [np.arange(len(texts)) * n_buckets]
    for tokens in (unigrams, _hash_word_shapes(words, unigrams, text_indices)):
        keys.append(text_indices * n_buckets + _hash_to_bucket(tokens, n_buckets))
        keys.append(
            (
                text_indices[1:] * n_buckets
                + _hash_to_bucket(chain(tokens[:-1], tokens[1:]), n_buckets)
            )[same_text]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, indices = np.divmod(keys, n_buckets)
    values = np.sqrt(counts / np.maximum(words.counts, 1)[rows])
    intercept_positions = np.flatnonzero(indices == 0)
    values[intercept_positions] = 1.0
    return np.append(intercept_positions, len(keys)), indices, values


def _hash_word_shapes(
    words: WordSpans, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last byte class, and whether its bigram is frequent in the text.

    These features detect all-caps text, markup and repetition even in words unseen during training.
    """
    next_hashes = np.roll(hashes, -1) * (np.diff(text_indices, append=-1) == 0)
    bigram_hashes = chain(mix_hash(hashes) + text_indices.view(np.uint64), next_hashes)
    _, bigram_ids, counts = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.starts + words.lengths - 1]]
    return mix_hash(~((first_class * 256 + last_class) * 2 + (counts[bigram_ids] > 2)))


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to bucket indices, reserving bucket 0 for the intercept."""
    return ((hashes >> 32) * (n_buckets - 1) >> 32).view(np.int64) + 1


def _train_partition(
    learner: FtrlParams, state: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run FTRL updates over one partition, starting from ``state``, and yield the buckets that changed."""
    z, n = state.value.copy()
    for batch in split_batches(batches):
        row_offsets, indices, values = featurize(batch["text"], len(z))
        for start, end, label in zip(
            row_offsets, row_offsets[1:], batch["label"].to_pylist()
        ):
            active = indices[start:end]
            z[active], n[active] = learner.update(
                z[active], n[active], values[start:end], label
            )
    changed = np.flatnonzero(z != state.value[0])
    yield pa.record_batch({"bucket": changed, "z": z[changed], "n": n[changed]})


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
