"""A quality classifier based on learned subword embeddings (after Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities. Both
layers are trained by SGD on a bounded sample; scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from carryrisk.llm import hashing
from carryrisk.llm.hashing import RaggedArray
from carryrisk.llm.rows import limit_arrow_batches
from carryrisk.llm.sampling import TextSampleLimits, sample_by_hash
from carryrisk.workspace import materialize

BUCKET_BITS = 18
CHARACTER_ORDERS = (2, 3, 4)


def subword_buckets(texts: Sequence[str]) -> list[RaggedArray]:
    """Return the hash buckets of each text's words, word bigrams and character n-grams.

    A bigram is hashed by the difference of its word hashes, so all bigrams of two identical words
    share a bucket.
    """
    words = hashing.hash_words([text.encode() for text in texts])
    previous = np.concatenate(([np.uint64(1)], words.values))
    previous[words.bounds] = 1
    word_buckets = [
        RaggedArray(
            (hashing.mix64(hashes) >> (64 - BUCKET_BITS)).astype(np.uint32),
            words.bounds,
        )
        for hashes in (words.values, words.values - previous[:-1])
    ]
    characters = hashing.to_code_points(texts, margin=max(CHARACTER_ORDERS) - 1)
    return [
        *word_buckets,
        *hashing.ngram_buckets(characters, CHARACTER_ORDERS, BUCKET_BITS),
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier: an embedding table plus softmax weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, using the full ``text`` as the only input.

        Null text is scored as an empty string, and identical texts get identical scores. An
        existing ``score`` is replaced; other columns pass through. Empty input gives empty output.
        """
        # Averaging commutes with the output layer, so precompute one log-odds value per bucket.
        bucket_log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        lookup = docs.sparkSession.sparkContext.broadcast(bucket_log_odds)
        intercept = np.diff(self.bias)

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            log_odds = []
            for chunk in hashing.iter_chunks(texts):
                feature_groups = subword_buckets(chunk.to_pylist())
                total = sum(
                    RaggedArray(lookup.value.take(buckets), bounds).sums()
                    for buckets, bounds in feature_groups
                )
                log_odds.append(
                    total / sum(group.sizes() for group in feature_groups) + intercept
                )
            return pa.array((1 + np.tanh(np.concatenate(log_odds) / 2)) / 2)

        limit_arrow_batches(docs.sparkSession)
        return docs.withColumn("score", predict_probability("text"))


def _iter_feature_bags(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    for chunk in hashing.iter_chunks(pa.array(texts, pa.large_string())):
        buckets, counts = hashing.count_buckets(
            subword_buckets(chunk.to_pylist()), BUCKET_BITS
        )
        for text_buckets, text_counts in zip(
            buckets.lists(), RaggedArray(counts, buckets.bounds).lists()
        ):
            yield text_buckets, (text_counts / text_counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class SGDConfig:
    """Stochastic gradient descent on the log loss, with a learning rate that decays linearly to 0.

    Small training sets run for more than ``epochs`` epochs, to reach at least ``min_steps`` steps.
    """

    dimensions: int = 8
    epochs: int = 5
    min_steps: int = 6000
    rate: float = 0.3
    seed: int = 0

    def train(self, texts: Sequence[str], labels: Sequence[int]) -> QualityModel:
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((1 << BUCKET_BITS, self.dimensions), np.float32)
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, 2)).astype(
            np.float32
        )
        bias = np.zeros(2, np.float32)
        bags = list(_iter_feature_bags(texts))
        epochs = max(self.epochs, math.ceil(self.min_steps / max(len(bags), 1)))
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for step, example_idx in enumerate(order):
            buckets, weights = bags[example_idx]
            vectors = embeddings.take(buckets, axis=0)
            mean_embedding = weights @ vectors
            error = _softmax(mean_embedding @ output + bias)
            error[labels[example_idx]] -= 1
            error *= self.rate * (1 - step / len(order))
            # Scale the update so the mean embedding changes equally for long and short texts.
            embeddings[buckets] = vectors - np.outer(
                weights / (weights @ weights), output @ error
            )
            output -= np.outer(mean_embedding, error)
            bias -= error
        return QualityModel(embeddings, output, bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: TextSampleLimits = TextSampleLimits(),
    sgd_config: SGDConfig = SGDConfig(),
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from ``text`` on a bounded labelled sample.

    Labels other than 0 and 1, null ids and null texts are ignored, and examples are deduplicated.
    With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int").alias("label"))
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(
        materialize(valid_labels), "doc_id", sample_limits.max_texts, sample_limits.seed
    )
    examples = materialize(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    return sgd_config.train(*sample_limits.collect(examples))
