"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Document frequencies
are computed over all labelled texts; centroids are fitted by spherical k-means on a bounded sample.

Texts far from every centroid are rejected. Short texts are noisy samples of their language, so the
threshold scales with the expected cosine similarity at length n: ``1 / sqrt(1 + spread / n)``,
capped at the typical similarity of the language's training texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from carryrisk.llm import hashing
from carryrisk.llm.hashing import RaggedArray
from carryrisk.llm.rows import limit_arrow_batches
from carryrisk.llm.sampling import TextSampleLimits

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3, 4)
TOLERANCE = 0.4

_PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")
_SPACE = ord(" ")
_K_MEANS_STEPS = 8


class SparseVectors(NamedTuple):
    """Sparse unit vectors with the letter count of each source text."""

    buckets: RaggedArray
    weights: np.ndarray
    letters: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per centroid and one column per vector."""
        buckets = self.buckets.values.astype(np.intp)
        offsets = self.buckets.bounds
        return np.array(
            [
                RaggedArray(centroid[buckets] * self.weights, offsets).sums()
                for centroid in centroids
            ]
        )


def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    code_points = np.arange(len(table), dtype=np.uint32)
    letters = code_points[np.strings.isalpha(code_points.view("U1"))]
    table[letters] = np.strings.lower(letters.view("U1")).astype("U1").view(np.uint32)
    return table


def _count_terms(
    chunk: pa.Array, letter_table: np.ndarray
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram buckets, their counts, and its letter count."""
    texts = [unicodedata.normalize("NFC", text) for text in chunk.to_pylist()]
    code_points, offsets = hashing.to_code_points(texts, margin=max(ORDERS) - 1)
    normalized = RaggedArray(letter_table.take(code_points), offsets)
    ngrams = list(hashing.ngram_buckets(normalized, ORDERS, BUCKET_BITS))
    letter_counts = RaggedArray(normalized.values != _SPACE, offsets).sums()
    return *hashing.count_buckets(ngrams, BUCKET_BITS), letter_counts


def _vectorize(
    chunk: pa.Array, letter_table: np.ndarray, idf: np.ndarray
) -> SparseVectors:
    buckets, term_counts, letter_counts = _count_terms(chunk, letter_table)
    weights = np.log1p(term_counts.astype(np.float32)) * idf.take(buckets.values)
    norms = np.sqrt(RaggedArray(weights * weights, buckets.bounds).sums()).astype(
        np.float32
    )
    return SparseVectors(
        buckets,
        weights / np.repeat(norms + (norms == 0), buckets.sizes()),
        letter_counts,
    )


def _compute_idf(texts: DataFrame, letter_table: np.ndarray) -> np.ndarray:
    """Compute each bucket's smoothed IDF over all texts. Space-only n-grams get zero weight."""
    limit_arrow_batches(texts.sparkSession)
    broadcast_table = texts.sparkSession.sparkContext.broadcast(letter_table)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in hashing.iter_chunks(batch["text"]):
                np.add.at(
                    counts, _count_terms(chunk, broadcast_table.value)[0].values, 1
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "bucket long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(1 << BUCKET_BITS)
    frequencies[total_counts["bucket"].to_numpy()] = total_counts["texts"].to_numpy()
    # Every text contains the padding n-grams, so the maximum frequency equals the number of texts.
    idf = 1 + np.log((1 + frequencies.max()) / (1 + frequencies))
    idf[_count_terms(pa.array([""]), letter_table)[0].values] = 0
    return idf.astype(np.float32)


def _concat_vectors(parts: Sequence[SparseVectors]) -> SparseVectors:
    offsets = hashing.sizes_to_offsets(
        np.concatenate([part.buckets.sizes() for part in parts])
    )
    return SparseVectors(
        RaggedArray(np.concatenate([part.buckets.values for part in parts]), offsets),
        np.concatenate([part.weights for part in parts]),
        np.concatenate([part.letters for part in parts]),
    )


def _fit_centroids(vectors: SparseVectors, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids by spherical k-means, initialising clusters by text length."""
    row_indices = vectors.buckets.owners()
    assignments = (
        np.argsort(np.argsort(vectors.letters, kind="stable"))
        * k
        // len(vectors.letters)
    )
    for _ in range(_K_MEANS_STEPS):
        flat_indices = assignments[row_indices] << BUCKET_BITS | vectors.buckets.values
        sums = np.bincount(flat_indices, vectors.weights, k << BUCKET_BITS).reshape(
            k, -1
        )
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = vectors.cosines(centroids).argmax(axis=0)
    return centroids


def _compute_baseline_stats(vectors: SparseVectors) -> tuple[float, float]:
    """Compute a language's median spread and cosine similarity against leave-one-out centroids."""
    total = np.bincount(vectors.buckets.values, vectors.weights, 1 << BUCKET_BITS)
    has_letters = vectors.letters > 0
    dot_products = vectors.cosines([total])[0][has_letters] - 1
    cosine_sq = dot_products**2 / np.maximum(total @ total - 2 * dot_products - 1, 1)
    cosine_sq = cosine_sq.clip(0.01, 0.99)
    return (
        np.median(vectors.letters[has_letters] * (1 / cosine_sq - 1)),
        np.median(cosine_sq) ** 0.5,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier with a language, spread and typical cosine per unit centroid."""

    letters: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    spreads: np.ndarray
    typical: np.ndarray

    def _judge(self, chunk: pa.Array, tolerance: float) -> pa.StructArray:
        vectors = _vectorize(chunk, self.letters, self.idf)
        cosines = vectors.cosines(self.centroids)
        nearest = cosines.argmax(axis=0)
        score = cosines.max(axis=0).clip(0, 1)
        expected_for_length = (
            1 + self.spreads[nearest] / np.maximum(vectors.letters, 1)
        ) ** -0.5
        expected = np.minimum(expected_for_length, self.typical[nearest])
        language = np.where(vectors.letters > 0, self.languages[nearest], UNDETERMINED)
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), score, score <= tolerance * expected],
            _PREDICTION_COLUMNS,
        )

    def _verdict(self, spark: SparkSession, tolerance: float) -> Column:
        limit_arrow_batches(spark)
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_params.value)
            predictions = [
                model._judge(chunk, tolerance) for chunk in hashing.iter_chunks(texts)
            ]
            return pa.concat_arrays(predictions)

        return predict("text")

    def identify(self, docs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
        """Add ``lang_pred``, its cosine ``score`` and ``rejected``, using only the full ``text``.

        A text is rejected if its score is at most ``tolerance`` times the expected score;
        ``lang_pred`` still holds the nearest language. Texts that are null or have no letters are
        labelled ``und``, score 0 and are rejected. Ties go to the first language in code point
        order. Duplicate rows are scored independently, other columns pass through unless
        overwritten, and empty input returns an empty DataFrame.
        """
        prediction = self._verdict(docs.sparkSession, tolerance)
        return docs.withColumns(
            {name: prediction[name] for name in _PREDICTION_COLUMNS}
        )

    def drop_rejected(self, docs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, leaving the rest unchanged."""
        return docs.filter(~self._verdict(docs.sparkSession, tolerance)["rejected"])


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 3,
    sample: TextSampleLimits = TextSampleLimits(2000),
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``; ``sample`` limits the texts to cluster.

    Rows with a null text or language are ignored. If no language can be learned, the model
    labels every text ``und`` and rejects it.
    """
    examples = docs.select("text", col("lang").alias("label")).dropna()
    letter_table = build_letter_table()
    idf = _compute_idf(examples, letter_table)
    texts, labels = sample.collect(examples, balanced=True)
    entries = []
    for language in sorted(set(labels)):
        lang_texts = pa.array(
            [text for text, label in zip(texts, labels) if label == language]
        )
        vectors = _concat_vectors(
            [
                _vectorize(chunk, letter_table, idf)
                for chunk in hashing.iter_chunks(lang_texts)
            ]
        )
        if vectors.weights.any():
            stats = _compute_baseline_stats(vectors)
            entries += [
                (centroid, language, *stats)
                for centroid in _fit_centroids(vectors, centroids_per_language)
            ]
    columns = zip(*entries or [(np.zeros_like(idf), UNDETERMINED, 0.0, 1.0)])
    return LanguageModel(letter_table, idf, *map(np.array, columns))
