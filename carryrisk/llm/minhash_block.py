"""Similarity settings and near-duplicate search within a single block of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from carryrisk.llm.hashing import (
    RaggedArray,
    distinct,
    compute_minhash_signatures,
    ragged_ranges,
    hash_shingles,
    hash_words,
)

# A posting key is a signature value with its coordinate in the lowest byte.
COORDINATE_MASK = 0xFF


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and MinHash settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``percent`` percent, after ASCII lowercasing. The false negative rate is below ``miss_rate``
    for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    width: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")
        if self.coordinates > COORDINATE_MASK + 1 or self.min_collisions() < 1:
            raise ValueError(
                "coordinates must be at most 256, and enough for the miss rate"
            )

    def min_collisions(self) -> int:
        """Return how many coordinates must match: the binomial quantile at ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingle_sets(self, texts: Sequence[bytes]) -> RaggedArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        return distinct(
            hash_shingles(hash_words([text.lower() for text in texts]), self.width)
        )

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return MinHash signatures as one row of posting keys per shingle set."""
        minhashes = compute_minhash_signatures(shingle_sets, self.coordinates).view(
            np.int64
        )
        return minhashes & ~COORDINATE_MASK | np.arange(self.coordinates)


class BlockIndex:
    """Inverted index of one block's texts, keyed by their signatures' coordinate-value pairs."""

    def __init__(
        self, texts: Sequence[bytes], similarity: SimilarityConfig, min_collisions: int
    ):
        self.percent = similarity.percent
        self.min_collisions = min_collisions
        self.sets = similarity.shingle_sets(texts)
        self.sizes = self.sets.sizes()
        self.signatures = similarity.signatures(self.sets)
        order = np.argsort(self.signatures, axis=None)
        self.keys = self.signatures.ravel()[order]
        self.posted = order // similarity.coordinates
        _, inverse, counts = np.unique(
            self.sets.values, return_inverse=True, return_counts=True
        )
        self.shareable = RaggedArray(counts[inverse] > 1, self.sets.bounds).sums()

    def within_reach(self, probe: int) -> np.ndarray:
        """Return a mask of texts whose Jaccard upper bound with the probe meets the threshold.

        Shingles that occur in only one text of the block cannot count towards an overlap.
        """
        max_overlap = np.minimum(self.shareable, self.shareable[probe])
        return 100 * max_overlap >= self.percent * (
            self.sizes + self.sizes[probe] - max_overlap
        )

    def matches(
        self, probe: int, prefix: Sequence[int], eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible texts with at least ``min_collisions`` collisions with the probe.

        Only the short posting lists in the prefix are merged. The long lists are skipped and
        checked only for the resulting candidates (following Li, Lu and Lu, 2008).
        """
        signature = self.signatures[probe]
        starts = np.searchsorted(self.keys, signature[prefix], "left")
        ends = np.searchsorted(self.keys, signature[prefix], "right")
        postings = self.posted[ragged_ranges(starts, ends - starts).values]
        prefix_hits = np.bincount(postings, minlength=len(eligible))
        candidates = np.flatnonzero(eligible & (prefix_hits > 0))
        suffix_hits = self.signatures[candidates] == signature
        suffix_hits[:, prefix] = False
        return candidates[
            prefix_hits[candidates] + suffix_hits.sum(axis=1) >= self.min_collisions
        ]

    def confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
        probe_shingles = self.sets.values[
            self.sets.bounds[probe] : self.sets.bounds[probe + 1]
        ]
        positions = ragged_ranges(self.sets.bounds[candidates], self.sizes[candidates])
        candidate_shingles = self.sets.values[positions.values]
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlap = RaggedArray(is_shared, positions.bounds).sums()
        return candidates[
            100 * overlap
            >= self.percent * (len(probe_shingles) + self.sizes[candidates] - overlap)
        ]

    def merge(
        self, labels: np.ndarray, prefixes: Sequence[Sequence[int]], second: int = 0
    ) -> np.ndarray:
        """Relabel connected texts with their smallest label, skipping pairs that already share one.

        If ``second`` is nonzero, it is the start index of the second block, and only cross-block
        pairs are compared.
        """
        labels = labels.copy()
        for probe in range(second or len(labels) - 1):
            eligible = (labels != labels[probe]) & self.within_reach(probe)
            eligible[: second or probe] = False
            if eligible.any() and len(
                candidates := self.matches(probe, prefixes[probe], eligible)
            ):
                matched_labels = labels[[probe, *self.confirmed(probe, candidates)]]
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels
