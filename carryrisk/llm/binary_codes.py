"""Binary codes learned by iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Each hash table is keyed by one substring of the code (Norouzi, Punjani and Fleet, 2012). Tables
are added until they reach the target recall on synthetic pairs at exactly the cosine threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
MAX_COMPONENTS = 128
MAX_TABLES = 256

_ROTATION_STEPS = 20
# Centring balances the bits, but a centre too close to the vectors would separate near neighbours.
_MAX_CENTRE_NORM = 0.5
_RADIUS_MARGIN = 1.15
_TRIAL_PAIRS = 4000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in float64, avoiding overflow and underflow. Zero rows stay zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that minimises the binary quantisation error of the rows.

    Alternates between taking signs and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2)).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vh = np.linalg.svd(projected.T @ np.copysign(1, projected @ rotation))
        rotation = u @ vh
    return rotation


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes, using one hyperplane through ``centre`` per bit."""

    centre: np.ndarray
    planes: np.ndarray

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of packed 64-bit words."""
        return _pack_bits((unit_vectors - self.centre) @ self.planes > 0)


def fit_binary_encoder(sample: np.ndarray, seed: int = 0) -> BinaryEncoder:
    """Fit an encoder on unit vectors using PCA and enough ITQ restarts to fill ``CODE_BITS``."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centre = mean / max(1.0, np.linalg.norm(mean) / _MAX_CENTRE_NORM)
    # Add random directions so that a small or low-rank sample does not drop dimensions.
    jitter = 1e-6 * rng.normal(size=(MAX_COMPONENTS, len(centre)))
    axes = np.linalg.svd(np.vstack((sample - centre, jitter)), full_matrices=False).Vh
    components = axes[:MAX_COMPONENTS].T
    projected = (sample - centre) @ components
    restarts = range(math.ceil(CODE_BITS / components.shape[1]))
    planes = np.hstack([components @ learn_rotation(projected, rng) for _ in restarts])
    return BinaryEncoder(centre, planes[:, :CODE_BITS])


@dataclass(frozen=True)
class HammingTables:
    """The substring mask of each hash table and the maximum Hamming distance of a candidate."""

    masks: np.ndarray
    radius: int

    def candidates(
        self,
        codes: np.ndarray,
        low_rows: np.ndarray,
        high_rows: np.ndarray,
        table_index: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs in one bucket that are within the Hamming radius.

        Each row in ``low_rows`` is paired only with later rows in ``high_rows``. Pairs that also
        collide in an earlier table are skipped to avoid duplicates.
        """
        distances = sum(
            np.bitwise_count(word[low_rows, None] ^ word[high_rows]).astype(np.int16)
            for word in codes.T
        )
        low_idx, high_idx = np.nonzero(
            (distances <= self.radius) & (low_rows[:, None] < high_rows)
        )
        left = low_rows[low_idx]
        right = high_rows[high_idx]
        for mask in self.masks[:table_index]:
            if not len(left):
                break
            keys_differ = ((codes[left] ^ codes[right]) & mask).any(axis=1)
            left = left[keys_differ]
            right = right[keys_differ]
        return left, right


def _sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a vector at exactly ``cosine`` to each unit row, along directions the data varies in."""
    targets = rng.permutation(vectors) + 1e-3 * normalize_rows(
        rng.normal(size=vectors.shape)
    )
    orthogonal = normalize_rows(
        targets - vectors * np.sum(targets * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _build_substring_masks(bits: int, rng: np.random.Generator) -> np.ndarray:
    """Build each table's mask from ``bits`` shuffled bit positions, reshuffling when exhausted."""
    permutations = [
        rng.permutation(CODE_BITS) for _ in range(MAX_TABLES * bits // CODE_BITS + 1)
    ]
    positions = np.concatenate(permutations)[: MAX_TABLES * bits].reshape(
        MAX_TABLES, bits
    )
    masks = np.zeros((MAX_TABLES, CODE_BITS), np.bool_)
    np.put_along_axis(masks, positions, True, axis=1)
    return _pack_bits(masks)


def plan_hamming_tables(
    encoder: BinaryEncoder,
    sample: np.ndarray,
    cosine: float,
    bits: int,
    recall: float,
    seed: int = 0,
) -> HammingTables:
    """Choose the fewest tables that reach ``recall`` on synthetic pairs, at ``bits`` per substring.

    Substrings are shortened if ``MAX_TABLES`` is not enough, as with very low-dimensional data.
    """
    rng = np.random.default_rng(seed)
    anchors = sample[rng.integers(len(sample), size=_TRIAL_PAIRS)]
    bit_diffs = encoder.encode(anchors) ^ encoder.encode(
        _sample_vectors_at_cosine(anchors, cosine, rng)
    )
    radius = math.ceil(_RADIUS_MARGIN * np.bitwise_count(bit_diffs).sum(axis=1).max())
    while True:
        masks = _build_substring_masks(bits, rng)
        collisions = np.array([~(bit_diffs & mask).any(axis=1) for mask in masks])
        recall_reached = np.logical_or.accumulate(collisions).mean(axis=1) >= recall
        if recall_reached.any():
            return HammingTables(masks[: recall_reached.argmax() + 1], radius)
        bits -= 1
