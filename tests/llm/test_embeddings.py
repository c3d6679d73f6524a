"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from carryrisk.llm import queries
from carryrisk.llm.binary_codes import (
    fit_binary_encoder,
    learn_rotation,
    normalize_rows,
)
from carryrisk.llm.embeddings import SearchConfig, find_embedding_duplicates
from tests.llm.support import (
    reference_connected_components,
    read_input_records,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]


def search(spark, vectors, labels, **settings):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return to_sorted_tuples(
        find_embedding_duplicates(
            spark.createDataFrame(rows, VECTORS_SCHEMA), SearchConfig(**settings)
        )
    )


@pytest.mark.parametrize("offset", [0, 1])
def test_recall_of_pairs_just_above_threshold(spark, offset):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(offset, size=(1500, 64)))
    orthogonal = rng.normal(size=(1500, 64))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1500) < 1000, 0.9301, 0.9299)[:, None]
    vectors = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    labels = np.zeros(3000, int)
    actual = np.array([row[1] for row in search(spark, vectors, labels, bucket_size=8)])
    expected = np.array([row[1] for row in brute_force_dedup(vectors, labels)])
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiled_search_is_exact_for_large_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    near_duplicates = rng.normal(size=32) + 0.05 * rng.normal(size=(150, 32))
    unrelated = rng.normal(size=(300, 32))
    vectors = rng.permutation(
        np.vstack([near_duplicates, near_duplicates[:3].repeat(20, axis=0), unrelated])
    )
    labels = np.arange(len(vectors)) % 2
    assert search(spark, vectors, labels, block_size=16) == brute_force_dedup(
        vectors, labels
    )


def test_vector_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_input_records(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert to_sorted_tuples(
        queries.vector_duplicates(spark, sample_dir)
    ) == brute_force_dedup(vectors, labels)


def test_rotation_reduces_quantization_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    sample = normalize_rows(rng.normal(0.3, size=(2000, 16)) * np.linspace(0.2, 3, 16))
    centered = sample - sample.mean(axis=0)
    rotation = learn_rotation(centered, rng)
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-12)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert np.abs(centered @ rotation).sum() > np.abs(centered @ random_rotation).sum()
    bits = np.unpackbits(
        fit_binary_encoder(sample).encode(sample).view(np.uint8), axis=1
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.1


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0], 2),
        (15, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
        *[(20, [1.0, 2.0], 1)] * 2,
        (21, [1.0, 2.0], 1),
        (22, [1e300, 2e300], 1),
        (23, [1e-300, 2e-300], 1),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "copies", "code", "node", "kept"
    )
    assert to_sorted_tuples(find_embedding_duplicates(vectors)) == [
        *((n, 0, n, True) for n in [None, *range(16)]),
        *((n, 3, 20, n == 20) for n in range(20, 24)),
    ]


def test_empty_table(spark):
    assert (
        find_embedding_duplicates(spark.createDataFrame([], VECTORS_SCHEMA)).count()
        == 0
    )
