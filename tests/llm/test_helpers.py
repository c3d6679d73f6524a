"""Test the hashing, array, sampling and graph helpers against pure-Python references."""

import itertools
import operator
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sqrt

from carryrisk.llm import hashing
from carryrisk.llm.columns import prefix_scan, word_count
from carryrisk.llm.graph import connected_components
from carryrisk.llm.rows import deduplicate_by_id
from carryrisk.llm.sampling import TextSampleLimits, sample_by_hash
from carryrisk.llm.tiles import map_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    words,
)
from tests.support import make_df, to_sorted_tuples

TEXTS_STRATEGY = st.lists(st.text("ab\0é \n", max_size=40), max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY, width=st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    hashed = hashing.hash_shingles(
        hashing.hash_words([text.encode() for text in texts]), width
    )
    seen = set()
    for text, hashes, distinct_hashes in zip(
        texts, hashed.lists(), hashing.distinct(hashed).lists()
    ):
        tokens = words(text)
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles = [tuple(tokens[start : start + width]) for start in starts]
        seen.update(zip(shingles, hashes.tolist(), strict=True))
        assert distinct_hashes.tolist() == sorted(set(hashes.tolist()))
    assert len(seen) == len(dict(seen)) == len({value for _, value in seen})


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_ngrams_are_independent_of_other_texts_in_batch(texts):
    def compute_buckets(batch):
        buckets_by_order = hashing.ngram_buckets(
            hashing.to_code_points(batch, 2), (1, 3), 16
        )
        return [
            [text_buckets.tolist() for text_buckets in buckets.lists()]
            for buckets in buckets_by_order
        ]

    batch_buckets = compute_buckets(texts)
    for i, text in enumerate(texts):
        assert [[buckets[i]] for buckets in batch_buckets] == compute_buckets([text])


def test_minhash_collision_rate_matches_jaccard_similarity():
    values = hashing.mix64(np.arange(1, 100_001, dtype=np.uint64)).reshape(1000, 100)
    offsets = hashing.sizes_to_offsets([90] * 1000)
    left, right = (
        hashing.compute_minhash_signatures(
            hashing.RaggedArray(subset.ravel(), offsets), 96
        )
        for subset in (values[:, :90], values[:, 10:])
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.8, rel=0.01)
    assert collisions.var() == pytest.approx(96 * 0.8 * 0.2, rel=0.15)


def test_chunking_does_not_split_texts():
    texts = ["x" * 600_000, None, *["y"] * 3000, "z" * 300_000]
    chunks = list(hashing.iter_chunks(pa.array(texts)))
    assert pa.concat_arrays(chunks).to_pylist() == [text or "" for text in texts]
    assert max(map(len, chunks)) <= hashing.CHUNK_TEXTS


def test_word_counts_and_running_sums(spark):
    word_counts = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", word_count("text").alias("size")
    )
    assert to_sorted_tuples(word_counts) == list(
        enumerate(len(words(text)) for text in EDGE_CASE_TEXTS)
    )
    arrays = spark.range(20).select(
        F.slice(lit(list(range(20))), 1, "id").alias("values")
    )
    for values, sums in arrays.select(
        "values", prefix_scan(col("values"), operator.add)
    ).collect():
        assert sums == list(itertools.accumulate(values))


def test_connected_components_of_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ] * 2
    actual = connected_components(make_df(spark, "node bigint, other bigint", edges))
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(to_sorted_tuples(actual)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_tiles_are_complete_and_sorted_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(100).withColumn("tile", floor(sqrt("id")))

    def list_ids(tile):
        return pa.table({"ids": [tile["id"].to_pylist()]})

    actual = map_tiles(df, ["tile"], ["id"], list_ids, "ids array<long>")
    assert to_sorted_tuples(actual) == [
        (list(range(n * n, (n + 1) ** 2)),) for n in range(1, 10)
    ]


def test_deduplicates_by_id_and_preserves_null_ids(spark):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (2, None, 0),
        (None, "c", 0),
        (None, "c", 0),
    ]
    deduplicated = deduplicate_by_id(
        make_df(spark, "id int, text string, row int", rows), "id", "text"
    )
    assert to_sorted_tuples(deduplicated) == [
        (None, "c", 0),
        (None, "c", 0),
        (1, "b", 2),
        (2, None, 0),
    ]


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(f"text {n:05}", "rare" if n < 20 else "common") for n in range(2000)]
    examples = make_df(
        spark, "text string, label string", [*rows, *rows[-1:] * 999, (None, "rare")]
    )
    texts, labels = TextSampleLimits(max_texts=60).collect(examples, balanced=True)
    assert len(set(texts)) == 60 and labels.count("rare") == 20
    assert len(TextSampleLimits(max_bytes=105).collect(examples)[0]) == 10
    samples = [
        to_sorted_tuples(sample_by_hash(spark.range(999).repartition(n), "id", 7))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 7
