"""Test sequence packing against a brute-force bin search and check that all words are preserved."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from carryrisk.llm import queries
from carryrisk.llm.packing import best_fit, pack_documents, build_sequence_texts
from tests.llm.support import (
    random_text,
    read_input_records,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, to_dicts, to_sorted_tuples

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def assert_valid_packing(pieces, capacity, max_sources):
    """Assert that no bin overflows, has a gap or violates a constraint, and return the bin count."""
    bins = defaultdict(list)
    for piece in pieces:
        assert (piece["bin_id"] is None) == (piece["length"] == 0)
        if piece["length"]:
            bins[piece["bin_id"]].append(piece)
    for bin_pieces in bins.values():
        used = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece["bin_offset"]):
            assert piece["bin_offset"] == used
            used += piece["length"]
        assert (
            used <= capacity
            and len({piece["source"] for piece in bin_pieces}) <= max_sources
        )
        assert len({piece["cluster"] for piece in bin_pieces}) == len(bin_pieces)
    return len(bins)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_selects_fullest_compatible_bin(seed):
    rng, bins = random.Random(seed), []
    pieces = [
        (
            rng.randint(1, 40),
            rng.choice("aaabcd"),
            rng.choice([None, 0, 0, 0, *range(9)]),
        )
        for _ in range(300)
    ]
    for piece, placement in zip(
        pieces, best_fit(pieces, capacity=64, max_sources=2), strict=True
    ):
        length, source, cluster = piece
        candidates = [
            (-sum(packed[0] for packed in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if sum(packed[0] for packed in bin_pieces) + length <= 64
            and len({source, *(packed[1] for packed in bin_pieces)}) <= 2
            and (cluster is None or cluster not in [packed[2] for packed in bin_pieces])
        ]
        negated_offset, bin_id = min(candidates)
        assert placement == (bin_id, -negated_offset)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(piece)


def test_packs_entire_corpus_with_high_utilization(spark, sample_dir):
    pieces = to_dicts(queries.sequence_packing(spark, sample_dir))
    packed_lengths = Counter()
    for piece in pieces:
        packed_lengths[piece["doc_id"]] += piece["length"]
    docs = read_input_records(sample_dir, "documents")
    assert packed_lengths == {doc["doc_id"]: len(words(doc["text"])) for doc in docs}
    assert (
        packed_lengths.total() / (2048 * assert_valid_packing(pieces, 2048, 4)) > 0.97
    )


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    text = random_text(100, 0)
    duplicates = [
        text,
        text.upper(),
        text.replace(" ", "  "),
        f"{text} more",
        text,
        text,
        text,
    ]
    ids = [0, 1, 2, 3, None, None, 4]
    rows = [
        *((n, "a", duplicate) for n, duplicate in zip(ids, duplicates)),
        (4, "a", "zzz unlike the rest"),
    ]
    make_df(spark, SOURCE_DOCS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = to_dicts(queries.sequence_packing(spark, str(tmp_path)))
    assert sorted(piece["length"] for piece in pieces) == [4, *[100] * 6, 101]
    assert len({piece["bin_id"] for piece in pieces if piece["length"] >= 100}) == len(
        duplicates
    )
    assert assert_valid_packing(pieces, 2048, 4) == len(duplicates)


def test_packing_preserves_words_and_is_independent_of_partitioning(spark):
    rows = [(n, "abc"[n % 3], random_text(n % 50, seed=n)) for n in range(200)]
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, rows)
    pieces = pack_documents(docs, capacity=32, shard_pieces=50)
    assert to_sorted_tuples(pieces) == to_sorted_tuples(
        pack_documents(docs.repartition(3), 32, shard_pieces=50)
    )
    sequences = to_dicts(build_sequence_texts(docs, pieces, capacity=32))
    assert all(len(words(row["text"])) == row["n_words"] <= 32 for row in sequences)
    assert Counter(word for row in sequences for word in words(row["text"])) == Counter(
        word for _, _, text in rows for word in words(text)
    )


@pytest.mark.parametrize(("sources", "capacity"), [(150, 32), (1, 1000)])
def test_underfilled_bins_are_repacked_across_shards(spark, sources, capacity):
    # Either many small sources, or a few short texts among texts that each fill a whole bin.
    lengths = [1] * 1200 if sources > 1 else [1] * 50 + [capacity] * 500
    rows = [(n, f"s{n % sources}", "w " * length) for n, length in enumerate(lengths)]
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, [*rows, (-1, None, None)])
    pieces = to_dicts(
        pack_documents(docs, capacity, cluster=col("doc_id"), shard_pieces=200)
    )
    assert sorted((piece["doc_id"], piece["length"]) for piece in pieces) == [
        (-1, 0),
        *enumerate(lengths),
    ]
    assert assert_valid_packing(pieces, capacity, 4) <= sum(lengths) // capacity + 3


def test_edge_case_rows(spark):
    rows = [
        *[(1, "a", "same")] * 30,
        (2, None, None),
        (3, "a", ""),
        (None, None, "w " * 10_003),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SOURCE_DOCS_SCHEMA, rows),
        "cluster",
        "size",
        "copy",
        "shard",
        "bin_id",
    )
    pieces = to_dicts(pack_documents(docs, capacity=100, shard_pieces=7))
    assert_valid_packing(pieces, 100, 4)
    assert sorted(piece["copy"] for piece in pieces if piece["doc_id"] == 1) == list(
        range(30)
    )
    assert Counter((piece["doc_id"], piece["length"]) for piece in pieces) == {
        (1, 1): 30,
        (2, 0): 1,
        (3, 0): 1,
        (None, 100): 100,
        (None, 3): 1,
    }
    unclustered = pack_documents(
        docs.filter("doc_id = 1"), cluster=lit(None).cast("long")
    )
    assert unclustered.select("bin_id").distinct().count() == 1


def test_empty_table(spark):
    assert pack_documents(make_df(spark, SOURCE_DOCS_SCHEMA, [])).count() == 0
