"""Test MinHash near-duplicate clusters against brute-force pairwise Jaccard similarity."""

import itertools
import random

import pytest

from carryrisk.llm import queries, queries_sql
from carryrisk.llm.minhash import drop_near_duplicates, find_near_duplicates
from carryrisk.llm.minhash_block import SimilarityConfig
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, to_sorted_tuples


def brute_force_dedup(texts, similarity):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - similarity.width + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + similarity.width]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in roots.items()]


def mutate_text(text, n_edits, rng):
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def generate_near_duplicate_texts():
    """Return shuffled near-threshold variants, chained edits, boilerplate texts and edge cases."""
    rng = random.Random(3)
    variants = [
        mutate_text(random_text(120, 1), rng.randint(1, 5), rng) for _ in range(150)
    ]
    chain = [random_text(150, 2)]
    for _ in range(20):
        chain.append(mutate_text(chain[-1], 2, rng))
    boilerplate = [
        random_text(80, 3) + " " + random_text(rng.randint(1, 30), 10 + n)
        for n in range(60)
    ]
    short_texts = ["a b", "A\tB", "a b c", "b a", "É é", "é é", "w " * 9, "w " * 90]
    texts = [
        *variants,
        *variants[:5],
        *chain,
        *boilerplate,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("similarity", "slots"), [(SimilarityConfig(3, 85), 8), (SimilarityConfig(), 1000)]
)
def test_clusters_match_brute_force_for_any_block_size(spark, similarity, slots):
    texts = generate_near_duplicate_texts()
    expected = brute_force_dedup(texts, similarity)
    assert 40 < sum(kept for *_, kept in expected) < len(texts) - 40
    assert (
        to_sorted_tuples(
            find_near_duplicates(documents(spark, texts), similarity, slots)
        )
        == expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(n_words, seed):
        return " ".join(f"{seed}-{n}" for n in range(n_words))

    long_text = random_text(60_000, 1)
    texts = [
        make_text(n_words, seed)
        for seed in range(40)
        for n_words in (102, 87 - seed % 2)
    ]
    texts += [long_text, long_text + " end", long_text + " " + random_text(20_000, 2)]
    actual = to_sorted_tuples(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(3, 85))
    )
    assert actual == brute_force_dedup(texts, SimilarityConfig(3, 85))
    assert sum(not kept for *_, kept in actual) == 21


def test_text_duplicates_query_matches_reference_sql(spark, sample_dir):
    actual = queries.text_duplicates(spark, sample_dir)
    assert_matches_sql(actual, sample_dir, queries_sql.TEXT_DUPLICATES)


def test_edge_case_rows(spark):
    rows = [
        (5, "same"),
        (5, "same"),
        (6, "same"),
        (None, "same"),
        (7, None),
        (8, "a"),
        (8, "b"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "kept", "row", "cell", "count", "sketch"
    )
    deduplicated = drop_near_duplicates(docs.select(docs.columns[::-1]))
    assert deduplicated.columns == docs.columns[::-1]
    assert to_sorted_tuples(deduplicated.select("doc_id", "text", "kept")) == [
        (None, "same", "mine"),
        (5, "same", "mine"),
        (7, None, "mine"),
        (8, "b", "mine"),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_config_rejects_too_few_signature_coordinates():
    with pytest.raises(ValueError, match="miss rate"):
        SimilarityConfig(percent=30, coordinates=8)
