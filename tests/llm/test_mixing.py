"""Test source mixing against a sequential water-filling reference implementation."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from carryrisk.llm import queries
from carryrisk.llm.mixing import assign_round_robin_weights, plan_mixture
from tests.llm.support import read_input_records, with_conflicting_columns, words
from tests.support import make_df, to_dicts, to_sorted_tuples

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def water_fill(sizes, weights, budget, max_epochs):
    targets = {}
    sorted_sources = sorted(sizes, key=lambda source: sizes[source] / weights[source])
    for i, source in enumerate(sorted_sources):
        weighted_share = (
            budget
            * weights[source]
            / sum(weights[other] for other in sorted_sources[i:])
        )
        targets[source] = min(weighted_share, max_epochs * sizes[source])
        budget -= targets[source]
    return targets


def test_every_source_is_within_half_a_document_of_target(spark, sample_dir):
    docs = read_input_records(sample_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    actual = to_dicts(queries.source_mix(spark, sample_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(
        doc["doc_id"] for doc in docs
    )
    for source, target in water_fill(sizes, weights, 1.5 * sizes.total(), 2).items():
        source_rows = [row for row in actual if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1 for row in source_rows
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, "source string", [(name,) for name in ("😀", None, "b", "￿", "B", "b")]
    )
    assert dict(to_sorted_tuples(assign_round_robin_weights(docs, (5, 2, 1)))) == {
        "B": 5,
        "b": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_source_sampling_depends_on_seed_not_partitioning(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 9 = 0, 'small', 'huge') source"
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("small", 9), ("huge", 1)])

    def collect_mixture(df, seed):
        return to_sorted_tuples(
            plan_mixture(df, weights, 0.5, 2.5, lit(1), seed).documents()
        )

    baseline = collect_mixture(docs, seed=1)
    assert Counter(source for _, source in baseline) == {"small": 2500, "huge": 2000}
    assert (
        baseline
        == collect_mixture(docs.repartition(3), seed=1)
        != collect_mixture(docs, seed=2)
    )


def test_edge_case_rows(spark):
    rows = [
        *[(1, "a", "w w")] * 2,
        (None, "a", None),
        (2, None, "w " * 100_000),
        (3, "wordless", ""),
        (4, "unweighted", "w"),
    ]
    weights = [
        ("a", 1),
        ("a", None),
        (None, 1),
        ("wordless", 1),
        ("unweighted", float("nan")),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SOURCE_DOCS_SCHEMA, rows),
        "size",
        "quota",
        "draw",
        "copies",
        "weight",
    )
    mixture = plan_mixture(
        docs, make_df(spark, WEIGHTS_SCHEMA, weights), share=10, max_epochs=2
    )
    decisions = mixture.decisions().select(
        "doc_id", "size", "target", "copies", "taken", "quota"
    )
    assert to_sorted_tuples(decisions) == [
        (None, 0, 8, 2, 0, "mine"),
        *[(1, 2, 8, 2, 4, "mine")] * 2,
        (2, 100_000, 200_000, 2, 200_000, "mine"),
        (3, 0, 0, 0, 0, "mine"),
        (4, 1, 0, 0, 0, "mine"),
    ]
    assert (
        mixture.documents().columns == docs.columns and mixture.documents().count() == 8
    )


def test_empty_table(spark):
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, [])
    assert (
        plan_mixture(docs, assign_round_robin_weights(docs, (1,))).decisions().count()
        == 0
    )
