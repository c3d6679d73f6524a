"""Test the quality classifier on held-out labels and its scores against a full forward pass."""

import zlib

import numpy as np
import pytest

from carryrisk.llm import queries
from carryrisk.llm.quality_model import SGDConfig, fit_quality_model, subword_buckets
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_input_records,
    with_conflicting_columns,
)
from tests.support import make_df, to_dicts, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic examples in which the low-quality texts are uppercase.
TEXTS = [random_text(30, n) if n % 2 else random_text(30, n).upper() for n in range(60)]


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    results = collect_by_id(queries.learned_quality(spark, sample_dir))
    assert len(results) == len(read_input_records(sample_dir, "documents"))
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row
        for row in read_input_records(sample_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            results[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.85


def test_scores_match_reference_forward_pass(spark):
    model = SGDConfig().train(TEXTS, [n % 2 for n in range(60)])
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS[:4],
        random_text(100, 1) + " " + random_text(90_000, 2).upper(),
    ]
    scored = to_dicts(
        model.score(with_conflicting_columns(documents(spark, texts), "score")).orderBy(
            "doc_id"
        )
    )
    for row in scored:
        bucket_ids = np.concatenate(
            [buckets.values for buckets in subword_buckets([row["text"] or ""])]
        )
        logits = (
            model.embeddings[bucket_ids].mean(axis=0, dtype=float) @ model.output
            + model.bias
        )
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(logits[0] - logits[1])), abs=1e-5
        )
    assert scored[-1]["score"] < 0.3


def test_training_is_unaffected_by_invalid_rows_duplicates_and_partitioning(spark):
    rows = list(enumerate(TEXTS))
    labels = [(n, n % 2) for n in range(60)]
    baseline_model = fit_quality_model(
        make_df(spark, DOCS_SCHEMA, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    dirty_docs = make_df(
        spark,
        DOCS_SCHEMA,
        [*rows, *rows[:9], (None, "no id"), (70, None), (71, "other")],
    )
    unusable_labels = [(None, 1), (70, 1), (71, 5), (3, None), (99, 0)]
    dirty_labels = make_df(spark, LABELS_SCHEMA, [*labels * 2, *unusable_labels])
    dirty_model = fit_quality_model(
        with_conflicting_columns(dirty_docs, "label", "quality").repartition(3),
        dirty_labels,
    )
    np.testing.assert_array_equal(baseline_model.embeddings, dirty_model.embeddings)


def test_empty_tables(spark):
    model = fit_quality_model(
        make_df(spark, DOCS_SCHEMA, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert to_sorted_tuples(
        model.score(documents(spark, ["text"])).select("score")
    ) == [(0.5,)]
    assert to_dicts(model.score(make_df(spark, DOCS_SCHEMA, []))) == []
