"""Test text signals against a pure-Python reference and the label model against known accuracies."""

import random
from collections import Counter

import pytest

from carryrisk.llm import queries
from carryrisk.llm.quality_rules import BAD, fit_label_model, score_quality
from carryrisk.llm.text_signals import text_signals
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    is_jvm_only_plan,
    random_text,
    read_input_records,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, to_dicts, to_sorted_tuples


def reference_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_signals_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * count for count in (7, 8, 9)),
        "a\n\n \n \na\na \n#*$%&|<>\r\n",
        *("".join(rng.choices(["a ", "b ", "\n"], k=120)) for _ in range(20)),
        random_text(100_000, 1) + "\n" + random_text(30, 1),
    ]
    signals = documents(spark, texts).select(
        "text", text_signals("text").alias("found")
    )
    assert is_jvm_only_plan(signals)
    for row in to_dicts(signals):
        assert reference_signals(row["text"]).items() <= row["found"].items()


def test_accuracies_are_recovered_without_labels(spark):
    accuracy_on_good = (0.95, 0.9, 0.8, 0.7, 0.99)
    accuracy_on_bad = (0.6, 0.9, 0.8, 0.95, 0.4)
    vote_exprs = [
        f"if(rand({seed}) < 0.3, 0, truth * if(rand({seed + 10}) < if(truth = 1, {good_accuracy}, {bad_accuracy}), 1, -1))"
        for seed, good_accuracy, bad_accuracy in zip(
            range(100, 600, 100), accuracy_on_good, accuracy_on_bad
        )
    ]
    ground_truth = spark.range(100_000).selectExpr("if(rand(0) < 0.7, 1, -1) AS truth")
    model = fit_label_model(
        ground_truth.selectExpr(f"array({', '.join(vote_exprs)}) AS votes"), rules=5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_predictions_agree_with_unseen_labels(spark, sample_dir):
    results = collect_by_id(queries.rule_quality(spark, sample_dir))
    for doc in read_input_records(sample_dir, "documents"):
        row = results[doc["doc_id"]]
        assert reference_signals(doc["text"]).items() <= row.items()
        too_repetitive = 100 * row["n_repeat_words"] > 30 * row["n_words"]
        assert row["base_failed"] == (row["n_words"] < 20 or too_repetitive)
        assert not (row["base_failed"] and row["kept"])
    labels = read_input_records(sample_dir, "labels")
    eval_labels = [row for row in labels if not results[row["doc_id"]]["base_failed"]]
    n_correct = sum(
        results[row["doc_id"]]["kept"] == row["quality"] for row in eval_labels
    )
    assert n_correct / len(eval_labels) > 0.98


def test_single_failed_rule_does_not_reject_document(spark):
    sentence = (
        "The cat and the dog sat on a mat, as it is warm for them to be in that house. "
    )
    texts = [sentence + random_text(30, seed) + "." for seed in range(50)]
    results = collect_by_id(
        score_quality(documents(spark, [*texts, texts[0] + "\nAgain." * 3]))
    )
    assert results[50]["votes"].count(BAD) == 1
    assert all(row["is_good"] for row in results.values())


def test_edge_case_rows_and_empty_table(spark):
    rows = [(None, "Plain words here."), (1, None), (1, None), (2, "")]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "n_words", "votes", "is_good"
    )
    assert to_sorted_tuples(
        score_quality(docs).select("doc_id", "n_words", "is_good")
    ) == [
        (None, 3, True),
        *[(1, 0, False)] * 2,
        (2, 0, False),
    ]
    assert score_quality(make_df(spark, DOCS_SCHEMA, [])).count() == 0
