"""Test language identification on held-out documents, unknown scripts and edge cases."""

import pytest

from carryrisk.llm import queries
from carryrisk.llm.language import fit_language_model
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    read_input_records,
    with_conflicting_columns,
)
from tests.support import make_df, to_dicts, to_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages, one of which is written in two scripts.
SCRIPTS = [("aeiklmnp", "one"), ("ourstvwz", "two"), ("абвгдежз", "two")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(20 + n, n, alphabet), lang)
        for alphabet, lang in SCRIPTS
        for n in range(30)
    ]
    edge_case_rows = [
        (None, "one"),
        ("", "two"),
        ("123", "digits"),
        (random_text(50, 0, "αβγδεζηθ"), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, [*rows, *edge_case_rows * 2]), "label"
        )
    )


def test_held_out_accuracy_and_no_good_document_is_rejected(spark, sample_dir):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    held_out = [
        doc
        for doc in read_input_records(sample_dir, "documents")
        if predictions[doc["doc_id"]]["held_out"]
    ]
    n_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert n_correct / len(held_out) > 0.98
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    good_doc_ids = [
        row["doc_id"]
        for row in read_input_records(sample_dir, "labels")
        if row["quality"] == 1
    ]
    assert not any(predictions[doc_id]["rejected"] for doc_id in good_doc_ids)


def test_identifies_language_across_scripts_and_text_lengths(spark, model):
    cases = [
        (random_text(size, 99, alphabet), lang)
        for alphabet, lang in SCRIPTS
        for size in (4, 40)
    ]
    cases.append(
        (
            random_text(200, 1, SCRIPTS[0][0])
            + random_text(80_000, 1, SCRIPTS[1][0]).upper(),
            "two",
        )
    )
    for row in to_dicts(model.identify(make_df(spark, LABELLED_SCHEMA, cases))):
        assert (row["lang_pred"], row["rejected"]) == (row["lang"], False)


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, model):
    docs = documents(
        spark, [random_text(40, 1, "αβγδεζηθ"), random_text(40, 1, "bcdfghjq"), "漢字"]
    )
    for row in to_dicts(model.identify(docs)):
        assert row["rejected"] and row["lang_pred"] in ("one", "two")


def test_edge_case_rows(spark, model):
    valid_text = random_text(30, 5, SCRIPTS[0][0])
    texts = [None, "", "12 !? ²_😀", valid_text, valid_text]
    docs = with_conflicting_columns(documents(spark, texts), "score", "rejected")
    predictions = to_sorted_tuples(
        model.identify(docs).select("doc_id", "lang_pred", "score", "rejected")
    )
    assert predictions[:3] == [(n, "und", 0, True) for n in range(3)]
    assert predictions[3][1:] == predictions[4][1:]
    assert to_sorted_tuples(model.drop_rejected(docs)) == [
        (n, valid_text, "mine", "mine") for n in (3, 4)
    ]


def test_fits_on_single_example(spark):
    docs = make_df(spark, LABELLED_SCHEMA, [("the only example there is", "en")])
    assert to_sorted_tuples(
        fit_language_model(docs).identify(docs).select("lang_pred", "rejected")
    ) == [("en", False)]


def test_empty_table(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    empty_model = fit_language_model(empty_df)
    assert to_dicts(empty_model.identify(empty_df)) == []
    assert empty_model.identify(documents(spark, ["words"])).first()[2:] == (
        "und",
        0,
        True,
    )
