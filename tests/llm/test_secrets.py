"""Test secret spans against Python regexes and the Markov chain model on unseen tokens."""

import hashlib
import itertools
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from carryrisk.llm import queries
from carryrisk.llm.secret_model import (
    ALPHABET,
    fit_secret_model,
    build_training_samples,
)
from carryrisk.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    is_jvm_only_plan,
    read_input_records,
    with_conflicting_columns,
)
from tests.support import make_df, to_dicts, to_sorted_tuples

# All credentials in this module are fake test values.
ACCESS_KEY = "AKIA" + "Q7" * 8
ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 6),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile("([0-9a-f]+)"), 24),
]


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(build_training_samples(documents(spark, EDGE_CASE_TEXTS)))


def collect_secret_spans(spark, model, texts):
    scanned = scan_secrets(documents(spark, texts).repartition(4), model)
    assert is_jvm_only_plan(scanned)
    return [
        [tuple(span) for span in spans] for _, _, spans in sorted(scanned.collect())
    ]


def test_pattern_spans_match_reference_on_edge_case_and_long_texts(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        *'=: "😀',
        "abc",
        "0f" * 6,
        "AKIA",
        "Q7" * 4,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        f"😀 Secret: '{ACCESS_KEY}' passwd={'ab' * 12}",
        *("".join(rng.choices(fragments, k=60)) for _ in range(200)),
        f"é {ACCESS_KEY} " * 20_000,
    ]
    for text, spans in zip(texts, collect_secret_spans(spark, model, texts)):
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text
        )


def test_matches_full_assignment_when_value_meets_min_length(spark, model):
    texts = ["my token = abcdef", "my token = abcde"]
    assert collect_secret_spans(spark, model, texts) == [[("assign", 3, 17)], []]


def test_markov_model_detects_keys_missed_by_patterns_and_ignores_identifiers(
    spark, model
):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabets[n % 2], k=24 + n % 20)) for n in range(200)]
    spans_per_text = collect_secret_spans(
        spark, model, [f"use {key} here" for key in keys]
    )
    assert (
        sum(
            spans == [("random", 4, 4 + len(key))]
            for key, spans in zip(keys, spans_per_text)
        )
        >= 196
    )
    benign_text = """
        internationalization getElementsByTagName MAXIMUM_BUFFER_CAPACITY calculate_monthly_interest
        AbstractSingletonProxyFactoryBean /usr/share/applications/browser release-notes-2024-summer
        Donaudampfschifffahrtsgesellschaft 4000123412341234 ------------------------
    """
    assert collect_secret_spans(spark, model, [benign_text]) == [[]]


def test_log_likelihood_ratio_sums_all_transitions(spark, model):
    rng = random.Random(3)
    tokens = [
        "".join(rng.choices(ALPHABET, k=size))
        for size in (1, 2, 1024, 1025, 1026, 99_999)
    ]
    log_ratios = dict(zip(itertools.product(ALPHABET, repeat=2), model.log_ratios))
    scored = documents(spark, tokens).select(
        "text", model.log_likelihood_ratio(col("text"))
    )
    for token, actual in scored.collect():
        assert actual == pytest.approx(
            sum(log_ratios[pair] for pair in itertools.pairwise(token))
        )


def test_redacts_many_secrets_in_long_text(spark, model):
    gaps = [" é😀\n" * (n % 150 + 1) for n in range(3000)]
    [(_, redacted)] = redact_secrets(
        documents(spark, [ACCESS_KEY.join(gaps)]), model
    ).collect()
    assert redacted.split("[REDACTED]") == gaps


def test_secret_findings_query_matches_reference(spark, sample_dir):
    findings = collect_by_id(queries.secret_findings(spark, sample_dir))
    for doc in read_input_records(sample_dir, "documents"):
        row, spans = findings[doc["doc_id"]], find_pattern_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(",")) and bool(
            serialized_spans
        ) == bool(row["spans"])
        for kind, *_ in PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_redaction_handles_overlapping_spans_and_edge_case_rows(spark, model):
    text_with_secrets = f"😀 token='x.{'ab' * 12}.{ACCESS_KEY}' and {ACCESS_KEY}"
    rows = [
        (None, text_with_secrets),
        (None, text_with_secrets),
        (1, None),
        (2, ""),
        (3, "nothing to hide"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "secrets")
    assert to_sorted_tuples(redact_secrets(docs, model)) == [
        *[(None, "😀 token='[REDACTED]' and [REDACTED]", "mine")] * 2,
        *[(*row, "mine") for row in rows[2:]],
    ]
    assert scan_secrets(docs, model).columns == docs.columns


def test_empty_tables(spark):
    empty_model = fit_secret_model(
        make_df(spark, "token string, is_random boolean", [(None, None)])
    )
    assert set(empty_model.log_ratios) == {0}
    assert to_dicts(scan_secrets(make_df(spark, DOCS_SCHEMA, []), empty_model)) == []
