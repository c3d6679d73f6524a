"""Test license detection at varying offsets and against pure-Python shingle containment."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from carryrisk.llm import queries
from carryrisk.llm.license_templates import TEMPLATES, LicenseTemplate
from carryrisk.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    read_input_records,
    with_conflicting_columns,
)
from tests.support import make_df, to_dicts


def shingles(text):
    return set(itertools.pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_every_template_matches_itself_at_any_offset():
    cases = list(itertools.product(TEMPLATES, range(0, 70, 3)))
    texts = [
        f"é “{random_text(offset, offset)}” {template.text}\n{random_text(9, 0)}"
        for template, offset in cases
    ]
    for (template, _), text, matches in zip(
        cases, texts, LicenseIndex().search(pa.array(texts))
    ):
        [(name, terms, start, end, containment)] = matches
        assert (name, terms, containment) == (template.license, template.terms, 1)
        assert text[start:end] == template.text.rstrip(".")


def assert_all_licenses_found(template_lists, separator):
    texts = [
        separator.join(template.text for template in templates)
        for templates in template_lists
    ]
    for templates, text, matches in zip(
        template_lists, texts, LicenseIndex().search(pa.array(texts))
    ):
        assert [
            (name, text[start:end], containment)
            for name, _, start, end, containment in matches
        ] == [
            (template.license, template.text.rstrip("."), 1) for template in templates
        ]


@pytest.mark.parametrize("separator", ["\n", ". This work is "])
def test_adjacent_notices_match_their_own_templates(separator):
    similar_templates = [
        template
        for template in TEMPLATES
        if template.text.startswith(("Licensed", "This"))
    ]
    shuffled_templates = random.Random(0).sample(TEMPLATES, len(TEMPLATES))
    assert_all_licenses_found(
        [*itertools.permutations(similar_templates, 2), shuffled_templates], separator
    )


def test_detects_every_occurrence_of_repeated_notice():
    assert_all_licenses_found(
        [[template] * repeats for template in TEMPLATES for repeats in (2, 7)], " "
    )


def test_detects_reworded_and_nested_notices_at_any_offset():
    # These are synthetic headers with deliberately altered license wording.
    mit = "Released under the MIT License."
    gpl = next(
        template.text for template in TEMPLATES if "either version 3" in template.text
    )
    cases = {
        f"Licensed under the terms and conditions of the ISC License. {mit}": [
            "ISC",
            "MIT",
        ],
        f"{mit} Released under the GNU General Public License (GPL), version 3": [
            "MIT",
            "GPL-3.0",
        ],
        f"Provided under the Apache License, Version 2.0. {mit}": ["Apache-2.0", "MIT"],
        gpl.replace("Foundation,", f"Foundation ({mit})"): ["GPL-3.0", "MIT"],
    }
    index = LicenseIndex()
    for header, expected in cases.items():
        for matches in index.search(
            pa.array([f"{random_text(offset, 0)} {header}" for offset in range(70)])
        ):
            assert [match[0] for match in matches] == expected


def test_corrupted_notices_match_iff_containment_meets_threshold():
    # The licenses are synthetic, and their copies are deliberately corrupted.
    templates = [
        LicenseTemplate(f"L{size}", "", random_text(size, size))
        for size in (6, 14, 27, 60, 300)
    ]
    index = LicenseIndex(templates)
    rng = random.Random(0)
    outcomes = set()
    for template in templates * 60:
        tokens = [
            word if rng.random() > 0.09 else "?x" for word in template.text.split()
        ]
        text = f"{random_text(rng.randrange(600), 1)} {', '.join(tokens).upper()} {random_text(300, 2)}"
        containment = len(shingles(text) & shingles(template.text)) / len(
            shingles(template.text)
        )
        matches = [(match[0], match[-1]) for match in index.search(pa.array([text]))[0]]
        assert matches == (
            [(template.license, pytest.approx(containment))]
            if containment >= 0.8
            else []
        )
        outcomes.add(containment >= 0.8)
    assert outcomes == {True, False}


def test_license_findings_query_matches_substring_search(spark, sample_dir):
    findings = collect_by_id(queries.license_findings(spark, sample_dir))
    for doc in read_input_records(sample_dir, "documents"):
        expected = [
            template
            for template in TEMPLATES
            if template.text.lower() in doc["text"].lower()
        ]
        expected = [
            template
            for template in expected
            if sum(template.text in other.text for other in expected) == 1
        ]
        row = findings[doc["doc_id"]]
        assert row["license_ids"] == ",".join(
            sorted({template.license for template in expected})
        )
        assert row["restricted"] == any(
            template.terms == "restricted" for template in expected
        )


def test_edge_case_rows_and_empty_table(spark):
    footer = "Released under the MIT License, all rights reserved"
    long_text = f"All rights reserved. {random_text(100_000, 1)} {footer}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "all rights", "reserved"]),
        (None, long_text),
        (None, long_text),
    ]
    for row in to_dicts(
        scan_licenses(
            with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "licenses")
        )
    ):
        expected = ["All-rights-reserved", "MIT", "All-rights-reserved"] * (
            row["doc_id"] is None
        )
        assert [match["license"] for match in row["licenses"]] == expected
    assert to_dicts(scan_licenses(make_df(spark, DOCS_SCHEMA, []))) == []
    assert LicenseIndex([]).search(pa.array([long_text])) == [[]]
