import textwrap
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockferry.llm import queries
from stockferry.llm.license_templates import LicenseTemplate, build_standard_templates
from stockferry.llm.licenses import align, scan_for_licenses, winnow
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=12)
MIT = build_standard_templates()[0].text


def scan_texts(spark, texts, *args):
    rows = (
        scan_for_licenses(documents(spark, enumerate(texts)), *args)
        .orderBy("doc_id")
        .collect()
    )
    return [row.matches for row in rows]


@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, st.integers(-12, 2), st.integers(0, 24))
def test_banded_alignment_matches_reference_smith_waterman(
    template, text, band_start, band_width
):
    scores = defaultdict(int)
    for i, word in enumerate(template):
        for j in (
            j
            for j in range(len(text))
            if band_start <= j - i <= band_start + band_width
        ):
            diagonal = scores[i - 1, j - 1] + (2 if word == text[j] else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    score, pairs = align(template, text, band_start, band_start + band_width)
    assert score == max(scores.values(), default=0)
    assert all(template[i] == text[j] for i, j in pairs) and 2 * len(pairs) >= score


@given(st.lists(st.integers(0, 9), min_size=4))
def test_winnowing_selects_minimum_hash_of_every_window(hashes):
    selected_positions = winnow(np.array(hashes), 4)
    for start in range(len(hashes) - 3):
        assert min(hashes[start : start + 4]) in [
            hashes[pos] for pos in selected_positions if start <= pos < start + 4
        ]


def test_each_template_matches_only_its_own_license(spark):
    templates = build_standard_templates()
    texts = [
        f"é🎁 {generate_text(1, 30)} {template.text} {generate_text(2, 30)}"
        for template in templates
    ]
    for template, text, matches in zip(
        templates, texts, scan_texts(spark, texts), strict=True
    ):
        actual = [
            (match.license, match.coverage, text[match.start : match.end])
            for match in matches
        ]
        assert actual == [(template.license, 1.0, template.text.rstrip("./"))]


def test_edited_partial_and_repeated_texts(spark):
    words = MIT.split()
    reworded = " ".join(
        "the gadget" if i % 12 == 5 else word for i, word in enumerate(words)
    )
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ")
    texts = [
        commented,
        reworded,
        " ".join(words[:60]),
        "All rights reserved. " * 5,
        "Released under the Foo License",
    ]
    full, edited, partial, repeated, unknown = scan_texts(spark, texts)
    assert [(match.license, match.coverage) for match in full] == [("MIT", 1.0)]
    assert [(match.license, round(match.coverage, 1)) for match in edited] == [
        ("MIT", 0.9)
    ]
    assert [match.start for match in repeated] == [0, 21, 42, 63, 84]
    assert partial == unknown == []


def test_custom_templates_match_at_end_of_long_text_and_require_three_words(spark):
    text = f"{generate_text(3, 30_000)} for staff eyes only"
    (matches,) = scan_texts(
        spark, [text], [LicenseTemplate("Staff", "For staff eyes only")]
    )
    assert [tuple(match) for match in matches] == [
        ("Staff", 1.0, len(text) - 19, len(text))
    ]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_texts(spark, [], [LicenseTemplate("Short", "too short")])


def test_edge_cases_and_empty_input(spark):
    assert [
        row.matches
        for row in scan_for_licenses(documents(spark, make_edge_case_rows())).collect()
    ] == [[]] * len(make_edge_case_rows())
    assert scan_texts(spark, []) == []


def test_report_lists_licenses_in_sample_data(spark, small_dir):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
    }
    markers |= {
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    docs = queries.read_table(spark, small_dir, "documents").collect()
    expected = {
        doc.doc_id: ",".join(
            name for name, marker in markers.items() if marker in doc.text
        )
        for doc in docs
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.scan_licenses(spark, small_dir).collect()
    } == expected
    assert any(expected.values())
