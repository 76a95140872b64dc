"""Tests for PII detection and redaction. All addresses and numbers are fictitious."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockferry.llm import queries
from stockferry.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_seed_identifiers,
    find_identifiers,
)
from stockferry.llm.personal_data import (
    BootstrapConfig,
    extract_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset

CARD_NUMBER = "4111 1111 1111 1111"


def reference_pii_spans(text):
    """Return sorted (start, kind, end) PII spans using a naive regex implementation of the detection rules."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    candidates = (
        (match, kind, is_valid)
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (match.start(), kind, match.end())
        for match, kind, is_valid in candidates
        if is_valid(match[0])
    )


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                "a",
                "@",
                "@b.c",
                ".",
                "-",
                "+",
                " ",
                "(",
                "1",
                "0256",
                "1.2.3",
                "+1 555",
                CARD_NUMBER,
            ]
        )
    )
)
def test_seed_identifiers_match_reference_rules(fragments):
    text = "".join(fragments)
    assert sorted(
        (start, kind, end) for start, end, kind in find_seed_identifiers(text.encode())
    ) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "a.", "+1", "a:", "a_", "@a-"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_identifiers((unit * 200_000 + "x@").encode())
    assert time.process_time() - start_time < 5


def test_report_matches_reference_rules(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.find_personal_data(spark, small_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{IDENTIFIER_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in spans) for kind in range(4)
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


@pytest.fixture(scope="module")
def contacts():
    """Return rows that need multiple bootstrapping passes.

    Seed identifiers yield the pattern 'ring us on', whose matches yield 'hotline', which matches one more number.
    'the' should not become a pattern because it also precedes ordinary words.
    """
    lines = [f"ring us on +44 20 7946 0{n:03d}" for n in range(30)]
    lines += [
        f"{prefix} 555 01{n:02d}"
        for n in range(8)
        for prefix in ("Ring us on:", "hotline")
    ]
    lines += [f"the +44 20 7946 1{n:03d}" for n in range(9)] + ["the cat"] * 20
    targets = [
        "🎁 hotline 555 0199",
        "so 555-0199 again",
        "the 555 0777",
        "order 555 0888",
    ]
    rows = [
        (n, f"{generate_text(n, 3)} {line} {generate_text(-n - 1, 3)}")
        for n, line in enumerate(lines, 100)
    ]
    return [*enumerate(targets), *rows, *((n, targets[3]) for n in range(500, 560))]


@pytest.mark.usefixtures("as_if_large")
def test_bootstrapped_patterns_discover_unseen_identifiers(spark, contacts):
    result = extract_personal_data(documents(spark, contacts))
    spans = {
        row.key.doc_id: [tuple(span) for span in row.spans]
        for row in result.documents.collect()
    }
    assert [spans[n] for n in range(4)] == [
        [(10, "phone", 18, True)],
        [(3, "phone", 11, True)],
        [],
        [],
    ]
    patterns = {row.pattern: row.confidence for row in result.patterns.collect()}
    assert set(patterns) == {"on _", "us on _", "ring us on _", "hotline _"}
    assert patterns["hotline _"] < patterns["ring us on _"] < 1


def test_single_pass_uses_only_patterns_learned_from_seeds(spark, contacts):
    result = extract_personal_data(
        documents(spark, contacts), BootstrapConfig(passes=1)
    )
    assert result.documents.filter("key.doc_id = 0").first().spans == []


def test_redaction_changes_only_detected_spans(spark):
    raw_text = (
        f"é jo@10.0.0.1 paid {CARD_NUMBER}, not 4111 1111 1111 1112; +1 (202) 555-0100."
    )
    redacted_text = "é [EMAIL] paid [CARD], not 4111 1111 1111 1112; [PHONE]."
    input_rows = [(1, raw_text, "en", None, len(raw_text))] * 2 + [
        (1, "same id"),
        (None, "10.0.0.1"),
    ]
    expected = [(1, redacted_text, "en", None, len(redacted_text))] * 2 + [
        (1, "same id"),
        (None, "[IP]", None, None, 4),
    ]
    redacted_df = redact_personal_data(
        documents(spark, input_rows + make_edge_case_rows())
    )
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, expected + make_edge_case_rows())
    )


def test_empty_input(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
