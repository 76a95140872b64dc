import sys
import unicodedata
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from stockferry.functions import text
from stockferry.functions.aggregates import first_non_null, multiset_digest, total
from stockferry.functions.clock import run_timestamp
from stockferry.functions.codes import (
    document_code,
    document_source_id,
    source_id_between,
    status_id,
)
from stockferry.functions.literals import parse_sql_literal, to_sql_literal
from stockferry.functions.numbers import line_total, parse_plain_number
from stockferry.schemas import DATE, BOOLEAN, INTEGER, MONEY, QUANTITY, TEXT, columns
from tests import support
from tests.support import to_multiset, create_df

SPECIAL_CHAR_STRATEGY = strategies.sampled_from(
    [*text.WHITESPACE, *"'\"\\nr/,;)~!\x7f\0"]
)
TEXTS_STRATEGY = strategies.lists(
    strategies.text(SPECIAL_CHAR_STRATEGY | strategies.characters(codec="utf-8")),
    min_size=40,
    max_size=60,
)


def evaluate_expression(spark, expression, values, data_type=TEXT):
    return [
        row[0]
        for row in create_df(spark, columns(v=data_type), [(v,) for v in values])
        .select(expression)
        .collect()
    ]


def test_whitespace_definition_is_consistent_across_functions(spark):
    chars = [chr(code_point) for code_point in range(0xD800)] + [chr(0xFEFF)]
    df = create_df(spark, columns(v=TEXT), [(char,) for char in chars])
    assert set(text.WHITESPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    for is_blank in (
        text.strip("v") == "",
        text.lower_without_whitespace("v") == "",
        F.size(text.words("v")) == 0,
    ):
        assert {row.v for row in df.filter(is_blank).collect()} == set(text.WHITESPACE)


@settings(max_examples=10, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_strip_matches_python_strip(spark, values):
    assert evaluate_expression(spark, text.strip("v"), [None, *values]) == [
        None,
        *(value.strip() for value in values),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_sql_literals_are_single_line_and_round_trip(spark, values):
    values = [None, "", "NULL", *values]
    literal_col = to_sql_literal("v", TEXT)
    assert not any(
        set(literal) & {"\n", "\r"}
        for literal in evaluate_expression(spark, literal_col, values)
    )
    assert (
        evaluate_expression(spark, parse_sql_literal(literal_col, TEXT), values)
        == values
    )


@pytest.mark.parametrize(
    ("value", "data_type", "literal"),
    [
        ("kid's 5\" bag", TEXT, "'kid''s 5\" bag'"),
        (Decimal("-0.50"), MONEY, "-0.50"),
        (False, BOOLEAN, "false"),
        (date(2021, 2, 3), DATE, "'2021-02-03'"),
    ],
)
def test_to_sql_literal_formats_each_type(spark, value, data_type, literal):
    assert evaluate_expression(
        spark, to_sql_literal("v", data_type), [value], data_type
    ) == [literal]


def test_slugify_preserves_repeated_separators_and_punctuation(spark):
    names = [" Felt Bags\t", "Wool  & Silk", "DÉCOR\tÉté", "", None]
    assert evaluate_expression(spark, text.slugify("v"), names) == [
        "felt-bags",
        "wool--&-silk",
        "décor\tété",
        "",
        None,
    ]


def test_lower_case_follows_unicode_rules_and_keeps_binary_collation(spark):
    values = ["IÉ", "İ", "ΟΔΟΣ Α", unicodedata.normalize("NFD", "IÉ")]
    assert evaluate_expression(spark, text.lower_case("v"), values) == [
        value.lower() for value in values
    ]
    assert evaluate_expression(
        spark, text.lower_case("v") == values[0].lower(), values
    ) == [True, False, False, False]


def test_normalize_name_ignores_unicode_form_case_and_whitespace(spark):
    names = [
        "Caf\xe9 Loom",
        unicodedata.normalize("NFD", " CAF\xc9\xa0LOOM"),
        "Cafe Loom",
        None,
    ]
    assert evaluate_expression(spark, text.normalize_name("v"), names) == [
        "caf\xe9loom",
        "caf\xe9loom",
        "cafeloom",
        None,
    ]


def test_parse_plain_number_returns_null_for_invalid_input(spark):
    valid_cases = {
        " -12.5\n": Decimal("-12.5"),
        "007": 7,
        "9" * 12 + ".99": Decimal("999999999999.99"),
    }
    invalid_inputs = [
        "12 pcs",
        "1,200",
        "NaN",
        "1e3",
        "+4",
        ".5",
        "5.",
        "1.234",
        "9" * 13,
        "1\n2",
        "٣",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, parse_plain_number("v", MONEY), [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_line_total_is_exact(spark):
    df = create_df(
        spark,
        columns(price=MONEY, quantity=QUANTITY),
        [("0.10", 3), (None, 3), ("9" * 16, "0.001")],
    )
    assert [row[0] for row in df.select(line_total("price", "quantity")).collect()] == [
        Decimal("0.3"),
        None,
        Decimal("9999999999999.999"),
    ]


def test_status_ids(spark):
    valid_cases = {
        "accepted": 1,
        "pending": 2,
        "rejected": 3,
        "007": 7,
        "9" * 18: 10**18 - 1,
    }
    invalid_inputs = ["Accepted", "pending ", "lost", "", "4\n", "-1", "9" * 19, None]
    assert evaluate_expression(
        spark, status_id("v"), [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_document_codes(spark):
    assert evaluate_expression(
        spark, document_code(F.lit(-12), "v"), ["A__1 ", "", None]
    ) == ["-12__A__1 ", "-12__", None]
    assert evaluate_expression(
        spark, document_source_id("v"), ["-12__A__1", "BILL/7"]
    ) == [-12, None]


@pytest.mark.parametrize(("first", "last"), [(11, 19), (9, 10), (-11, -10), (0, 0)])
def test_source_id_between_matches_codes_in_id_range(spark, first, last):
    source_ids = range(-20, 200)
    codes = [f"{source_id}__~A" for source_id in source_ids]
    assert evaluate_expression(spark, source_id_between("v", first, last), codes) == [
        first <= source_id <= last for source_id in source_ids
    ]


def test_run_timestamp_ignores_time_zones(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 999, timezone(timedelta(hours=5)))
    with support.settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expression(spark, run_timestamp(dst_gap_time), [""]) == [
            datetime(2024, 3, 10, 2, 30, 5)
        ]


def test_first_non_null_skips_nulls_and_total_defaults_to_zero(spark):
    rows = [
        (3, "A", "west", 3),
        (1, "A", None, 2),
        (2, "A", "", None),
        (4, "B", None, None),
    ]
    df = create_df(
        spark, columns(line=INTEGER, code=TEXT, area=TEXT, qty=INTEGER), rows
    ).repartition(3)
    aggregated_df = df.groupBy("code").agg(first_non_null("area", "line"), total("qty"))
    assert set(to_multiset(aggregated_df)) == {("A", "", 5), ("B", None, 0)}


def test_multiset_digest_depends_on_duplicates_and_column_boundaries_but_not_order(
    spark,
):
    groups = {"ab": "xy", "ba": "yx", "aab": "xxy", "abb": "xyy", "aaab": "xxxy"}
    rows = [
        (name, value, "") for name, values in groups.items() for value in values
    ] + [("moved", "", c) for c in "xy"]
    df = create_df(spark, columns(name=TEXT, left=TEXT, right=TEXT), rows)
    digests = dict(df.groupBy("name").agg(multiset_digest("left", "right")).collect())
    assert digests["ab"] == digests["ba"]
    assert len(set(digests.values())) == 5
