"""Tests for matching receipts to existing headers and details, and for row numbering."""

import pytest
from pyspark.sql import functions as F

from stockferry.operators.numbering import (
    slice_at_boundaries,
    compute_id_boundaries,
    number_where,
)
from stockferry.plans.receipts import plan_receipt_details
from stockferry.schemas import INTEGER, LEGACY_SCHEMAS, TEXT, columns
from tests.support import to_multiset, create_df, get_executed_plan


@pytest.mark.usefixtures("as_if_large")
def test_finds_receipts_without_details_in_single_shuffle(spark):
    receipts_df = create_df(
        spark,
        LEGACY_SCHEMAS["product_entry"],
        [(-1, "A"), (2, "B"), (3, "C"), (4, None), (5, "E"), (6, "F__1")],
    )
    bill_codes = [
        "-1__A",
        "2__B",
        "2__B",
        "03__C",
        "3__c",
        "4",
        "by hand",
        "5__E",
        "5__E",
        "6__F__1",
    ]
    headers_df = create_df(
        spark, columns(id=INTEGER, bill_code=TEXT), enumerate(bill_codes, 10)
    )
    details_df = create_df(
        spark, columns(batch_entry_id=INTEGER), [(12,), (17,), (17,), (4,), (None,)]
    )
    pending_df = plan_receipt_details(receipts_df, details_df, headers_df).pending
    assert to_multiset(pending_df, "id", "batch_entry_id") == dict.fromkeys(
        [(-1, 10), (2, 11), (3, None), (4, None), (6, 19)], 1
    )
    plan_above_receipts_scan = get_executed_plan(pending_df).partition("Scan")[0]
    assert plan_above_receipts_scan.count("Exchange") == 1


@pytest.mark.parametrize("cuts", [[], [10.0, 11.0, 40.0, 500.0]])
def test_number_where_numbers_presliced_rows_in_order(spark, cuts):
    sliced_df = slice_at_boundaries(spark.range(-5, 60).repartition(3), "id", cuts)
    numbered_df, counts = number_where(
        sliced_df, ["id"], {"even": F.col("id") % 2 == 0, "any": F.lit(True)}
    )
    assert sorted(to_multiset(numbered_df)) == [
        (n, None if n % 2 else n // 2 + 3, n + 6) for n in range(-5, 60)
    ]
    assert counts == {"even": 32, "any": 65}


def test_slice_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr("stockferry.operators.numbering.MAX_SLICE_ROWS", 100)
    assert len(compute_id_boundaries(spark.range(30_000))) == 299
