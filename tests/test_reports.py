"""Test report queries against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockferry.reports import queries
from tests.support import to_multiset, write_snapshot


def test_fifo_splits_receipts_until_stock_is_exhausted(spark, tmp_path):
    receipts = [
        (1, "A", None, 10, None, 2),
        (2, " A", None, 20, None, 3),
        (3, "A", None, "0.01", None, "0.5"),
    ]
    invalid_receipts = [(4, "A", None, None, None, 9), (5, "A", None, 7, None, -1)]
    shipments = [
        (1, "A", "accepted", None, None, 1),
        (2, "A", "accepted", date(2022, 1, 2), None, 1),
        (3, "A ", "accepted", date(2022, 1, 1), None, 2),
        (4, "A", "accepted", date(2022, 1, 2), None, 4),
        (5, "A", "pending", date(2021, 1, 1), None, 4),
        (6, "B", "accepted", date(2022, 1, 1), None, 1),
    ]
    data_dir = write_snapshot(
        tmp_path, old_product_entry=receipts + invalid_receipts, old_shipping=shipments
    )
    assert sorted(
        to_multiset(
            queries.fifo_shipment_costs(spark, data_dir),
            "id",
            "covered",
            "cost",
            "receipts_used",
        )
    ) == [
        (1, 0, 0, 0),
        (2, 1, 20, 1),
        (3, 2, 20, 1),
        (4, Decimal("2.5"), Decimal("40.005"), 2),
        (6, 0, 0, 0),
    ]


def test_abc_class_uses_cumulative_spend_of_preceding_items(spark, tmp_path):
    spend_by_item = {"big": 80, "mid": 15, "b": "2.50", "B": "2.50", "refunded": 0}
    receipts = [
        (n, item, None, spend, None, 1)
        for n, (item, spend) in enumerate(spend_by_item.items())
    ]
    ranking_df = queries.rank_items_by_spend(
        spark, write_snapshot(tmp_path, old_product_entry=receipts)
    )
    expected = [(1, "big", "A"), (2, "mid", "B"), (3, "B", "C"), (4, "b", "C")]
    assert sorted(to_multiset(ranking_df, "place", "item_no", "abc_class")) == expected


def test_ledger_rolling_window_spans_thirty_calendar_days(spark, tmp_path):
    shipments = [
        (day, "A", "accepted", date(2022, 1, day), None, day) for day in (1, 30, 31)
    ]
    data_dir = write_snapshot(
        tmp_path, old_shipping=shipments, old_product_entry=[(1, "A", None, 1, 1, 40)]
    )
    ledger = to_multiset(
        queries.daily_stock_ledger(spark, data_dir),
        "shipped",
        "shipped_30_days",
        "balance",
    )
    assert sorted(ledger) == [(1, 1, 39), (30, 31, 9), (31, 61, -22)]


def test_shipment_pricing_uses_latest_sheet_as_of_end_of_day(spark, tmp_path):
    file_times = [datetime(2022, 1, 1, 23, 59)] * 2 + [
        datetime(2022, 1, 1, 8),
        datetime(2022, 1, 2),
    ]
    lines = [
        {"row_no": n, "file_time": time, "code": "A ", "rate": str(10 + n)}
        for n, time in enumerate(file_times)
    ]
    day = date(2022, 1, 1)
    shipments = [
        (1, "A", None, day),
        (2, "A", None, day, 0),
        (3, "A", None, date(2021, 12, 31)),
        (4, "A"),
    ]
    data_dir = write_snapshot(tmp_path, stock_sheet=lines, old_shipping=shipments)
    assert sorted(to_multiset(queries.price_shipments_from_sheet(spark, data_dir))) == [
        (1, 1, 11, 11, "sheet"),
        (2, 1, 11, 0, "own"),
        (3, None, None, 0, "none"),
        (4, None, None, 0, "none"),
    ]


@pytest.mark.parametrize("inventory", [[], [(1, "A", 0), (2, "A", None)]])
def test_empty_inventory_returns_grand_total_row(spark, tmp_path, inventory):
    valuation_df = queries.value_inventory(
        spark, write_snapshot(tmp_path, new_inventory=inventory)
    )
    assert list(to_multiset(valuation_df)) == [("total", None, None, 0, 0, 0, 0.0)]


def test_stock_balance_deducts_only_accepted_and_pending_shipments(spark, tmp_path):
    receipts = [
        (1, "A ", None, 1, 1, 10),
        (2, "A", None, 1, 1, -1),
        (3, "A"),
        (4, None, None, 1, 1, 9),
    ]
    cases = [
        ("A", "accepted", 4),
        (" A", "pending", 7),
        ("A", "Accepted", 50),
        ("a", "rejected", 1),
    ]
    shipments = [
        (n, item, status, None, None, qty)
        for n, (item, status, qty) in enumerate(cases)
    ]
    data_dir = write_snapshot(
        tmp_path, old_product_entry=receipts, old_shipping=shipments
    )
    assert sorted(to_multiset(queries.stock_balance(spark, data_dir))) == [
        ("A", 9, 4, 7, 5, -2),
        ("a", 0, 0, 0, 0, 0),
    ]


def test_attaches_product_totals_to_each_receipt(spark, tmp_path):
    receipts = [
        (3, "A", 2, "S3"),
        (1, "A", None, None),
        (2, "A", -5, ""),
        (4, "A ", None, None),
        (5, None, 1, "S5"),
    ]
    rows = [
        (n, item, None, None, None, qty, location)
        for n, item, qty, location in receipts
    ]
    assert sorted(
        to_multiset(
            queries.attach_product_totals(
                spark, write_snapshot(tmp_path, old_product_entry=rows)
            )
        )
    ) == [
        (1, "A", None, None, 3, -3, ""),
        (2, "A", -5, "", 3, -3, ""),
        (3, "A", 2, "S3", 3, -3, ""),
        (4, "A ", None, None, 1, 0, None),
    ]


def test_reconciles_latest_valid_stock_count_with_inventory(spark, tmp_path):
    counts = [
        (2, "A", "2"),
        (2, " A", "2"),
        (1, "A", "99"),
        (3, "A", "12 pcs"),
        (1, "B", "1"),
        (1, "C", "1"),
    ]
    lines = [
        {
            "row_no": n,
            "file_name": f"{day}.csv",
            "file_time": datetime(2022, 1, day),
            "code": code,
            "qty": qty,
        }
        for n, (day, code, qty) in enumerate(counts)
    ]
    inventory = [(1, "A", 3), (2, "A ", 3), (3, "B", None), (4, "D", 1)]
    data_dir = write_snapshot(tmp_path, stock_sheet=lines, new_inventory=inventory)
    assert sorted(to_multiset(queries.reconcile_stock_count(spark, data_dir))) == [
        ("A", "2.csv", 4, 6, -2, "short"),
        ("B", "1.csv", 1, 0, 1, "surplus"),
        ("C", "1.csv", 1, None, None, "not_booked"),
        ("D", None, None, 1, None, "not_counted"),
    ]


def test_ranks_top_five_producers_and_breaks_ties_by_lowest_id(spark, tmp_path):
    purchases = [("A", n, 1) for n in range(1, 8)] + [(" A", 7, 3), ("B", 7, -1)]
    purchases += [("A", 404, 99), ("C", 1, 99), ("A", 2, None)]
    data_dir = write_snapshot(
        tmp_path,
        old_product=[
            (item, None, None, None, None, category)
            for item, category in [("A", 4), ("A ", 3), ("B", 3)]
        ],
        old_producer=[(n, "Loom") for n in range(1, 8)],
        old_product_entry=[
            (n, item, producer, 10, None, qty)
            for n, (item, producer, qty) in enumerate(purchases)
        ],
    )
    ranking = sorted(to_multiset(queries.top_producers_by_category(spark, data_dir)))
    assert ranking == [
        (3, 1, 7, "Loom", 3, 2, 30),
        *((3, n + 1, n, "Loom", 1, 1, 10) for n in range(1, 5)),
    ]


def test_year_over_year_comparison_uses_same_month_of_previous_year(spark, tmp_path):
    cases = [
        ("A", "accepted", 2020),
        ("A ", "accepted", 2020),
        ("A", None, 2021),
        ("A", "pending", 2023),
    ]
    shipments = [
        (n, item, status, date(year, 2, 9), 2, 3)
        for n, (item, status, year) in enumerate(cases)
    ]
    shipments += [
        (8, "B", "rejected", date(2021, 2, 1), 2, 3),
        (9, "A", "accepted", None, 2, 3),
    ]
    data_dir = write_snapshot(
        tmp_path, old_product=[("A", None, None, None, None, 3)], old_shipping=shipments
    )
    assert set(to_multiset(queries.monthly_shipments_by_category(spark, data_dir))) == {
        (3, date(2020, 2, 1), 2, 0, 0, 0, 12, None),
        (3, date(2021, 2, 1), 0, 0, 0, 1, 0, 12),
        (3, date(2023, 2, 1), 0, 1, 0, 0, 0, None),
        (None, date(2021, 2, 1), 0, 0, 1, 0, 0, None),
    }
