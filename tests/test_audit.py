"""Tests for the audit queries, using hand-computed expected results."""

import re

import pytest

from stockferry.audit import queries
from stockferry.audit.profiling import rank_column_overlaps, profile_columns
from stockferry.schemas import INTEGER, TEXT, columns
from stockferry.sources.databases import ParquetDatabase
from stockferry.sources.sheets import CELL_COLUMNS
from tests.support import to_multiset, create_df, get_executed_plan, write_snapshot


def test_profile_columns_handles_empty_table(spark, tmp_path):
    database = ParquetDatabase(spark, "shop", str(tmp_path))
    database.create("notes", create_df(spark, columns(id=INTEGER, note=TEXT), []))
    assert sorted(to_multiset(profile_columns(database))) == [
        ("notes", "id", 0, 0, 0, None, None, None),
        ("notes", "note", 0, 0, 0, 0, 0, None),
    ]


def test_column_overlaps_between_wide_tables_with_same_name(spark, tmp_path):
    source, target = (
        ParquetDatabase(spark, db_name, f"{tmp_path}/{db_name}")
        for db_name in ("old", "new")
    )
    wide_schema = columns(**{f"c{n}": TEXT for n in range(70)})
    source.create(
        "wide",
        create_df(
            spark,
            wide_schema,
            [tuple(f" v{n}" for n in range(70)), ("only here",) * 70],
        ),
    )
    target.create(
        "wide",
        create_df(spark, wide_schema, [tuple(f"v{69 - n}" for n in range(70))] * 2),
    )
    expected = {(f"wide.c{n}", f"wide.c{69 - n}", 1, 2, 1, 1) for n in range(70)}
    assert set(to_multiset(rank_column_overlaps(source, target))) == expected


@pytest.mark.parametrize("large", [False, True])
def test_cost_outlier_threshold_is_factor_of_five_from_lower_median(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    costs_by_item = {
        "A": ["2", "2.01", "10", "11", "49.99", "50", "0", None],
        "too few": ["1", "1", "1", "99"],
    }
    rows = [
        (item, None, cost) for item, costs in costs_by_item.items() for cost in costs
    ]
    data_dir = write_snapshot(
        tmp_path, old_product_entry=[(n, *row) for n, row in enumerate(rows)]
    )
    outliers_df = queries.flag_cost_outliers(spark, data_dir)
    assert sorted(to_multiset(outliers_df)) == [
        (0, "A", 2, 10, "low"),
        (5, "A", 50, 10, "high"),
    ]


def test_resent_sheet_detection_ignores_row_order_but_not_row_count(spark, tmp_path):
    files = {
        "z": [("A", None), ("B", "x")],
        "y": [("B", "x"), ("A", "")],
        "x": [("A", None), ("B", "x"), ("B", "x")],
    }
    records = [
        {"file_name": name, "code": code, "area": area}
        for name, rows in files.items()
        for code, area in rows
    ]
    data_dir = write_snapshot(
        tmp_path,
        stock_sheet=[{"row_no": n, **record} for n, record in enumerate(records)],
    )
    expected = [("x", 3, "x", False), ("y", 2, "z", True), ("z", 2, "z", False)]
    assert sorted(to_multiset(queries.find_resent_sheets(spark, data_dir))) == expected


def test_reconcile_bill_producers_accepts_any_producer_with_matching_name(
    spark, tmp_path
):
    cases = {
        "same name": (1, 11),
        "neither": (None, None),
        "differs": (1, 12),
        "lost": (1, None),
    }
    cases |= {"added": (None, 10), "unresolved": (1, 99)}
    data_dir = write_snapshot(
        tmp_path,
        old_producer=[(1, "Loom ")],
        new_party=[
            (10, "producer", "Loom"),
            (11, "producer", " Loom"),
            (12, "producer", "Kiln"),
        ],
        old_product_entry=[
            (n, "A", legacy_id) for n, (legacy_id, _) in enumerate(cases.values())
        ],
        new_batch_entry=[
            (n, f"{n}__A", None, target_id)
            for n, (_, target_id) in enumerate(cases.values())
        ],
    )
    mismatches = to_multiset(
        queries.reconcile_bill_producers(spark, data_dir), "header_id", "status"
    )
    assert sorted(mismatches) == list(enumerate(cases))[2:]


def sheet(*rows):
    return [dict(zip(CELL_COLUMNS, row), row_no=n) for n, row in enumerate(rows)]


def test_diff_products_applies_load_normalization(spark, tmp_path):
    source_rows = [
        (" A", "Bag", None, " a.png"),
        ("B", "Hat ", "x"),
        ("C",),
        ("C",),
        ("D",),
        (None,),
    ]
    target_rows = [
        ("A", 1, "", "a.png", "Bag"),
        ("B", 1, "x", None, "Hat"),
        ("C",),
        ("d",),
    ]
    data_dir = write_snapshot(
        tmp_path, old_product=source_rows, new_product=target_rows
    )
    assert sorted(to_multiset(queries.diff_products(spark, data_dir))) == [
        ("A", 1, 1, "same", False, False, False),
        ("B", 1, 1, "changed", True, False, False),
        ("C", 2, 1, "ambiguous", None, None, None),
        ("D", 1, 0, "source_only", None, None, None),
        ("d", 0, 1, "target_only", None, None, None),
    ]


def test_orphan_references_respect_lookup_type_and_ignore_nulls(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path,
        old_lookup=[(1, "unit", "kg")],
        old_product=[("A ", None, None, None, 1, 1), (None,)],
        old_product_entry=[(1, " A", 7), (2, "a", 7), (3, None, None)],
        old_shipping=[(1, " ")],
    )
    assert sorted(to_multiset(queries.find_orphan_references(spark, data_dir))) == [
        ("old_product.category", "1", 1),
        ("old_product_entry.producer", "7", 2),
        ("old_product_entry.product", "a", 1),
        ("old_shipping.item_no", "", 1),
    ]


def test_code_collisions_require_distinct_producer_names(spark, tmp_path):
    legacy_rows = [
        (1, "Red Loom"),
        (2, " red-loom"),
        (3, "Kiln"),
        (4, "Kiln "),
        (5, None),
    ]
    target_rows = [
        (1, "producer", "Red Loom ", "red-loom"),
        (2, "client", "Other", "kiln"),
    ]
    collisions_df = queries.find_code_collisions(
        spark, write_snapshot(tmp_path, old_producer=legacy_rows, new_party=target_rows)
    )
    assert sorted(to_multiset(collisions_df)) == [
        ("red-loom", "Red Loom", True, True, 2),
        ("red-loom", "red-loom", True, False, 2),
    ]


def test_target_reference_check_covers_all_detail_foreign_keys(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path,
        new_product=[("A", 2, None, None, None, 2)],
        new_batch_entry=[(1, "1__A")],
        new_inventory=[(5, "A")],
        prior_batch_detail=[(1, 1, "A "), (2, 404, "A"), (3, None, "A")],
        prior_shipping_detail=[(1, 404, 5), (2, 404, None)],
    )
    assert sorted(to_multiset(queries.check_target_references(spark, data_dir))) == [
        ("new_batch_entry.producer_id", 1, 1, 0, True),
        ("new_inventory.product_id", 1, 0, 0, True),
        ("new_product.category_id", 1, 0, 0, True),
        ("new_product.unit_id", 1, 0, 1, False),
        ("prior_batch_detail.batch_entry_id", 3, 1, 1, False),
        ("prior_batch_detail.product_id", 3, 0, 1, False),
        ("prior_shipping_detail.shipping_id", 2, 0, 2, False),
        ("prior_shipping_detail.shipping_product_id", 2, 1, 0, True),
    ]


def test_compare_item_keys_uses_exact_match(spark, tmp_path):
    tables = {
        "old_product": [("007",), ("007",), ("",)],
        "old_shipping": [(1, "7"), (2, None)],
    }
    data_dir = write_snapshot(
        tmp_path, stock_sheet=sheet(("007",)), new_inventory=[(1, "7 ")], **tables
    )
    assert sorted(to_multiset(queries.compare_item_keys(spark, data_dir))) == [
        ("007", True, False, False, True, False, False),
        ("7", False, False, True, False, False, False),
        ("7 ", False, False, False, False, False, True),
    ]


def test_reconcile_bill_totals_reports_only_discrepancies(spark, tmp_path):
    receipts = [
        (n, "A", None, cost, None, 3) for n, cost in enumerate([2, None, 2, 2, 2], 1)
    ]
    headers = [
        (1, "1__A", 6),
        (2, "2__A"),
        (3, "3__A"),
        (4, "4__A", 3),
        (5, "4__A", 3),
        (6, "x", 1),
    ]
    data_dir = write_snapshot(
        tmp_path, old_product_entry=receipts, new_batch_entry=headers
    )
    assert sorted(to_multiset(queries.reconcile_bill_totals(spark, data_dir))) == [
        ("3__A", "differs", 1, 6, None),
        ("4__A", "repeated", 2, 6, 6),
        ("5__A", "missing", 0, 6, None),
        ("x", "orphan", 1, None, 1),
    ]


def test_reports_duplicate_sheet_rows_and_conflicting_values(spark, tmp_path):
    rows = [
        ("A", "", "Bag", "1", "12"),
        ("A", "east", "Bag", "1", "12.00"),
        *[("A", "East", None, "x", "n/a")] * 2,
    ]
    data_dir = write_snapshot(
        tmp_path, stock_sheet=sheet(*rows, ("A ", "west"), ("", "x"), ("", "y"))
    )
    duplicates_df = queries.report_duplicate_sheet_rows(spark, data_dir)
    assert sorted(to_multiset(duplicates_df)) == [
        (n, *row, 4) for n, row in enumerate(rows)
    ]
    assert list(to_multiset(queries.report_sheet_conflicts(spark, data_dir))) == [
        ("A", "area", 2, 1, 2)
    ]


def test_verify_migrated_quantities_breaks_down_source_target_difference(
    spark, tmp_path
):
    details = [
        (3, 1, "A", 12),
        (4, 2, "A", 10),
        (5, 1, "B", 7),
        (6, None, "A", 100),
        (7, None, None, 2),
    ]
    data_dir = write_snapshot(
        tmp_path,
        old_product_entry=[
            (1, "A", None, 1, 1, 10),
            (2, "A", None, 1, 1, 5),
            (3, None, None, 1, 1, 1),
        ],
        new_batch_entry=[(1, "1__A"), (2, "1__A")],
        prior_batch_detail=[
            (n, header_id, item, None, quantity)
            for n, header_id, item, quantity in details
        ],
    )
    assert set(to_multiset(queries.verify_migrated_quantities(spark, data_dir))) == {
        ("receipts", "A", 15, 5, 2, 10, 100, 122),
        ("receipts", "B", 0, 0, 0, 0, 7, 7),
        ("receipts", None, 1, 1, 0, 0, 2, 2),
    }


def test_profile_partition_count_scales_with_cell_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stockferry.audit.profiling.TASK_CELLS", 10, raising=False)
    database = ParquetDatabase(spark, "shop", str(tmp_path))
    notes = [None, "", " é", "é", "É"] * 20
    database.create(
        "notes",
        create_df(spark, columns(id=INTEGER, note=TEXT), enumerate(notes)).repartition(
            3
        ),
    )
    profile_df = profile_columns(database)
    assert re.search(
        r"hashpartitioning\(column_no#\w+, value#\w+, 20\)",
        get_executed_plan(profile_df),
    )
    assert sorted(to_multiset(profile_df)) == [
        ("notes", "id", 100, 0, 100, None, None, None),
        ("notes", "note", 100, 20, 4, 20, 20, 2),
    ]
