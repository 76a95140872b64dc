"""Tests for the target state after maintenance jobs, focusing on idempotency and recovery from interruption."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime

import pytest

from stockferry import schemas
from stockferry.maintenance.details import deduplicate_details
from stockferry.maintenance.history import record_producer_changes
from stockferry.maintenance.inventory import (
    apply_stock_count,
    book_receipts,
    merge_duplicate_rows,
)
from stockferry.maintenance.products import merge_products
from stockferry.maintenance.repair import repair_text
from stockferry.maintenance.rollback import roll_back
from stockferry.maintenance.shipments import synchronise
from stockferry.migration.queries import rehearsal
from stockferry.schemas import (
    INVENTORY,
    LEGACY_PRODUCER,
    PRODUCERS,
    PRODUCTS,
    TARGET_SCHEMAS,
)
from stockferry.sources.folders import VersionedFolder, resolve_read_paths
from stockferry.sources.snapshot import RUN_TIME, Snapshot
from tests.support import PRIOR_RUN_TIME, to_multiset, create_df, write_snapshot

LATER_RUN_TIME = datetime(2024, 2, 1)


@pytest.fixture
def snapshot(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@contextmanager
def stopped_at(name):
    """Inject a failure just before the write matching `name` (a label or `<table>/<mode>`) and assert it is raised."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder, mode, write_to, label=None):
        if name == label or f"{folder.path}/{mode}".endswith(f"/{name}"):
            raise InterruptedError
        return original_publish(folder, mode, write_to, label)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", publish_or_fail)
        yield


def test_merge_products_is_idempotent(snapshot, tmp_path):
    target = snapshot.working_target()
    first_df = merge_products(snapshot.source, target, RUN_TIME, str(tmp_path))
    second_df = merge_products(snapshot.source, target, LATER_RUN_TIME, str(tmp_path))
    assert set(to_multiset(first_df, "action")) == {
        ("kept",),
        ("updated",),
        ("inserted",),
    }
    assert set(to_multiset(second_df, "action")) == {("kept",)}
    assert to_multiset(target.read(PRODUCTS)) == to_multiset(first_df.drop("action"))


def test_apply_stock_count_is_idempotent(snapshot):
    target = snapshot.working_target()
    first_df = apply_stock_count(snapshot["stock_sheet"], target, RUN_TIME)
    assert set(
        to_multiset(
            apply_stock_count(snapshot["stock_sheet"], target, LATER_RUN_TIME), "action"
        )
    ) == {("kept",)}
    assert to_multiset(target.read(INVENTORY)) == to_multiset(first_df.drop("action"))
    assert set(to_multiset(first_df, "id").values()) == {1}


@pytest.mark.parametrize("failing_write", [None, "open", "booking-1", "settled"])
def test_receipts_are_booked_exactly_once_despite_interruption(
    spark, tmp_path, failing_write
):
    receipts = [
        (1, "A", None, 1, 1, 2),
        (2, "A", None, 1, 1, 3),
        (3, "B", None, 1, 1, 4),
        (4, "A", None, 1, 1, 50),
    ]
    tables = {
        "new_inventory": [(8, "A", 100), (7, "A", None)],
        "new_batch_entry": [(1, "4__A")],
    }
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, old_product_entry=receipts, **tables)
    )
    if failing_write:
        with stopped_at(failing_write):
            book_receipts(snapshot.source.receipts, snapshot.working_target(), RUN_TIME)
    book_receipts(snapshot.source.receipts, snapshot.working_target(), RUN_TIME)
    assert (
        book_receipts(
            snapshot.source.receipts, snapshot.working_target(), LATER_RUN_TIME
        ).count()
        == 0
    )
    stock = to_multiset(
        snapshot.working_target().read(INVENTORY),
        "id",
        "product_id",
        "quantity",
        "version",
    )
    assert stock == Counter([(7, "A", 5, 1), (8, "A", 100, 0), (9, "B", 4, 0)])


def test_merge_duplicate_rows_preserves_stock_and_maps_removed_ids(
    spark, snapshot, tmp_path
):
    target = snapshot.working_target()
    before = target.read(INVENTORY).collect()
    first_df = merge_duplicate_rows(target, RUN_TIME, str(tmp_path))
    merge_duplicate_rows(target, LATER_RUN_TIME, str(tmp_path))
    after = {row.product_id: row for row in target.read(INVENTORY).collect()}
    id_pairs = Counter((row.id, after[row.product_id.strip()].id) for row in before)
    assert to_multiset(target.read(INVENTORY)) == to_multiset(
        first_df, *TARGET_SCHEMAS[INVENTORY].names
    )
    assert sum(row.quantity for row in after.values()) == sum(
        row.quantity or 0 for row in before
    )
    assert to_multiset(
        spark.read.parquet(*resolve_read_paths(spark, str(tmp_path)))
    ) == Counter(pair for pair in id_pairs if pair[0] != pair[1])


def test_inventory_merge_remaps_shipment_foreign_keys(spark, tmp_path):
    tables = {
        "new_inventory": [(1, "A "), (2, "A")],
        "old_shipping": [(1, "A", "accepted")],
    }
    snapshot = Snapshot(spark, write_snapshot(tmp_path, **tables))
    target = snapshot.working_target()
    assert (
        rehearsal(snapshot, target).shipments()[1].rows.first().shipping_product_id == 2
    )
    merge_duplicate_rows(target, LATER_RUN_TIME, f"{tmp_path}/ids")
    assert list(
        to_multiset(
            target.read(schemas.SHIPMENT_DETAILS), "shipping_product_id", "version"
        )
    ) == [(1, 1)]


def test_history_adds_revision_only_when_attributes_change(spark, tmp_path):
    stored_df = create_df(
        spark, TARGET_SCHEMAS[PRODUCERS], [(5, "Loom ", "loom", "Old Lane")]
    )
    for address, run_time in (
        ("New Lane ", RUN_TIME),
        ("New Lane", LATER_RUN_TIME),
        (None, LATER_RUN_TIME),
    ):
        source_df = create_df(
            spark,
            LEGACY_PRODUCER,
            [(1, "Loom", "Outdated"), (2, " Loom", address), (3, "Unknown")],
        )
        history_df = record_producer_changes(
            source_df, stored_df, str(tmp_path), run_time
        )
    assert sorted(
        to_multiset(
            history_df, "revision", "address", "valid_from", "valid_to"
        ).elements()
    ) == [
        (1, "Old Lane", PRIOR_RUN_TIME, RUN_TIME),
        (2, "New Lane", RUN_TIME, LATER_RUN_TIME),
        (3, None, LATER_RUN_TIME, None),
    ]


def test_rolling_back_movements_restores_the_target(snapshot):
    target = snapshot.working_target()
    before = {table: to_multiset(target.read(table)) for table in TARGET_SCHEMAS}
    appended_count = sum(
        load.appended for load in rehearsal(snapshot, target).movements()
    )
    assert (
        sum(row.deleted for row in roll_back(target, RUN_TIME.date()).collect())
        == appended_count
        > 0
    )
    assert {
        table: to_multiset(target.read(table)) for table in TARGET_SCHEMAS
    } == before
    assert sum(row.deleted for row in roll_back(target, RUN_TIME.date()).collect()) == 0


def test_rollback_keeps_rows_referenced_by_later_run(spark, tmp_path):
    tables = {
        "new_batch_entry": [(1, "1__A", 1, 5), (2, "2__B", 1, 6)],
        "old_product_entry": [(1, "A")],
    }
    parties = [(5, "producer", "Loom"), (6, "producer", "Kiln"), (5, "client", "Acme")]
    snapshot = Snapshot(spark, write_snapshot(tmp_path, new_party=parties, **tables))
    target = snapshot.working_target()
    rehearsal(snapshot, target).receipt_details()
    roll_back(target, date(2023, 3, 6))
    remaining_ids = [
        list(to_multiset(target.read(table), "id"))
        for table in (schemas.RECEIPT_HEADERS, PRODUCERS, schemas.CLIENTS)
    ]
    assert remaining_ids == [[(1,)], [(5,)], []]


def test_repair_text_is_idempotent(spark, tmp_path):
    # Synthetic examples of corrupted text.
    products = [("A", 1, "5'''' and kid''s", None, "nan"), ("B", 1, None, None, "nan ")]
    target = Snapshot(
        spark, write_snapshot(tmp_path, new_product=products)
    ).working_target()
    assert repair_text(target).count() == 2
    assert repair_text(target).count() == 0
    assert set(to_multiset(target.read(PRODUCTS), "description", "name")) == {
        ("5'' and kid's", None),
        (None, "nan "),
    }


def test_rerunning_migration_after_merge_preserves_stock(spark, tmp_path):
    tables = {
        "old_product_entry": [(1, "A ", None, 1, 1, 5)],
        "old_shipping": [(1, "A ", "accepted")],
    }
    snapshot = Snapshot(spark, write_snapshot(tmp_path, **tables))
    target = snapshot.working_target()
    rehearsal(snapshot, target).receipts()
    merge_duplicate_rows(target, LATER_RUN_TIME, f"{tmp_path}/ids")
    assert [load.appended for load in rehearsal(snapshot, target).movements()] == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert list(
        to_multiset(target.read(INVENTORY), "id", "product_id", "quantity")
    ) == [(1, "A", 5)]
    assert target.read(schemas.SHIPMENT_DETAILS).first().shipping_product_id == 1


def test_reapplying_stock_count_after_merge_preserves_stock(spark, tmp_path):
    sheet_rows = [
        {"row_no": 1, "code": "A", "qty": "2"},
        {"row_no": 2, "code": " A", "qty": "3"},
    ]
    snapshot = Snapshot(spark, write_snapshot(tmp_path, stock_sheet=sheet_rows))
    target = snapshot.working_target()
    apply_stock_count(snapshot["stock_sheet"], target, RUN_TIME)
    merge_duplicate_rows(target, LATER_RUN_TIME, f"{tmp_path}/ids")
    assert list(
        to_multiset(
            apply_stock_count(snapshot["stock_sheet"], target, LATER_RUN_TIME),
            "product_id",
            "quantity",
        )
    ) == [("A", 5)]


@pytest.mark.parametrize(
    "failing_write", [None, "release", "release-3", "booked_receipts/replace"]
)
def test_rebooking_after_rollback_restores_stock(spark, tmp_path, failing_write):
    receipts = [(1, "A", None, 1, 1, 5), (2, "B", None, 1, 1, 2)]
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path, old_product_entry=receipts, new_inventory=[(1, "B", 10)]
        ),
    )
    book_receipts(snapshot.source.receipts, snapshot.working_target(), RUN_TIME)
    if failing_write:
        with stopped_at(failing_write):
            roll_back(snapshot.working_target(), RUN_TIME.date())
    else:
        roll_back(snapshot.working_target(), RUN_TIME.date())
        assert list(
            to_multiset(
                snapshot.working_target().read(INVENTORY), "product_id", "quantity"
            )
        ) == [("B", 12)]
    book_receipts(snapshot.source.receipts, snapshot.working_target(), LATER_RUN_TIME)
    assert to_multiset(
        snapshot.working_target().read(INVENTORY), "product_id", "quantity"
    ) == Counter([("A", 5), ("B", 12)])


def test_deduplicate_details_removes_duplicates_but_keeps_edited_and_orphaned_rows(
    spark, tmp_path
):
    receipt_details = [
        (1, 7, "A"),
        (2, 7, "A"),
        (3, 7, "A "),
        (4, None, "A"),
        (5, None, "A"),
    ]
    receipt_details.append(
        {"id": 6, "batch_entry_id": 7, "product_id": "A", "version": 1}
    )
    shipment_details = [
        (n, 7, inventory_id, 2)
        for n, inventory_id in enumerate([11, 10, 12, 404, 404, 405, None], 1)
    ]
    tables = {
        "prior_batch_detail": receipt_details,
        "prior_shipping_detail": shipment_details,
    }
    data_dir = write_snapshot(
        tmp_path, new_inventory=[(10, "A"), (11, "A"), (12, "a")], **tables
    )
    target = Snapshot(spark, data_dir, with_prior=True).working_target()
    assert sorted(
        to_multiset(deduplicate_details(target), "id", "kept_id").elements()
    ) == [(2, 1), (2, 1), (5, 4)]
    assert deduplicate_details(target).count() == 0
    assert [
        target.read(table).count()
        for table in (schemas.RECEIPT_DETAILS, schemas.SHIPMENT_DETAILS)
    ] == [5, 5]


@pytest.mark.parametrize(
    "failing_write",
    ["shipping_details/append", "shipping_details/replace", "shipping/replace"],
)
def test_shipment_sync_recovers_from_interruption(spark, tmp_path, failing_write):
    batch_codes = {1: "1__A", 2: "1__A", 3: "2__A", 4: "by hand", 30: "9__A"}
    tables = {
        "old_shipping": [
            (1, "A", "accepted"),
            (2, "A", "lost"),
            (3, "A", "pending"),
            (4, "A", "lost"),
        ],
        "prior_shipping": [
            {"id": n, "batch_code": code, "shipping_status_id": 2}
            for n, code in batch_codes.items()
        ],
        "prior_shipping_detail": [(1, 2), (2, 40), (8, 30)],
    }
    snapshot = Snapshot(
        spark,
        write_snapshot(tmp_path, new_inventory=[(5, "A")], **tables),
        with_prior=True,
    )

    def run_sync():
        return synchronise(
            snapshot.source.shipments,
            snapshot.working_target(),
            RUN_TIME,
            f"{tmp_path}/rejects",
        )

    with stopped_at(failing_write):
        run_sync()
    run_sync()
    assert set(to_multiset(run_sync(), "action")) == {("kept",)}
    headers_df, details_df = map(
        snapshot.working_target().read,
        (schemas.SHIPMENT_HEADERS, schemas.SHIPMENT_DETAILS),
    )
    header_rows = sorted(
        to_multiset(headers_df, "id", "shipping_status_id", "version").elements()
    )
    assert header_rows == [(1, 1, 1), (2, 1, 1), (3, 2, 0), (4, 2, 0), (41, 2, 0)]
    assert sorted(to_multiset(details_df, "id", "shipping_id").elements()) == [
        (1, 2),
        (2, 40),
        (9, 3),
        (10, 41),
    ]
