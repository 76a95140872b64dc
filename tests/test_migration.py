import gzip
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from stockferry import cli, schemas
from stockferry.errors import DefaultMemberError, DuplicateKeyError, MigrationError
from stockferry.migration.controls import compute_receipt_controls
from stockferry.migration.dry_run import predict_rejects
from stockferry.migration.loader import Loader, build_load_report
from stockferry.migration.queries import (
    catch_up_shipments,
    rehearsal,
    sample_rehearsal_database,
)
from stockferry.migration.runs import migrate
from stockferry.migration.sampling import write_sample
from stockferry.plans.parties import plan_clients
from stockferry.sources.csv_files import restore_table
from stockferry.sources.folders import resolve_read_paths
from stockferry.sources.scripts import read_script
from stockferry.sources.snapshot import RUN_TIME, Snapshot
from stockferry.sources.targets import FileTarget
from tests.support import DEFAULT_MEMBERS, to_multiset, write_snapshot


@pytest.fixture(scope="module")
def migrated(spark, awkward_dir):
    """Migrate the edge-case snapshot and return the snapshot, target, loads and rejects predicted by a dry run."""
    snapshot = Snapshot(spark, awkward_dir)
    target = snapshot.working_target()
    predicted_rejects = to_multiset(
        predict_rejects(snapshot.source, target), "step", "reason"
    )
    assert not Path(target.path).exists()
    loads = migrate(
        snapshot.source,
        target,
        snapshot["stock_sheet"],
        RUN_TIME,
        snapshot.work_dir,
        movements=True,
    )
    return snapshot, target, loads, predicted_rejects


def get_quarantine_reasons(snapshot, loads):
    reasons = Counter()
    for load in loads:
        paths = resolve_read_paths(
            snapshot.spark, f"{snapshot.work_dir}/quarantine/{load.step}"
        )
        reasons.update(
            (load.step, row.reason)
            for row in snapshot.spark.read.parquet(*paths).collect()
        )
    return reasons


def test_dry_run_predicts_quarantined_rows(migrated):
    snapshot, _, loads, predicted_rejects = migrated
    assert get_quarantine_reasons(snapshot, loads) == predicted_rejects
    assert (
        sum(row.rejected for row in build_load_report(loads).collect())
        == predicted_rejects.total()
    )


def test_each_load_writes_one_statement_per_appended_row(spark, migrated):
    snapshot, _, loads, _ = migrated
    line_counts = [
        read_script(spark, f"{snapshot.work_dir}/scripts/{load.step}").count()
        for load in loads
    ]
    assert line_counts == [load.appended for load in loads] and len(line_counts) == 12


def test_load_report_does_not_count_dropped_row_as_present(spark, tmp_path):
    tables = {
        "old_client": [("Held",), ("New",), ("Lost",), (None,)],
        "new_party": [(1, "client", "Held")],
    }
    snapshot = Snapshot(spark, write_snapshot(tmp_path, **tables))
    change = plan_clients(snapshot.source.clients, snapshot.stored(schemas.CLIENTS))
    lossy_change = change.with_pending(
        change.pending.filter("client_name IS DISTINCT FROM 'Lost'")
    )
    load = Loader(snapshot.working_target(), RUN_TIME, count_present=True).apply(
        lossy_change
    )
    assert tuple(build_load_report([load]).first()) == (1, "clients", 4, 1, 1, 1)


def test_migration_validates_five_column_sheets_before_writing_to_target(
    spark, tmp_path
):
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path / "data", old_client=[("Acme",)])
    )
    target = snapshot.working_target()
    sheets_dir = tmp_path / "sheets"
    sheets_dir.mkdir()
    (sheets_dir / "good.csv").write_text(
        "Code,Area,Particular,Qty,Rate\nA1,east,Bag,2,15\nA1,east,Bag,1,200,15\n"
    )
    (sheets_dir / "wrong.csv").write_text(
        "Code,Area,Particular,Qty,Price\nA1,east,Bag,4,15\n"
    )
    with pytest.raises(MigrationError, match="wrong.csv"):
        migrate(snapshot.source, target, str(sheets_dir), RUN_TIME, snapshot.work_dir)
    assert not Path(target.path).exists()

    migrate(
        snapshot.source,
        target,
        str(sheets_dir),
        RUN_TIME,
        snapshot.work_dir,
        skip_refused=True,
    )
    assert list(
        to_multiset(
            target.read(schemas.INVENTORY), "product_id", "quantity", "selling_price"
        )
    ) == [("A1", 2, 15)]
    quarantined_df = spark.read.parquet(
        *resolve_read_paths(
            spark, f"{snapshot.work_dir}/quarantine/malformed_sheet_lines"
        )
    )
    assert sorted(to_multiset(quarantined_df, "file_name", "line_no")) == [
        ("good.csv", 3),
        ("wrong.csv", 2),
    ]


def test_ids_are_unique_and_foreign_keys_resolve(migrated):
    _, target, _, _ = migrated
    rows_by_table = {
        table: target.read(table).collect()
        for table in schemas.TARGET_SCHEMAS
        if table != schemas.PRODUCTS
    }
    ids = {table: {row.id for row in rows} for table, rows in rows_by_table.items()}
    assert all(
        0 < len(rows) == len(ids[table]) for table, rows in rows_by_table.items()
    )
    assert {
        row.batch_entry_id for row in rows_by_table[schemas.RECEIPT_DETAILS]
    } <= ids[schemas.RECEIPT_HEADERS]
    assert {row.shipping_id for row in rows_by_table[schemas.SHIPMENT_DETAILS]} <= ids[
        schemas.SHIPMENT_HEADERS
    ]
    assert {
        row.shipping_product_id for row in rows_by_table[schemas.SHIPMENT_DETAILS]
    } <= ids[schemas.INVENTORY]


@pytest.mark.parametrize("step", ["products", "shipment_headers"])
def test_apply_script_reproduces_appended_rows(spark, migrated, tmp_path, step):
    snapshot, _, loads, _ = migrated
    load = next(load for load in loads if load.step == step)
    script_path = f"{snapshot.work_dir}/scripts/{step}"
    path_args = [
        f"--script={script_path}",
        f"--target={tmp_path}/new",
        f"--work-dir={tmp_path}/work",
    ]
    cli.main(["apply-script", f"--table={load.table}", *path_args])
    assert to_multiset(
        FileTarget(spark, f"{tmp_path}/new").read(load.table)
    ) == to_multiset(load.rows.drop("source_id"))


def test_rerun_duplicates_only_sheet_inventory(spark, awkward_dir, migrated):
    first_snapshot, _, first_loads, predicted_rejects = migrated
    snapshot = Snapshot(spark, awkward_dir)
    shutil.copytree(first_snapshot.work_dir, snapshot.work_dir)
    target = snapshot.working_target()
    second_loads = migrate(
        snapshot.source,
        target,
        snapshot["stock_sheet"],
        RUN_TIME,
        snapshot.work_dir,
        movements=True,
    )
    still_rejected = get_quarantine_reasons(snapshot, second_loads)
    # The first run's sheet import added inventory for some rejected shipments, so their details now load.
    resolved_count = (predicted_rejects - still_rejected)[
        "shipment_details", "no_inventory"
    ]
    assert still_rejected <= predicted_rejects
    appended_by_step = {
        load.step: load.appended for load in second_loads if load.appended
    }
    assert appended_by_step == {
        "sheet_inventory": first_loads[-1].appended,
        "shipment_details": resolved_count,
    }
    assert set(
        to_multiset(target.read(schemas.SHIPMENT_DETAILS), "shipping_id").values()
    ) == {1}


def test_combined_header_and_detail_load_matches_separate_loads(spark, awkward_dir):
    combined_run, separate_run = (
        rehearsal(Snapshot(spark, awkward_dir)) for _ in range(2)
    )
    steps = (
        "receipt_headers",
        "receipt_details",
        "receipt_inventory",
        "shipment_headers",
        "shipment_details",
    )
    for combined_load, step in zip(combined_run.movements(), steps, strict=True):
        separate_load = getattr(separate_run, step)()
        assert (combined_load.step, combined_load.appended, combined_load.rejected) == (
            step,
            separate_load.appended,
            separate_load.rejected,
        )
        assert (
            to_multiset(combined_load.rows),
            to_multiset(combined_load.rejects),
        ) == (to_multiset(separate_load.rows), to_multiset(separate_load.rejects))


def test_rerun_completes_partial_detail_load(spark, tmp_path):
    receipts = [(1, "A", None, 1, 1, 2, "first"), (2, "A", None, 1, 1, 3, "second")]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path / "all", old_product_entry=receipts)
    )
    partial_snapshot = Snapshot(
        spark, write_snapshot(tmp_path / "half", old_product_entry=receipts[1:])
    )
    target = snapshot.working_target()
    rehearsal(snapshot, target).receipt_headers()
    rehearsal(partial_snapshot, target).receipt_details()
    assert [load.appended for load in rehearsal(snapshot, target).receipts()] == [
        0,
        1,
        1,
    ]
    assert set(
        to_multiset(target.read(schemas.RECEIPT_DETAILS), "id", "batch_entry_id")
    ) == {(1, 2), (2, 1)}
    assert target.read(schemas.INVENTORY).first().area == "first"
    assert tuple(compute_receipt_controls(target).first()) == ("A", 2, 2, 5, 1, 5)


@pytest.mark.parametrize(
    ("lookups", "table"),
    [
        (DEFAULT_MEMBERS[1:], schemas.UNITS),
        ([*DEFAULT_MEMBERS, (9, "unit", "none", "again")], schemas.UNITS),
        (DEFAULT_MEMBERS[:1], schemas.CATEGORIES),
    ],
)
def test_sheet_import_fails_before_writing_if_default_member_is_missing_or_duplicated(
    spark, tmp_path, lookups, table
):
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path, new_lookup=lookups, stock_sheet=[{"row_no": 1, "code": "A"}]
        ),
    )
    with pytest.raises(DefaultMemberError, match=table):
        rehearsal(snapshot).stock_sheet(snapshot["stock_sheet"])
    assert not Path(snapshot.working_target().path).exists()


def test_unique_key_check_fails_load_before_writing(spark, tmp_path):
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, old_client=[("Acme",), ("Acme ",)])
    )
    with pytest.raises(DuplicateKeyError, match="client"):
        replace(rehearsal(snapshot), unique_keys=True).clients()
    assert rehearsal(snapshot).clients().appended == 2


def test_sample_includes_all_rows_of_each_sampled_item(spark, small_dir):
    items = sample_rehearsal_database(spark, small_dir).collect()
    assert (
        abs(sum(item.sampled for item in items) - len(items) / 10)
        <= 1.5 * len(items) ** 0.5
    )
    assert all(
        item.rows_written
        == item.sampled * (item.products + item.receipts + item.shipments)
        for item in items
    )


def test_sample_is_deterministic_and_preserves_referential_integrity(
    spark, awkward_dir, tmp_path
):
    snapshot = Snapshot(spark, awkward_dir)
    sample, same_seed_sample, other_seed_sample = (
        write_sample(snapshot, f"{tmp_path}/{n}", 0.3, seed).source
        for n, seed in enumerate([1, 1, 2])
    )
    assert (
        to_multiset(sample.receipts)
        == to_multiset(same_seed_sample.receipts)
        != to_multiset(other_seed_sample.receipts)
    )
    source_producer_ids = set(to_multiset(snapshot.source.producers, "id"))
    assert (
        set(to_multiset(sample.producers, "id"))
        == set(to_multiset(sample.receipts, "producer")) & source_producer_ids
    )
    assert to_multiset(sample.units) == to_multiset(snapshot.source.units)


def test_catch_up_adds_only_newer_and_undated_shipments(spark, tmp_path):
    june, july = date(2023, 6, 30), date(2023, 7, 1)
    shipments = [
        (1, "A", "pending", july),
        (2, "B", "007", None),
        (3, "A", "accepted", june),
        (4, "A", "lost", june),
    ]
    data_dir = write_snapshot(
        tmp_path, old_shipping=shipments, new_inventory=[(1, "A")]
    )
    assert sorted(to_multiset(catch_up_shipments(spark, data_dir))) == [
        ("1__A", 2, 2, RUN_TIME, 1),
        ("2__B", 3, 7, RUN_TIME, 0),
        ("3__A", 1, 1, datetime(2023, 7, 1), 1),
    ]


def test_migration_with_movements_gzips_scripts_and_export(spark, migrated):
    snapshot, _, loads, _ = migrated
    work_dir = Path(snapshot.work_dir.removeprefix("file:"))
    receipts_df = snapshot["old_product_entry"]
    script_files, export_files = (
        list((work_dir / folder).rglob("part-*")) for folder in ("scripts", "export")
    )
    assert (
        script_files
        and export_files
        and {file.suffix for file in script_files + export_files} == {".gz"}
    )
    statement_count = sum(
        gzip.decompress(file.read_bytes()).count(b"\n") for file in script_files
    )
    assert statement_count == sum(load.appended for load in loads)
    restored_df = restore_table(
        spark, f"{work_dir}/export/legacy/old_product_entry", receipts_df.schema
    )
    assert to_multiset(restored_df, "id", "quantity") == to_multiset(
        receipts_df, "id", "quantity"
    )
