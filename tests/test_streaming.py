"""Test that streaming results match batch results despite failures, restarts and replayed micro-batches."""

import os
from collections import Counter
from contextlib import suppress
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockferry import schemas
from stockferry.migration.queries import load_clients, load_receipt_headers
from stockferry.operators.id_ranges import compute_id_ranges
from stockferry.schemas import INTEGER, TEXT, columns
from stockferry.sources import tables
from stockferry.sources.folders import VersionedFolder
from stockferry.sources.sheets import stream_sheets
from stockferry.sources.snapshot import Snapshot
from stockferry.streaming.alerts import LateShipmentAlerts, OversoldAlerts
from stockferry.streaming.header_matching import HeaderMatching
from stockferry.streaming.job import read_parquet_stream
from stockferry.streaming.keyed_table import KeyedTable
from stockferry.streaming.loads import NewClientLoad, ReceiptMigration
from stockferry.streaming.totals import DailyShipmentTotals, SheetImport
from tests.support import (
    PRIOR_RUN_TIME,
    create_arrow_table,
    to_multiset,
    create_df,
    get_executed_plan,
)


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)


@pytest.fixture
def snapshot(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.fixture
def landed(spark, tmp_path_factory):
    """Return a factory that creates a Parquet stream delivering the given batches of rows in order."""

    def create_stream(schema, *batches):
        landing_dir = tmp_path_factory.mktemp("landing")
        for batch_no, rows in enumerate(batches, 1):
            pq.write_table(
                create_arrow_table(schema, rows), landing_dir / f"{batch_no}.parquet"
            )
            os.utime(landing_dir / f"{batch_no}.parquet", (batch_no, batch_no))
        return read_parquet_stream(spark, str(landing_dir), schema, files_per_batch=1)

    return create_stream


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a helper that runs a job to completion, crashing and recreating it just after each specified write."""

    def run(make_job, crash_after_writes):
        original_publish = VersionedFolder.publish
        writes = []

        def publish_then_crash(*args):
            writes.append(original_publish(*args))
            if len(writes) in crash_after_writes:
                raise InterruptedError
            return writes[-1]

        make_job()
        monkeypatch.setattr(VersionedFolder, "publish", publish_then_crash)
        for _ in crash_after_writes:
            with suppress(StreamingQueryException):
                make_job().catch_up()
        assert len(writes) == max(crash_after_writes)
        job = make_job()
        job.catch_up()
        return job

    return run


def split_into_thirds(rows):
    size = len(rows) // 3
    return rows[:size], rows[size : 2 * size], rows[2 * size :]


def collect_sorted_shipments(snapshot):
    return snapshot.source.shipments.orderBy("id").collect()


def test_daily_totals_include_late_arriving_rows(snapshot, landed, run_with_crashes):
    rows = collect_sorted_shipments(snapshot)
    expected = {}
    for row in rows:
        status = (
            row.shipping_status
            if row.shipping_status in ("accepted", "pending", "rejected")
            else "other"
        )
        count, quantity, amount = expected.get((row.shipped_date, status), (0, 0, 0))
        row_quantity = row.quantity or 0
        expected[row.shipped_date, status] = (
            count + 1,
            quantity + row_quantity,
            amount + row_quantity * (row.selling_price or 0),
        )
    stream = landed(schemas.LEGACY_SHIPMENT, *split_into_thirds(rows))
    job = run_with_crashes(lambda: DailyShipmentTotals(stream, snapshot.work_dir), {2})
    assert to_multiset(job.result()) == Counter(
        (*key, *totals) for key, totals in expected.items() if key[0]
    )
    assert to_multiset(job.undated()) == Counter(
        (key[1], *totals) for key, totals in expected.items() if not key[0]
    )


def test_late_arriving_sheet_line_can_supply_first_value(spark, tmp_path):
    (tmp_path / "in").mkdir()
    products_df = create_df(spark, columns(item_no=TEXT), [("007",), ("007",)])
    sheets = {
        "a": ["5,007,west,Bell,2,", "6,7,,,x,"],
        "b": ["1,007,east,,3,", "9,007,,,,4.5", "2,,,,1,1"],
    }
    for name, lines in sheets.items():
        (tmp_path / "in" / f"{name}.csv").write_text(
            "\n".join(["row_no,Code,Area,Particular,Qty,Rate", *lines])
        )
        if name == "b":
            os.utime(tmp_path / "in" / "b.csv", (PRIOR_RUN_TIME.timestamp(),) * 2)
        stock_df = SheetImport(
            stream_sheets(spark, f"{tmp_path}/in", 1), products_df, f"{tmp_path}/job"
        ).catch_up()
    assert sorted(to_multiset(stock_df).elements()) == [
        ("007", 3, 5, "Bell", "east", Decimal("4.5"), True),
        ("7", 1, 0, None, None, None, False),
    ]


def test_sheet_stream_imports_or_quarantines_every_line(
    spark, tmp_path, run_with_crashes
):
    (tmp_path / "in").mkdir()
    # Synthetic test data with intentionally malformed lines.
    sheets = {
        "z": ["A,,Bag,2,", "A,east,Bag,1,200,15"],
        "y": ['A,east,"Bag,1,15', "A,east,Bag,9,9"],
        "x": ["A,w,Hat,3,4"],
    }
    for mtime, (name, lines) in enumerate(sheets.items(), 1):
        (tmp_path / "in" / f"{name}.csv").write_text(
            "\n".join(["Code,Area,Particular,Qty,Rate", *lines])
        )
        os.utime(tmp_path / "in" / f"{name}.csv", (mtime, mtime))
    stream = stream_sheets(spark, f"{tmp_path}/in", 1)
    products_df = create_df(spark, columns(item_no=TEXT), [])
    job = run_with_crashes(
        lambda: SheetImport(stream, products_df, f"{tmp_path}/job"), {2, 3}
    )
    assert list(to_multiset(job.result())) == [("A", 2, 5, "Bag", "w", 4, False)]
    expected = [
        (sheets["z"][1], "bad_cells"),
        *((line, "unclosed_quote") for line in sheets["y"]),
    ]
    assert to_multiset(job.quarantine.read(), "raw_line", "reason") == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_late_shipment_alerts(snapshot, landed, run_with_crashes):
    rows = collect_sorted_shipments(snapshot)
    latest_dates = {}
    expected = Counter()
    for row in (row for row in rows if row.item_no is not None and row.shipped_date):
        item = row.item_no.strip()
        latest_dates[item] = max(
            latest_dates.get(item, row.shipped_date), row.shipped_date
        )
        if (days_late := (latest_dates[item] - row.shipped_date).days) > 7:
            expected[row.id, item, row.shipped_date, latest_dates[item], days_late] += 1
    stream = landed(schemas.LEGACY_SHIPMENT, *split_into_thirds(rows))
    assert (
        to_multiset(
            run_with_crashes(
                lambda: LateShipmentAlerts(stream, snapshot.work_dir), {2, 3}
            ).result()
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_oversold_alerts(snapshot, landed, run_with_crashes):
    rows = collect_sorted_shipments(snapshot)
    received = Counter()
    shipped = Counter()
    alerts = {}
    for receipt in snapshot.source.receipts.dropna(
        subset=["product", "quantity"]
    ).collect():
        received[receipt.product.strip()] += receipt.quantity
    for row in (
        row
        for row in rows
        if row.shipping_status == "accepted" and None not in (row.item_no, row.quantity)
    ):
        item = row.item_no.strip()
        shipped[item] += row.quantity
        if shipped[item] > received[item]:
            alerts.setdefault(item, (item, row.id, shipped[item], received[item]))
    stream = landed(schemas.LEGACY_SHIPMENT, *split_into_thirds(rows))
    job = run_with_crashes(
        lambda: OversoldAlerts(stream, snapshot.source.receipts, snapshot.work_dir),
        {2, 3},
    )
    assert to_multiset(job.result()) == Counter(alerts.values())


def test_headers_match_receipts_regardless_of_arrival_order(
    snapshot, landed, run_with_crashes
):
    receipts = snapshot.source.receipts.collect()
    headers = snapshot["new_batch_entry"].collect()
    expected = Counter()
    for receipt in (row for row in receipts if row.product is not None):
        total = (
            None
            if None in (receipt.cost_price, receipt.quantity)
            else receipt.cost_price * receipt.quantity
        )
        for header in (
            row
            for row in headers
            if row.bill_code == f"{receipt.id}__{receipt.product}"
        ):
            expected[
                header.id,
                receipt.id,
                total,
                header.bill_total,
                total == header.bill_total,
            ] += 1
    streams = (
        landed(schemas.LEGACY_RECEIPT, [], *split_into_thirds(sorted(receipts))),
        landed(
            schemas.SNAPSHOT_SCHEMAS["new_batch_entry"], [], *split_into_thirds(headers)
        ),
    )
    assert (
        to_multiset(
            run_with_crashes(
                lambda: HeaderMatching(*streams, snapshot.work_dir), {4, 5}
            ).result()
        )
        == expected
    )


def test_receipts_are_migrated_exactly_once_despite_crashes_and_redelivery(
    spark, awkward_dir, snapshot, landed, run_with_crashes
):
    rows = snapshot.source.receipts.collect()
    stream = landed(schemas.LEGACY_RECEIPT, rows[:200] * 2, [], rows[100:])

    def make_job():
        return ReceiptMigration(
            stream,
            snapshot.source.producers,
            snapshot.working_target(),
            snapshot.work_dir,
        )

    job = run_with_crashes(make_job, {1, 2, 3})
    compare_cols = "bill_code", "bill_total", "producer_id"
    assert to_multiset(job.result(), *compare_cols) == to_multiset(
        load_receipt_headers(spark, awkward_dir), *compare_cols
    )
    assert job.target.read(schemas.RECEIPT_DETAILS).count() == len(
        to_multiset(job.result(), "header_id")
    )
    assert set(to_multiset(job.quarantine.read(), "id").values()) == {1}


def test_new_clients_are_inserted_exactly_once(
    spark, awkward_dir, snapshot, landed, run_with_crashes
):
    rows = snapshot.source.clients.collect()
    stream = landed(schemas.LEGACY_CLIENT, *split_into_thirds(rows))
    job = run_with_crashes(
        lambda: NewClientLoad(stream, snapshot.working_target(), snapshot.work_dir),
        {1, 2},
    )
    inserted = to_multiset(job.result())
    candidates = to_multiset(load_clients(spark, awkward_dir), *job.result().columns)
    assert inserted <= candidates
    assert sorted(row[0] for row in inserted.elements()) == sorted(
        {row[0] for row in candidates}
    )
    assert job.quarantine.read().count() == sum(row.client_name is None for row in rows)


def test_keyed_table_retains_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = columns(key=TEXT, value=INTEGER)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    for batch_id, rows in enumerate(
        [[("a", 9), (None, 9), ("b", 9)], [("a", 1)], [(None, 2)], [("a", None)]]
    ):
        table.upsert(create_df(spark, schema, rows), batch_id)
    assert to_multiset(table.read()) == Counter([("a", None), (None, 2), ("b", 9)])
    assert len(VersionedFolder(spark, str(tmp_path)).current()) == 2

    filtered_df = table.read(create_df(spark, columns(key=TEXT), [("b",)]))
    plan = get_executed_plan(filtered_df)
    assert list(to_multiset(filtered_df)) == [("b", 9)] and plan.index(
        "partial_max_by"
    ) < plan.index("LeftSemi")


def test_outlier_id_does_not_widen_batch_read_ranges(spark):
    ids = [None, -(1 << 63), 7, *range(900_000, 920_000, 50)]
    ids_df = create_df(spark, columns(id=INTEGER), [(row_id,) for row_id in ids])
    assert compute_id_ranges(ids_df, "id", limit=3) == [
        (-(1 << 63), -(1 << 63)),
        (7, 7),
        (900_000, 919_950),
    ]
    assert compute_id_ranges(spark.range(0, 1 << 40, 1 << 27), "id", limit=1) == [
        (0, (1 << 40) - (1 << 27))
    ]
