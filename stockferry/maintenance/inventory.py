"""Inventory maintenance: stock count upserts, receipt booking and deduplication."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import first_non_null, total
from stockferry.functions.clock import audit_values, run_timestamp
from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import strip
from stockferry.maintenance.merging import (
    differs_from,
    update_where,
    union_inserted_rows,
)
from stockferry.operators.joins import distinct_keys, find_missing_groups, salted_join
from stockferry.operators.lookups import attach_parent_id
from stockferry.operators.numbering import number_where
from stockferry.operators.shaping import conform_to_schema, union_all
from stockferry.plans.receipts import bill_code, find_unbilled_receipts
from stockferry.plans.stock_sheet import consolidate_sheet_lines
from stockferry.runtime import pin, stash
from stockferry.schemas import (
    INVENTORY,
    TIMESTAMP,
    QUANTITY,
    RECEIPT_HEADERS,
    SHIPMENT_DETAILS,
    TEXT,
    columns,
)
from stockferry.sources.folders import WriteAttempt
from stockferry.sources.tables import FileTable
from stockferry.sources.targets import FileTarget, get_max_id

LEDGER_SCHEMA = columns(
    bill_code=TEXT, product_id=TEXT, quantity=QUANTITY, booked_at=TIMESTAMP
)


def _merge_changes(
    table: FileTable,
    changes: DataFrame,
    values: Mapping[str, Column],
    condition: Column,
    run_time: datetime,
    label: str | None = None,
) -> DataFrame:
    """Upsert one `change` struct per `product_id`: update the product's oldest row, or insert a row if it has none.

    `values` and `condition` are expressions over the inventory row and its `change`; a new row starts out all null.
    """
    existing = table.read()
    changes_with_id = attach_parent_id(
        changes, "product_id", existing, "product_id", "id"
    )
    is_new = F.col("id").isNull()
    changes_with_id = number_where(
        changes_with_id, ["product_id"], {"new_row": is_new}
    ).rows

    joined = existing.join(
        changes_with_id.filter(~is_new).select("id", "change"), "id", "left"
    )
    merged = update_where(
        joined,
        table.schema,
        F.col("change").isNotNull() & condition,
        values,
        run_time,
        "change",
    )
    insert_defaults = {
        "id": F.col("new_row") + get_max_id(existing),
        "comment": F.lit(""),
        **audit_values(run_time),
    }
    new_rows = conform_to_schema(
        changes_with_id.filter(is_new), table.schema, insert_defaults, ["change"]
    )
    return table.replace(
        union_inserted_rows(
            merged, conform_to_schema(new_rows, table.schema, values, ["change"])
        ),
        label,
    )


def apply_stock_count(
    lines: DataFrame, target: FileTarget, run_time: datetime
) -> DataFrame:
    """Upsert stock sheet counts into inventory. Quantities are overwritten, so re-importing a sheet is idempotent.

    A whitespace-padded code whose inventory was merged is mapped to the trimmed code. Returns the written table with
    each row's `action`.
    """
    code_map = target.merged_spellings.read().select(
        F.col("product_id").alias("code"), strip("product_id").alias("into")
    )
    lines = salted_join(lines, code_map, "code").withColumn(
        "code", F.coalesce("into", "code")
    )
    change = F.struct("quantity", "selling_price", "area").alias("change")
    changes = consolidate_sheet_lines(lines).select(
        F.col("code").alias("product_id"), change
    )
    values = {
        name: F.coalesce(F.col("change")[name], name)
        for name in ("quantity", "selling_price", "area")
    }
    return _merge_changes(
        target.table(INVENTORY), changes, values, differs_from(values), run_time
    ).drop("change")


def book_receipts(
    receipts: DataFrame, target: FileTarget, run_time: datetime
) -> DataFrame:
    """Add receipts that have no header and are not yet booked to inventory; return the affected inventory rows.

    The `booked_receipts` ledger, stored alongside the target tables, acts as a write-ahead log. Receipts are appended
    to it, applied to inventory under a label that identifies the ledger entry, and the entry is then marked settled.
    After a failure, the next run settles any open entry before booking more, so each receipt is applied exactly once.
    """
    ledger = _open_ledger(target)
    recovered = complete_pending_bookings(target)
    processed_codes = union_all(
        df.select("bill_code") for df in (target.read(RECEIPT_HEADERS), ledger.read())
    )
    unbooked = find_unbilled_receipts(
        receipts.filter(F.col("product").isNotNull()), processed_codes
    )
    values = {
        "bill_code": bill_code(),
        "product_id": F.col("product"),
        "booked_at": run_timestamp(run_time),
    }
    ledger.append(conform_to_schema(unbooked, LEDGER_SCHEMA, values), "open")
    return union_all([*recovered, *complete_pending_bookings(target)])


def delete_stock(target: FileTarget, rows_to_delete: DataFrame) -> None:
    """Delete never-updated inventory rows and remove the receipts that created them from the ledger.

    Those receipts can then be booked again. As with a booking, the intent is written to the ledger first.
    """
    ledger = _open_ledger(target)
    table = target.table(INVENTORY)
    rows_to_delete = stash(rows_to_delete)
    booking_keys = rows_to_delete.select(
        "product_id", F.col("date_created").alias("booked_at")
    ).distinct()
    ledger.append(
        ledger.read().join(booking_keys, booking_keys.columns, "left_semi"), "release"
    )
    table.replace(
        table.read().join(rows_to_delete, "id", "left_anti"),
        f"release-{ledger.folder.current()[-1].number}",
    )
    complete_pending_bookings(target)


def complete_pending_bookings(target: FileTarget) -> list[DataFrame]:
    """Complete the last ledger entry if it is pending. Returns the affected inventory rows if it was a booking."""
    ledger = _open_ledger(target)
    for entry in ledger.folder.current()[-1:]:
        if entry.label == "open":
            return [_settle(ledger, entry, target.table(INVENTORY))]
        # A release that was never applied to inventory only leaves duplicate ledger rows, which are harmless.
        if entry.label == "release" and target.table(INVENTORY).folder.has_label(
            f"release-{entry.number}"
        ):
            released = target.spark.read.schema(LEDGER_SCHEMA).parquet(entry.path)
            ledger.replace(ledger.read().join(released, "bill_code", "left_anti"))
    return []


def _open_ledger(target: FileTarget) -> FileTable:
    return FileTable(target.spark, f"{target.path}/booked_receipts", LEDGER_SCHEMA)


def _settle(ledger: FileTable, entry: WriteAttempt, table: FileTable) -> DataFrame:
    label = f"booking-{entry.number}"
    booked = table.spark.read.schema(LEDGER_SCHEMA).parquet(entry.path)
    change = F.struct(F.count("*").alias("receipts"), total("quantity").alias("added"))
    changes = booked.groupBy("product_id").agg(change.alias("change"))
    first_row = booked.first()
    if first_row is None or table.folder.has_label(label):
        merged = conform_to_schema(
            changes.limit(0),
            table.schema,
            extra=[F.lit("kept").alias("action"), "change"],
        )
    else:
        values = {"quantity": null_to_zero("quantity") + F.col("change.added")}
        merged = _merge_changes(
            table, changes, values, F.lit(True), first_row.booked_at, label
        )
    ledger.folder.mark("settled")
    return merged.filter(F.col("change").isNotNull()).select(
        *table.schema.names, "action", "change.*"
    )


def merge_duplicate_rows(
    target: FileTarget, run_time: datetime, id_map_path: str
) -> DataFrame:
    """Deduplicate inventory by trimmed item number into the oldest row; return the survivors with `merged_rows`.

    Quantities are summed, the price is the latest positive value and the area is the first non-null value. A
    `removed_id` to `surviving_id` mapping is appended to the table at `id_map_path` for every removed row, and
    shipment details are remapped accordingly. Whitespace-padded item numbers are recorded in the target so that a
    later load does not treat them as missing from inventory.
    """
    table = target.table(INVENTORY)
    existing = table.read().withColumn("item", strip("product_id"))
    price_order = F.when(F.col("selling_price") > 0, F.struct("last_updated", "id"))
    merged_values = F.struct(
        F.col("item").alias("product_id"),
        total("quantity").alias("quantity"),
        null_to_zero(F.max_by("selling_price", price_order)).alias("selling_price"),
        first_non_null("area", "id").alias("area"),
    )
    oldest_row = F.min_by(F.struct(*table.schema.names), "id")
    survivors = pin(
        existing.groupBy("item")
        .agg(
            oldest_row.alias("oldest"),
            merged_values.alias("combined"),
            F.count("*").alias("merged_rows"),
        )
        .select("item", "oldest.*", "combined", "merged_rows")
    )

    id_mapping = (
        salted_join(
            existing,
            survivors.select("item", F.col("id").alias("surviving_id")),
            "item",
        )
        .filter(F.col("id") != F.col("surviving_id"))
        .select(F.col("id").alias("removed_id"), "surviving_id")
    )
    id_map_table = FileTable(target.spark, id_map_path, id_mapping.schema)
    id_map_table.append(
        id_mapping.join(id_map_table.read(), id_mapping.columns, "left_anti")
    )
    _remap_shipment_details(target.table(SHIPMENT_DETAILS), id_mapping, run_time)
    padded_codes = distinct_keys(
        existing.filter(F.col("product_id") != F.col("item")),
        "product_id",
        "product_id",
    )
    target.merged_spellings.append(
        find_missing_groups(
            padded_codes, "product_id", target.merged_spellings.read(), "product_id"
        )
    )

    values = {
        name: F.col("combined")[name]
        for name in ("product_id", "quantity", "selling_price", "area")
    }
    return table.replace(
        update_where(
            survivors,
            table.schema,
            differs_from(values),
            values,
            run_time,
            "merged_rows",
        )
    )


def _remap_shipment_details(
    details: FileTable, id_mapping: DataFrame, run_time: datetime
) -> None:
    joined = salted_join(
        details.read(),
        id_mapping.toDF("shipping_product_id", "surviving_id"),
        "shipping_product_id",
    )
    needs_remap = F.col("surviving_id").isNotNull()
    values = {"shipping_product_id": F.col("surviving_id")}
    if not joined.filter(needs_remap).isEmpty():
        details.replace(
            update_where(joined, details.schema, needs_remap, values, run_time)
        )
