"""Roll back a single migration run."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry import schemas
from stockferry.functions.clock import run_timestamp
from stockferry.maintenance.inventory import delete_stock, complete_pending_bookings
from stockferry.operators.joins import distinct_keys, lookup_join
from stockferry.operators.shaping import create_literal_df
from stockferry.runtime import run_concurrently
from stockferry.schemas import INTEGER, TEXT, columns
from stockferry.sources.targets import FileTarget

# Parent table -> (key column, child table, foreign key column).
REFERENCES = {
    schemas.SHIPMENT_HEADERS: ("id", schemas.SHIPMENT_DETAILS, "shipping_id"),
    schemas.RECEIPT_HEADERS: ("id", schemas.RECEIPT_DETAILS, "batch_entry_id"),
    schemas.INVENTORY: ("id", schemas.SHIPMENT_DETAILS, "shipping_product_id"),
    schemas.PRODUCTS: ("item_no", schemas.INVENTORY, "product_id"),
    schemas.PRODUCERS: ("id", schemas.RECEIPT_HEADERS, "producer_id"),
}

# Child tables are rolled back before their parents, so referential integrity holds even if the job is interrupted.
DELETION_STAGES = (
    (schemas.SHIPMENT_DETAILS, schemas.RECEIPT_DETAILS),
    (schemas.SHIPMENT_HEADERS, schemas.RECEIPT_HEADERS, schemas.INVENTORY),
    (schemas.PRODUCTS, schemas.PRODUCERS, schemas.CLIENTS),
)

REPORT_METRICS = (
    "rows_before",
    "deleted",
    "kept_edited",
    "kept_referenced",
    "rows_after",
)
_REPORT_SCHEMA = columns(table_name=TEXT, **dict.fromkeys(REPORT_METRICS, INTEGER))


def roll_back(target: FileTarget, day: date) -> DataFrame:
    """Delete the rows created on `day`, except those since updated or still referenced; return row counts per table.

    Units and categories are retained: they are small tables that later work depends on. Receipts whose booking
    created a deleted inventory row become unbooked again.
    """
    complete_pending_bookings(target)
    report_rows = []
    for stage in DELETION_STAGES:
        report_rows += run_concurrently(
            target.spark,
            [lambda name=name: _roll_back_table(target, name, day) for name in stage],
        )
    return create_literal_df(target.spark, report_rows, _REPORT_SCHEMA)


def _roll_back_table(target: FileTarget, table_name: str, day: date) -> tuple:
    table = target.table(table_name)
    df = table.read()
    if table_name in REFERENCES:
        key, child_table, foreign_key = REFERENCES[table_name]
        referenced_keys = distinct_keys(
            target.read(child_table), foreign_key, key
        ).withColumn("referenced", F.lit(True))
        df = lookup_join(df, referenced_keys, key)
    else:
        df = df.withColumn("referenced", F.lit(False))

    day_start = datetime.combine(day, time.min)
    created_at = F.col("date_created")
    created_in_run = (created_at >= run_timestamp(day_start)) & (
        created_at < run_timestamp(day_start + timedelta(days=1))
    )
    keep_reason = F.when(F.col("version") != 0, "kept_edited").when(
        F.col("referenced"), "kept_referenced"
    )
    df = df.withColumn(
        "fate",
        F.when(created_in_run, keep_reason.otherwise("deleted")).otherwise("untouched"),
    )

    counts = dict(df.groupBy("fate").count().collect())
    rows_before = sum(counts.values())
    rows_deleted = counts.get("deleted", 0)
    if rows_deleted and table_name == schemas.INVENTORY:
        delete_stock(target, df.filter(F.col("fate") == "deleted"))
    elif rows_deleted:
        table.replace(df.filter(F.col("fate") != "deleted").select(*table.schema.names))
    return (
        table_name,
        rows_before,
        rows_deleted,
        counts.get("kept_edited", 0),
        counts.get("kept_referenced", 0),
        rows_before - rows_deleted,
    )
