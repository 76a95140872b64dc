"""Entry points that run the maintenance jobs against a working copy of a snapshot's target."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.functions.codes import recode
from stockferry.functions.numbers import null_to_zero
from stockferry.maintenance import (
    details,
    history,
    inventory,
    products,
    repair,
    rollback,
    shipments,
)
from stockferry.schemas import PRODUCERS, SHIPMENT_DETAILS, STOCK_TOTAL
from stockferry.sources.snapshot import RUN_TIME, Snapshot


def _old_id() -> Column:
    return F.when(F.col("action") != "inserted", F.col("id")).alias("old_id")


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the legacy catalogue into the target; return all products with their merge `action`."""
    snapshot = Snapshot(spark, data_dir)
    quarantine_path = f"{snapshot.work_dir}/quarantine/products"
    return products.merge_products(
        snapshot.source, snapshot.working_target(), RUN_TIME, quarantine_path
    )


def upsert_inventory_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stock sheet into inventory; return all rows with their merge `action`."""
    snapshot = Snapshot(spark, data_dir)
    merged = inventory.apply_stock_count(
        snapshot["stock_sheet"], snapshot.working_target(), RUN_TIME
    )
    return merged.select(
        "product_id",
        _old_id(),
        "quantity",
        "selling_price",
        "area",
        "version",
        "last_updated",
        "action",
    )


def top_up_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book unprocessed receipts into inventory; return the updated or inserted inventory rows."""
    snapshot = Snapshot(spark, data_dir)
    upserted = inventory.book_receipts(
        snapshot.source.receipts, snapshot.working_target(), RUN_TIME
    )
    return upserted.select(
        "product_id",
        _old_id(),
        "receipts",
        "added",
        F.col("quantity").cast(STOCK_TOTAL),
        "version",
    )


def merge_duplicate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inventory to one row per item; return the surviving rows."""
    snapshot = Snapshot(spark, data_dir)
    merged = inventory.merge_duplicate_rows(
        snapshot.working_target(), RUN_TIME, f"{snapshot.work_dir}/inventory_ids"
    )
    return merged.select(
        "product_id",
        "id",
        "merged_rows",
        F.col("quantity").cast(STOCK_TOTAL),
        "selling_price",
        "area",
    )


def track_producer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record changed producer attributes as new revisions; return the history table."""
    snapshot = Snapshot(spark, data_dir)
    history_path = f"{snapshot.work_dir}/producer_history"
    return history.record_producer_changes(
        snapshot.source.producers, snapshot.stored(PRODUCERS), history_path, RUN_TIME
    )


def roll_back_run(
    spark: SparkSession, data_dir: str, day: date = date(2023, 11, 20)
) -> DataFrame:
    """Roll back the migration run of `day`; return row counts per snapshot file."""
    snapshot = Snapshot(spark, data_dir)
    report = rollback.roll_back(snapshot.working_target(), day)
    return (
        report.filter(F.col("table_name").isin(*snapshot.file_names))
        .groupBy(recode("table_name", snapshot.file_names).alias("table_name"))
        .agg(*(F.sum(metric).alias(metric) for metric in rollback.REPORT_METRICS))
    )


def repair_stored_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape doubled apostrophes and replace null placeholders with null; return every changed cell."""
    snapshot = Snapshot(spark, data_dir)
    changes = repair.repair_text(snapshot.working_target())
    return changes.withColumn("table_name", recode("table_name", snapshot.file_names))


def remove_doubled_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate receipt and shipment details written by earlier runs; return the deleted rows."""
    snapshot = Snapshot(spark, data_dir, with_prior=True)
    deleted = details.deduplicate_details(snapshot.working_target())
    return deleted.withColumn("table_name", recode("table_name", snapshot.file_names))


def sync_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronise previously loaded shipments with the source; return every header with its merge `action`."""
    snapshot = Snapshot(spark, data_dir, with_prior=True)
    target = snapshot.working_target()
    headers = shipments.synchronise(
        snapshot.source.shipments, target, RUN_TIME, f"{snapshot.work_dir}/quarantine"
    )
    detail_counts = (
        target.read(SHIPMENT_DETAILS).groupBy(F.col("shipping_id").alias("id")).count()
    )
    return headers.join(detail_counts, "id", "left").select(
        *(
            "batch_code",
            _old_id().alias("prior_id"),
            "action",
            "shipping_status_id",
            "shipped_date",
        ),
        *("version", "last_updated", null_to_zero("count").alias("details")),
    )
