"""Remove duplicate detail rows that script-based runs inserted on each rerun or for each inventory row of an item."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.operators.joins import lookup_join, salted_join
from stockferry.operators.shaping import union_all
from stockferry.runtime import run_concurrently, stash
from stockferry.schemas import (
    AUDIT_COLUMNS,
    INVENTORY,
    RECEIPT_DETAILS,
    SHIPMENT_DETAILS,
)
from stockferry.sources.targets import FileTarget


def deduplicate_details(target: FileTarget) -> DataFrame:
    """Delete duplicate detail rows within each header, keeping the row with the smallest id and any edited rows.

    Duplicates match on all content columns (null-safe); inventory rows for exactly the same item are treated as equal.
    Returns each deleted row's `table_name`, `id`, `header_id`, `quantity` and the `kept_id` of the row it duplicated.
    """
    receipt_details = target.read(RECEIPT_DETAILS).withColumnRenamed(
        "batch_entry_id", "header_id"
    )
    inventory = target.read(INVENTORY).select(
        F.col("id").alias("shipping_product_id"), "product_id"
    )
    shipment_details = (
        salted_join(target.read(SHIPMENT_DETAILS), inventory, "shipping_product_id")
        .withColumn(
            "shipping_product_id",
            F.when(F.col("product_id").isNull(), F.col("shipping_product_id")),
        )
        .withColumnsRenamed(
            {"shipping_id": "header_id", "shipping_quantity": "quantity"}
        )
    )
    tables = {RECEIPT_DETAILS: receipt_details, SHIPMENT_DETAILS: shipment_details}
    return union_all(
        run_concurrently(
            target.spark,
            [partial(_deduplicate_table, target, *table) for table in tables.items()],
        )
    )


def _deduplicate_table(target: FileTarget, name: str, details: DataFrame) -> DataFrame:
    dedup_key = F.struct(*details.drop("id", *AUDIT_COLUMNS).columns).alias("content")
    candidates = details.filter(F.col("header_id").isNotNull()).select(
        "id", "version", dedup_key
    )
    groups = candidates.groupBy("content").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        candidates.filter(F.col("version") == 0),
        groups.filter(F.col("copies") > 1),
        "content",
        "inner",
    )
    deleted = stash(
        duplicates.filter(F.col("id") != F.col("kept_id")).select(
            F.lit(name).alias("table_name"),
            "id",
            "content.header_id",
            "content.quantity",
            "kept_id",
        )
    )
    if not deleted.isEmpty():
        target.table(name).replace(target.read(name).join(deleted, "id", "left_anti"))
    return deleted
