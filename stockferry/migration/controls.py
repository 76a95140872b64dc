"""Control totals computed from the target tables to reconcile what a migration wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.numbers import null_to_zero
from stockferry.migration.loader import LoadResult
from stockferry.operators.joins import salted_join
from stockferry.operators.shaping import union_all
from stockferry.schemas import (
    AUDIT_COLUMNS,
    INVENTORY,
    RECEIPT_DETAILS,
    RECEIPT_HEADERS,
    SHIPMENT_DETAILS,
    SHIPMENT_HEADERS,
    STOCK,
)
from stockferry.sources.sheets import ParsedSheets
from stockferry.sources.targets import Target


def compute_receipt_controls(target: Target) -> DataFrame:
    """Return detail totals, the distinct count of matched headers and inventory totals per received product."""
    headers = (
        target.read(RECEIPT_HEADERS).select(F.col("id").alias("header")).hint("merge")
    )
    # Join details without a header on their own id to avoid null-key skew. The distinct header count then reuses
    # the join's shuffle.
    details = target.read(RECEIPT_DETAILS).withColumns(
        {
            "link": F.coalesce("batch_entry_id", "id"),
            "is_linked": F.col("batch_entry_id").isNotNull(),
        }
    )
    receipt_totals = (
        details.join(
            headers, (F.col("link") == F.col("header")) & F.col("is_linked"), "left"
        )
        .groupBy("product_id", "link")
        .agg(
            F.count("*").alias("details"),
            F.max("header").alias("header"),
            F.sum("quantity").alias("quantity"),
        )
        .groupBy("product_id")
        .agg(
            total("details").alias("details"),
            F.count("header").alias("headers"),
            total("quantity").cast(STOCK).alias("detail_quantity"),
        )
    )
    inventory_totals = (
        target.read(INVENTORY)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("inventory_rows"),
            F.sum("quantity").alias("inventory_quantity"),
        )
    )
    return receipt_totals.join(inventory_totals, "product_id", "left").withColumns(
        {name: null_to_zero(name) for name in ("inventory_rows", "inventory_quantity")}
    )


def compute_shipment_controls(target: Target) -> DataFrame:
    """Return every shipment header in the target with its detail row count in `details`."""
    detail_counts = (
        target.read(SHIPMENT_DETAILS)
        .groupBy(F.col("shipping_id").alias("id"))
        .agg(F.count("*").alias("details"))
    )
    return (
        target.read(SHIPMENT_HEADERS)
        .join(detail_counts, "id", "left")
        .select(
            "batch_code",
            "id",
            "shipping_status_id",
            "date_created",
            null_to_zero("details").alias("details"),
        )
    )


def compute_sheet_controls(
    product_load: LoadResult, inventory_load: LoadResult
) -> DataFrame:
    """Return the inventory rows written by a sheet import; `product_added` flags those whose product it also created."""
    new_products = product_load.rows.select(
        F.col("item_no").alias("product_id"), F.lit(True).alias("product_added")
    )
    flagged_df = inventory_load.rows.join(new_products, "product_id", "left").fillna(
        {"product_added": False}
    )
    return flagged_df.select(*flagged_df.drop(*AUDIT_COLUMNS).columns, *AUDIT_COLUMNS)


def get_line_outcomes(sheets: ParsedSheets, inventory_load: LoadResult) -> DataFrame:
    """Return every sheet line with its import `outcome` and the quantity and price loaded for its code, if any."""
    stock = inventory_load.rows.select("product_id", "quantity", "selling_price")
    stock = stock.toDF("code", "stock_quantity", "stock_price")
    outcome = F.when(F.col("code").isNull(), "no_code").otherwise("imported")
    parsed_lines = salted_join(sheets.lines, stock, "code").withColumn(
        "outcome", outcome
    )
    all_lines = union_all(
        [parsed_lines, sheets.malformed.withColumnRenamed("reason", "outcome")]
    )
    return all_lines.select(
        "file_path", "line_no", "raw_line", "outcome", "stock_quantity", "stock_price"
    )
