"""Control totals for migration sign-off that break down quantity differences between source and target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.codes import document_code
from stockferry.functions.numbers import null_to_zero
from stockferry.operators.joins import lookup_join, salted_join
from stockferry.operators.shaping import union_all
from stockferry.operators.skew import find_hot_keys
from stockferry.schemas import STOCK_TOTAL


def compute_receipt_gaps(
    receipts: DataFrame, headers: DataFrame, details: DataFrame
) -> DataFrame:
    """Apply `compute_quantity_gaps` to receipts."""
    joined_df = salted_join(
        details,
        headers.select(F.col("id").alias("batch_entry_id"), "bill_code"),
        "batch_entry_id",
    )
    target_df = joined_df.select(
        "id",
        F.col("product_id").alias("item_no"),
        "quantity",
        F.col("bill_code").alias("code"),
    )
    return compute_quantity_gaps(
        receipts.withColumnRenamed("product", "item_no"), target_df
    )


def compute_shipment_gaps(
    shipments: DataFrame, headers: DataFrame, details: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Apply `compute_quantity_gaps` to shipments. Each detail's item is looked up in inventory (null if unmatched)."""
    codes_df = headers.select(
        F.col("id").alias("shipping_id"), F.col("batch_code").alias("code")
    )
    items_df = inventory.select(
        F.col("id").alias("shipping_product_id"), F.col("product_id").alias("item_no")
    )
    hot_keys = find_hot_keys(details, "shipping_product_id")
    target_df = lookup_join(
        salted_join(details, codes_df, "shipping_id"),
        items_df,
        "shipping_product_id",
        hot=hot_keys,
    )
    quantity = F.col("shipping_quantity").alias("quantity")
    return compute_quantity_gaps(
        shipments, target_df.select("id", "item_no", quantity, "code")
    )


def compute_quantity_gaps(source: DataFrame, details: DataFrame) -> DataFrame:
    """Break down the gap between `source_quantity` and `target_quantity` per exact `item_no`, including null.

    Details match source rows on item and on their header's document code. `unmigrated` sums source rows without a
    detail, `changed` sums the first detail's quantity minus the source quantity for matched rows, `repeated` sums their
    additional details, and `target_only` sums unmatched details. Null quantities are treated as 0.
    """
    legacy_df = source.select(
        "item_no",
        document_code("id", "item_no").alias("code"),
        null_to_zero("quantity").alias("in_source"),
    )
    documents_df = (
        union_all([legacy_df, details])
        .groupBy("item_no", "code")
        .agg(
            F.sum("in_source").alias("in_source"),
            F.min_by(null_to_zero("quantity"), "id").alias("first_detail"),
            total("quantity").alias("in_target"),
        )
    )
    source_qty, first_detail_qty, target_qty = map(
        F.col, ("in_source", "first_detail", "in_target")
    )
    is_matched = (
        F.col("code").isNotNull()
        & source_qty.isNotNull()
        & first_detail_qty.isNotNull()
    )
    metrics = {
        "source_quantity": source_qty,
        "unmigrated": F.when(~is_matched, source_qty),
        "changed": F.when(is_matched, first_detail_qty - source_qty),
        "repeated": F.when(is_matched, target_qty - first_detail_qty),
        "target_only": F.when(~is_matched, target_qty),
        "target_quantity": target_qty,
    }
    agg_exprs = (
        total(expr).cast(STOCK_TOTAL).alias(name) for name, expr in metrics.items()
    )
    return documents_df.groupBy("item_no").agg(*agg_exprs)
