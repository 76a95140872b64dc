"""Reconcile target rows against the legacy rows they were migrated from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import strip
from stockferry.operators.joins import lookup_join
from stockferry.operators.skew import find_hot_keys
from stockferry.plans.catalog import product_text_columns
from stockferry.plans.receipts import bill_code, bill_total

_DIFF_FLAG_COLUMNS = {
    "name": "name_differs",
    "description": "description_differs",
    "image_url": "image_differs",
}


def compare_products(products: DataFrame, target_products: DataFrame) -> DataFrame:
    """Compare target products with what a fresh load would write, per trimmed item number."""

    def aggregate_by_item(df: DataFrame, side: str) -> DataFrame:
        # any_value is safe here because text fields are only compared for items with a single row.
        text_fields = F.any_value(F.struct(*_DIFF_FLAG_COLUMNS)).alias(side)
        grouped = df.filter(F.col("item_no").isNotNull()).groupBy(
            strip("item_no").alias("item_no")
        )
        return grouped.agg(F.count("*").alias(f"{side}_rows"), text_fields)

    source_rows = null_to_zero("source_rows")
    target_rows = null_to_zero("target_rows")
    is_one_to_one = (source_rows == 1) & (target_rows == 1)
    status = (
        F.when(target_rows == 0, "source_only")
        .when(source_rows == 0, "target_only")
        .when(~is_one_to_one, "ambiguous")
        .when(F.col("source") != F.col("target"), "changed")
        .otherwise("same")
    )
    flags = (
        F.when(
            is_one_to_one, ~F.col("source")[field].eqNullSafe(F.col("target")[field])
        ).alias(flag)
        for field, flag in _DIFF_FLAG_COLUMNS.items()
    )
    source_df = aggregate_by_item(
        products.withColumns(product_text_columns()), "source"
    )
    target_df = aggregate_by_item(target_products, "target")
    return source_df.join(target_df, "item_no", "full").select(
        "item_no",
        source_rows.alias("source_rows"),
        target_rows.alias("target_rows"),
        status.alias("status"),
        *flags,
    )


def compare_bills(receipts: DataFrame, headers: DataFrame) -> DataFrame:
    """Return bill codes that are missing, orphaned or duplicated in the target, or whose totals do not match."""
    expected_df = receipts.filter(F.col("product").isNotNull()).select(
        bill_code().alias("bill_code"),
        F.col("id").alias("receipt_id"),
        bill_total().alias("source_total"),
    )
    actual_df = headers.groupBy("bill_code").agg(
        F.count("*").alias("headers"), F.sum("bill_total").alias("target_total")
    )
    status = (
        F.when(F.col("headers").isNull(), "missing")
        .when(F.col("receipt_id").isNull(), "orphan")
        .when(F.col("headers") > 1, "repeated")
        .when(~F.col("source_total").eqNullSafe(F.col("target_total")), "differs")
    )
    return (
        expected_df.join(actual_df, "bill_code", "full")
        .withColumns({"status": status, "headers": null_to_zero("headers")})
        .select("bill_code", "status", "headers", "source_total", "target_total")
        .filter(F.col("status").isNotNull())
    )


def find_producer_mismatches(
    receipts: DataFrame,
    headers: DataFrame,
    producers: DataFrame,
    target_producers: DataFrame,
) -> DataFrame:
    """Return headers whose producer differs from their receipt's. Producers are compared by trimmed name, not by id.

    `status` indicates whether the target `added` or `lost` a producer, whether an id is `unresolved` on either
    side, or whether the name `differs`.
    """
    bills_df = receipts.select(bill_code().alias("bill_code"), "producer")
    target_df = headers.select(
        F.col("id").alias("header_id"), "bill_code", "producer_id"
    )
    legacy_names_df = producers.select(
        F.col("id").alias("producer"), strip("producer_name").alias("source_name")
    )
    target_names_df = target_producers.select(
        F.col("id").alias("producer_id"), strip("name").alias("target_name")
    )
    joined_df = lookup_join(
        target_df.join(bills_df, "bill_code"),
        legacy_names_df,
        "producer",
        hot=find_hot_keys(receipts, "producer"),
    )
    joined_df = lookup_join(
        joined_df,
        target_names_df,
        "producer_id",
        hot=find_hot_keys(headers, "producer_id"),
    )

    in_source = F.col("producer").isNotNull()
    in_target = F.col("producer_id").isNotNull()
    is_match = F.col("source_name") == F.col("target_name")
    status = (
        F.when(~in_source, "added")
        .when(~in_target, "lost")
        .when(~is_match, "differs")
        .otherwise("unresolved")
    )
    return joined_df.filter(
        (in_source | in_target) & ~is_match.eqNullSafe(True)
    ).select(
        "header_id",
        "bill_code",
        "producer",
        "source_name",
        "producer_id",
        "target_name",
        status.alias("status"),
    )
