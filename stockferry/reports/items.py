"""Per-item aggregates shared by several jobs. Items are keyed by their stripped, non-null item number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.text import strip
from stockferry.operators.joins import lookup_join


def has_status(status: str) -> Column:
    """Return a predicate matching legacy shipments with exactly this status."""
    return F.col("shipping_status") == status


def group_by_item(df: DataFrame, item_column: str) -> GroupedData:
    """Group rows by `item_no`, the stripped value of `item_column`, excluding null keys."""
    return df.filter(F.col(item_column).isNotNull()).groupBy(
        strip(item_column).alias("item_no")
    )


def sum_received_per_item(receipts: DataFrame) -> DataFrame:
    """Return the quantity `received` per item, net of returns."""
    return group_by_item(receipts, "product").agg(total("quantity").alias("received"))


def get_category_per_item(products: DataFrame) -> DataFrame:
    """Return each item's minimum legacy `category` in the product catalogue, or null if it has none."""
    return group_by_item(products, "item_no").agg(F.min("category").alias("category"))


def with_category(
    totals: DataFrame, item_column: str, products: DataFrame
) -> DataFrame:
    """Set `item_no` to the stripped `item_column` and add that item's `category`. Aggregate facts by item first."""
    return lookup_join(
        totals.withColumn("item_no", strip(item_column)),
        get_category_per_item(products),
        "item_no",
    )
