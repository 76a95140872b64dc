"""Checks for data entry errors in legacy receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import strip
from stockferry.operators.quantiles import with_median
from stockferry.operators.runs import find_duplicate_runs
from stockferry.schemas import STOCK_TOTAL


def find_double_entries(receipts: DataFrame) -> DataFrame:
    """Return runs of duplicate receipts with consecutive ids, and the surplus quantity that the duplicates add."""
    surplus = (
        (F.col("quantity") * (F.col("copies") - 1))
        .cast(STOCK_TOTAL)
        .alias("surplus_quantity")
    )
    return find_duplicate_runs(receipts, "id").select(
        "first_id", "last_id", "copies", "product", surplus
    )


def find_cost_outliers(
    receipts: DataFrame, factor: int = 5, min_receipts: int = 5
) -> DataFrame:
    """Return receipts costing at least `factor` times more or less than the item's median.

    Items with fewer than `min_receipts` positive-cost receipts are skipped.
    """
    cost = F.col("cost_price")
    median = F.col("median_cost")
    costs_df = receipts.filter(F.col("product").isNotNull() & (cost > 0)).select(
        "id", strip("product").alias("item_no"), cost
    )
    direction = F.when(cost >= median * factor, "high").when(
        cost * factor <= median, "low"
    )
    return (
        with_median(costs_df, "item_no", "cost_price", "median_cost")
        .filter(F.col("size") >= min_receipts)
        .select(*costs_df.columns, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )
