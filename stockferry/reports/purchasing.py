"""Purchasing spend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockferry.operators.running import (
    running_count,
    with_global_running_aggregates,
    running_sum,
)
from stockferry.plans.receipts import bill_total
from stockferry.reports.items import group_by_item, with_category
from stockferry.runtime import stash
from stockferry.schemas import AMOUNT_TOTAL

# Percentages of total spend. An item gets the first class whose threshold exceeds the share of all higher-ranked items.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def rank_top_producers(
    receipts: DataFrame, products: DataFrame, producers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top producers by spend in each legacy category, breaking ties by lowest id."""
    priced_receipts = receipts.dropna(subset=["producer", "cost_price", "quantity"])
    purchases = priced_receipts.groupBy("product", "producer").agg(
        F.count("*").alias("receipts"), F.sum(bill_total()).alias("spend")
    )
    producer_spend = (
        with_category(purchases, "product", products)
        .filter(F.col("category").isNotNull())
        .groupBy("category", "producer")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.count_distinct("item_no").alias("items"),
            F.sum("spend").alias("spend"),
        )
        .join(
            producers.select(F.col("id").alias("producer"), "producer_name"), "producer"
        )
    )
    # Spark also applies the limit before the shuffle, so each task emits at most `top_n` rows per category.
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("spend"), "producer")
    )
    ranked = producer_spend.select(
        "category",
        rank.alias("place"),
        "producer",
        "producer_name",
        "receipts",
        "items",
        "spend",
    )
    return ranked.filter(F.col("place") <= top_n)


def assign_abc_classes(receipts: DataFrame) -> DataFrame:
    """Rank items with positive spend and assign ABC classes by cumulative share of total spend."""
    items = stash(
        group_by_item(receipts, "product")
        .agg(F.sum(bill_total()).alias("spend"))
        .filter(F.col("spend") > 0)
    )
    total_spend = F.lit(items.agg(F.sum("spend")).first()[0]).cast(AMOUNT_TOTAL)
    aggregates = {"place": running_count(), "running_spend": running_sum("spend")}
    preceding_spend = F.col("running_spend") - F.col("spend")
    classes = (
        F.when(preceding_spend * 100 < total_spend * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    ranked = with_global_running_aggregates(
        items, [F.desc("spend"), "item_no"], aggregates
    )
    return ranked.withColumn(
        "abc_class", F.coalesce(*classes, F.lit(DEFAULT_ABC_CLASS))
    )
