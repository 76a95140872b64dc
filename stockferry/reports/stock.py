"""Stock level reports per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockferry.functions.aggregates import first_non_null, total
from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import strip
from stockferry.operators.joins import salted_join
from stockferry.reports.items import group_by_item, has_status, sum_received_per_item
from stockferry.schemas import STOCK_TOTAL
from stockferry.sources.sheets import cast_sheet_lines


def with_product_totals(receipts: DataFrame) -> DataFrame:
    """Join each receipt to the receipt count, total quantity and first location of its product (matched exactly)."""
    valid_receipts = receipts.filter(F.col("product").isNotNull()).select(
        "id", "product", "quantity", "location_code"
    )
    totals = valid_receipts.groupBy("product").agg(
        F.count("*").alias("receipts"),
        total("quantity").alias("total_quantity"),
        first_non_null("location_code", "id").alias("first_location"),
    )
    return salted_join(valid_receipts, totals, "product").select(
        *valid_receipts.columns, *totals.columns[1:]
    )


def compute_stock_balances(receipts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute each item's received, shipped, reserved (pending shipments), on-hand and available quantities."""
    shipment_totals = group_by_item(shipments, "item_no").agg(
        F.sum(F.when(has_status("accepted"), F.col("quantity"))).alias("shipped"),
        F.sum(F.when(has_status("pending"), F.col("quantity"))).alias("reserved"),
    )
    totals = sum_received_per_item(receipts).join(shipment_totals, "item_no", "full")
    totals = totals.withColumns(
        {name: null_to_zero(name) for name in ("received", "shipped", "reserved")}
    )
    on_hand = F.col("received") - F.col("shipped")
    return totals.withColumns(
        {
            "on_hand": on_hand.cast(STOCK_TOTAL),
            "available": (on_hand - F.col("reserved")).cast(STOCK_TOTAL),
        }
    )


def build_daily_ledger(receipts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the shipped quantity, rolling 30-day total and stock balance per item and day with accepted shipments.

    Receipts have no date, so all of them count as opening stock. Shipments are pre-aggregated by day, so an item's
    window partition has at most one row per calendar day regardless of shipment volume.
    """
    daily_totals = (
        shipments.filter(has_status("accepted"))
        .dropna(subset=["item_no", "shipped_date", "quantity"])
        .groupBy(strip("item_no").alias("item_no"), "shipped_date")
        .agg(F.sum("quantity").alias("shipped"))
    )
    item_window = Window.partitionBy("item_no").orderBy(F.unix_date("shipped_date"))
    return daily_totals.join(sum_received_per_item(receipts), "item_no", "left").select(
        *daily_totals.columns,
        F.sum("shipped")
        .over(item_window.rangeBetween(-29, Window.currentRow))
        .alias("shipped_30_days"),
        (null_to_zero("received") - F.sum("shipped").over(item_window)).alias(
            "balance"
        ),
    )


def reconcile_sheet_counts(sheet_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare each item's inventory quantity with its count in the latest stock sheet that has a count for it."""
    recency_key = F.struct("file_time", "row_no")
    latest_counts = (
        cast_sheet_lines(sheet_lines)
        .dropna(subset=["code", "qty"])
        .groupBy(strip("code").alias("item_no"), "file_name")
        .agg(F.sum("qty").alias("counted"), F.max(recency_key).alias("latest"))
        .groupBy("item_no")
        .agg(
            *(F.max_by(name, "latest").alias(name) for name in ("file_name", "counted"))
        )
    )
    inventory_totals = group_by_item(inventory, "product_id").agg(
        total("quantity").alias("booked")
    )
    difference = F.col("counted") - F.col("booked")
    status = (
        F.when(F.col("counted").isNull(), "not_counted")
        .when(F.col("booked").isNull(), "not_booked")
        .when(difference > 0, "surplus")
        .when(difference < 0, "short")
        .otherwise("equal")
    )
    items = latest_counts.join(inventory_totals, "item_no", "full").filter(
        F.col("item_no") != ""
    )
    return items.withColumns({"difference": difference, "status": status})
