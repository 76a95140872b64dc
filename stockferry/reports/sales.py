"""Shipment totals and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.codes import STATUS_IDS, status_group
from stockferry.functions.numbers import line_total, null_to_zero
from stockferry.functions.text import strip
from stockferry.operators.as_of import as_of_join
from stockferry.reports.items import has_status, with_category
from stockferry.sources.sheets import cast_sheet_lines


def compute_monthly_totals(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Compute shipment counts by status and year-over-year accepted revenue per legacy category and month."""
    status = status_group("shipping_status")
    metrics = {name: F.count_if(status == name) for name in (*STATUS_IDS, "other")}
    metrics["revenue"] = total(
        F.when(has_status("accepted"), line_total("selling_price", "quantity"))
    )
    item_totals = (
        shipments.filter(F.col("shipped_date").isNotNull())
        .groupBy("item_no", F.trunc("shipped_date", "month").alias("month_start"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    monthly_totals = with_category(item_totals, "item_no", products).groupBy(
        "category", "month_start"
    )
    monthly_totals = monthly_totals.agg(*(F.sum(name).alias(name) for name in metrics))
    yoy_window = Window.partitionBy("category", F.month("month_start")).orderBy(
        F.year("month_start")
    )
    return monthly_totals.withColumn(
        "revenue_year_before", F.max("revenue").over(yoy_window.rangeBetween(-1, -1))
    )


def resolve_shipment_prices(shipments: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Resolve each shipment's `price`: its selling price, else the latest sheet rate as of its shipped date, else 0."""
    rates = (
        cast_sheet_lines(sheet_lines)
        .filter(F.col("rate").isNotNull() & (strip("code") != ""))
        .select(
            strip("code").alias("item_no"),
            F.col("file_time").cast("date").alias("shipped_date"),
            "file_time",
            F.col("row_no").alias("sheet_row_no"),
            F.col("rate").alias("sheet_rate"),
        )
    )
    keyed_shipments = shipments.select(
        "id", strip("item_no").alias("item_no"), "shipped_date", "selling_price"
    )
    selling_price = F.col("selling_price")
    sheet_rate = F.col("sheet_rate")
    return as_of_join(keyed_shipments, rates, "item_no", "shipped_date").select(
        "id",
        "sheet_row_no",
        sheet_rate,
        null_to_zero(F.coalesce(selling_price, sheet_rate)).alias("price"),
        F.when(selling_price.isNotNull(), "own")
        .when(sheet_rate.isNotNull(), "sheet")
        .otherwise("none")
        .alias("price_source"),
    )
