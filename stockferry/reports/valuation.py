"""Inventory valuation and FIFO cost of goods shipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.numbers import line_total
from stockferry.functions.text import strip
from stockferry.operators.joins import salted_join
from stockferry.operators.running import (
    Accumulate,
    apply_with_skew_handling,
    running_max,
    running_sum,
)
from stockferry.operators.shaping import union_all
from stockferry.reports.items import group_by_item, has_status
from stockferry.schemas import AMOUNT_TOTAL, QUANTITY, STOCK


def compute_inventory_value(
    inventory: DataFrame, products: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Value stock at weighted average receipt cost per target category and area, with subtotals and a grand total."""
    purchases = receipts.filter((F.col("quantity") > 0) & (F.col("cost_price") > 0))
    spend = F.sum(line_total("cost_price", "quantity"))
    units = F.sum("quantity")
    unit_costs = group_by_item(purchases, "product").agg(
        (spend.cast("double") / units.cast("double")).alias("unit_cost")
    )
    categories = group_by_item(products, "item_no").agg(
        F.min("category_id").alias("category_id")
    )
    in_stock = inventory.filter(F.col("quantity") > 0).select(
        strip("product_id").alias("item_no"), "area", "quantity"
    )
    costed_stock = salted_join(
        in_stock, unit_costs.join(categories, "item_no", "full"), "item_no"
    )

    metrics = {
        "stock_rows": F.count("*"),
        "quantity": F.sum("quantity"),
        "uncosted_rows": F.count_if(F.col("unit_cost").isNull()),
        "stock_value": F.sum(F.col("quantity") * F.col("unit_cost")),
    }
    level = (
        F.when(F.grouping("category_id") == 1, "total")
        .when(F.grouping("area") == 1, "category")
        .otherwise("area")
    )
    rollup_totals = costed_stock.rollup("category_id", "area").agg(
        level.alias("level"), *(metric.alias(name) for name, metric in metrics.items())
    )
    # A rollup over empty input has no grand total row, so add one to report an empty inventory as 0.
    grand_total = inventory.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    grouped = union_all([rollup_totals, grand_total]).groupBy(
        "level", "category_id", "area"
    )
    return grouped.agg(*(total(name).alias(name) for name in metrics))


def compute_fifo_costs(receipts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the FIFO cost of each accepted shipment from the receipts it consumes.

    Per item, receipts and shipments each map to consecutive intervals of cumulative quantity. A shipment's cost is the
    cumulative receipt cost at the end of its interval minus that at the start. Each endpoint needs only the receipt
    that contains it, which avoids a range join between shipments and the receipts they consume.
    """
    supply = receipts.filter(F.col("cost_price").isNotNull()).select(
        "id", "product", "quantity", "cost_price"
    )
    demand = shipments.filter(has_status("accepted")).select(
        "id", "item_no", "quantity", "shipped_date"
    )
    movements = (
        union_all([supply.withColumnRenamed("product", "item_no"), demand])
        .filter(F.col("item_no").isNotNull() & (F.col("quantity") > 0))
        .withColumn("item_no", strip("item_no"))
    )
    return apply_with_skew_handling(movements, "item_no", _cost_shipments)


def _cost_shipments(movements: DataFrame, accumulate: Accumulate) -> DataFrame:
    position = F.col("position")
    is_endpoint = F.col("lot").isNull()
    # High-precision decimals are slow to compare, so sort by the double first and use the decimal to break ties.
    sort_keys = [position.cast("double"), position, is_endpoint]
    endpoints = accumulate(
        _compute_cumulative_positions(movements, accumulate),
        sort_keys,
        {"within": running_max("lot")},
    ).filter(is_endpoint)

    lot = F.col("within")
    consumed = F.least(position - lot["start"], lot["quantity"]).cast(QUANTITY)
    # At a shipment's start, count the lot only if it is fully consumed; at its end, count it if any of it is consumed.
    is_lot_counted = F.when(F.col("is_last"), consumed > 0).otherwise(
        consumed == lot["quantity"]
    )
    return endpoints.groupBy("id", "item_no", "quantity").agg(
        _end_minus_start(lot["start"] + consumed).cast(QUANTITY).alias("covered"),
        _end_minus_start(lot["cost_before"] + lot["cost_price"] * consumed)
        .cast(AMOUNT_TOTAL)
        .alias("cost"),
        _end_minus_start(lot["lots_before"] + is_lot_counted.cast("bigint")).alias(
            "receipts_used"
        ),
    )


def _compute_cumulative_positions(
    movements: DataFrame, accumulate: Accumulate
) -> DataFrame:
    """Return one `lot` row per receipt at its start `position`, and two rows per shipment at its start and end."""
    quantity = F.col("quantity")
    cost = line_total("cost_price", "quantity")
    is_receipt = F.col("cost_price").isNotNull()
    aggregates = {
        "received": running_sum(F.when(is_receipt, quantity)),
        "shipped": running_sum(F.when(~is_receipt, quantity)),
        "spent": running_sum(cost),
        "lots": running_sum(is_receipt.cast("int")),
    }
    running_totals = accumulate(
        movements, [F.asc_nulls_last("shipped_date"), "id"], aggregates
    )

    end = F.when(is_receipt, F.col("received")).otherwise(F.col("shipped")).cast(STOCK)
    start = (end - quantity).cast(STOCK)
    lot = F.struct(
        (F.col("lots") - 1).alias("lots_before"),
        (F.col("spent") - cost).alias("cost_before"),
        start.alias("start"),
        quantity,
        "cost_price",
    )
    is_last = F.explode(
        F.when(is_receipt, F.lit([False])).otherwise(F.lit([False, True]))
    )
    return running_totals.withColumn("is_last", is_last).select(
        *("item_no", "id", "quantity", "is_last"),
        F.when(F.col("is_last"), end).otherwise(start).alias("position"),
        F.when(is_receipt, lot).alias("lot"),
    )


def _end_minus_start(value: Column) -> Column:
    return total(F.when(F.col("is_last"), value)) - total(
        F.when(~F.col("is_last"), value)
    )
