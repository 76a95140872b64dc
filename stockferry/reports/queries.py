"""Entry points that run each report against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockferry.reports import purchasing, sales, stock, valuation
from stockferry.schemas import INVENTORY, PRODUCTS
from stockferry.sources.snapshot import Snapshot


def attach_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt with its product's total quantity and first location."""
    return stock.with_product_totals(Snapshot(spark, data_dir).source.receipts)


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's stock balance from its legacy receipts and shipments."""
    source = Snapshot(spark, data_dir).source
    return stock.compute_stock_balances(source.receipts, source.shipments)


def daily_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's daily stock balance and rolling 30-day shipped quantity."""
    source = Snapshot(spark, data_dir).source
    return stock.build_daily_ledger(source.receipts, source.shipments)


def reconcile_stock_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each item's latest stock count against the target inventory."""
    snapshot = Snapshot(spark, data_dir)
    return stock.reconcile_sheet_counts(
        snapshot["stock_sheet"], snapshot.stored(INVENTORY)
    )


def value_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the target inventory at weighted average receipt cost, by category and area."""
    snapshot = Snapshot(spark, data_dir)
    return valuation.compute_inventory_value(
        snapshot.stored(INVENTORY), snapshot.stored(PRODUCTS), snapshot.source.receipts
    )


def fifo_shipment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO cost of each accepted shipment."""
    source = Snapshot(spark, data_dir).source
    return valuation.compute_fifo_costs(source.receipts, source.shipments)


def top_producers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five producers by spend in each category."""
    source = Snapshot(spark, data_dir).source
    return purchasing.rank_top_producers(
        source.receipts, source.products, source.producers
    )


def rank_items_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items as A, B or C by spend, to prioritise stock recounts."""
    return purchasing.assign_abc_classes(Snapshot(spark, data_dir).source.receipts)


def monthly_shipments_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly control totals of shipments by category and status."""
    source = Snapshot(spark, data_dir).source
    return sales.compute_monthly_totals(source.shipments, source.products)


def price_shipments_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price for every shipment, falling back to the stock sheet rate when its selling price is null."""
    snapshot = Snapshot(spark, data_dir)
    return sales.resolve_shipment_prices(
        snapshot.source.shipments, snapshot["stock_sheet"]
    )
