"""Entry points that train and apply each model on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockferry.models.categories import predict_categories
from stockferry.models.demand import forecast_demand
from stockferry.models.prices import predict_prices
from stockferry.models.rejections import predict_rejection_risk
from stockferry.sources.snapshot import Snapshot


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for products that a migration would reject or assign to the default category."""
    snapshot = Snapshot(spark, data_dir)
    return predict_categories(
        snapshot.source.products, snapshot.source.categories, snapshot["stock_sheet"]
    )


def impute_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict selling prices to impute missing values in receipts."""
    source = Snapshot(spark, data_dir).source
    return predict_prices(source.receipts, source.products)


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 1),
    training_months: int = 33,
) -> DataFrame:
    """Forecast demand per category for the three months after the training period."""
    source = Snapshot(spark, data_dir).source
    return forecast_demand(
        source.shipments, source.products, first_month, training_months, horizon=3
    )


def predict_shipment_rejection(
    spark: SparkSession, data_dir: str, test_start_date: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the probability that each pending shipment is rejected and returned to stock."""
    source = Snapshot(spark, data_dir).source
    return predict_rejection_risk(source.shipments, source.products, test_start_date)
