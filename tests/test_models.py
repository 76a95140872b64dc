"""Evaluate the models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from stockferry.errors import MigrationError
from stockferry.models import queries
from stockferry.models.demand import forecast_demand
from stockferry.models.rejections import predict_rejection_risk
from stockferry.reports.items import with_category
from stockferry.schemas import LEGACY_PRODUCT, LEGACY_SHIPMENT
from stockferry.sources.snapshot import Snapshot
from tests.support import create_df, write_snapshot


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


def test_category_model_beats_majority_class_baseline(spark, medium_dir):
    rows = queries.predict_product_category(spark, medium_dir).collect()
    test_rows = [row for row in rows if row.held_out]
    train_rows = [row for row in rows if row.category is not None and not row.held_out]
    label_counts = Counter(row.category for row in train_rows)
    majority_class = label_counts.most_common(1)[0][0]
    assert 0.15 <= len(test_rows) / len(test_rows + train_rows) <= 0.25
    assert not {row.item_no for row in test_rows} & {row.item_no for row in train_rows}
    assert all(
        row.predicted in label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    name_prediction_pairs = {((row.name or "").lower(), row.predicted) for row in rows}
    assert len(name_prediction_pairs) == len(dict(name_prediction_pairs))
    error_count = sum(row.predicted != row.category for row in test_rows)
    assert error_count <= 0.6 * sum(row.category != majority_class for row in test_rows)


def test_category_model_requires_labelled_data(spark, tmp_path):
    with pytest.raises(MigrationError, match="category"):
        queries.predict_product_category(
            spark, write_snapshot(tmp_path, old_product=[("A", "Bag")])
        )


def test_price_model_beats_median_markup_baseline(spark, medium_dir):
    rows = (
        queries.impute_selling_price(spark, medium_dir)
        .filter("cost_price > 0 AND selling_price > 0")
        .collect()
    )
    test_rows = [
        (float(row.cost_price), float(row.selling_price), row.predicted)
        for row in rows
        if row.held_out
    ]
    median_markup = median(
        float(row.selling_price / row.cost_price) for row in rows if not row.held_out
    )
    assert 0.15 <= len(test_rows) / len(rows) <= 0.25
    median_relative_error = median(
        abs(predicted / price - 1) for _, price, predicted in test_rows
    )
    assert median_relative_error <= 0.5 * median(
        abs(cost * median_markup / price - 1) for cost, price, _ in test_rows
    )


def test_demand_forecast_beats_monthly_average_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    source = Snapshot(spark, data_dir).source
    train_df = source.shipments.filter(
        "quantity > 0 AND shipped_date BETWEEN '2021-01-01' AND '2023-09-30'"
    )
    category_totals = dict(
        with_category(train_df, "item_no", source.products)
        .groupBy("category")
        .sum("quantity")
        .collect()
    )
    rows = queries.forecast_category_demand(spark, data_dir).collect()
    assert len(rows) == 3 * len(set(category_totals) - {None})
    assert sum(row.forecast for row in rows) == pytest.approx(
        float(sum(row.actual for row in rows)), rel=0.1
    )
    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert total_abs_error <= 0.5 * float(
        sum(abs(category_totals[row.category] / 33 - row.actual) for row in rows)
    )


def test_demand_forecast_captures_seasonality_and_trend_without_leakage(spark):
    history = [
        (date(year, month, 5), month * 2 ** (year - 2021))
        for year in (2021, 2022)
        for month in range(1, 13)
    ]
    rows = [
        (n, "A", None, day, None, quantity)
        for n, (day, quantity) in enumerate([*history, (date(2023, 1, 1), 999)])
    ]
    products_df = create_df(spark, LEGACY_PRODUCT, [{"item_no": "A", "category": 1}])
    forecast_df = forecast_demand(
        create_df(spark, LEGACY_SHIPMENT, rows),
        products_df,
        date(2021, 1, 1),
        24,
        horizon=2,
    )
    assert sorted(map(tuple, forecast_df.collect())) == [
        (1, date(2023, 1, 1), 999, pytest.approx(4)),
        (1, date(2023, 2, 1), 0, pytest.approx(8)),
    ]


def test_rejection_model_meets_minimum_auc(spark, medium_dir):
    test_rows = (
        queries.predict_shipment_rejection(spark, medium_dir)
        .filter("split = 'test'")
        .collect()
    )
    accepted_scores = sorted(
        row.probability for row in test_rows if not row.was_rejected
    )
    rejected_scores = [row.probability for row in test_rows if row.was_rejected]
    u_statistic = (
        sum(
            bisect_left(accepted_scores, score) + bisect_right(accepted_scores, score)
            for score in rejected_scores
        )
        / 2
    )
    assert u_statistic / len(accepted_scores) / len(rejected_scores) >= 0.65


def test_holdout_labels_do_not_leak_into_rejection_model(spark, small_dir):
    source = Snapshot(spark, small_dir).source
    test_start_date = date(2023, 7, 1)
    is_accepted_test_row = (F.col("shipped_date") >= test_start_date) & (
        F.col("shipping_status") == "accepted"
    )
    flipped_df = source.shipments.withColumn(
        "shipping_status",
        F.when(is_accepted_test_row, "rejected").otherwise(F.col("shipping_status")),
    )
    original_scores, flipped_scores = (
        dict(
            predict_rejection_risk(shipments_df, source.products, test_start_date)
            .select("id", "probability")
            .collect()
        )
        for shipments_df in (source.shipments, flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-9)


@pytest.mark.usefixtures("as_if_large")
def test_models_handle_edge_case_rows(spark, awkward_dir):
    source = Snapshot(spark, awkward_dir).source
    categories = queries.predict_product_category(spark, awkward_dir).collect()
    assert sum(row.origin == "catalog" for row in categories) == source.products.count()
    assert all(
        row.predicted is not None and 0 <= row.confidence <= 1 for row in categories
    )

    prices = queries.impute_selling_price(spark, awkward_dir).collect()
    assert len(prices) == source.receipts.count()
    assert all(
        (
            0 < row.predicted < math.inf
            if (row.cost_price or 0) > 0
            else row.predicted is None
        )
        for row in prices
    )

    assert all(
        0 <= row.forecast < math.inf
        for row in queries.forecast_category_demand(spark, awkward_dir).collect()
    )
    assert all(
        0 <= row.probability <= 1
        for row in queries.predict_shipment_rejection(spark, awkward_dir).collect()
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_snapshot(
        tmp_path,
        old_product_entry=[(1, None, None, 5)],
        old_shipping=[(1, None, "pending")],
    )
    assert queries.impute_selling_price(spark, data_dir).first().predicted == 5
    assert (
        queries.predict_shipment_rejection(spark, data_dir).first().probability == 0.5
    )
    assert queries.forecast_category_demand(spark, data_dir).collect() == []
