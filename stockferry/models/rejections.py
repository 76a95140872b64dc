"""Estimate the probability of shipment rejection with logistic regression."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import strip
from stockferry.operators.joins import lookup_join, salted_join
from stockferry.reports.items import get_category_per_item, has_status
from stockferry.runtime import stash

log = logging.getLogger(__name__)

# Weight of the prior, in shipments, when a category's rejection rate is smoothed towards the base rate.
RATE_PRIOR_SHIPMENTS = 20
REGULARISATION = 1e-3


def predict_rejection_risk(
    shipments: DataFrame, products: DataFrame, test_start_date: date
) -> DataFrame:
    """Return the rejection `probability` for every accepted, rejected or pending shipment.

    Accepted and rejected shipments with no date or a date before `test_start_date` form the 'train' `split`, and all
    statistics are computed from that split only. Later shipments are 'test' and pending ones are 'score'. The features
    are the category rejection rate, the quantity, the item's average price and the shipment's deviation from that
    price. If the training data lacks either class, no model can be fitted: every shipment gets the smoothed base rate
    and a warning is logged.
    """
    was_rejected = F.when(has_status("rejected"), True).when(
        has_status("accepted"), False
    )
    split = (
        F.when(has_status("pending"), "score")
        .when(F.col("shipped_date") >= test_start_date, "test")
        .otherwise("train")
    )
    split_df = shipments.filter(
        was_rejected.isNotNull() | has_status("pending")
    ).select(
        "id",
        split.alias("split"),
        was_rejected.alias("was_rejected"),
        strip("item_no").alias("item_no"),
        F.log(F.abs("quantity")).alias("log_quantity"),
        F.log("selling_price").alias("log_price"),
    )
    is_training = F.col("split") == "train"
    train_count, rejected_count, mean_log_quantity, mean_log_price = (
        split_df.filter(is_training)
        .agg(
            F.count("*"),
            F.count_if("was_rejected"),
            null_to_zero(F.avg("log_quantity")),
            null_to_zero(F.avg("log_price")),
        )
        .first()
    )
    base_rate = (rejected_count + 1) / (train_count + 2)
    if rejected_count in (0, train_count):
        log.warning(
            "%d of %d training shipments were rejected; all get the base rate %.3f",
            rejected_count,
            train_count,
            base_rate,
        )
        return split_df.select(
            "id", "split", "was_rejected", F.lit(base_rate).alias("probability")
        )

    features = {
        "category_odds": _log_odds(F.coalesce("category_rate", F.lit(base_rate))),
        "log_quantity": F.coalesce("log_quantity", F.lit(mean_log_quantity)),
        "usual_price": F.coalesce("usual_price", "log_price", F.lit(mean_log_price)),
        "overpricing": F.tanh(null_to_zero(F.col("log_price") - F.col("usual_price"))),
    }
    item_features_df = _build_item_features(
        split_df.filter(is_training), products, base_rate
    )
    features_df = salted_join(split_df, item_features_df, "item_no").withColumns(
        features
    )
    features_df = stash(features_df.select("id", "split", "was_rejected", *features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = features_df.filter(is_training).withColumn(
        "label", F.col("was_rejected").cast("double")
    )
    model = LogisticRegression(regParam=REGULARISATION).fit(
        assembler.transform(train_df)
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    return features_df.select(
        "id", "split", "was_rejected", probability.alias("probability")
    )


def _build_item_features(
    train_df: DataFrame, products: DataFrame, base_rate: float
) -> DataFrame:
    """Return each item's mean log price (`usual_price`) and the smoothed rejection rate of its category."""
    item_stats_df = train_df.groupBy("item_no").agg(
        F.count("*").alias("shipments"),
        F.count_if("was_rejected").alias("rejections"),
        F.avg("log_price").alias("usual_price"),
    )
    items_df = stash(
        item_stats_df.join(get_category_per_item(products), "item_no", "full")
    )
    smoothed_rate = (total("rejections") + base_rate * RATE_PRIOR_SHIPMENTS) / (
        total("shipments") + RATE_PRIOR_SHIPMENTS
    )
    category_rates_df = items_df.groupBy("category").agg(
        smoothed_rate.alias("category_rate")
    )
    return lookup_join(items_df, category_rates_df, "category").select(
        "item_no", "usual_price", "category_rate"
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
