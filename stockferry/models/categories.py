"""Predict a product's category from its name using multinomial naive Bayes."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.errors import MigrationError
from stockferry.functions.sampling import is_sampled
from stockferry.functions.text import null_to_empty, words
from stockferry.operators.joins import lookup_join, find_missing_groups
from stockferry.operators.shaping import union_all
from stockferry.plans.stock_sheet import consolidate_sheet_lines

log = logging.getLogger(__name__)

# With feature hashing, the model size is this value times the number of categories, regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 14
SMOOTHING = 0.05


def predict_categories(
    products: DataFrame,
    categories: DataFrame,
    sheet_lines: DataFrame,
    holdout_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return a `predicted` category and `confidence` for every catalog row and every sheet code not in the catalog.

    The model is trained on rows with a valid legacy category, except those `held_out` for evaluation. The split is by
    item number, so duplicate rows cannot leak between the training and holdout sets. If the split would leave the
    training set empty, no rows are held out and a warning is logged.
    """
    valid_categories = categories.select(
        F.col("id").alias("category"), F.col("id").alias("label")
    )
    catalog = lookup_join(products, valid_categories, "category").select(
        F.lit("catalog").alias("origin"),
        "item_no",
        "name",
        F.col("label").alias("category"),
        (
            F.col("label").isNotNull() & is_sampled("item_no", holdout_fraction, seed)
        ).alias("held_out"),
    )
    is_training_row = F.col("category").isNotNull() & ~F.col("held_out")
    if catalog.filter(is_training_row).isEmpty():
        catalog = catalog.withColumn("held_out", F.lit(False))
        if catalog.filter(is_training_row).isEmpty():
            raise MigrationError("no product has a valid category to learn from")
        log.warning(
            "too few products have a valid category to hold any out; the model cannot be measured"
        )
    unmatched_codes = find_missing_groups(
        consolidate_sheet_lines(sheet_lines), "code", products, "item_no"
    ).select(
        F.lit("sheet").alias("origin"),
        F.col("code").alias("item_no"),
        "name",
        F.lit(False).alias("held_out"),
    )

    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    stages = [
        hashing_tf,
        StringIndexer(inputCol="category", outputCol="label"),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    _, label_indexer, model = (
        Pipeline(stages=stages)
        .fit(catalog.filter(is_training_row).withColumn("terms", _tokenize("name")))
        .stages
    )
    scored_df = model.transform(
        hashing_tf.transform(
            union_all([catalog, unmatched_codes]).withColumn("terms", _tokenize("name"))
        )
    )
    predictions = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    ).transform(scored_df)
    return predictions.select(
        *catalog.columns,
        F.col("predicted").cast("bigint").alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _tokenize(col_name: str) -> Column:
    return words(null_to_empty(col_name))
