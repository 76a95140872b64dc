"""Predict a receipt's selling price from its cost and the item's typical markup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.sampling import is_sampled
from stockferry.functions.text import strip
from stockferry.operators.joins import lookup_join, salted_join
from stockferry.reports.items import group_by_item, get_category_per_item
from stockferry.runtime import stash

# Weight of the prior, in observations, when a group's markup is shrunk towards its parent group's.
PRIOR_WEIGHT = 0.5
_MEDIAN_ACCURACY = 200


def predict_prices(
    receipts: DataFrame,
    products: DataFrame,
    holdout_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return a `predicted` selling price for every receipt with a positive cost.

    The model is trained on receipts with both prices, except those `held_out` for evaluation. Item markup is the
    median, which is robust to outliers such as a misplaced decimal point. It is shrunk towards the category markup,
    which is in turn shrunk towards the global markup. Items with no price history therefore fall back to the category
    markup, and unknown items to the global markup.
    """
    cost = F.col("cost_price")
    price = F.col("selling_price")
    is_labelled = F.coalesce((cost > 0) & (price > 0), F.lit(False))
    split_df = receipts.withColumn(
        "held_out", is_labelled & is_sampled("id", holdout_fraction, seed)
    )
    train_df = split_df.filter(is_labelled & ~F.col("held_out"))

    item_stats_df = group_by_item(train_df, "product").agg(
        _markup_stats(F.log(price.cast("double") / cost)).alias("of_item")
    )
    item_categories_df = get_category_per_item(products)
    items_df = stash(item_stats_df.join(item_categories_df, "item_no", "full"))
    global_markup = F.lit(
        items_df.agg(_markup_stats(F.col("of_item.median"))).first()[0].median or 0.0
    )
    category_stats_df = items_df.groupBy("category").agg(
        _markup_stats(F.col("of_item.median")).alias("of_category")
    )
    markup = _shrink_to_prior(
        F.col("of_item"), _shrink_to_prior(F.col("of_category"), global_markup)
    )
    markups_df = lookup_join(items_df, category_stats_df, "category").select(
        "item_no", markup.alias("markup")
    )

    predicted_price = F.when(
        cost > 0, cost * F.exp(F.coalesce("markup", global_markup))
    )
    joined_df = salted_join(
        split_df.withColumn("item_no", strip("product")), markups_df, "item_no"
    )
    return joined_df.select(
        "id", cost, price, "held_out", predicted_price.alias("predicted")
    )


def _markup_stats(log_markup: Column) -> Column:
    median = F.percentile_approx(log_markup, 0.5, _MEDIAN_ACCURACY)
    return F.struct(median.alias("median"), F.count(log_markup).alias("size"))


def _shrink_to_prior(stats: Column, prior: Column) -> Column:
    return F.coalesce(
        (stats["median"] * stats["size"] + prior * PRIOR_WEIGHT)
        / (stats["size"] + PRIOR_WEIGHT),
        prior,
    )
