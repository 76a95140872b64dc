"""Exact quantiles of groups that may not fit in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockferry.operators.joins import lookup_join
from stockferry.operators.running import with_running_aggregates, running_sum
from stockferry.operators.skew import find_hot_keys, is_hot_key
from stockferry.runtime import stash


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the non-null value count (`size`) and each named percentile per key, including the null key.

    Uses the nearest-rank method: percentile p of n values is the value at position ceil(p/100 * n) in ascending order.
    It is computed from cumulative counts over the key's histogram, so values are never collected into a list.
    """
    histogram_df = stash(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("copies"))
    )
    cumulative_df = with_running_aggregates(
        histogram_df, key, [value_col], {"_reached": running_sum("copies")}
    )
    null_safe_key = F.struct(key).alias("_group")
    group_sizes_df = (
        histogram_df.groupBy(key)
        .agg(F.sum("copies").alias("size"))
        .select(null_safe_key, "size")
    )
    percentile_exprs = (
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("size") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        lookup_join(
            cumulative_df.select("*", null_safe_key), group_sizes_df, "_group", "inner"
        )
        .groupBy(key, "size")
        .agg(*percentile_exprs)
    )


def with_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Add the key's row count (`size`) and lower median to each row. `key` and `value_col` must be non-null.

    Non-hot keys use a single window. Medians for the few hot keys are computed from histograms and broadcast.
    """

    def add_window_median(non_hot_df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy(key).orderBy(value_col)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = non_hot_df.withColumns(
            {
                "size": F.count("*").over(full_window),
                "_place": F.row_number().over(ordered_window),
            }
        )
        upper_half = F.when(F.col("_place") >= F.col("size") / 2, F.col(value_col))
        return ranked_df.withColumn(
            output_col, F.min(upper_half).over(full_window)
        ).drop("_place")

    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return add_window_median(df)
    is_hot = is_hot_key(key, hot_keys)
    hot_medians_df = F.broadcast(
        exact_percentiles(df.filter(is_hot), key, value_col, {output_col: 50})
    )
    return add_window_median(df.filter(~is_hot)).unionByName(
        df.filter(is_hot).join(hot_medians_df, key)
    )
