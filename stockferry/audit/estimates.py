"""Sketch-based estimates for sizing a migration. Data is scanned once and only fixed-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import as_column
from stockferry.runtime import get_shuffle_partitions

# 2 ** 16 registers take 64 KB and give a standard error of about 0.4%.
HLL_BITS = 16

# The frequent items sketch has a maximum count error of 3.5 / TRACKED_VALUES of the total row count.
TRACKED_VALUES = 10_000

# The KLL sketch is exact up to this many values. Beyond that, its normalized rank error is under 0.1%
# with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so that the number of per-task sketches to merge does not grow with the data."""
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def build_key_sketch(df: DataFrame, key: Column | str) -> DataFrame:
    """Return one row with a HyperLogLog `sketch` of the non-null keys. Keys are hashed first so that '' is counted."""
    non_null_df = _limit_partitions(df).filter(as_column(key).isNotNull())
    return non_null_df.agg(F.hll_sketch_agg(F.xxhash64(key), HLL_BITS).alias("sketch"))


def pending_keys(sketches: DataFrame) -> DataFrame:
    """Estimate the keys left to load per `entity` from its sketches, where `side` is 'source' or 'target'."""

    def estimate_distinct(*sides: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("side").isin(*sides), F.col("sketch")))
        )

    counts_df = sketches.groupBy("entity").agg(
        estimate_distinct("source").alias("source_keys"),
        estimate_distinct("target").alias("target_keys"),
        estimate_distinct("source", "target").alias("all_keys"),
    )
    return counts_df.withColumn(
        "pending_keys", F.greatest(F.col("all_keys") - F.col("target_keys"), F.lit(0))
    )


def find_frequent_values(
    df: DataFrame, columns_by_label: Mapping[str, str], share: float = 0.0045
) -> DataFrame:
    """Return the values that account for approximately `share` or more of each column's non-null rows."""

    def build_summary(label: str, col_name: str) -> Column:
        # At most 1 / share values can reach the threshold. Request one more because the sketch counts null as a value.
        top_k_args = F.lit(math.ceil(1 / share) + 1), F.lit(TRACKED_VALUES)
        top_k = F.call_function(
            "approx_top_k", F.col(col_name).cast("string"), *top_k_args
        )
        return F.struct(
            F.lit(label).alias("key_column"),
            top_k.alias("top"),
            F.count(col_name).alias("total_rows"),
        )

    return (
        _limit_partitions(df)
        .agg(
            F.array(
                *(
                    build_summary(label, name)
                    for label, name in columns_by_label.items()
                )
            ).alias("summaries")
        )
        .select(F.inline("summaries"))
        .select(
            "key_column",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * share)
        )
    )


def estimate_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the `size` and approximate percentiles of a decimal column per key, including the null key.

    Percentiles are actual values from the group, not interpolated. The sketch stores unscaled integers, so values of
    up to 18 digits round-trip exactly.
    """
    data_type = df.schema[value_col].dataType
    unscaled = (F.col(value_col) * 10**data_type.scale).cast("bigint")
    grouped = _limit_partitions(df.filter(F.col(value_col).isNotNull())).groupBy(
        key_col
    )
    sketch = F.kll_sketch_agg_bigint(unscaled, QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([percent / 100 for percent in percentiles.values()])
    )
    rescaled = (
        (F.col("cuts")[i] * Decimal(10) ** -data_type.scale).cast(data_type)
        for i in range(len(percentiles))
    )
    summary_df = grouped.agg(F.count("*").alias("size"), quantiles.alias("cuts"))
    return summary_df.select(
        key_col, "size", *(col.alias(name) for col, name in zip(rescaled, percentiles))
    )
