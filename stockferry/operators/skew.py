"""Data skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.runtime import estimate_size_bytes, get_shuffle_partitions

HOT_KEY_SETTING = "spark.stockferry.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Expected sample count for a key at the threshold; enough to estimate its row count to within a few percent.
_SAMPLES_PER_HOT_KEY = 1_000
_BYTES_PER_ROW = 64


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys with more rows than both `spark.stockferry.hotKeyRows` and an average shuffle partition.

    Keys are ordered largest first and never outnumber the partitions. Counts are estimated from a sample, and inputs
    of only a few megabytes are skipped; the result affects only how work is distributed, never the output.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    if estimate_size_bytes(df) < threshold * _BYTES_PER_ROW:
        return []
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max(threshold, 1))
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("_rows"), F.grouping(key))
    )
    top_counts = (
        counts.filter(F.col("_rows") > threshold * fraction)
        .orderBy(F.desc("_rows"))
        .take(num_partitions + 1)
    )
    return [
        value
        for value, count, is_total in top_counts
        if not is_total and count * num_partitions > top_counts[0]["_rows"]
    ]


def is_hot_key(key: str, hot_keys: Sequence) -> Column:
    """Return whether the column `key` is in `hot_keys`, which may include null. The result is never null."""
    return F.when(F.col(key).isNull(), None in hot_keys).otherwise(
        F.col(key).isin(*hot_keys).eqNullSafe(True)
    )
