"""Duplicate key detection and uniqueness checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.errors import DuplicateKeyError
from stockferry.functions.aggregates import total
from stockferry.functions.text import as_column
from stockferry.operators.joins import salted_join


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicated non-null key, including the first, with the key's count in `occurrences`."""
    duplicate_keys_df = (
        df.groupBy(key)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return salted_join(df, duplicate_keys_df, key, "inner").select(
        *df.columns, "occurrences"
    )


def profile_key_uniqueness(df: DataFrame, key: Column | str) -> DataFrame:
    """Return one row with `row_count`, `null_keys`, `distinct_keys`, `repeated_keys` and `is_unique`.

    Null keys do not violate uniqueness.
    """
    has_key = F.col("key").isNotNull()
    return (
        df.groupBy(as_column(key).alias("key"))
        .agg(F.count("*").alias("copies"))
        .agg(
            total("copies").alias("row_count"),
            total(F.when(~has_key, F.col("copies"))).alias("null_keys"),
            F.count("key").alias("distinct_keys"),
            F.count_if(has_key & (F.col("copies") > 1)).alias("repeated_keys"),
        )
        .withColumn("is_unique", F.col("repeated_keys") == 0)
    )


def require_unique(df: DataFrame, key: Column | str, label: str) -> None:
    """Raise `DuplicateKeyError`, with `label` in the message, if any non-null key is duplicated."""
    duplicate_count = profile_key_uniqueness(df, key).first().repeated_keys
    if duplicate_count:
        raise DuplicateKeyError(
            f"{label}: {duplicate_count} key(s) occur more than once"
        )
