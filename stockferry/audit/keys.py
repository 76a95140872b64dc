"""Integrity checks on the join keys used by a migration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.text import as_column, slugify, strip
from stockferry.operators.duplicates import find_duplicate_rows
from stockferry.operators.joins import distinct_keys
from stockferry.operators.shaping import union_all


def _count_references(
    children: DataFrame, reference: Column | str, parents: DataFrame, key: Column | str
) -> DataFrame:
    counts_df = children.groupBy(as_column(reference).alias("value")).agg(
        F.count("*").alias("row_count")
    )
    parent_keys_df = distinct_keys(parents, key, "parent")
    is_orphan = F.col("value").isNotNull() & F.col("parent").isNull()
    return counts_df.join(
        parent_keys_df, F.col("value") == F.col("parent"), "left"
    ).withColumn("dangles", is_orphan)


def orphans(
    children: DataFrame, reference: Column | str, parents: DataFrame, key: Column | str
) -> DataFrame:
    """Return each non-null foreign key value with no matching parent as `missing_value`, with its `row_count`."""
    orphans_df = _count_references(children, reference, parents, key).filter("dangles")
    return orphans_df.select(
        F.col("value").cast("string").alias("missing_value"), "row_count"
    )


def reference_integrity(
    children: DataFrame, reference: Column | str, parents: DataFrame, key: Column | str
) -> DataFrame:
    """Return one row with the child table's `row_count`, `null_rows`, `dangling_rows` and `is_intact` (no orphans)."""
    row_count = F.col("row_count")
    stats_df = _count_references(children, reference, parents, key).agg(
        total(row_count).alias("row_count"),
        total(F.when(F.col("value").isNull(), row_count)).alias("null_rows"),
        total(F.when(F.col("dangles"), row_count)).alias("dangling_rows"),
    )
    return stats_df.withColumn("is_intact", F.col("dangling_rows") == 0)


def check_key_presence(key_dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each non-empty key in the single-column `key_dfs`, with one presence flag per DataFrame."""
    tagged_df = union_all(
        df.toDF(key).withColumn("places", F.lit(1 << index))
        for index, df in enumerate(key_dfs.values())
    )
    flags = (
        (F.getbit("places", F.lit(index)) == 1).alias(name)
        for index, name in enumerate(key_dfs)
    )
    return (
        tagged_df.filter(F.col(key) != "")
        .groupBy(key)
        .agg(F.bit_or("places").alias("places"))
        .select(key, *flags)
    )


def detect_code_collisions(
    producers: DataFrame, target_producers: DataFrame
) -> DataFrame:
    """Return the source and target (code, name) pairs whose code would map to multiple names after a migration."""
    producer_dfs = [
        producers.select(slugify("producer_name"), strip("producer_name"), F.lit(True)),
        target_producers.select("code", strip("name"), F.lit(False)),
    ]
    pairs_df = (
        union_all(df.toDF("code", "name", "is_legacy") for df in producer_dfs)
        .filter(F.col("code").isNotNull())
        .groupBy("code", "name")
        .agg(
            F.bool_or("is_legacy").alias("in_source"),
            F.bool_or(~F.col("is_legacy")).alias("in_target"),
        )
    )
    return find_duplicate_rows(pairs_df, "code").withColumnRenamed(
        "occurrences", "name_count"
    )
