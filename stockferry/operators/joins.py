"""Skew-aware equi-joins that distribute hot keys across tasks. Null keys never match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import as_column
from stockferry.operators.skew import find_hot_keys, is_hot_key
from stockferry.runtime import get_shuffle_partitions

TILE_ROWS = 2_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: Sequence = (),
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table with few rows per key, using a left, inner, semi or anti join.

    Rows whose first join key is in `hot` are salted by input partition id, and the matching lookup rows are replicated
    for every salt. `hot` is ordered by descending frequency, so the n-th value accounts for at most 1/n of the rows
    and gets that fraction of the salts.

    Any remaining skew is left to Spark, which broadcasts a small lookup table and otherwise splits skewed partitions.
    Spark cannot split a join that shares its shuffle with an aggregate or window on the same key, as most lookups
    would. The salt, which is a hash of the key for non-hot rows, prevents that shuffle reuse.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salt = lookup_salt = F.hash(*join_keys)
    if hot:
        is_hot = is_hot_key(join_keys[0], hot)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        rank = F.greatest(
            F.array_position(F.lit(list(hot)), F.col(join_keys[0])), F.lit(1)
        )
        num_salts = F.ceil(num_partitions / rank).cast("int")
        lookup_salt = F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
                F.array(salt)
            )
        )
        salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(salt)
    salted_df = rows.withColumn("_salt", salt)
    replicated_df = lookup.withColumn("_salt", lookup_salt)
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Sample `rows` for hot keys, then run `lookup_join`. Intended for large tables that are cheap to rescan."""
    return lookup_join(rows, lookup, on, how, find_hot_keys(rows, on))


def distinct_keys(rows: DataFrame, key: Column | str, output_col: str) -> DataFrame:
    """Return the distinct non-null values of `key` as `output_col`."""
    return (
        rows.select(as_column(key).alias(output_col))
        .filter(F.col(output_col).isNotNull())
        .distinct()
    )


def find_missing_rows(
    rows: DataFrame, key: Column | str, stored: DataFrame, stored_key: Column | str
) -> DataFrame:
    """Return the rows whose key is not in `stored` (anti join), keeping duplicates and null keys."""
    return _filter_by_keys(rows, key, stored, stored_key, "left_anti")


def matching_rows(
    rows: DataFrame, key: Column | str, stored: DataFrame, stored_key: Column | str
) -> DataFrame:
    """Return the rows whose key is in `stored` (semi join), keeping duplicates."""
    return _filter_by_keys(rows, key, stored, stored_key, "left_semi")


def find_missing_groups(
    aggregated_df: DataFrame, key: str, stored: DataFrame, stored_key: Column | str
) -> DataFrame:
    """Return the rows of a DataFrame aggregated by `key` whose key is not in `stored`.

    Uses an outer join and a filter, because Spark would push an anti join below the aggregate, where keys are skewed.
    """
    stored_keys_df = distinct_keys(stored, stored_key, key).withColumn(
        "_held", F.lit(True)
    )
    return (
        aggregated_df.join(stored_keys_df, key, "left")
        .filter(F.col("_held").isNull())
        .select(*aggregated_df.columns)
    )


def find_missing_keys(
    rows: DataFrame, key: str, stored: DataFrame, stored_key: Column | str
) -> DataFrame:
    """Return the distinct non-null values of `key` that are not in `stored`."""
    return find_missing_groups(distinct_keys(rows, key, key), key, stored, stored_key)


def _filter_by_keys(
    rows: DataFrame,
    key: Column | str,
    stored: DataFrame,
    stored_key: Column | str,
    how: str,
) -> DataFrame:
    keyed_df = rows.withColumn("_key", as_column(key))
    return lookup_join(
        keyed_df, distinct_keys(stored, stored_key, "_key"), "_key", how
    ).drop("_key")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_count_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on a many-to-many key, where the output is larger than the input.

    Both sides must have the same estimated row count per key in `key_count_col`; null is treated as a small count.
    Each key's matches are split into a square grid of tiles with about `tile_rows` rows per side, and each tile
    becomes a separate join key.
    """
    grid_size = F.greatest(F.ceil(F.col(key_count_col) / tile_rows), F.lit(1))
    tile_keys = [key, "_row", "_column"]

    def assign_tiles(
        rows: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*rows.columns), grid_size)
        tiled_df = rows.select(
            "*",
            bucket.alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), grid_size - 1)).alias(replicated_axis),
        )
        # An explicit partition count stops AQE from coalescing partitions based on the input size.
        return tiled_df.drop(key_count_col).repartition(
            get_shuffle_partitions(rows.sparkSession), *tile_keys
        )

    left_tiled_df = assign_tiles(left, "_row", "_column")
    right_tiled_df = assign_tiles(right, "_column", "_row")
    return left_tiled_df.join(right_tiled_df.hint("merge"), tile_keys).drop(
        "_row", "_column"
    )
