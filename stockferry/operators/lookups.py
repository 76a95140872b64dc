"""Map ids between two databases using their shared natural keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.errors import DefaultMemberError
from stockferry.functions.text import as_column, strip
from stockferry.operators.joins import lookup_join

DEFAULT_CODE = "none"


def get_default_member_id(
    dimension_df: DataFrame, code_col: str, table_name: str
) -> int:
    """Return the id of the default member: the single row with code 'none', used for missing references."""
    matches = (
        dimension_df.filter(F.col(code_col) == DEFAULT_CODE)
        .select("id")
        .orderBy("id")
        .take(2)
    )
    if len(matches) != 1:
        count_label = "several" if matches else "no"
        raise DefaultMemberError(
            f"{table_name} must hold exactly one row coded '{DEFAULT_CODE}', but has {count_label} such rows"
        )
    return matches[0].id


def attach_parent_id(
    df: DataFrame,
    key: Column | str,
    parent_df: DataFrame,
    parent_key: str,
    output_col: str,
    hot: Sequence = (),
) -> DataFrame:
    """Add the id of the parent whose key matches exactly: the smallest id if several match, or null if none do."""
    parent_ids_df = parent_df.groupBy(F.col(parent_key).alias("_key")).agg(
        F.min("id").alias(output_col)
    )
    return lookup_join(
        df.withColumn("_key", as_column(key)), parent_ids_df, "_key", hot=hot
    ).drop("_key")


def build_crosswalk(
    source_df: DataFrame,
    source_name_col: str,
    target_df: DataFrame,
    target_name_col: str,
) -> DataFrame:
    """Map source ids to target ids by matching on the stripped name.

    Returns `old_id`, `name`, the smallest matching `new_id` (null if unmatched) and the number of `candidates`.
    """
    source_ids_df = source_df.select(
        F.col("id").alias("old_id"), strip(source_name_col).alias("name")
    )
    target_ids_df = target_df.groupBy(strip(target_name_col).alias("name")).agg(
        F.min("id").alias("new_id"), F.count("*").alias("candidates")
    )
    return lookup_join(source_ids_df, target_ids_df, "name").select(
        "old_id",
        "name",
        "new_id",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def remap(
    df: DataFrame,
    foreign_key: str,
    crosswalk_df: DataFrame,
    output_col: str,
    default: int | None = None,
    hot: Sequence = (),
) -> DataFrame:
    """Add the new id for `foreign_key` from `crosswalk_df`, falling back to `default` for unmapped keys."""
    mapped_ids_df = crosswalk_df.filter(F.col("new_id").isNotNull())
    remapped_df = lookup_join(
        df,
        mapped_ids_df.select(F.col("old_id").alias(foreign_key), "new_id"),
        foreign_key,
        hot=hot,
    )
    return remapped_df.select(
        *df.columns, F.coalesce("new_id", F.lit(default)).alias(output_col)
    )
