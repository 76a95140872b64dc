"""Shared helpers for merging changes into a target table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.functions.clock import run_timestamp
from stockferry.operators.shaping import conform_to_schema


def differs_from(values: Mapping[str, Column]) -> Column:
    """Return a null-safe predicate that is true if any named column differs from its entry in `values`."""
    return reduce(
        or_, (~F.col(name).eqNullSafe(value) for name, value in values.items())
    )


def update_where(
    df: DataFrame,
    schema: StructType,
    condition: Column,
    values: Mapping[str, Column],
    run_time: datetime,
    *extra: Column | str,
) -> DataFrame:
    """Apply `values` to the rows matching `condition`, incrementing `version` and setting `last_updated`.

    Returns all rows conformed to `schema`, with an `action` of 'updated' or 'kept' and any `extra` columns.
    """
    updates = {
        **values,
        "version": F.col("version") + 1,
        "last_updated": run_timestamp(run_time),
    }
    merged_values = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return conform_to_schema(
        df,
        schema,
        merged_values,
        [F.when(condition, "updated").otherwise("kept").alias("action"), *extra],
    )


def union_inserted_rows(merged: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union `merged` with `new_rows`, setting `action` to 'inserted' on the new rows."""
    return merged.unionByName(new_rows.withColumn("action", F.lit("inserted")))
