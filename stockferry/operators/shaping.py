"""Helpers for conforming DataFrames to a schema, unioning them and creating them from literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    column_exprs: Mapping[str, Column] | None = None,
    extra: Sequence[Column | str] = (),
) -> DataFrame:
    """Select and cast the columns of `schema` from `df`, followed by the `extra` columns.

    Each column uses its expression in `column_exprs`, falling back to the input column of the same name, then to null.
    """
    column_exprs, input_columns = column_exprs or {}, set(df.columns)

    def resolve_column(name: str) -> Column:
        if name in column_exprs:
            return column_exprs[name]
        return F.col(name) if name in input_columns else F.lit(None)

    return df.select(
        *(
            resolve_column(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ),
        *extra,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows so that the optimizer knows its size, including when it is empty."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
