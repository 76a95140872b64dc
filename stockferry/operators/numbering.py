"""Global row numbering without moving the table into a single partition.

The table is range-partitioned into slices that are numbered in parallel. Only the slice counts are collected to the
driver, one row per task, to compute each slice's starting offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockferry.runtime import (
    COMPRESSED_PARQUET_OPTIONS,
    pin,
    get_shuffle_partitions,
    stash,
)

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 1_000_000

_MIN_QUANTILES = 256

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """The numbered rows and the row count for each named condition."""

    rows: DataFrame
    counts: dict[str, int]


def slice_by_range(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition `rows` by `order` and store the partition id in `SLICE_COLUMN`.

    Ties are broken by input partition id, so heavily duplicated values are split across slices too. Spark resamples
    the range boundaries on each evaluation, so materialise the result with `pin` before reading it twice.
    """
    partitioned_df = rows.withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*order, SLICE_COLUMN)
    return partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())


def slice_by_id(
    rows: DataFrame, column: str, ids: DataFrame, min_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Range-partition `rows` by an integer `column`, using quantiles of `ids` as the boundaries.

    `ids` is a single-column DataFrame containing every value of `column`, and is split evenly across slices. Unlike
    `slice_by_range`, this evaluates `rows` only once, which matters if it is the result of joins.
    """
    return slice_at_boundaries(rows, column, compute_id_boundaries(ids, min_rows))


def compute_id_boundaries(
    ids: DataFrame, min_rows: int = MIN_SLICE_ROWS, min_quantiles: int = _MIN_QUANTILES
) -> list[float]:
    """Return the boundaries that split a single integer column into evenly sized slices.

    There is at most one slice per shuffle partition, unless slices would then exceed `MAX_SLICE_ROWS`.
    """
    num_partitions = get_shuffle_partitions(ids.sparkSession)
    num_quantiles = max(min_quantiles, num_partitions)
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(num_quantiles))})"
    )
    quantiles_expr = F.percentile_approx(
        F.col(ids.columns[0]).cast("double"), probabilities, 4 * num_quantiles
    )
    row_count, quantiles = ids.agg(F.count("*"), quantiles_expr).first()
    num_slices = max(
        1,
        min(num_partitions, row_count // min_rows),
        math.ceil(row_count / MAX_SLICE_ROWS),
    )
    if num_slices > num_quantiles:
        return compute_id_boundaries(ids, min_rows, num_slices)
    return sorted(
        {quantiles[i * num_quantiles // num_slices] for i in range(1, num_slices)}
    )


def slice_at_boundaries(
    rows: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Bucket `rows` at `boundaries`, with one partition per `SLICE_COLUMN` value.

    Tables sliced at the same boundaries are co-partitioned and join on `SLICE_COLUMN` without another shuffle.
    """
    if boundaries:
        rows = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol=column,
            outputCol=SLICE_COLUMN,
        ).transform(rows)
    # For a single slice, use `% 1` rather than a literal 0, which Spark would optimise out of join and window keys.
    bucketed_df = rows.withColumn(
        SLICE_COLUMN,
        (F.col(SLICE_COLUMN) if boundaries else F.col(column) % 1).cast("int"),
    )
    return bucketed_df.repartitionById(len(boundaries) + 1, SLICE_COLUMN)


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in `order`, starting at `after + 1`. See `number_where` for `ids`."""
    return number_where(
        rows, order, {output_col: F.lit(True)}, ids=ids
    ).rows.withColumn(output_col, F.col(output_col) + after)


def number_where(
    rows: DataFrame,
    order: Sequence[Column | str],
    series: Mapping[str, Column],
    also_count: Mapping[str, Column] | None = None,
    ids: DataFrame | None = None,
) -> NumberedRows:
    """Add a column per `series` condition that numbers matching rows from 1 in `order`. Other rows get null.

    All series share one shuffle. Conditions in `also_count` are counted but not numbered. For a large table ordered by
    id, pass the source id column as `ids`: the rows are then partitioned by `slice_by_id` and materialised as Parquet.
    Rows that already have `SLICE_COLUMN` from `slice_at_boundaries` are numbered without repartitioning.
    """
    if SLICE_COLUMN in rows.columns:
        preceding_window = (
            Window.partitionBy(SLICE_COLUMN)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sliced_df = rows.withColumns(
            {
                name: F.count_if(condition).over(preceding_window)
                for name, condition in series.items()
            }
        )
    else:
        sliced_df = (
            slice_by_range(rows, order)
            if ids is None
            else slice_by_id(rows, *order, ids)
        )
        sliced_df = _number_within_partitions(sliced_df, order, series)
    return _apply_slice_offsets(
        (
            pin(sliced_df)
            if ids is None
            else stash(sliced_df, **COMPRESSED_PARQUET_OPTIONS)
        ),
        series,
        also_count,
    )


def number_sliced_rows(
    sliced_df: DataFrame, order: Sequence[Column | str], series: Mapping[str, Column]
) -> NumberedRows:
    """Like `number_where`, for rows already partitioned by `slice_by_range` with the same `order`.

    The rows are materialised as Parquet. Range partitioning evaluates its input twice, so add expensive columns
    between the two calls.
    """
    return _apply_slice_offsets(
        stash(_number_within_partitions(sliced_df, order, series)), series
    )


def _number_within_partitions(
    sliced_df: DataFrame, order: Sequence[Column | str], series: Mapping[str, Column]
) -> DataFrame:
    """Number each series from 0 within each partition."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    for name, condition in series.items():
        sliced_df = sliced_df.sortWithinPartitions(condition.desc(), *order).withColumn(
            name, position
        )
    return sliced_df


def _apply_slice_offsets(
    sliced_df: DataFrame,
    series: Mapping[str, Column],
    also_count: Mapping[str, Column] | None = None,
) -> NumberedRows:
    """Offset each materialised slice's row numbers by the cumulative count of the preceding slices."""
    conditions = {**series, **(also_count or {})}
    counts_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    counts_by_slice = {row[SLICE_COLUMN]: row for row in counts_df.collect()}

    def global_row_number(name: str) -> Column:
        slice_counts = (
            counts_by_slice[index][name] if index in counts_by_slice else 0
            for index in range(max(counts_by_slice, default=0))
        )
        offsets = F.split(
            F.lit(",".join(map(str, accumulate(slice_counts, initial=1)))), ","
        ).cast("array<bigint>")
        return F.when(series[name], offsets[F.col(SLICE_COLUMN)] + F.col(name))

    return NumberedRows(
        rows=sliced_df.withColumns(
            {name: global_row_number(name) for name in series}
        ).drop(SLICE_COLUMN),
        counts={
            name: sum(row[name] for row in counts_by_slice.values())
            for name in conditions
        },
    )
