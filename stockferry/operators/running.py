"""Running sums and maxima that avoid processing a hot key, or a whole table, in a single task.

Non-hot keys use a regular window. Rows with hot keys are range-partitioned into slices. Each slice is aggregated with
its own window and then combined with the aggregate of the key's preceding slices.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import as_column
from stockferry.operators.numbering import SLICE_COLUMN, slice_by_range
from stockferry.operators.skew import find_hot_keys, is_hot_key
from stockferry.runtime import pin, stash


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row, treating nulls as zero."""
    return RunningAggregate(null_to_zero(value), F.sum, operator.add)


def running_count() -> RunningAggregate:
    """Define a cumulative count, equivalent to a 1-based row number."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Define a cumulative maximum up to and including the current row, ignoring nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


Accumulate = Callable[
    [DataFrame, Sequence[Column | str], Mapping[str, RunningAggregate]], DataFrame
]


def apply_with_skew_handling(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, Accumulate], DataFrame]
) -> DataFrame:
    """Apply `transform` separately to non-hot and hot keys, and union the results.

    `transform` receives its subset of rows and a function `accumulate(rows, order, measures)` that adds each running
    aggregate per `key` in `order`. Non-hot keys are shuffled only once, however often `accumulate` is called. Hot rows
    are materialised first, so sampling them for range boundaries does not rescan the full input.
    """
    window_accumulator = partial(_accumulate_with_window, [key])
    slice_accumulator = partial(_accumulate_by_slice, key)
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return transform(rows, window_accumulator)
    is_hot = is_hot_key(key, hot_keys)
    return transform(rows.filter(~is_hot), window_accumulator).unionByName(
        transform(stash(rows.filter(is_hot)), slice_accumulator)
    )


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a running aggregate column for each measure, partitioned by `key` and sorted by `order`."""
    return apply_with_skew_handling(
        rows, key, lambda df, accumulate: accumulate(df, order, measures)
    )


def with_global_running_aggregates(
    rows: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a running aggregate column for each measure, computed over the whole table sorted by `order`."""
    return _accumulate_by_slice(
        "_table", rows.withColumn("_table", F.lit(0)), order, measures
    ).drop("_table")


def _accumulate_with_window(
    keys: list[str],
    rows: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(running_window)
            for name, measure in measures.items()
        }
    )


def _accumulate_by_slice(
    key: str,
    rows: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    sliced_df = pin(slice_by_range(rows, [key, *order]))
    slice_key = F.struct(key, SLICE_COLUMN).alias("_piece")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = (
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    )
    preceding_totals = (
        measure.aggregate(F.col(name)).over(preceding_window).alias(f"_{name}")
        for name, measure in measures.items()
    )
    # Safe to broadcast: slices are contiguous, so this has at most one row per slice plus one per hot key.
    preceding_totals_df = F.broadcast(
        sliced_df.groupBy(key, SLICE_COLUMN)
        .agg(*slice_totals)
        .select(slice_key, *preceding_totals)
    )
    combined_exprs = (
        F.coalesce(measure.combine(F.col(f"_{name}"), F.col(name)), name).alias(name)
        for name, measure in measures.items()
    )
    partial_aggregates_df = _accumulate_with_window(
        [key, SLICE_COLUMN], sliced_df, order, measures
    )
    return (
        partial_aggregates_df.select("*", slice_key)
        .join(preceding_totals_df, "_piece")
        .select(*rows.columns, *combined_exprs)
    )
