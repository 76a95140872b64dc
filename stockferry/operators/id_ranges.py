"""Summarise a set of ids as a few ranges for file skipping during scans."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 8

_MAX_BLOCKS = 4096
_BLOCK_BITS = range(12, 64, 10)


def compute_id_ranges(
    df: DataFrame, column: str, limit: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return at most `limit` inclusive ranges covering all non-null values of `column`, split at the largest gaps."""
    non_null_df = df.filter(F.col(column).isNotNull())
    for bits in _BLOCK_BITS:
        blocks = (
            non_null_df.groupBy(F.shiftright(column, bits))
            .agg(F.min(column), F.max(column))
            .take(_MAX_BLOCKS + 1)
        )
        if len(blocks) <= _MAX_BLOCKS:
            break
    if not blocks:
        return []
    _, min_ids, max_ids = zip(*sorted(blocks))
    split_indices = sorted(
        sorted(range(1, len(blocks)), key=lambda i: max_ids[i - 1] - min_ids[i])[
            : limit - 1
        ]
    )
    return [
        (min_ids[start], max_ids[end - 1])
        for start, end in zip([0, *split_indices], [*split_indices, len(blocks)])
    ]


def in_any_range(
    ranges: Sequence[tuple[int, int]], predicate: Callable[[int, int], Column]
) -> Column:
    """Return a condition that is true if `predicate(lower, upper)` holds for any of the ranges."""
    return reduce(or_, (predicate(*bounds) for bounds in ranges), F.lit(False))
