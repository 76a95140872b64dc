"""Order-independent aggregate expressions that support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import as_column


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(column))


def first_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return the non-null value with the smallest `order_by`, or null if there is none."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), as_column(order_by)))


def multiset_digest(*columns: Column | str) -> Column:
    """Compute an order-independent, duplicate-sensitive digest of a group's rows. Values must not be null.

    The digest holds the sums of two differently seeded 64-bit hashes, so its size does not depend on the group size.
    """
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).alias(seed)
        for seed in ("high", "low")
    )
    return F.struct(*hash_sums)
