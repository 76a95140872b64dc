"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 32


def is_sampled(key: Column | str, fraction: float, seed: int) -> Column:
    """Check whether `key` is in the sample.

    Equal keys get the same result regardless of partitioning, row order or recomputation.
    """
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_BUCKETS)) < int(
        fraction * _HASH_BUCKETS
    )
