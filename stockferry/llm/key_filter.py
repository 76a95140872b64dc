"""A Bloom filter built with Spark and probed with NumPy on the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 27

_BITS_PER_KEY = 64
_PROBE_SHIFTS = (0, 18, 36)


def build_bloom_filter(
    keys_df: DataFrame, column: str, max_bits: int = MAX_BITS
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that filters an array of 64-bit hashes to those that may be in `column` (no false negatives).

    The filter size is capped at `max_bits`, which must be a power of two, regardless of the number of keys. The false
    positive rate rises as the filter saturates, so callers must follow it with an exact join.
    """
    mask = min(max_bits, _BITS_PER_KEY << keys_df.count().bit_length()) - 1
    probes = F.array(
        *(F.shiftright(column, shift).bitwiseAND(mask) for shift in _PROBE_SHIFTS)
    )
    bits_by_word = keys_df.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("word")
    )
    nonzero_words = bits_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(mask // 64 + 1, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def filter_hashes(hashes: np.ndarray) -> np.ndarray:
        for shift in _PROBE_SHIFTS:
            bit_indices = hashes >> shift & mask
            hashes = hashes[bitset[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1]
        return hashes

    return filter_hashes
