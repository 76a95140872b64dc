"""Jaccard self-join of sets stored one element per row, using MinHash LSH (Broder 1997; Indyk and Motwani 1998).

Two sets become a candidate pair if all MinHash values in any one band match. The probability of this is close to 1 at
the threshold and drops steeply below it. Dissimilar sets that share frequent elements still collide occasionally, and
these false positives grow quadratically with the input, so a bitmap filter (Sandes et al. 2020) prunes them during the
join. The remaining candidates are verified exactly. Identical sets are deduplicated before the search and are always
found. Bucket sizes are not capped, and no set is collected.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockferry.functions.aggregates import multiset_digest
from stockferry.operators.joins import lookup_join, tiled_join
from stockferry.runtime import Workspace, get_shuffle_partitions

MAX_FALSE_NEGATIVE_RATE = 0.01
MAX_BANDS = 64
MAX_BAND_HASHES = 12
TASK_ELEMENTS = 150_000

_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2")


def find_similar_sets(
    elements: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return the pairs `owner_a` < `owner_b` whose sets have a Jaccard `similarity` of at least `threshold`.

    `elements` has the columns `owner` and `element` (a 64-bit hash) and may contain duplicates. Sets with fewer than
    `min_size` elements are excluded. A pair exactly at the threshold is missed with probability at most
    `MAX_FALSE_NEGATIVE_RATE`; more similar pairs are missed less often.
    """
    with Workspace(elements.sparkSession) as workspace:
        elements = workspace.stash(elements.select("owner", "element").distinct())
        owners = workspace.keep(_group_equal_sets(elements, min_size))
        representatives = owners.filter(F.col("owner") == F.col("leader"))
        elements = workspace.stash(
            lookup_join(
                elements, representatives.select("owner", "size"), "owner", "inner"
            )
        )
        similar_pairs = _verified(
            workspace.stash(find_candidate_pairs(elements, threshold, workspace)),
            elements,
            threshold,
        )
        identical_pairs = representatives.filter(F.col("copies") > 1).select(
            F.col("owner").alias("a"),
            F.col("owner").alias("b"),
            F.lit(1.0).alias("similarity"),
        )
        return _expand_representative_pairs(
            workspace.keep(similar_pairs.unionByName(identical_pairs)), owners
        )


def choose_lsh_bands(threshold: Fraction) -> tuple[int, int]:
    """Return the most selective (bands, hashes per band) within `MAX_BANDS` and `MAX_FALSE_NEGATIVE_RATE`."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")

    def get_required_bands(band_size: int) -> int:
        return (
            1
            if threshold == 1
            else math.ceil(
                math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**band_size))
            )
        )

    band_size = next(
        (
            size
            for size in range(MAX_BAND_HASHES, 1, -1)
            if get_required_bands(size) <= MAX_BANDS
        ),
        1,
    )
    return get_required_bands(band_size), band_size


def find_candidate_pairs(
    elements: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the owner pairs `a` < `b` that share an LSH bucket and pass the size and bitmap filters.

    `elements` must be deduplicated and include each set's `size`.
    """
    num_partitions = max(
        get_shuffle_partitions(elements.sparkSession),
        math.ceil(elements.count() / TASK_ELEMENTS),
    )
    # Partitioning by owner avoids shuffling per band. Only the few sets too large for one task stay distributed.
    fits_in_task = F.col("size") <= TASK_ELEMENTS
    small_sets = (
        elements.filter(fits_in_task).drop("size").repartition(num_partitions, "owner")
    )
    large_sets = elements.filter(~fits_in_task)
    buckets = (
        _build_lsh_buckets(small_sets, threshold)
        .union(_build_lsh_buckets(large_sets, threshold))
        .repartition(num_partitions, "bucket")
    )
    collisions = buckets.withColumn(
        "members", F.count("*").over(Window.partitionBy("bucket"))
    ).filter(F.col("members") > 1)
    collisions = workspace.stash(
        lookup_join(collisions, _build_bitmaps(elements), "owner", "inner")
    )
    join_sides = (
        collisions.withColumnsRenamed(
            {
                "owner": side,
                **{name: f"{name}_{side}" for name in ("size", *_BITMAP_COLUMNS)},
            }
        )
        for side in "ab"
    )
    # The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = sum(
        F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b")))
        for name in _BITMAP_COLUMNS
    )
    max_overlap = F.least(
        "size_a",
        "size_b",
        F.shiftright(F.col("size_a") + F.col("size_b") - hamming_distance, 1),
    )
    pairs = tiled_join(*join_sides, "bucket", "members").filter(
        _meets_jaccard_threshold(max_overlap, threshold) & (F.col("a") < F.col("b"))
    )
    return pairs.select("a", "b", "size_a", "size_b").distinct()


def _build_lsh_buckets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    num_bands, band_size = choose_lsh_bands(threshold)
    banded_df = elements.withColumn("band", F.explode(F.lit(list(range(num_bands)))))
    min_hashes = (
        F.min(F.xxhash64("element", F.col("band") * band_size + offset))
        for offset in range(band_size)
    )
    return (
        banded_df.groupBy("owner", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _build_bitmaps(elements: DataFrame) -> DataFrame:
    """Return each owner's `size` and 64-bit bitmap words, where every element toggles one hashed bit."""
    hashed_df = elements.withColumn(
        "place",
        F.pmod(F.xxhash64("element"), F.lit(64 * len(_BITMAP_COLUMNS))).cast("int"),
    )
    word_index = F.shiftright("place", 6)
    bit_mask = F.expr("shiftleft(1L, place % 64)")
    words = (
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    return hashed_df.groupBy("owner", "size").agg(*words)


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    return (
        overlap * threshold.denominator
        >= (F.col("size_a") + F.col("size_b") - overlap) * threshold.numerator
    )


def _group_equal_sets(elements: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size`, plus the representative (`leader`) and count (`copies`) of identical sets."""
    sets = (
        elements.groupBy("owner")
        .agg(F.count("*").alias("size"), multiset_digest("element").alias("digest"))
        .filter(F.col("size") >= min_size)
    )
    groups = sets.groupBy("digest").agg(
        F.min("owner").alias("leader"), F.count("*").alias("copies")
    )
    return lookup_join(sets, groups, "digest", "inner").drop("digest")


def _verified(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    owner_elements = elements.select("owner", "element")
    a_elements = lookup_join(
        candidates, owner_elements.toDF("a", "element"), "a", "inner"
    )
    common_elements = lookup_join(
        a_elements, owner_elements.toDF("b", "element"), ["b", "element"], "inner"
    )
    overlap = F.col("overlap")
    return (
        common_elements.groupBy(*candidates.columns)
        .agg(F.count("*").alias("overlap"))
        .filter(_meets_jaccard_threshold(overlap, threshold))
        .select(
            "a",
            "b",
            (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias(
                "similarity"
            ),
        )
    )


def _expand_representative_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of their owners. These are final results, not candidates."""
    pairs_with_counts = lookup_join(
        pairs, owners.select(F.col("owner").alias("b"), "copies"), "b", "inner"
    )
    a_owners = owners.select(F.col("leader").alias("a"), F.col("owner").alias("first"))
    b_owners = owners.select(
        F.col("leader").alias("b"), F.col("owner").alias("second"), "copies"
    )
    return (
        tiled_join(
            lookup_join(pairs_with_counts, a_owners, "a", "inner"),
            b_owners,
            "b",
            "copies",
        )
        .filter((F.col("a") != F.col("b")) | (F.col("first") < F.col("second")))
        .select(
            F.least("first", "second").alias("owner_a"),
            F.greatest("first", "second").alias("owner_b"),
            "similarity",
        )
    )
