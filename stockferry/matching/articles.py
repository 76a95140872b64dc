"""Fuzzy matching for mistyped item numbers and near-duplicate products."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import lower_case, strip, words
from stockferry.operators.edit_distance import join_within_one_edit
from stockferry.operators.joins import distinct_keys, find_missing_keys, lookup_join
from stockferry.operators.set_similarity import find_similar_sets

SHINGLE_WORDS = 3


def suggest_code_corrections(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest the closest catalogue item within one edit of each unknown sheet code, ignoring padding and case."""
    items = distinct_keys(products, strip("item_no"), "item").filter(
        F.col("item") != ""
    )
    unknown_codes = find_missing_keys(
        lines.filter(F.col("code") != ""), "code", items, "item"
    )
    unknown_codes = unknown_codes.withColumn("typed", lower_case(strip("code")))
    known_codes = items.groupBy(lower_case("item").alias("known")).agg(
        F.min("item").alias("item"), F.count("*").alias("items")
    )
    best_matches = (
        join_within_one_edit(
            unknown_codes.select("typed").distinct(), "typed", known_codes, "known"
        )
        .groupBy("typed")
        .agg(
            F.min(F.struct("distance", "item")).alias("best"),
            F.sum("items").alias("candidates"),
        )
    )
    return lookup_join(unknown_codes, best_matches, "typed").select(
        "code",
        F.col("best.item").alias("suggestion"),
        "best.distance",
        null_to_zero("candidates").alias("candidates"),
    )


def find_similar_articles(
    products: DataFrame, threshold: Fraction = Fraction(7, 10), min_shingles: int = 8
) -> DataFrame:
    """Return item pairs whose three-word name and description shingles have a similarity of at least `threshold`."""
    tokenized = products.filter(F.col("item_no").isNotNull()).select(
        strip("item_no").alias("owner"),
        words(F.concat_ws(" ", "name", "description")).alias("words"),
    )
    last_start = F.size("words") - SHINGLE_WORDS
    start_positions = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    )
    shingle_hash = F.xxhash64(
        *(F.col("words")[F.col("start") + offset] for offset in range(SHINGLE_WORDS))
    )
    shingles = tokenized.withColumn("start", start_positions).select(
        "owner", shingle_hash.alias("element")
    )
    return find_similar_sets(shingles, threshold, min_shingles).toDF(
        "item_a", "item_b", "similarity"
    )
