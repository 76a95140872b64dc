"""Fuzzy matching of strings within one edit, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import as_column


def _split_positions(text: Column) -> Column:
    """Return the offsets from 0 to the length of the text, inclusive."""
    return F.sequence(F.lit(0), F.length(text))


def _deletion_hash(text: Column, offset: Column) -> Column:
    """Hash the text with the character at the 0-based `offset` deleted, or unchanged if `offset` is its length."""
    return F.xxhash64(F.overlay(text, F.lit(""), offset + 1, F.lit(1)))


def _wildcard_hash(text: Column, offset: Column, num_chars: int) -> Column:
    """Hash the text with the `num_chars` characters at the 0-based `offset` replaced by a single wildcard."""
    return F.xxhash64(F.left(text, offset), F.substr(text, offset + num_chars + 1))


def deletion_signatures(text: Column | str) -> Column:
    """Return hashes of the text and of each of its single-character deletions.

    Two strings share a hash if they are equal or differ by one insertion, deletion, substitution or adjacent
    transposition.
    """
    text = as_column(text)
    return F.transform(
        _split_positions(text), lambda offset: _deletion_hash(text, offset)
    )


def join_within_one_edit(
    query_df: DataFrame, query_col: str, reference_df: DataFrame, reference_col: str
) -> DataFrame:
    """Return all query and reference row pairs at Levenshtein `distance` 0 or 1. Strings must be unique on each side.

    Each reference string is indexed unchanged and with each character in turn replaced by a wildcard. Each query
    string probes the index with its exact value, its single-character deletions, and every wildcard substitution or
    insertion. Reference strings that share a pattern differ in one character, so the alphabet size bounds their
    number, and all of them are true matches.
    """
    query = F.col(query_col)
    reference = F.col(reference_col)
    offset = F.col("_cut")
    probe_pattern = F.explode(
        F.array(
            _deletion_hash(query, offset),
            _wildcard_hash(query, offset, 1),
            _wildcard_hash(query, offset, 0),
        )
    )
    index_pattern = F.when(
        offset < F.length(reference), _wildcard_hash(reference, offset, 1)
    ).otherwise(_deletion_hash(reference, offset))
    probe_df = query_df.withColumn("_cut", F.explode(_split_positions(query))).select(
        *query_df.columns, probe_pattern.alias("_pattern")
    )
    index_df = reference_df.withColumn(
        "_cut", F.explode(_split_positions(reference))
    ).select(*reference_df.columns, index_pattern.alias("_pattern"))
    # Force a sort-merge join: Spark's size estimates ignore the fan-out of `explode`, so a broadcast is unsafe.
    return (
        probe_df.join(index_df.hint("merge"), "_pattern")
        .select(
            *query_df.columns,
            *reference_df.columns,
            F.levenshtein(query, reference).alias("distance"),
        )
        .filter(F.col("distance") <= 1)
        .distinct()
    )
