"""Checks on stock sheet lines before they are imported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import multiset_digest
from stockferry.functions.text import null_to_empty
from stockferry.operators.duplicates import find_duplicate_rows
from stockferry.operators.joins import lookup_join
from stockferry.sources.sheets import CELL_COLUMNS, cast_sheet_lines

_CONFLICT_FIELDS = ["area", "particular", "rate"]


def find_duplicate_codes(lines: DataFrame) -> DataFrame:
    """Return every line with a duplicate code, preserving its raw cell values."""
    return find_duplicate_rows(
        lines.filter(F.col("code") != "").select("row_no", *CELL_COLUMNS), "code"
    )


def find_conflicts(lines: DataFrame) -> DataFrame:
    """Return each (code, field) pair with conflicting values, of which an import keeps only the first."""
    value_counts_df = (
        cast_sheet_lines(lines)
        .withColumn("rate", F.col("rate").cast("string"))
        .unpivot(["code", "row_no"], _CONFLICT_FIELDS, "field", "value")
        .dropna(subset=["code", "value"])
        .groupBy("code", "field", "value")
        .agg(F.count("*").alias("lines"), F.min("row_no").alias("first_row"))
    )
    return (
        value_counts_df.groupBy("code", "field")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min("first_row").alias("kept_row_no"),
            (F.sum("lines") - F.min_by("lines", "first_row")).alias("overruled_lines"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the earliest file with the same lines, ignoring order but counting duplicates."""
    files_df = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.min("row_no").alias("first_row"),
        multiset_digest(*map(null_to_empty, CELL_COLUMNS)).alias("digest"),
    )
    originals_df = files_df.groupBy("line_count", "digest").agg(
        F.min_by("file_name", "first_row").alias("original_file")
    )
    return lookup_join(files_df, originals_df, ["line_count", "digest"]).select(
        "file_name",
        "line_count",
        "original_file",
        (F.col("original_file") != F.col("file_name")).alias("is_resent"),
    )
