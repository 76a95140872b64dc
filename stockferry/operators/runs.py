"""Detect runs of consecutive duplicate rows in a table ordered by a unique id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16
_ID_BITS = 64


def find_duplicate_runs(
    df: DataFrame, id_column: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Find each maximal run of two or more consecutive rows that match on all non-id columns (null-safe).

    Returns `first_id`, `last_id`, `copies` and the duplicated values. Runs are first detected within blocks of
    `2 ** block_bits` ids. Only a block's first and last run can cross its boundary, so only those are merged again in
    the next pass over wider blocks. Regardless of id distribution, no window partition exceeds twice the block size.
    """
    row_id = F.col(id_column).cast("bigint")
    runs = df.select(
        row_id.alias("first_id"),
        row_id.alias("last_id"),
        F.lit(1).alias("copies"),
        F.struct(*(name for name in df.columns if name != id_column)).alias("shared"),
        F.lit(True).alias("open"),
        F.lit(True).alias("leads"),
    )
    for shift in range(block_bits, _ID_BITS, block_bits):
        runs = _merge_adjacent_runs(runs, F.shiftright("first_id", shift))
    runs = _merge_adjacent_runs(runs, F.lit(0))
    return runs.filter(F.col("copies") > 1).select(
        "first_id", "last_id", "copies", "shared.*"
    )


def _merge_adjacent_runs(runs: DataFrame, block_id: Column) -> DataFrame:
    """Merge adjacent `open` runs with equal values in each block. Closed runs pass through, minus single-row ones.

    A run is adjacent to the preceding open run only if it came first in its block in the previous pass (`leads`).
    """
    block_window = Window.partitionBy("open", "block").orderBy("first_id")
    values = F.col("shared")
    prev_values = F.lag("shared").over(block_window)
    next_values = F.lead("shared").over(block_window)
    flagged_df = runs.withColumn(
        "block", F.when(F.col("open"), block_id).otherwise(F.col("first_id"))
    ).withColumns(
        {
            "continues": F.col("leads") & prev_values.eqNullSafe(values),
            "is_continued": next_values.eqNullSafe(values),
            "is_first": prev_values.isNull(),
            "at_edge": prev_values.isNull() | next_values.isNull(),
        }
    )
    return (
        flagged_df.filter(
            F.col("at_edge")
            | F.col("continues")
            | F.col("is_continued")
            | (F.col("copies") > 1)
        )
        .withColumn(
            "run",
            F.max(F.when(~F.col("continues"), F.col("first_id"))).over(block_window),
        )
        .groupBy("open", "block", "run", "shared")
        .agg(
            F.max("last_id").alias("last_id"),
            F.sum("copies").alias("copies"),
            F.bool_or("is_first").alias("leads"),
            F.bool_or("at_edge").alias("at_edge"),
        )
        .withColumns(
            {"first_id": F.col("run"), "open": F.col("open") & F.col("at_edge")}
        )
        .select(*runs.columns)
    )
