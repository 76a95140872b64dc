"""As-of (point-in-time) join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.operators.running import running_max, with_running_aggregates
from stockferry.operators.shaping import union_all


def as_of_join(left: DataFrame, right: DataFrame, key: str, time_col: str) -> DataFrame:
    """Join each left row to the latest right row with the same key and a `time_col` at or before its own.

    Ties on time are broken by the remaining right columns, in column order, taking the largest. Rows with no match,
    or with a null key or time, get nulls. Both sides are unioned into one timeline per key, so a left row is never
    paired with more than one right row.
    """
    value_cols = [name for name in right.columns if name not in (key, time_col)]
    valid_right_df = right.dropna(subset=[key, time_col]).select(
        key, time_col, F.struct(time_col, *value_cols).alias("_fact")
    )
    is_left_row = F.col("_fact").isNull()
    timeline_df = with_running_aggregates(
        union_all([left, valid_right_df]),
        key,
        [time_col, is_left_row],
        {"_latest": running_max("_fact")},
    )
    return timeline_df.filter(is_left_row).select(
        *left.columns, *(F.col("_latest")[name].alias(name) for name in value_cols)
    )
