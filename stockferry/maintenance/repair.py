"""Repair text values corrupted by script-based loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.operators.shaping import union_all
from stockferry.runtime import run_concurrently
from stockferry.schemas import INVENTORY, PRODUCTS
from stockferry.sources.targets import FileTarget

# Strings produced when a missing value is formatted as text.
NULL_PLACEHOLDERS = ("nan", "None")

_REPAIR_LABEL = "text-repair"


def undouble_apostrophes(text: Column) -> Column:
    """Unescape doubled apostrophes that were stored literally."""
    return F.replace(text, F.lit("''"), F.lit("'"))


def missing_word_to_null(text: Column) -> Column:
    """Replace null placeholder strings with null."""
    return F.when(~text.isin(*NULL_PLACEHOLDERS), text)


# Table name -> (key column, repair function for each affected column).
REPAIRS = {
    PRODUCTS: (
        "item_no",
        {"description": undouble_apostrophes, "name": missing_word_to_null},
    ),
    INVENTORY: ("id", {"area": missing_word_to_null}),
}


def repair_text(target: FileTarget) -> DataFrame:
    """Write the repaired tables and return every changed cell.

    Tables that were already repaired are skipped, because a second pass would collapse legitimate double apostrophes.
    """
    tasks = [
        partial(_repair_table, target, name, key, mends)
        for name, (key, mends) in REPAIRS.items()
    ]
    return union_all(run_concurrently(target.spark, tasks))


def _repair_table(
    target: FileTarget,
    name: str,
    key: str,
    mends: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    table = target.table(name)
    original = table.read()
    repaired_values = {
        column: repair_fn(F.col(column)) for column, repair_fn in mends.items()
    }
    if table.folder.has_label(_REPAIR_LABEL):
        original = original.limit(0)
    else:
        table.replace(original.withColumns(repaired_values), _REPAIR_LABEL)
    cell_changes = (
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(key).cast("string").alias("row_key"),
            F.col(column).alias("old_value"),
            value.alias("new_value"),
        )
        for column, value in repaired_values.items()
    )
    return original.select(F.inline(F.array(*cell_changes))).filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
