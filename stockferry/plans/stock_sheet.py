"""Load plans for stock sheets. Codes are matched exactly: padding, case and leading zeros are significant."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import first_non_null, total
from stockferry.operators.joins import matching_rows, find_missing_groups
from stockferry.plans.change_set import ChangeSet
from stockferry.schemas import INVENTORY, PRODUCTS
from stockferry.sources.sheets import cast_sheet_lines


def consolidate_sheet_lines(sheet_lines: DataFrame) -> DataFrame:
    """Aggregate raw sheet lines to one row per code.

    Quantities are summed; `name`, `area` and `selling_price` each take the first non-null value in line order.
    """
    return (
        cast_sheet_lines(sheet_lines)
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count("*").alias("line_count"),
            total("qty").alias("quantity"),
            first_non_null("particular", "row_no").alias("name"),
            first_non_null("area", "row_no").alias("area"),
            first_non_null("rate", "row_no").alias("selling_price"),
        )
    )


def plan_sheet_products(
    stock: DataFrame, existing_products: DataFrame, unit_id: int, category_id: int
) -> ChangeSet:
    """Plan a placeholder product, with the given unit and category, for each consolidated code not in the target."""
    values = {
        "item_no": F.col("code"),
        "category_id": F.lit(category_id),
        "description": F.lit(""),
        "image_url": F.lit(""),
        "unit_id": F.lit(unit_id),
    }
    pending = find_missing_groups(stock, "code", existing_products, "item_no")
    find_existing = partial(matching_rows, stock, "code", existing_products, "item_no")
    return ChangeSet(
        "sheet_products", PRODUCTS, stock, pending, values, present=find_existing
    )


def plan_sheet_inventory(stock: DataFrame) -> ChangeSet:
    """Plan one inventory row per consolidated code, whether or not it is already stocked.

    Sheets have no key to deduplicate on, so this is the only non-idempotent load: a rerun inserts its rows again.
    """
    values = {"product_id": F.col("code"), "comment": F.lit("")}
    return ChangeSet("sheet_inventory", INVENTORY, stock, stock, values, ["code"])
