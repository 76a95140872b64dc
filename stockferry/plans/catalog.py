"""Load plans for units, categories and products.

Names and item numbers are trimmed and matched case-sensitively. Source rows that share a new key are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import null_to_empty, slugify, strip
from stockferry.operators.lookups import build_crosswalk, get_default_member_id, remap
from stockferry.plans.change_set import ChangeSet, compare_by_key, null_key
from stockferry.schemas import CATEGORIES, PRODUCTS, UNITS


def plan_units(units: DataFrame, target_df: DataFrame) -> ChangeSet:
    """Plan the load of units of measure, using each trimmed name as the unit code."""
    column_exprs = {"unit_code": strip("unit_name"), "unit_name": strip("unit_name")}
    pending_df, find_existing = compare_by_key(
        units, column_exprs["unit_name"], target_df, strip("unit_name")
    )
    return ChangeSet(
        "units",
        UNITS,
        units,
        pending_df,
        column_exprs,
        ["id"],
        null_key("unit_name"),
        find_existing,
    )


def plan_categories(categories: DataFrame, target_df: DataFrame) -> ChangeSet:
    """Plan the load of product categories, using each slugified name as the category code."""
    column_exprs = {
        "category_code": slugify("category_name"),
        "name": strip("category_name"),
    }
    pending_df, find_existing = compare_by_key(
        categories, column_exprs["name"], target_df, strip("name")
    )
    return ChangeSet(
        "categories",
        CATEGORIES,
        categories,
        pending_df,
        column_exprs,
        ["id"],
        null_key("category_name"),
        find_existing,
    )


def build_unit_crosswalk(units: DataFrame, target_df: DataFrame) -> DataFrame:
    """Build the crosswalk from legacy to target unit ids."""
    return build_crosswalk(units, "unit_name", target_df, "unit_name")


def build_category_crosswalk(categories: DataFrame, target_df: DataFrame) -> DataFrame:
    """Build the crosswalk from legacy to target category ids."""
    return build_crosswalk(categories, "category_name", target_df, "name")


def default_unit(target_df: DataFrame) -> int:
    """Return the id of the target's default unit, used for products without a unit."""
    return get_default_member_id(target_df, "unit_code", UNITS)


def default_category(target_df: DataFrame) -> int:
    """Return the id of the target's default category, used for products that appear only in a stock sheet."""
    return get_default_member_id(target_df, "category_code", CATEGORIES)


def product_text_columns() -> dict[str, Column]:
    """Return the expressions that map a legacy product's text fields to target columns."""
    return {
        "name": F.col("name"),
        "description": null_to_empty(strip("description")),
        "image_url": strip("image_url"),
    }


def plan_products(
    products: DataFrame,
    target_df: DataFrame,
    unit_crosswalk: DataFrame,
    category_crosswalk: DataFrame,
    default_unit_id: int,
) -> ChangeSet:
    """Plan the product load, remapping unit and category ids through the crosswalks. Only the unit has a default."""
    pending_df, find_existing = compare_by_key(
        products, strip("item_no"), target_df, strip("item_no")
    )
    pending_df = remap(pending_df, "unit", unit_crosswalk, "unit_id", default_unit_id)
    pending_df = remap(pending_df, "category", category_crosswalk, "category_id")
    column_exprs = {"item_no": strip("item_no"), **product_text_columns()}
    reject_rules = {**null_key("item_no"), "no_category": F.col("category_id").isNull()}
    return ChangeSet(
        "products",
        PRODUCTS,
        products,
        pending_df,
        column_exprs,
        faults=reject_rules,
        present=find_existing,
    )
