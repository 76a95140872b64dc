"""Upsert the legacy product catalogue into the target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import strip
from stockferry.maintenance.merging import (
    differs_from,
    update_where,
    union_inserted_rows,
)
from stockferry.operators.joins import lookup_join
from stockferry.plans import catalog
from stockferry.runtime import pin
from stockferry.schemas import CATEGORIES, PRODUCTS, UNITS
from stockferry.sources.legacy import LegacySource
from stockferry.sources.tables import save_table
from stockferry.sources.targets import FileTarget


def merge_products(
    source: LegacySource, target: FileTarget, run_time: datetime, quarantine_path: str
) -> DataFrame:
    """Update changed products and insert missing ones; return the written table with each row's `action`.

    Item numbers that are duplicated in the source are ambiguous and are not used for updates. No rows are deleted.
    """
    table = target.table(PRODUCTS)
    existing, units = table.read(), target.read(UNITS)
    insert_plan = catalog.plan_products(
        source.products,
        existing,
        catalog.build_unit_crosswalk(source.units, units),
        catalog.build_category_crosswalk(source.categories, target.read(CATEGORIES)),
        catalog.default_unit(units),
    )
    insert_plan = insert_plan.with_pending(pin(insert_plan.pending))
    save_table(insert_plan.rejects(), quarantine_path)

    text_columns = catalog.product_text_columns()
    unambiguous = (
        source.products.withColumns(text_columns)
        .groupBy(strip("item_no").alias("item"))
        .agg(
            F.count("*").alias("source_rows"),
            F.any_value(F.struct(*text_columns)).alias("source"),
        )
        .filter(F.col("source_rows") == 1)
    )
    joined = lookup_join(
        existing.withColumn("item", strip("item_no")), unambiguous, "item"
    )
    values = {name: F.col("source")[name] for name in text_columns}
    merged = update_where(
        joined,
        table.schema,
        F.col("source").isNotNull() & differs_from(values),
        values,
        run_time,
    )
    return table.replace(
        union_inserted_rows(merged, insert_plan.new_rows(table.schema, run_time))
    )
