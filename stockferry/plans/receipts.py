"""Load plans that split each flat legacy receipt into a header and a detail, and seed inventory from the details."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import first_non_null, total
from stockferry.functions.codes import document_code, document_source_id
from stockferry.functions.numbers import line_total
from stockferry.operators.joins import (
    distinct_keys,
    lookup_join,
    find_missing_groups,
    salted_join,
)
from stockferry.operators.lookups import remap
from stockferry.operators.skew import find_hot_keys
from stockferry.plans.change_set import ChangeSet, null_key
from stockferry.plans.documents import (
    DocumentChanges,
    already_stored,
    filter_missing_detail,
    filter_missing_header,
)
from stockferry.schemas import INVENTORY, RECEIPT_DETAILS, RECEIPT_HEADERS


def bill_code() -> Column:
    """Return the header code for a legacy receipt."""
    return document_code("id", "product")


def bill_total() -> Column:
    """Return the total cost of a legacy receipt."""
    return line_total("cost_price", "quantity")


def find_unbilled_receipts(receipts: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the receipts without a header, including those that cannot get one because their product is null."""
    return filter_missing_header(receipts, bill_code(), headers, "bill_code")


def plan_receipt_headers(
    receipts: DataFrame, headers: DataFrame, producer_crosswalk: DataFrame
) -> ChangeSet:
    """Plan one header per receipt. The producer is optional, but a non-null one must be in `producer_crosswalk`."""
    return _build_header_change_set(
        _with_producer_id(
            find_unbilled_receipts(receipts, headers), receipts, producer_crosswalk
        ),
        receipts,
        headers,
    )


def plan_receipt_details(
    receipts: DataFrame, details: DataFrame, headers: DataFrame
) -> ChangeSet:
    """Plan one detail per receipt whose target header has no detail yet."""
    return _build_detail_change_set(receipts, receipts, details, headers)


def plan_receipts(
    receipts: DataFrame,
    headers: DataFrame,
    details: DataFrame,
    producer_crosswalk: DataFrame,
) -> DocumentChanges:
    """Plan the header and detail loads together, from one comparison with the target's `headers` and `details`."""
    detail_changes = _build_detail_change_set(
        _with_producer_id(receipts, receipts, producer_crosswalk),
        receipts,
        details,
        headers,
    )
    return DocumentChanges.combine(
        _build_header_change_set(detail_changes.pending, receipts, headers),
        detail_changes,
        "batch_entry_id",
    )


def _with_producer_id(
    df: DataFrame, receipts: DataFrame, producer_crosswalk: DataFrame
) -> DataFrame:
    return remap(
        df,
        "producer",
        producer_crosswalk,
        "producer_id",
        hot=find_hot_keys(receipts, "producer"),
    )


def _build_detail_change_set(
    df: DataFrame, receipts: DataFrame, details: DataFrame, headers: DataFrame
) -> ChangeSet:
    header_refs = details.select("batch_entry_id")
    pending_df = filter_missing_detail(
        df, receipts.select("id"), bill_code(), headers, "bill_code", header_refs
    )
    column_exprs = {"product_id": F.col("product"), "sale_price": F.lit(None)}
    reject_rules = {"no_header": F.col("batch_entry_id").isNull()}
    find_existing = partial(
        already_stored, receipts, bill_code(), headers, "bill_code", header_refs
    )
    return ChangeSet(
        "receipt_details",
        RECEIPT_DETAILS,
        receipts,
        pending_df,
        column_exprs,
        ["id"],
        reject_rules,
        find_existing,
        is_large=True,
    )


def _build_header_change_set(
    pending_df: DataFrame, receipts: DataFrame, headers: DataFrame
) -> ChangeSet:
    column_exprs = {"bill_code": bill_code(), "bill_total": bill_total()}
    reject_rules = {
        **null_key("product"),
        "no_producer": F.col("producer").isNotNull() & F.col("producer_id").isNull(),
    }
    find_existing = partial(already_stored, receipts, bill_code(), headers, "bill_code")
    return ChangeSet(
        "receipt_headers",
        RECEIPT_HEADERS,
        receipts,
        pending_df,
        column_exprs,
        ["id"],
        reject_rules,
        find_existing,
        is_large=True,
    )


def plan_receipt_inventory(
    details: DataFrame, inventory: DataFrame, headers: DataFrame | None
) -> ChangeSet:
    """Plan one inventory row per received product that is not in `inventory` yet. Existing rows are not updated.

    The area is the first non-null location in receipt order. Detail ids follow that order only within a single run.
    If the details were loaded over several runs, pass their `headers`, whose codes give the order, to get the same
    result as a single run.
    """
    product_details = details.filter(F.col("product_id").isNotNull())
    sort_key = F.col("id")
    if headers is not None:
        receipt_ids = headers.select(
            F.col("id").alias("batch_entry_id"),
            document_source_id("bill_code").alias("receipt"),
        )
        product_details = lookup_join(product_details, receipt_ids, "batch_entry_id")
        sort_key = F.struct(F.col("receipt").isNull(), "receipt", "id")
    product_totals = product_details.groupBy("product_id").agg(
        total("quantity").alias("quantity"),
        first_non_null("location_code", sort_key).alias("area"),
    )
    product_ids = distinct_keys(details, "product_id", "product_id")
    pending_df = find_missing_groups(
        product_totals, "product_id", inventory, "product_id"
    )
    find_existing = partial(
        product_ids.join,
        distinct_keys(inventory, "product_id", "product_id"),
        "product_id",
    )
    column_exprs = {"selling_price": F.lit(0), "comment": F.lit("")}
    return ChangeSet(
        "receipt_inventory",
        INVENTORY,
        product_ids,
        pending_df,
        column_exprs,
        ["product_id"],
        present=find_existing,
    )


def join_receipt_dimensions(
    receipts: DataFrame,
    producers: DataFrame,
    target_producers: DataFrame,
    target_products: DataFrame,
) -> DataFrame:
    """Join every receipt to its legacy producer and to the target producers and products that match it exactly.

    Join keys are neither trimmed nor deduplicated. A duplicate name or item number in the target repeats the receipt,
    which intentionally exposes the duplicate to anyone inspecting the target.
    """
    legacy_lookup = producers.select(F.col("id").alias("producer"), "producer_name")
    target_lookup = target_producers.select(
        F.col("name").alias("producer_name"), F.col("id").alias("new_producer_id")
    )
    product_lookup = target_products.select(
        F.col("item_no").alias("product"),
        F.col("name").alias("product_name"),
        "category_id",
        "unit_id",
    )
    joined_df = salted_join(
        receipts, lookup_join(legacy_lookup, target_lookup, "producer_name"), "producer"
    )
    return lookup_join(
        joined_df, product_lookup, "product", hot=find_hot_keys(receipts, "product")
    ).select(
        F.col("id").alias("receipt_id"),
        bill_code().alias("batch_code"),
        "product",
        "quantity",
        "cost_price",
        "producer_name",
        "new_producer_id",
        "product_name",
        "category_id",
        "unit_id",
    )
